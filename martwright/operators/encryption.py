"""AES-GCM encryption of string columns with a caller-managed key of 16, 24 or 32 bytes.

Every value gets a fresh nonce, so equal plaintexts produce different ciphertexts. Decrypting with the wrong key fails.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_LENGTHS = (16, 24, 32)


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Replace string columns with their binary ciphertext, preserving nulls."""
    key_expr = _key_as_subquery(df.sparkSession, key)
    return df.withColumns(
        {name: F.aes_encrypt(name, key_expr, F.lit("GCM")) for name in columns}
    )


def decrypt_columns(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Replace encrypted columns with their plaintext strings."""
    key_expr = _key_as_subquery(df.sparkSession, key)
    return df.withColumns(
        {
            name: F.aes_decrypt(name, key_expr, F.lit("GCM")).cast("string")
            for name in columns
        }
    )


def _key_as_subquery(spark: SparkSession, key: bytes) -> Column:
    """Wrap the key in a scalar subquery. A literal would leak into query plans and event logs."""
    if len(key) not in KEY_LENGTHS:
        raise ValueError(f"an AES key has 16, 24 or 32 bytes, not {len(key)}")
    return spark.createDataFrame(pa.table({"key": [key]})).scalar()
