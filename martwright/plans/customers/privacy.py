"""Column-level encryption of customer PII at rest."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs import job
from martwright.operators.encryption import decrypt_columns, encrypt_columns
from martwright.sources.inputs import read_input
from martwright.sources.table import Table

PII_COLUMNS = ("name", "email")


@job
def customers_column_encryption(
    spark: SparkSession,
    data_dir: str,
    key: bytes | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the customer table with `PII_COLUMNS` encrypted using `key`.

    Returns the decrypted table with the stored ciphertext in additional Base64 columns. A trial run in scratch
    space may omit the key, in which case a random one is generated.
    """
    if target and not key:
        raise ValueError("a table that is kept needs a key that is kept too")
    key = key or secrets.token_bytes(32)
    encrypted_df = encrypt_columns(
        read_input(spark, data_dir, "raw_customers"), PII_COLUMNS, key
    )
    stored_df = Table(spark, target).replace(encrypted_df).read()
    # Strip the line breaks that Spark inserts into Base64 output.
    ciphertext_columns = {
        f"{name}_cipher": F.replace(F.base64(name), F.lit("\r\n"))
        for name in PII_COLUMNS
    }
    return decrypt_columns(stored_df.withColumns(ciphertext_columns), PII_COLUMNS, key)
