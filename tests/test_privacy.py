"""Encrypted columns decrypt to their original values, and only with the correct key."""

import base64
from pathlib import Path

import pytest

from martwright.operators.encryption import decrypt_columns
from martwright.plans.customers.privacy import PII_COLUMNS, customers_column_encryption
from martwright.sources.inputs import read_input
from martwright.sources.table import Table
from tests.support import to_multiset, final_plan

# Dummy keys for tests only.
KEY = b"sixteen byte key"
WRONG_KEY = b"another test key"


def test_round_trip_does_not_leak_plaintext_or_key(spark, awkward_dir, target):
    source_df = read_input(spark, awkward_dir, "raw_customers")
    result_df = customers_column_encryption(spark, awkward_dir, KEY, target)
    assert to_multiset(result_df.select(source_df.columns)) == to_multiset(source_df)
    for name in PII_COLUMNS:
        pairs = result_df.select(name, f"{name}_cipher").collect()
        ciphertexts = [
            base64.b64decode(ciphertext, validate=True)
            for _, ciphertext in pairs
            if ciphertext is not None
        ]
        assert all(
            (plaintext is None) == (ciphertext is None)
            for plaintext, ciphertext in pairs
        )
        assert len(set(ciphertexts)) == len(ciphertexts)

    stored_df = Table(spark, target).read()
    assert not any(b"example.com" in row.email for row in stored_df.dropna().collect())
    assert not any(
        KEY in file.read_bytes() for file in Path(target).rglob("*") if file.is_file()
    )
    assert KEY.hex() not in final_plan(result_df).lower()
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        decrypt_columns(stored_df, PII_COLUMNS, WRONG_KEY).collect()


@pytest.mark.parametrize("key", [None, b"short"])
def test_persistent_table_requires_valid_key(spark, small_dir, target, key):
    with pytest.raises(ValueError):
        customers_column_encryption(spark, small_dir, key, target)
