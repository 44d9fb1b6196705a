"""Tests for masking, encryption and tokenization. All secrets and PII are synthetic test data."""

import re

import pytest
from pyspark.errors import PySparkException

from lakesmelt import ConfigError
from lakesmelt.operators.protection import ColumnCipher, mask_columns
from tests.support import assert_rows_equal, frame

CIPHER = ColumnCipher(b"a made-up secret for a test")
VALUES = ["000-12-3456", "000-12-3456", "", "é😀", None]


def test_masking_preserves_nulls_and_last_four_preserves_length(spark):
    df = frame(
        spark, "a string, b bigint", ("12-x3456", 123456), ("123", None), (None, 1)
    )
    masked_df = mask_columns(df, {"a": "last_four", "b": "redact"})
    assert_rows_equal(
        masked_df, [("**-x3456", "REDACTED"), ("123", None), (None, "REDACTED")]
    )


@pytest.mark.parametrize("masks", [{"absent": "redact"}, {"a": "blur"}])
def test_unknown_column_or_mask_raises_config_error(spark, masks):
    with pytest.raises(ConfigError):
        mask_columns(frame(spark, "a string"), masks)


@pytest.mark.parametrize(
    ("protect", "distinct"), [(CIPHER.tokenize, 4), (CIPHER.encrypt, 5)]
)
def test_values_round_trip_and_only_tokenization_is_deterministic(
    spark, protect, distinct
):
    ciphertexts = [
        row.ssn for row in protect(frame(spark, "ssn string", *VALUES), "ssn").collect()
    ]
    assert len(set(ciphertexts)) == distinct and set(ciphertexts) & set(VALUES) == {
        None
    }
    assert_rows_equal(
        CIPHER.reveal(frame(spark, "ssn string", *ciphertexts), "ssn"), zip(VALUES)
    )


def test_decryption_fails_with_wrong_secret_or_column(spark):
    tokenized_df = CIPHER.tokenize(frame(spark, "ssn string", *VALUES), "ssn")
    with pytest.raises(PySparkException):
        ColumnCipher(b"another made-up secret").reveal(tokenized_df, "ssn").collect()
    with pytest.raises(PySparkException):
        CIPHER.reveal(tokenized_df.toDF("card"), "card").collect()


def test_encryption_keys_are_redacted_in_query_plan(spark, capsys):
    CIPHER.tokenize(spark.range(1), "id").explain()
    plan = capsys.readouterr().out
    assert "(redacted)" in plan and not re.search("0x[0-9A-Fa-f]", plan)
    assert "made-up" not in repr(CIPHER)
