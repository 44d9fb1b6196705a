"""Masking, tokenization and encryption to protect cardholder PII from unauthorized access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.jobs import duck
from lakesmelt.jobs.workspace import Workspace
from lakesmelt.operators.protection import SECRET_SETTING, ColumnCipher
from lakesmelt.plans.config import parse_masks


def mask_sensitive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cardholder table with column masks and return the masked rows."""
    masking_config = [
        {"column": "ssn", "mask": "last_four"},
        {"column": "card_number", "mask": "last_four"},
        {"column": "full_name", "mask": "redact"},
        {"column": "email", "mask": "hash"},
    ]
    workspace = Workspace(spark, data_dir)
    table = workspace.lake.table("lake.silver.cardholders", parse_masks(masking_config))
    columns = ("account_id", "full_name", "email", "ssn", "card_number", "segment")
    table.overwrite(workspace.source("cardholders").select(*columns))
    return table.read()


MASK_SENSITIVE_COLUMNS_SQL = f"""
    SELECT account_id, if(full_name IS NULL, NULL, 'REDACTED') AS full_name,
        sha256(lower(trim(email, ' '))) AS email, {duck.last_four("ssn")} AS ssn,
        {duck.last_four("card_number")} AS card_number, segment
    FROM cardholders"""


def encrypt_tokenize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store card numbers as joinable tokens and SSNs as ciphertext, and verify the round trip.

    Return the stored table with a flag per protected column indicating whether the secret
    recovers the original value.
    """
    cipher = ColumnCipher.of_session(spark)
    if cipher is None:
        raise ConfigError(
            f"Set {SECRET_SETTING}, or nobody could read the values back."
        )

    workspace = Workspace(spark, data_dir)
    plaintext_df = workspace.source("cardholders").select(
        "account_id", "segment", "card_number", "ssn"
    )
    table = workspace.lake.table("lake.silver.protected_cardholders")
    table.overwrite(cipher.encrypt(cipher.tokenize(plaintext_df, "card_number"), "ssn"))

    stored_df = table.read().selectExpr(
        "*", "card_number AS card_token", "ssn AS ssn_encrypted"
    )
    decrypted_df = cipher.reveal(stored_df, ["card_number", "ssn"]).alias("revealed")
    round_trip_flags = (
        F.col(f"revealed.{name}")
        .eqNullSafe(F.col(f"plain.{name}"))
        .alias(f"{name}_restored")
        for name in ("card_number", "ssn")
    )
    joined_df = decrypted_df.join(plaintext_df.alias("plain"), "account_id")
    return joined_df.select(
        "account_id",
        "revealed.segment",
        "card_token",
        "ssn_encrypted",
        *round_trip_flags,
    )
