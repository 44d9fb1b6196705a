"""Masking, encrypting and tokenizing sensitive columns."""

from __future__ import annotations

import hmac
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import quoted_col
from lakesmelt.functions.masks import build_mask_expressions
from lakesmelt.operators.columns import ColumnNames
from lakesmelt.settings import as_list

# Session config key. Spark redacts settings with "secret" in their name from its logs.
SECRET_SETTING = "spark.lakesmelt.columnSecret"

_REDACTION_SETTING = "spark.sql.redaction.string.regex"

# Matches binary literals of at least key length in a printed query plan.
_HEX_KEY_PATTERN = "0x[0-9A-F]{64,}"


def mask_columns(df: DataFrame, masks: Mapping[str, str]) -> DataFrame:
    """Apply the named mask to each column in `masks`; see `functions.masks`."""
    return df.selectExpr(*build_mask_expressions(df.columns, masks)) if masks else df


@dataclass(frozen=True)
class ColumnCipher:
    """Encrypts and decrypts string columns with AES-256-GCM.

    Keys are derived from `secret` per column name. A value that was tampered with, or copied from
    another column, fails to decrypt.
    """

    secret: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if len(self.secret) < 16:
            raise ConfigError(
                "The secret for column protection needs at least 16 bytes."
            )

    @classmethod
    def of_session(cls, spark: SparkSession) -> ColumnCipher | None:
        """Create a cipher from the secret in the session config, or return None if it is not set."""
        secret = spark.conf.get(SECRET_SETTING, None)
        return cls(secret.encode()) if secret else None

    def encrypt(self, df: DataFrame, columns: ColumnNames) -> DataFrame:
        """Encrypt with a random nonce, so equal values produce different ciphertexts."""
        return _replace_with_key_redaction(df, columns, self._sealed)

    def tokenize(self, df: DataFrame, columns: ColumnNames) -> DataFrame:
        """Encrypt deterministically with a value-derived nonce, so tokens can be joined and counted."""
        return _replace_with_key_redaction(
            df, columns, lambda name: self._sealed(name, self._nonce(name))
        )

    def reveal(self, df: DataFrame, columns: ColumnNames) -> DataFrame:
        """Decrypt encrypted or tokenized columns."""
        return _replace_with_key_redaction(df, columns, self._opened)

    def _key(self, purpose: str, column: str) -> bytes:
        return hmac.digest(self.secret, f"{purpose}:{column}".encode(), "sha256")

    def _sealed(self, column: str, nonce: Column | None = None) -> Column:
        key = F.lit(self._key("cipher", column))
        return F.hex(F.aes_encrypt(_as_bytes(column), key, F.lit("GCM"), iv=nonce))

    def _opened(self, column: str) -> Column:
        key = F.lit(self._key("cipher", column))
        return F.aes_decrypt(F.unhex(quoted_col(column)), key, F.lit("GCM")).cast(
            "string"
        )

    def _nonce(self, column: str) -> Column:
        """Derive a nonce from the first 12 bytes of the value's HMAC-SHA-256 (RFC 2104)."""
        key_block = self._key("nonce", column).ljust(64, b"\0")
        digest = _as_bytes(column)
        for pad in (0x36, 0x5C):
            padded_key = F.lit(bytes(byte ^ pad for byte in key_block))
            digest = F.unhex(F.sha2(F.concat(padded_key, digest), 256))
        return digest.substr(1, 12)


def _as_bytes(column: str) -> Column:
    return quoted_col(column).cast("string").cast("binary")


def _replace_with_key_redaction(
    df: DataFrame, columns: ColumnNames, build_expr: Callable[[str], Column]
) -> DataFrame:
    """Replace columns, and configure Spark to redact the key literals from printed query plans."""
    conf = df.sparkSession.conf
    current_pattern = conf.get(_REDACTION_SETTING, None)
    if _HEX_KEY_PATTERN not in (current_pattern or ""):
        conf.set(
            _REDACTION_SETTING,
            "|".join(filter(None, [current_pattern, _HEX_KEY_PATTERN])),
        )
    return df.withColumns({name: build_expr(name) for name in as_list(columns)})
