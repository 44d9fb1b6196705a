"""Broadcast key filter for pruning a large table by a small set of keys before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.basics import quoted
from lakesmelt.scratch import checkpoint_and_count

# Session config: the maximum number of key hashes (eight bytes each) to broadcast.
MAX_KEYS_SETTING = "spark.lakesmelt.keyFilter.maxKeys"
_DEFAULT_MAX_KEYS = 2_000_000


@dataclass(frozen=True)
class KeyFilter:
    """A bounded set of 64-bit key hashes, so the broadcast size is known regardless of key width.

    Hash collisions can cause false positives. The candidates are therefore a superset of the
    matching rows, and callers must still compare the actual keys.
    """

    keys: Sequence[str]
    hashes: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> KeyFilter | None:
        """Build a filter from the keys in `df`, or return None if too large to broadcast."""
        hashes = df.select(F.xxhash64(*map(quoted, keys)).alias("_key_hash"))
        if row_count is None:
            hashes, row_count = checkpoint_and_count(hashes.distinct())
        max_keys = int(
            df.sparkSession.conf.get(MAX_KEYS_SETTING, str(_DEFAULT_MAX_KEYS))
        )
        return cls(keys, hashes) if row_count <= max_keys else None

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match one of the keys."""
        return self._joined(df, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely match none of the keys."""
        return self._joined(df, "anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = F.xxhash64(*map(quoted, self.keys)) == F.col("_key_hash")
        return df.join(F.broadcast(self.hashes), join_condition, how)
