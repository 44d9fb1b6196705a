"""SCD Type 2 versioning: a change closes a row's current version and opens the next."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.functions.basics import quoted_col, all_not_null, quoted, struct_of
from lakesmelt.operators.columns import union_by_name
from lakesmelt.operators.duplicates import deduplicate
from lakesmelt.operators.merge import Merge


@dataclass(frozen=True)
class VersioningSpec:
    """SCD Type 2 spec: `keys` identify a row, and a change in a `tracked` column adds a version.

    The version is valid from the change's `effective` value. Changes with the same key and
    effective value are deduplicated, keeping the latest by `latest_by`.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    effective: str
    latest_by: Sequence[str] = ()

    @property
    def merge(self) -> Merge:
        """A single-write upsert for `new_versions`, so no version is closed without its successor."""
        return Merge([*self.keys, "version_no"])

    def new_versions(
        self, changes_df: DataFrame, history_df: DataFrame | None
    ) -> DataFrame:
        """Return the new versions created by the changes, and the existing versions they close.

        Changes with a null key are ignored. So are changes no later than the current version,
        which makes reruns idempotent. Each key's window partition holds one row per effective
        value, regardless of how many changes the key has.
        """
        keys = list(map(quoted, self.keys))
        tracked_values = struct_of(self.tracked)
        valid_df = changes_df.filter(all_not_null(self.keys))
        candidates_df = deduplicate(
            valid_df, [*self.keys, self.effective], self.latest_by
        ).select(
            *keys,
            F.lit(None).cast("int").alias("version_no"),
            *map(quoted, self.tracked),
            quoted_col(self.effective).alias("valid_from"),
        )
        columns = candidates_df.columns
        if history_df is not None:
            current_df = history_df.filter("is_current").join(
                candidates_df, list(self.keys), "semi"
            )
            candidates_df = union_by_name(
                candidates_df, current_df.select(*map(quoted, columns))
            )

        # The current version sorts after changes with the same `valid_from`, so those are skipped.
        window = Window.partitionBy(*keys).orderBy("valid_from", "version_no")
        max_version = F.max("version_no")
        is_pending = max_version.over(window).eqNullSafe(
            max_version.over(Window.partitionBy(*keys))
        )
        pending_df = candidates_df.withColumn("_keep", is_pending).filter("_keep")
        has_changed = ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
        versions_df = pending_df.withColumn("_keep", has_changed).filter("_keep")
        first_version = F.coalesce(max_version.over(window), F.lit(1))
        numbered_df = versions_df.withColumns(
            {
                "_was_stored": F.isnotnull("version_no"),
                "version_no": first_version + F.row_number().over(window) - 1,
                "valid_to": F.lead("valid_from").over(window),
                "is_current": F.isnull(F.lead(F.lit(1)).over(window)),
            }
        )
        upserts_df = numbered_df.filter("NOT (_was_stored AND is_current)")
        return upserts_df.select(*map(quoted, columns), "valid_to", "is_current")
