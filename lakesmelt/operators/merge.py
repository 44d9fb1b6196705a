"""MERGE implemented with DataFrame joins.

A full outer join supports neither broadcasting nor skew splitting. Instead, updates use a left join
from target to source and inserts use an anti join against the target keys, which support both.

A small source is broadcast. For a larger source only the key hashes are broadcast, so target rows
that cannot match bypass the joins. Otherwise both sides are shuffled, with hot keys salted.

A non-equi condition must be evaluated on every pair of rows. This is done once, on the distinct
match values of each side, without ever broadcasting the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.errors import ConfigError
from lakesmelt.functions.basics import (
    find_referenced_columns,
    all_not_null,
    quoted,
    struct_of,
)
from lakesmelt.operators.columns import select_columns, union_by_name
from lakesmelt.operators.duplicates import deduplicate
from lakesmelt.operators.key_filter import KeyFilter
from lakesmelt.operators.match_terms import JoinKeyPair, extract_join_keys, is_equi_join
from lakesmelt.operators.skew import (
    HotKeys,
    build_join_condition,
    find_hot_keys,
    are_hash_compatible,
    get_min_hot_rows,
    salted_join,
)
from lakesmelt.scratch import materialized

# Clause value that assigns every column from the source.
ALL = "all"

Clause = Mapping[str, str] | str | None

_TARGET, _SOURCE = "tgt", "src"

# Bypassing the joins costs a second target scan, so it only pays off above this target/source ratio.
_BYPASS_RATIO = 4


@dataclass(frozen=True)
class Merge:
    """A merge specification. SQL expressions refer to the target as `tgt` and the source as `src`.

    Rows match if their `keys` are equal and `condition` is true; either may be omitted. Null keys
    match only with `nulls_match`. `update` applies to matched rows that meet `update_condition`,
    and `insert` to unmatched source rows. Each is `ALL`, a mapping from column name to SQL
    expression, or None to omit the clause.

    With `latest_by`, the source is deduplicated to the latest row per key, ordered by these columns.
    Without it, the merge is rejected if multiple source rows match the same target row.
    """

    keys: Sequence[str] = ()
    condition: str | None = None
    update: Clause = ALL
    update_condition: str | None = None
    insert: Clause = ALL
    nulls_match: bool = False
    latest_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.keys and not self.condition:
            raise ConfigError("A merge needs keys or a match condition.")
        if not self.update and not self.insert:
            raise ConfigError("A merge needs an update or an insert clause.")
        if self.latest_by and not self.equal_columns:
            raise ConfigError("A merge with latest_by needs keys.")
        for clause in (self.update, self.insert):
            if clause and clause != ALL and not isinstance(clause, Mapping):
                raise ConfigError(
                    f"A merge clause is {ALL!r} or a mapping, unlike {clause!r}."
                )

    @property
    def match(self) -> Column:
        key_condition = build_join_condition(
            self.keys, self.nulls_match, (_TARGET, _SOURCE)
        )
        return (
            key_condition & F.expr(self.condition) if self.condition else key_condition
        )

    @property
    def is_upsert(self) -> bool:
        """Whether this is an unconditional upsert of all source columns."""
        return self.update == self.insert == ALL and not self.update_condition

    @cached_property
    def equal_columns(self) -> list[JoinKeyPair]:
        """The equi-join key pairs, used for salting and for pruning the target.

        These come from `keys` if set, otherwise from the equality predicates in `condition`.
        """
        explicit_pairs = [JoinKeyPair(key, key, self.nulls_match) for key in self.keys]
        return explicit_pairs or extract_join_keys(self.condition)

    @property
    def target_keys(self) -> list[str]:
        return [pair.target for pair in self.equal_columns]

    @property
    def source_keys(self) -> list[str]:
        return [pair.source for pair in self.equal_columns]

    @property
    def required_keys(self) -> list[str]:
        """The source keys that must be non-null for a row to match."""
        return [pair.source for pair in self.equal_columns if not pair.nulls_match]

    @property
    def has_equality(self) -> bool:
        return bool(self.equal_columns) or is_equi_join(self.condition)

    def requires_equal(self, column: str) -> bool:
        """Return whether a match requires `column` to be equal in the target and the source."""
        key_names = (
            (pair.target.lower(), pair.source.lower()) for pair in self.equal_columns
        )
        return (column.lower(), column.lower()) in key_names

    def statement(self, table: str, source_view: str, source_df: DataFrame) -> str:
        """Build the `MERGE INTO` statement, for table formats that support it."""
        equality_op = "<=>" if self.nulls_match else "="
        predicates = [
            f"tgt.{key} {equality_op} src.{key}" for key in map(quoted, self.keys)
        ]
        predicates += [f"({self.condition})"] if self.condition else []
        sql = f"MERGE INTO {table} tgt USING {source_view} src ON {' AND '.join(predicates)}"
        if updates := _resolve_assignments(self.update, source_df):
            clause_sql = ", ".join(
                f"{quoted(name)} = {value}" for name, value in updates.items()
            )
            sql += f" WHEN MATCHED AND ({self.update_condition or 'true'}) THEN UPDATE SET {clause_sql}"
        if inserts := _resolve_assignments(self.insert, source_df):
            columns_sql = ", ".join(map(quoted, inserts))
            clause_sql = ", ".join(inserts.values())
            sql += (
                f" WHEN NOT MATCHED THEN INSERT ({columns_sql}) VALUES ({clause_sql})"
            )
        return sql

    def match_columns(self, df: DataFrame) -> list[str]:
        """Return the columns of `df` (target or source) that the match condition may reference."""
        match_sql = " ".join([*map(quoted, self.keys), self.condition or ""])
        return find_referenced_columns(match_sql, df.columns) or df.columns

    def copies_from_source(self, column: str, source_df: DataFrame) -> bool:
        """Return whether `column` is only ever assigned the source column of the same name."""
        source_ref = f"{_SOURCE}.{column}".lower()

        def get_assignment(clause: Clause, default: str) -> str:
            assignments = {
                name.lower(): sql
                for name, sql in _resolve_assignments(clause, source_df).items()
            }
            return assignments.get(column.lower(), default).replace("`", "").lower()

        insert_expr = get_assignment(self.insert, "NULL") if self.insert else source_ref
        return get_assignment(self.update, source_ref) == insert_expr == source_ref

    def latest_rows(self, source_df: DataFrame) -> DataFrame:
        """Deduplicate the source by `latest_by`, if set. Rows with a null required key are all kept."""
        if not self.latest_by:
            return source_df
        return deduplicate(
            source_df, self.source_keys, self.latest_by, self.required_keys
        )

    def new_rows(self, source_df: DataFrame) -> DataFrame:
        """Apply the insert clause's assignments to the source rows."""
        assignments = _resolve_assignments(self.insert, source_df).items()
        return source_df.alias(_SOURCE).select(
            *(F.expr(sql).alias(name) for name, sql in assignments)
        )


@dataclass(frozen=True)
class MergeJoin:
    """A join-based merge into `target`. `source` must be the output of `Merge.latest_rows`.

    `target_count` and `source_count` are optional upper bounds on the row counts, used to skip work.
    Set `broadcasts_source` only after checking the source's size.
    """

    target: DataFrame
    source: DataFrame
    merge: Merge
    target_count: int | None = None
    source_count: int | None = None
    broadcasts_source: bool = False

    @cached_property
    def key_filter(self) -> KeyFilter | None:
        """A filter on the source keys for pruning the target, or None if unusable or not worthwhile."""
        target_keys = self.merge.target_keys
        source_keys = self.merge.source_keys
        if not target_keys or self.target_count is None or self.source_count is None:
            return None
        if (
            self._has_tiny_target
            or self.target_count <= _BYPASS_RATIO * self.source_count
        ):
            return None
        if not are_hash_compatible(self.target, self.source, target_keys, source_keys):
            return None
        source_filter = KeyFilter.of(self.source, source_keys, self.source_count)
        return source_filter and replace(source_filter, keys=target_keys)

    @cached_property
    def candidates(self) -> DataFrame:
        """The target rows that may match a source row."""
        return (
            self.key_filter.candidates(self.target) if self.key_filter else self.target
        )

    def ambiguous_matches(self) -> DataFrame | None:
        """Return the target match values that multiple source rows would update, or None.

        The `source_rows` column holds the match count. Both sides are reduced to their distinct
        match values first, so a key that is frequent on both cannot cause a join explosion.
        """
        if not self.merge.update or self._has_unique_source:
            return None
        if self.merge.has_equality:
            pairs_df = self._match_pairs(self._offered_values)
        else:
            pairs_df = self._compared_pairs
        counts_df = pairs_df.groupBy("_stored").agg(
            F.sum("_offers").alias("source_rows")
        )
        ambiguous_df = counts_df.filter("source_rows > 1").select(
            "_stored.*", "source_rows"
        )
        return None if ambiguous_df.isEmpty() else ambiguous_df

    def merged(self) -> DataFrame:
        """Return the merged target. Requires that there are no `ambiguous_matches`."""
        if not self.merge.update:
            dfs = [self.target]
        elif self.broadcasts_source or not self.key_filter:
            dfs = [self._updated(self.target)]
        else:
            dfs = [self.key_filter.others(self.target), self._updated(self.candidates)]
        if self.merge.insert:
            dfs.append(self.inserted())
        return union_by_name(*dfs)

    def inserted(self) -> DataFrame:
        """Return the unmatched source rows with the insert clause applied."""
        if not self.merge.has_equality:
            is_matched = struct_of(self.merge.match_columns(self.source)) == F.col(
                "_offered"
            )
            return self.merge.new_rows(
                self.source.join(self._compared_pairs, is_matched, "anti")
            )
        target_df = self.target if self._has_tiny_target else self._stored_values
        # If the update's uniqueness check passed, only null keys can be skewed in the source.
        is_unique = self.merge.update and self._has_unique_source
        skip_skew_check = is_unique and (
            not self.merge.required_keys or self.broadcasts_source
        )
        hot = _detect_hot_keys(
            self.source,
            self.merge.source_keys,
            1 if skip_skew_check else self.source_count,
        )
        aliases = (_SOURCE, _TARGET)
        target_keys = self.merge.target_keys
        unmatched_df = salted_join(
            self.source, target_df, hot, self.merge.match, "anti", aliases, target_keys
        )
        return self.merge.new_rows(select_columns(unmatched_df, self.source.columns))

    def _updated(self, target_df: DataFrame) -> DataFrame:
        """Apply the update clause to the given target rows."""
        # Ambiguous matches are ruled out, so source duplicates match nothing and can be deduplicated.
        source_df = (
            self.source if self._has_unique_source else self._collapsed(self.source)
        )
        flagged_df = source_df.withColumn("_matched", F.lit(True))
        condition, hot = self.merge.match, HotKeys(())
        if not self.merge.has_equality:
            source_values = struct_of(self.merge.match_columns(source_df))
            flagged_df = flagged_df.join(
                self._compared_pairs, source_values == F.col("_offered")
            )
            condition = self._match_values(_TARGET, self.target) == F.col("_stored")
        elif self.broadcasts_source:
            flagged_df = F.broadcast(flagged_df)
        else:
            hot = _detect_hot_keys(target_df, self.merge.target_keys, self.target_count)
        aliases = (_TARGET, _SOURCE)
        source_keys = self.merge.source_keys
        joined_df = salted_join(
            target_df, flagged_df, hot, condition, "left", aliases, source_keys
        )

        should_update = F.col("_matched") & F.expr(
            self.merge.update_condition or "true"
        )
        target_names = {name.lower(): name for name in self.target.columns}
        exprs = {
            name: F.expr(f"{_TARGET}.{quoted(name)}") for name in self.target.columns
        }
        for assigned_name, sql in _resolve_assignments(
            self.merge.update, self.source
        ).items():
            name = target_names.get(assigned_name.lower(), assigned_name)
            exprs[name] = (
                F.when(should_update, F.expr(sql))
                .otherwise(exprs.get(name))
                .alias(name)
            )
        return joined_df.select(*exprs.values())

    @cached_property
    def _has_unique_source(self) -> bool:
        """Whether the source is unique on its join keys, which rules out ambiguous matches."""
        keys = self.merge.source_keys
        if self.merge.latest_by or not keys:
            return bool(keys)
        matchable_df = self.source.filter(all_not_null(self.merge.required_keys))
        key_counts_df = matchable_df.groupBy(*map(quoted, keys)).agg(
            F.count("*").alias("_copies")
        )
        return key_counts_df.filter("_copies > 1").isEmpty()

    @cached_property
    def _stored_values(self) -> DataFrame:
        columns = self.merge.match_columns(self.target)
        return self._collapsed(select_columns(self.candidates, columns))

    @cached_property
    def _has_tiny_target(self) -> bool:
        min_hot_rows = get_min_hot_rows(self.target.sparkSession)
        return self.target_count is not None and self.target_count <= min_hot_rows

    @cached_property
    def _offered_values(self) -> DataFrame:
        columns = map(quoted, self.merge.match_columns(self.source))
        return self.source.groupBy(*columns).agg(F.count("*").alias("_offers"))

    def _match_values(self, alias: str, df: DataFrame) -> Column:
        return F.struct(
            *(f"{alias}.{quoted(name)}" for name in self.merge.match_columns(df))
        )

    def _match_pairs(self, source_values_df: DataFrame) -> DataFrame:
        """Return matching target (`_stored`) and source (`_offered`) values with source row counts."""
        pairs_df = self._stored_values.alias(_TARGET).join(
            source_values_df.alias(_SOURCE), self.merge.match
        )
        return pairs_df.select(
            self._match_values(_TARGET, self.target).alias("_stored"),
            self._match_values(_SOURCE, self.source).alias("_offered"),
            "_offers",
        )

    @cached_property
    def _compared_pairs(self) -> DataFrame:
        """`_match_pairs` for a non-equi join. A large source uses a partition-wise nested loop join."""
        join_hint = "broadcast" if self.broadcasts_source else "shuffle_replicate_nl"
        pairs_df = self._match_pairs(self._offered_values.hint(join_hint))
        result_df = (
            pairs_df if self.merge.update else pairs_df.select("_offered").distinct()
        )
        return materialized(result_df).rows

    def _collapsed(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows on the match columns."""
        columns = self.merge.match_columns(df)
        if self.merge.equal_columns:
            return df.dropDuplicates(columns)
        # Adding a hash to the grouping keys forces the join to reshuffle this side. Adaptive query
        # execution can only split a skewed join when both inputs come directly from a shuffle.
        hashed_df = df.withColumn("_hash", F.xxhash64(*map(quoted, columns)))
        return hashed_df.dropDuplicates([*columns, "_hash"]).drop("_hash")


def _detect_hot_keys(
    df: DataFrame, keys: Sequence[str], max_key_rows: int | None
) -> HotKeys:
    return find_hot_keys(df, keys, max_key_rows) if keys else HotKeys(keys)


def _resolve_assignments(clause: Clause, source_df: DataFrame) -> Mapping[str, str]:
    """Resolve a clause to a mapping from column name to SQL expression."""
    if clause == ALL:
        return {name: f"{_SOURCE}.{quoted(name)}" for name in source_df.columns}
    return {name: str(sql) for name, sql in (clause or {}).items()}
