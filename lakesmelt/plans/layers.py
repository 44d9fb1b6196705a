"""Config-driven bronze, silver and gold runs: read, transform, validate, write and audit.

Bronze adds a row hash and lineage columns, and is audited per file. Silver and gold are audited
per run. Every layer supports all transform steps, data quality rules and masks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, count
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmelt.audit.history import (
    SUCCESS,
    Auditor,
    reconcile_files_with_removals,
    summarize_fully_loaded_files,
    reconcile_table,
)
from lakesmelt.errors import ConfigError
from lakesmelt.operators import lineage
from lakesmelt.operators.columns import move_to_end, select_columns
from lakesmelt.operators.duplicates import DUPLICATES_REMOVED
from lakesmelt.operators.protection import SECRET_SETTING, ColumnCipher, mask_columns
from lakesmelt.operators.tally import RowRemoval, Tally
from lakesmelt.plans.config import LayerConfig
from lakesmelt.plans.steps import (
    SHUFFLING_STEPS,
    StepContext,
    apply_steps,
    preserves_row_count,
)
from lakesmelt.quality.reports import QualityReport
from lakesmelt.quality.rules import annotate, get_valid_rows, validate_rules
from lakesmelt.run import Run
from lakesmelt.scratch import materialized, scratch_scope
from lakesmelt.settings import Settings, is_on, require_keys
from lakesmelt.sources.discovery import discover
from lakesmelt.sources.readers import read_files
from lakesmelt.storage import Location
from lakesmelt.tables import Lake, Retry, Table, Write
from lakesmelt.tables.foreign import ForeignTable
from lakesmelt.tables.properties import LAYER_PROPERTIES

logger = logging.getLogger(__name__)


def run_layer(
    lake: Lake, layer: str, config: Settings, run: Run, write_id: str | None = None
) -> Write | None:
    """Run a config for the given layer and return the write, or None if there was no input.

    Failures are logged once, recorded in the run history and re-raised. Reruns with the same
    `write_id` are idempotent and only complete unfinished work.
    """
    load = LayerLoad(lake, layer, LayerConfig(config), run, write_id)
    with load.failures_recorded():
        load.config.validate()
        return load.process(load.extract())


def run_bronze(lake: Lake, config: Settings, run: Run) -> Write | None:
    """Ingest files into a table, adding a row hash and lineage to each raw record."""
    return run_layer(lake, "bronze", config, run)


def run_silver(lake: Lake, config: Settings, run: Run) -> Write | None:
    """Clean and cast a table, and report or quarantine rows that fail data quality rules."""
    return run_layer(lake, "silver", config, run)


def run_gold(lake: Lake, config: Settings, run: Run) -> Write | None:
    """Aggregate a table for reporting."""
    return run_layer(lake, "gold", config, run)


class LayerLoad:
    """A single load into a target table, from a batch run or a streaming micro-batch."""

    def __init__(
        self,
        lake: Lake,
        layer: str,
        config: LayerConfig,
        run: Run,
        write_id: str | None = None,
    ):
        self.lake = lake
        self.layer = layer
        self.config = config
        self.run = run
        self._write_id = write_id
        self._auditor = Auditor(
            lake, run, layer, config.source_name, config.target, config.mode
        )
        self._tally = Tally()
        self._removals: list[RowRemoval] = []
        # The `file_path` of each file a failure would leave unloaded. None until they are known.
        self.files: DataFrame | None = None

    @contextmanager
    def failures_recorded(self) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            files_df = self.files if self._is_audited_by_file else None
            self._auditor.record_failure(error, self.config.name, files_df)
            raise

    def extract(self) -> DataFrame | None:
        """Read the source. Return None for no files, an empty table or a missing `optional` table."""
        source = self.config.source
        if self.config.reads_files:
            files = discover(self.lake.spark, self.lake.landing, source, self.run.today)
            self.files = files.listing
            return read_files(files, source) if files.count else None
        if is_on(source.get("optional")) and not self.lake.exists(source["table"]):
            return None
        if is_on(source.get("unmasked")):
            df = self.lake.table(source["table"]).read_unmasked()
        else:
            df = self.lake.read(source["table"])
        return None if df.isEmpty() else df

    @scratch_scope()
    def process(self, source_df: DataFrame | None) -> Write | None:
        """Transform, validate, write, export and audit the source rows."""
        if source_df is None:
            logger.warning(
                "%s found no input in %s.", self.config.name, self.config.source_name
            )
            write = None
        else:
            staged_df = self._checked(self._transformed(source_df))
            write = self._store(self._protected(staged_df))
        if write is None:
            self._table.apply_masks()
            if not self._is_audited_by_file:
                self._auditor.record_status(SUCCESS, self._write_id)
            return None
        logger.info("%s wrote %d rows.", self.config.name, write.row_count)
        self._export()
        if self._is_audited_by_file:
            self._audit_files(source_df, staged_df, write)
        else:
            self._audit_run(write)
        return write

    @property
    def _is_audited_by_file(self) -> bool:
        return self.layer == "bronze" and self.config.reads_files

    @property
    def _table(self) -> Table | ForeignTable:
        destination = self.config.destination
        properties = {
            **LAYER_PROPERTIES.get(self.layer, {}),
            **destination.get("properties", {}),
        }
        masks = self.config.masks()
        partition_by = destination.get("partition_by")
        return self.lake.table(self.config.target, masks, properties, partition_by)

    def _transformed(self, df: DataFrame) -> DataFrame:
        removals = self._removals if self._is_audited_by_file else None
        context = StepContext(self.lake, self._tally, removals=removals)
        if self.layer != "bronze":
            return apply_steps(df, self.config.transform, context)
        if self.config.reads_files:
            df = lineage.rename_conflicting_columns(df)
        if self.config.row_hash is not None:
            hash_defaults = {
                "columns": [name for name in df.columns if name != "file_path"]
            }
            df = lineage.add_row_hash(df, **{**hash_defaults, **self.config.row_hash})
        df = apply_steps(df, self.config.transform, context)
        if self.config.reads_files and "file_path" not in df.columns:
            raise ConfigError(
                "The steps of a bronze run must keep file_path for its audit."
            )
        source_table = None if self.config.reads_files else self.config.source_name
        df = lineage.add_bronze_tags(lineage.add_lineage(df, self.run, source_table))
        return move_to_end(df, lineage.LINEAGE_COLUMNS)

    def _checked(self, df: DataFrame) -> DataFrame:
        """Apply data quality rules, report violations and return the rows to load.

        The DataFrame is evaluated twice, for the report and for the target table. Rescanning is
        cheaper than materializing it unless computing it requires a shuffle.
        """
        rule_configs = self.config.rules
        rules = validate_rules(df, rule_configs, self.lake.read)
        if not rules:
            return df
        annotated_df = annotate(df, rules)
        needs_join = any(rule.check.evidence is not None for rule in rules)
        if self.config.step_names & SHUFFLING_STEPS or (
            needs_join and self.config.quarantines
        ):
            annotated_df, _ = materialized(annotated_df)
            df = select_columns(annotated_df, df.columns)

        masks = {**self._table.stored_masks(), **self.config.masks()}
        masks = {name.lower(): mask for name, mask in masks.items()}
        masks = {
            name: masks[name.lower()] for name in df.columns if name.lower() in masks
        }
        report = QualityReport(self.lake, self.run, self.config.target, rule_configs)
        report.store(mask_columns(self._protected(annotated_df), masks), self._write_id)
        if not self.config.quarantines:
            return df
        self._removals.append(
            RowRemoval("records_rejected", annotated_df, get_valid_rows(annotated_df))
        )
        return get_valid_rows(
            self._tally.watch(annotated_df, "records_rejected", F.count("dq_errors"))
        )

    def _protected(self, df: DataFrame) -> DataFrame:
        """Tokenize and encrypt columns just before writing, so steps and rules see plaintext."""
        tokenized_columns = self.config.tokenized_columns
        encrypted_columns = self.config.encrypted_columns
        if not tokenized_columns and not encrypted_columns:
            return df
        cipher = ColumnCipher.of_session(self.lake.spark)
        if cipher is None:
            raise ConfigError(f"Set {SECRET_SETTING} to tokenize or encrypt columns.")
        return cipher.encrypt(cipher.tokenize(df, tokenized_columns), encrypted_columns)

    def _store(self, df: DataFrame) -> Write | None:
        if self.config.mode == "append":
            return self._table.append(df, self._write_id)
        if self.config.mode == "overwrite":
            return self._table.overwrite(df, self._write_id)
        retry = Retry(**self.config.destination.get("retry", {}))
        if self.config.mode == "history":
            table = self._table
            versioning = self.config.versioning()
            df = versioning.new_versions(
                df, table.read_unmasked() if table.exists() else None
            )
            return table.merge(df, versioning.merge, self._write_id, retry)
        return self._table.merge(df, self.config.merge(), self._write_id, retry)

    def _export(self) -> None:
        """Export the table, as visible to readers, to a new folder named after the run ID."""
        export_config = self.config.destination.get("export")
        if not export_config:
            return
        require_keys(export_config, "An export", "path")
        root = Location.of(self.lake.spark, export_config["path"])
        base_name = quote(self.run.run_id, safe="")
        candidate_names = chain(
            [base_name], (f"{base_name}-{suffix}" for suffix in count(2))
        )
        folder = next(
            root / name for name in candidate_names if not (root / name).exists()
        )
        writer = self._table.read().write.options(**export_config.get("options", {}))
        writer.save(folder.uri, export_config.get("format", "parquet"), "errorifexists")

    def _audit_files(
        self, source_df: DataFrame, staged_df: DataFrame, write: Write
    ) -> None:
        """Reconcile each file's source rows against the rows this run removed and wrote.

        Most runs are expected to write every row. In that case, if the read-back count matches
        the input count, every file is fully loaded and the raw files need no second scan.
        """
        merge = self.config.merge() if self.config.mode == "merge" else None
        written_df = write.read_back()
        removals = self._removals
        if merge or write.row_count != write.source_count:
            written_df = written_df.filter(F.col("run_id") == self.run.run_id)
        if merge and merge.latest_by:
            removals = [
                *removals,
                RowRemoval(DUPLICATES_REMOVED, staged_df, merge.latest_rows(staged_df)),
            ]
            staged_df = removals[-1].after
        is_one_to_one = not removals and preserves_row_count(self.config.transform)
        writes_all_rows = is_one_to_one and (merge is None or merge.is_upsert)
        if writes_all_rows and written_df.count() == write.source_count:
            audit_results = summarize_fully_loaded_files(written_df, "file_path")
        else:
            audit_results = reconcile_files_with_removals(
                source_df, removals, staged_df, written_df
            )
        self._auditor.record(audit_results, self._write_id)

    def _audit_run(self, write: Write) -> None:
        if self.config.audit_scope == "table":
            audit_result = reconcile_table(self._table.read(), write.source_count)
        else:
            audit_result = reconcile_table(write.read_back(), write.row_count)
        counts = {} if write.is_replay else self._tally.totals()
        self._auditor.record(audit_result, self._write_id, **counts)
