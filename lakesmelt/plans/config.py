"""Configuration loading and validation for a layer run."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from lakesmelt.errors import ConfigError
from lakesmelt.functions.masks import MASKS
from lakesmelt.operators.merge import Merge
from lakesmelt.operators.versions import VersioningSpec
from lakesmelt.plans.steps import Transform, parse_steps
from lakesmelt.settings import Settings, as_list, validate_choice, is_on, require_keys
from lakesmelt.sources.readers import file_format

try:
    import yaml
except ImportError:
    yaml = None

logger = logging.getLogger(__name__)

SECTIONS = (
    "pipeline",
    "pipeline_metadata",
    "source",
    "transform",
    "data_quality",
    "destination",
    "target",
    "security",
    "row_hash",
    "audit",
    "stream",
)
SOURCE_TYPES = ("file", "table", "delta_table")
WRITE_MODES = ("append", "overwrite", "merge", "history")
AUDIT_SCOPES = ("table", "write")

_MERGE_CLAUSES = ("update", "update_condition", "insert", "nulls_match")


def load_config(
    path: str | os.PathLike, variables: Mapping[str, str] | None = None
) -> Settings:
    """Load a YAML or JSON config, substituting `variables` for `${name}` placeholders."""
    if not Path(path).is_file():
        raise ConfigError(f"Config file {path} does not exist.")
    text = Path(path).read_text(encoding="utf-8")
    for name, value in (variables or {}).items():
        text = text.replace("${" + name + "}", value)
    is_json = Path(path).suffix.lower() == ".json"
    if yaml is None and not is_json:
        raise ConfigError(
            f"Reading {path} needs PyYAML; install it, or use a JSON config."
        )
    sections = json.loads(text) if is_json else yaml.safe_load(text)
    if not isinstance(sections, Mapping):
        raise ConfigError(f"Config file {path} has no sections.")
    return sections


def parse_masks(entries: Sequence[Settings] | None) -> dict[str, str]:
    """Parse `{column, mask}` entries into a column-to-mask mapping. Raise on unknown masks."""
    for entry in entries or []:
        require_keys(entry, "A masking entry", "column", "mask")
    return {
        entry["column"]: validate_choice(entry["mask"], MASKS, "mask")
        for entry in entries or []
    }


@dataclass(frozen=True)
class LayerConfig:
    """Read-only view of a parsed config. See `docs/configs.md` for the supported sections."""

    sections: Settings

    def validate(self) -> None:
        """Fail fast on config errors that can be detected without reading data."""
        require_keys(self.sections, "The config", "source")
        for name in self.sections.keys() - set(SECTIONS):
            logger.warning("The config section %r is unknown and has no effect.", name)
        validate_choice(
            self._section("source").get("type"), SOURCE_TYPES, "source type"
        )
        if self.reads_files:
            require_keys(self.source, "A file source", "source_path", "format")
            file_format(self.source)
        else:
            require_keys(self.source, "A table source", "table")
        if not self.target:
            raise ConfigError(
                "No target table configured: destination.table is missing."
            )
        if validate_choice(self.mode, WRITE_MODES, "write mode") == "merge":
            self.merge()
        elif self.mode == "history":
            self.versioning()
        validate_choice(self.audit_scope, AUDIT_SCOPES, "audit scope")
        parse_steps(self.transform)
        self.masks()

    def _section(self, *names: str) -> Settings:
        return next(
            (self.sections[name] for name in names if self.sections.get(name)), {}
        )

    @property
    def name(self) -> str:
        pipeline = self._section("pipeline_metadata", "pipeline")
        return pipeline.get("name") or f"Load of {self.target}"

    @property
    def reads_files(self) -> bool:
        return self._section("source").get("type") == "file"

    @property
    def source(self) -> Settings:
        return self._section("source").get("properties") or {}

    @property
    def source_name(self) -> str | None:
        return self.source.get("source_path" if self.reads_files else "table")

    @property
    def transform(self) -> Transform:
        return self.sections.get("transform")

    @property
    def step_names(self) -> set[str]:
        return {name for name, _ in parse_steps(self.transform)}

    @property
    def row_hash(self) -> Settings | None:
        """Row hash arguments for a bronze run, or None if hashing is disabled."""
        section = self.sections.get("row_hash", True)
        if isinstance(section, Mapping):
            return section
        return {} if is_on(section) else None

    @property
    def stream(self) -> Settings:
        return self._section("stream")

    @property
    def rules(self) -> Sequence[Settings]:
        dq_config = self._section("data_quality")
        return (
            (dq_config.get("rules") or [])
            if isinstance(dq_config, Mapping)
            else dq_config
        )

    @property
    def quarantines(self) -> bool:
        dq_config = self._section("data_quality")
        return isinstance(dq_config, Mapping) and is_on(dq_config.get("quarantine"))

    @property
    def destination(self) -> Settings:
        return self._section("destination", "target")

    @property
    def target(self) -> str | None:
        return self.destination.get("table")

    @property
    def mode(self) -> str:
        return self.destination.get("mode", "append")

    @property
    def audit_scope(self) -> str:
        """Whether row counts are reconciled against the whole `table` or only this `write`."""
        default = "write" if self.mode in ("merge", "history") else "table"
        return self._section("audit").get("scope", default)

    def merge(self) -> Merge:
        destination = self.destination
        clauses = {
            name: destination[name] for name in _MERGE_CLAUSES if name in destination
        }
        keys, latest_by = (
            as_list(destination.get(name)) for name in ("merge_keys", "latest_by")
        )
        return Merge(
            keys, destination.get("merge_condition"), latest_by=latest_by, **clauses
        )

    def versioning(self) -> VersioningSpec:
        destination = self.destination
        require_keys(
            destination, "A history destination", "merge_keys", "tracked", "effective"
        )
        keys, tracked_columns, latest_by = (
            as_list(destination.get(name))
            for name in ("merge_keys", "tracked", "latest_by")
        )
        return VersioningSpec(
            keys, tracked_columns, destination["effective"], latest_by
        )

    def masks(self) -> dict[str, str]:
        return parse_masks(self._section("security").get("masking"))

    @property
    def tokenized_columns(self) -> list[str]:
        return as_list(self._section("security").get("tokenize"))

    @property
    def encrypted_columns(self) -> list[str]:
        return as_list(self._section("security").get("encrypt"))
