"""Incremental, exactly-once file exports of table rows to downstream systems."""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame

from lakesmelt.operators.protection import mask_columns
from lakesmelt.plans.config import LayerConfig
from lakesmelt.plans.steps import StepContext, apply_steps
from lakesmelt.run import Run, utc_now
from lakesmelt.scratch import scratch_scope
from lakesmelt.session import create_local_df
from lakesmelt.settings import Settings, require_keys
from lakesmelt.storage import Location
from lakesmelt.streaming.sources import read_stream
from lakesmelt.tables import Lake
from lakesmelt.tables.lake import LocationLike

DELIVERY_SCHEMA = """export_id string, source_name string, folder string, draft string,
    created_dtm timestamp_ntz"""

# By default, Spark's CSV writer trims whitespace and truncates timestamps to milliseconds.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": 250_000,
}


def deliver_new_rows(
    lake: Lake, config: Settings, run: Run, checkpoint: LocationLike
) -> None:
    """Export the rows added to a table since the last call with this `checkpoint`.

    The config has a `source`, optional `transform` steps and `security.masking`, and an `export`
    with `path`, `format` (CSV by default) and `options`. New rows are detected by file, not by
    event time, so late-arriving data is included. Nothing is written if there are no new rows.

    Each delivery is written to a hidden staging folder, recorded in the lake's deliveries table,
    and then renamed to `<batch id>-<run id>`. A restart resumes at the first incomplete step.
    """
    require_keys(config, "The config", "source", "export")
    require_keys(config["export"], "An export", "path")
    layer_config = LayerConfig(config)
    export_config = config["export"]
    checkpoint_dir, export_root = (
        Location.of(lake.spark, path) for path in (checkpoint, export_config["path"])
    )
    file_format = export_config.get("format", "csv")
    deliveries_table = lake.table(lake.system.deliveries)
    options = {
        **(_LOSSLESS_CSV_OPTIONS if file_format == "csv" else {}),
        **export_config.get("options", {}),
    }

    def publish(staging_folder: str, target_folder: str) -> None:
        if (export_root / staging_folder).exists():
            (export_root / staging_folder).move_to(export_root / target_folder)

    @scratch_scope()
    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_id = (
            f"{json.loads((checkpoint_dir / 'metadata').read_text())['id']}.{batch_id}"
        )
        if not deliveries_table.holds(write_id):
            # `take(1)` stops at the first row, whereas `isEmpty` starts a task for every partition.
            if not batch_df.select().take(1):
                return
            transformed_df = apply_steps(
                batch_df, layer_config.transform, StepContext(lake)
            )
            entry = {
                "export_id": run.run_id,
                "source_name": layer_config.source_name,
                "folder": f"{batch_id:06d}-{quote(run.run_id, safe='')}",
                "draft": f"_{uuid.uuid4().hex}",
                "created_dtm": utc_now(),
            }
            writer = mask_columns(transformed_df, layer_config.masks()).write.options(
                **options
            )
            writer.save((export_root / entry["draft"]).uri, file_format)
            write = deliveries_table.append(
                create_local_df(lake.spark, [entry], DELIVERY_SCHEMA), write_id
            )
            if not write.is_replay:
                publish(entry["draft"], entry["folder"])
                return
        # Another run already committed this delivery, so publish that run's staging folder.
        committed_entry = deliveries_table.find_write(write_id).read_back().first()
        publish(committed_entry.draft, committed_entry.folder)

    if (stream_df := read_stream(lake, layer_config, checkpoint_dir)) is not None:
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir.uri)
        writer.trigger(availableNow=True).foreachBatch(
            export_batch
        ).start().awaitTermination()
