"""Persist a run's log messages to a table so they remain available after cluster shutdown."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from lakesmelt.run import Run
from lakesmelt.session import create_local_df
from lakesmelt.tables import Lake

logger = logging.getLogger(__name__)

_COLUMNS = """run_id string, correlation_id string, log_level string, module string,
    code_message string, created_dtm timestamp_ntz"""


class _LogBufferHandler(logging.Handler):
    def __init__(self, run: Run):
        super().__init__()
        self._ids = {"run_id": run.run_id, "correlation_id": run.correlation_id}
        self.rows: list[dict] = []

    def emit(self, record: logging.LogRecord) -> None:
        created_at = datetime.fromtimestamp(record.created, UTC).replace(tzinfo=None)
        metadata = {
            "log_level": record.levelname,
            "module": record.name,
            "created_dtm": created_at,
        }
        self.rows.append({**self._ids, **metadata, "code_message": self.format(record)})


@contextmanager
def logged_to_table(
    lake: Lake, run: Run, logger_name: str = "lakesmelt"
) -> Iterator[None]:
    """Buffer a logger's messages and append them to the code log table in one write on exit.

    The buffer is flushed even if the block raises. A failed log write never fails the run.
    """
    handler = _LogBufferHandler(run)
    source_logger = logging.getLogger(logger_name)
    source_logger.addHandler(handler)
    try:
        yield
    finally:
        source_logger.removeHandler(handler)
        try:
            if handler.rows:
                log_df = create_local_df(lake.spark, handler.rows, _COLUMNS)
                lake.table(lake.system.code_logs).append(log_df.coalesce(1))
        except Exception:
            logger.exception("Could not write to the code log.")
