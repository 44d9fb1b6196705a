"""Config-driven bronze, silver and gold loads on plain PySpark."""

from lakesmelt.errors import AmbiguousMergeError, ConfigError, MergeError, WriteConflict
from lakesmelt.operators.merge import Merge
from lakesmelt.plans.chain import run_chain
from lakesmelt.plans.config import load_config
from lakesmelt.plans.layers import run_bronze, run_gold, run_layer, run_silver
from lakesmelt.plans.steps import apply_steps
from lakesmelt.run import Run
from lakesmelt.session import build_session
from lakesmelt.streaming.deliveries import deliver_new_rows
from lakesmelt.tables import Lake, Retry, SystemTables, Table

__all__ = [
    "AmbiguousMergeError",
    "ConfigError",
    "Lake",
    "Merge",
    "MergeError",
    "Retry",
    "Run",
    "SystemTables",
    "Table",
    "WriteConflict",
    "apply_steps",
    "build_session",
    "deliver_new_rows",
    "load_config",
    "run_bronze",
    "run_chain",
    "run_gold",
    "run_layer",
    "run_silver",
]
