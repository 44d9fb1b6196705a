"""Sequential layer execution, with support for resuming a failed run."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from lakesmelt.plans.config import LayerConfig
from lakesmelt.plans.layers import run_layer
from lakesmelt.run import Run
from lakesmelt.settings import Settings
from lakesmelt.tables import Lake

logger = logging.getLogger(__name__)


def run_chain(lake: Lake, tasks: Sequence[tuple[str, Settings]], run: Run) -> list[str]:
    """Run (layer, config) tasks in order, and return the targets of the tasks that ran.

    A failed task stops the chain. To resume, rerun the same tasks with the same correlation ID;
    tasks recorded as complete in the run history are skipped.
    """
    run_history = lake.table(lake.system.run_history)
    loaded_targets = []
    for index, (layer, config) in enumerate(tasks):
        target = LayerConfig(config).target
        task_id = f"{run.correlation_id}.{index}.{target}"
        if run_history.holds(task_id):
            logger.info("%s is already loaded under %s.", target, run.correlation_id)
            continue
        run_layer(lake, layer, config, run, task_id)
        loaded_targets.append(target)
    return loaded_targets
