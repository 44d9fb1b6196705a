"""Row counts collected with Spark observations, which avoids extra passes over the data."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowRemoval(NamedTuple):
    """The input and output of a step that drops rows, and the name of the dropped-row counter."""

    counter: str
    before: DataFrame
    after: DataFrame


class Tally:
    """Named counters observed across the steps of one plan."""

    def __init__(self) -> None:
        self._observations: list[Observation] = []

    def watch(self, df: DataFrame, name: str, aggregate: Column) -> DataFrame:
        """Return `df` with an observation that adds `aggregate` to the counter `name`."""
        self._observations.append(Observation())
        return df.observe(
            self._observations[-1], F.coalesce(aggregate, F.lit(0)).alias(name)
        )

    def totals(self) -> Counter[str]:
        """Return the counter totals. Blocks until an action has computed the observed DataFrames."""
        totals: Counter[str] = Counter()
        for observation in self._observations:
            try:
                totals.update(observation.get)
            except Py4JJavaError:
                # Spark optimizes away steps it finds to be empty, so their observations have no result.
                continue
        return totals
