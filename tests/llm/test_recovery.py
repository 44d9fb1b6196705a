"""Results must not change when shuffle output is lost, as happens when an executor fails."""

import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from lakesmelt.llm import queries
from lakesmelt.llm.conversations import group_turns
from lakesmelt.llm.tables import read_table
from tests.support import assert_rows_equal, sample_dir


def turns_in_parts(spark, folder):
    chunks_df = group_turns(read_table(spark, folder, "conversations"), max_bytes=1_000)
    sorted_chunks = F.sort_array(F.collect_list(F.struct("part", "turns")))
    return chunks_df.groupBy("conv_id").agg(
        F.to_json(F.flatten(sorted_chunks["turns"]))
    )


@contextmanager
def losing_shuffle_output(spark):
    """Unregister the first map task's output once per new shuffle, as soon as it is available."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffle_statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    existing_ids = set(shuffle_statuses.keySet().toArray())
    lost_ids = set()
    stop_event = threading.Event()

    def remove_map_outputs():
        while not stop_event.wait(0.005):
            for shuffle_id in (
                set(shuffle_statuses.keySet().toArray()) - existing_ids - lost_ids
            ):
                status = shuffle_statuses.get(shuffle_id)
                has_output = status and status.numAvailableMapOutputs()
                if has_output and (map_status := status.mapStatuses()[0]):
                    status.removeMapOutput(0, map_status.location())
                    tracker.incrementEpoch()
                    lost_ids.add(shuffle_id)

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    try:
        yield lost_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.common_lines,
        queries.repeated_passages,
        queries.near_duplicates,
        queries.secret_spans,
        turns_in_parts,
    ],
)
def test_lost_shuffle_output_is_recomputed_deterministically(spark, query):
    folder = sample_dir("sf0.001")
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        recovered_rows = query(spark, folder).collect()
    assert lost_shuffle_ids
    assert_rows_equal(query(spark, folder), recovered_rows)
