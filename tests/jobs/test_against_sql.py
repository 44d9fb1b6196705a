"""Verify that each job with a reference SQL query matches that query's result in DuckDB."""

import inspect

import pytest

from lakesmelt.jobs.index import all_jobs
from tests.support import assert_matches_sql


def get_reference_sql(job):
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)


JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_reference_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(spark, data_dir, name):
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, data_dir), data_dir, get_reference_sql(job))


# Jobs whose query plans change when keys are skewed and broadcast joins are disabled.
SKEW_SENSITIVE_JOBS = (
    "audits.overlapping_runs",
    "audits.unrecovered_failures",
    "bronze.split_auto_load",
    "gold.amount_statistics",
    "gold.segment_enrichment",
    "gold.top_merchants",
    "quality.foreign_key",
    "quality.unique_key",
    "transforms.filter_by_other_table",
    "transforms.running_columns",
    "writes.insert_only",
    "writes.range_condition",
)


@pytest.mark.parametrize("name", SKEW_SENSITIVE_JOBS)
def test_job_matches_its_sql_on_a_large_cluster(spark, data_dir, large_cluster, name):
    test_job_matches_its_sql(spark, data_dir, name)
