"""Verify that results stay exact when shuffle output is repeatedly lost, as happens on executor failure."""

from tests.support.sql_comparison import assert_same_rows, run_sql
from wattledger.plans import duckdb_sql, queries


def test_curation_recovers_from_lost_shuffle_output(
    spark, awkward_dir, as_if_huge, losing_shuffle_output
):
    """Curation uses every sampling, slicing and salting operator, so retries expose nondeterministic partitioning."""
    actual = queries.curate_job_features(spark, awkward_dir).toArrow()
    assert_same_rows(actual, run_sql(duckdb_sql.CURATE_JOB_FEATURES, awkward_dir))
