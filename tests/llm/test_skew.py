import pytest
from pyspark.sql import functions as F

from wattledger.llm.skew import salted_join, estimate_salt_counts
from wattledger.settings import get_shuffle_partitions


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which one third of the rows have key 0 and all other keys are unique."""
    return spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) as key")


def test_salts_only_hot_keys_and_bounds_rows_per_salt(spark, rows):
    salt_counts = dict(
        rows.groupBy(F.col("key") == 0)
        .agg(F.max(estimate_salt_counts(rows, "key", "id")))
        .collect()
    )
    assert salt_counts[False] == 1
    assert 30_000 / salt_counts[True] < max(
        90_000 / get_shuffle_partitions(spark), 2_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    skewed_df = rows.union(spark.sql("values (null, 0), (1, null), (3, 0)"))
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id as key", "-id as value")
    result_df = salted_join(skewed_df, lookup_df, "key", "id", how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert (
        result_df.count() == expected_df.count()
        and result_df.exceptAll(expected_df).isEmpty()
    )
    assert salted_join(skewed_df.limit(0), lookup_df, "key", "id", how).isEmpty()
