"""Tests that constant columns are detected even when merging partial aggregates leaves a variance of about 1e-16."""

import pytest

from wattledger.cleaning.series import zscore_outliers
from wattledger.schemas import ENERGY_COLUMN
from wattledger.stats.distributions import compute_correlations

CONSTANTS = {"a": 3.3, "b": 1.7, "c": 0.11}


@pytest.fixture(params=[1, 7, 32], ids="{} partitions".format)
def rows(spark, request):
    columns = [f"{value}D as {name}" for name, value in CONSTANTS.items()]
    return (
        spark.range(5016)
        .repartition(request.param, "id")
        .selectExpr("id", "double(id) as varying", *columns)
    )


def test_constant_column_has_no_outliers(rows):
    assert zscore_outliers(rows, list(CONSTANTS)).isEmpty()


def test_constant_column_has_null_correlation(rows):
    pairs = [
        pair for name in CONSTANTS for pair in ((name, "varying"), ("varying", name))
    ]
    assert [
        (row.n, row.correlation) for row in compute_correlations(rows, pairs).collect()
    ] == [(5016, None)] * 6
