"""Compare the skew-safe operators with their native Spark equivalents on a table where one key has half the rows."""

import random
import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.plans import get_query_plan
from tests.support.sql_comparison import assert_same_rows
from tests.support.tables import collect_column, collect_rows
from wattledger.operators import checkpoints, ordered, ranking, reshape
from wattledger.operators.concurrency import run_concurrently
from wattledger.operators.copies import collapse_frequent_duplicates
from wattledger.operators.joins import join_lookup, null_safe_join
from wattledger.operators.quantiles import quantiles

ORDER = ["time", "label", "id"]
NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and most rows have the same timestamp."""
    rng = random.Random(1)
    columns = {
        "id": list(range(NUM_ROWS)),
        "key": [
            rng.choice(["hot"] * 4 + [None, "", "warm", f"rare{n % 97}"])
            for n in range(NUM_ROWS)
        ],
        "time": pa.array(
            [rng.choice([5, 5, 5, None, n * 1001]) for n in range(NUM_ROWS)],
            pa.timestamp("us", "UTC"),
        ),
        "label": [
            rng.choice(["a", 'q"\\\n', None, "\uff5e", "\U0001f680"])
            for _ in range(NUM_ROWS)
        ],
        "x": [float(rng.randrange(100)) for _ in range(NUM_ROWS)],
    }
    return checkpoints.materialize(
        spark.createDataFrame(pa.table(columns)).repartition(5, "id")
    )


def reference_window(*partition_cols):
    return Window.partitionBy(*partition_cols).orderBy(
        *[F.asc_nulls_last(column) for column in ORDER]
    )


def assert_df_equal(actual, expected):
    assert_same_rows(actual.toArrow(), expected.toArrow())


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 2), (6, 0), (20, 20)])
def test_sliced_window_matches_native_window(skewed, as_if_huge, before, after):
    def collect_frame_ids(df, window):
        return df.withColumn(
            "around", F.collect_list("id").over(window.rowsBetween(-before, after))
        )

    actual = ordered.apply_window(
        skewed, ["key"], ORDER, collect_frame_ids, before, after
    )
    assert_df_equal(actual, collect_frame_ids(skewed, reference_window("key")))


def test_sliced_window_handles_sort_key_ties(spark, as_if_huge):
    def add_rolling_sum(df, window):
        return df.withColumn("around", F.sum("x").over(window.rowsBetween(-3, 3)))

    tied_df = spark.range(3000).selectExpr("1 as key", "floor(pow(id, 0.7)) as x")
    expected = add_rolling_sum(tied_df, Window.partitionBy("key").orderBy("x"))
    assert_df_equal(
        ordered.apply_window(tied_df, ["key"], ["x"], add_rolling_sum, 3, 3), expected
    )


def test_hot_key_is_split_across_window_partitions(skewed, as_if_huge):
    def add_partition_size(df, window):
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn("size", F.count("*").over(unbounded_window))

    sizes_df = ordered.apply_window(
        skewed, ["key"], ORDER, add_partition_size, before=1
    )
    assert sizes_df.agg(F.max("size")).first()[0] < NUM_ROWS / 8


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals(skewed, any_size, by):
    expected = skewed.withColumn("total", F.sum("x").over(reference_window(*by)))
    assert_df_equal(
        ordered.with_running_totals(skewed, by, ORDER, {"total": F.col("x")}), expected
    )


def test_forward_fill_spans_all_null_slices(skewed, any_size):
    sparse_df = skewed.withColumn("x", F.expr("if(id % 700 = 3, id, null)"))
    expected = sparse_df.withColumn(
        "x", F.last("x", ignorenulls=True).over(reference_window("key"))
    )
    assert_df_equal(ordered.forward_fill(sparse_df, ["key"], ORDER, "x"), expected)


@pytest.mark.parametrize("wanted", [0, 1, 4800, NUM_ROWS, NUM_ROWS + 1])
def test_is_in_first_n_matches_row_number(skewed, any_size, wanted):
    actual = skewed.where(ordered.is_in_first_n(skewed, ORDER, lambda _: wanted))
    expected = skewed.withColumn("nth", F.row_number().over(reference_window())).where(
        f"nth <= {wanted}"
    )
    assert collect_column(actual, "id") == collect_column(expected, "id")


def test_quantiles_match_numpy_on_edge_case_distributions(spark, any_size):
    rng = np.random.default_rng(3)
    series = {
        "single": [4.0],
        "constant": [2.5] * 500,
        "narrow": 100 + rng.random(3000) * 1e-11,
        "cluster and outlier": [*(1 + rng.random(1000) * 1e-9), 1.03],
        "mostly zero": [0.0] * 900 + [-0.0] * 50 + list(rng.random(50)),
        "all magnitudes": rng.choice([-1, 1], 1000)
        * 10.0 ** rng.integers(-320, 300, 1000),
        None: rng.normal(size=777),
    }
    rows = [
        {"name": name, "x": x}
        for name, values in series.items()
        for x in (*values, None)
    ]
    probabilities = {
        "low": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "p99": 0.99,
        "high": 1.0,
    }

    actual = collect_rows(
        quantiles(
            spark.createDataFrame(pa.Table.from_pylist(rows)),
            ["name"],
            "x",
            probabilities,
        )
    )

    assert {row["name"]: row["n"] for row in actual} == {
        name: len(values) for name, values in series.items()
    }
    for row in actual:
        expected = np.quantile(series[row["name"]], list(probabilities.values()))
        assert [row[name] for name in probabilities] == pytest.approx(
            expected, rel=1e-15, abs=0
        ), row["name"]


def test_quantiles_match_spark_percentile(skewed, any_size):
    expected = skewed.groupBy("key").agg(
        F.count("*").alias("n"), F.percentile("x", 0.9).alias("q")
    )
    assert_df_equal(quantiles(skewed, ["key"], "x", {"q": 0.9}), expected)


def test_collapses_only_frequent_duplicates(spark):
    df = spark.range(3000).selectExpr(
        "case when id < 1000 then 0 when id < 2990 then id div 2 end as id"
    )
    weight_counts_df = (
        collapse_frequent_duplicates(df, "id", "copies").groupBy("copies").count()
    )
    assert collect_rows(weight_counts_df, "copies") == [
        {"copies": 1, "count": 2000},
        {"copies": 1000, "count": 1},
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_join_lookup_matches_null_safe_join(skewed, any_size, how):
    lookup_df = (
        skewed.where("not key <=> 'warm'").groupBy("key").agg(F.sum("x").alias("total"))
    )
    assert_df_equal(
        join_lookup(skewed, lookup_df, ["key"], how),
        null_safe_join(skewed, lookup_df, ["key"], how),
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed):
    plan = get_query_plan(join_lookup(skewed, skewed.groupBy("key").count(), ["key"]))
    assert "BroadcastHashJoin" in plan and ") Exchange" not in plan


def test_large_lookup_salts_hot_key_instead_of_broadcasting(skewed, as_if_huge):
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert "Broadcast" not in get_query_plan(joined_df)

    skewed.sparkSession.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        row_counts = collect_column(
            joined_df.where("key = 'hot'").groupBy(F.spark_partition_id()).count(),
            "count",
        )
    finally:
        skewed.sparkSession.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row_counts) < 0.45 * sum(row_counts)


def test_top_per_group_applies_limit_before_shuffle(skewed):
    assert "Partial" in get_query_plan(
        ranking.top_per_group(skewed, ["key"], ranking.descending_order("x", "id"), 3)
    )


def test_deduplicate_keeps_first_or_last_and_groups_null_keys(spark):
    df = spark.sql(
        "select * from values (null, 2), (null, 1), ('a', 3), ('a', null) as t(key, n)"
    )
    assert collect_column(ranking.deduplicate(df, ["key"], ["n"]), "n", "key") == [1, 3]
    assert collect_column(
        ranking.deduplicate(df, ["key"], ["n"], keep="last"), "n", "key"
    ) == [2, None]


def test_measure_includes_nested_strings_in_size(spark):
    measured = checkpoints.measure(
        spark.range(10).selectExpr("id", "struct(repeat('x', 1000)) as s"),
        top=F.max("id"),
    )
    assert (measured.rows, measured.metrics, measured.select("id").size_bytes) == (
        10,
        {"top": 9},
        80,
    )
    assert measured.size_bytes > 10_000


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    shared_dir = checkpoints.shared_folder(spark)
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    materialized_df = checkpoints.materialize(spark.range(3))

    assert (
        set(checkpoint_dir.iterdir()) - existing_paths and materialized_df.count() == 3
    )
    assert checkpoint_dir.is_relative_to(urlsplit(shared_dir).path)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_overlap_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert run_concurrently(
        spark, [lambda: (barrier.wait(), "a")[1], lambda: (barrier.wait(), "b")[1]]
    ) == ["a", "b"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_cross_join_labels_rejects_too_many_axis_labels(spark, monkeypatch):
    monkeypatch.setattr(reshape, "MAX_AXIS_LABELS", 3)
    assert (
        reshape.cross_join_labels(
            spark.range(2), spark.range(9).selectExpr("id % 3 as label")
        ).count()
        == 6
    )
    with pytest.raises(Exception, match="complete grid"):
        reshape.cross_join_labels(
            spark.range(2), spark.range(9).selectExpr("id % 4 as label")
        ).count()
