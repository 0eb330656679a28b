"""Compare statistics that have no SQL equivalent with brute-force NumPy implementations."""

import math

import numpy as np
import pytest

from tests.support.tables import create_df, job, collect_rows
from wattledger.schemas import ENERGY_COLUMN, ENERGY_COLUMNS, JOBS
from wattledger.sources.tables import read_usable_jobs
from wattledger.stats import distributions, plots, queries


def create_jobs_by_method(spark, process_energies, ebpf_energies):
    samples = [("process", energy) for energy in process_energies] + [
        ("ebpf", energy) for energy in ebpf_energies
    ]
    return create_df(
        spark,
        JOBS,
        [
            job(n, energy, measurement_src=method)
            for n, (method, energy) in enumerate(samples)
        ],
    )


def test_shape_stats_are_bias_corrected_and_skip_constant_columns(spark):
    (shape_stats,) = collect_rows(
        plots.compute_energy_shape_stats(
            create_jobs_by_method(spark, [1, 2, 3, 4, 100], [])
        )
    )
    assert (shape_stats["skewness"], shape_stats["kurtosis"]) == pytest.approx(
        (2.2324, 4.9869), abs=1e-4
    )
    (small_n_stats,) = collect_rows(
        plots.compute_energy_shape_stats(create_jobs_by_method(spark, [1, 2], []))
    )
    assert (
        small_n_stats["skewness"],
        small_n_stats["kurtosis"],
        small_n_stats["shape"],
    ) == (None, None, None)


def test_density_curves_match_exact_kde(spark, any_data_dir):
    jobs = read_usable_jobs(spark, any_data_dir).toPandas()
    clipped = {
        name: jobs[name].clip(upper=jobs[name].quantile(0.99))
        for name in ENERGY_COLUMNS
    }
    top_jobs = (
        jobs.groupby("job_name")[ENERGY_COLUMN]
        .median()
        .sort_values(ascending=False, kind="stable")
        .index[:8]
    )
    series = {("measure", name): values for name, values in clipped.items()}
    series |= {
        ("job", name): clipped[ENERGY_COLUMN][jobs.job_name == name]
        for name in top_jobs
    }

    curves = (
        queries.energy_density_curves(spark, any_data_dir)
        .orderBy("point")
        .toPandas()
        .groupby(["kind", "name"])
    )

    assert {key for key, _ in curves} == {
        key for key, values in series.items() if values.nunique() > 1
    }
    for (kind, name), curve in curves:
        values = series[kind, name].to_numpy()
        margin, num_points = (
            (np.ptp(values) / 2, 1000) if kind == "measure" else (0, 100)
        )
        x = np.linspace(values.min() - margin, values.max() + margin, num_points)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
            bandwidth * math.sqrt(math.tau)
        )
        np.testing.assert_allclose(curve["x"], x, atol=1e-9 * np.ptp(values))
        np.testing.assert_allclose(curve["bandwidth"], bandwidth)
        np.testing.assert_allclose(curve["density"], exact, atol=1e-3 * exact.max())


def test_approx_quantiles_are_within_rank_error(spark, any_data_dir):
    jobs = read_usable_jobs(spark, any_data_dir).toPandas()
    readings = (
        jobs.melt("job_name", list(ENERGY_COLUMNS))
        .query("value >= 0")
        .groupby(["job_name", "variable"])
    )
    series = {key: np.sort(group["value"]) for key, group in readings}

    estimates = collect_rows(queries.approx_job_quantiles(spark, any_data_dir))

    assert {(row["job_name"], row["measure"]): row["n"] for row in estimates} == {
        k: len(v) for k, v in series.items()
    }
    for row in estimates:
        values = series[row["job_name"], row["measure"]]
        n = row["n"]
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            min_rank, max_rank = np.clip(
                [math.floor((q - 0.001) * n), math.ceil((q + 0.001) * n) + 1], 1, n
            )
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_approx_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    n = 1_000_003
    permuted_ranks_df = spark.range(0, n, 1, 40).selectExpr(
        "'all' as name", f"double(id * 7919 % {n}) as x"
    )
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    (row,) = collect_rows(
        distributions.compute_approx_quantiles(
            permuted_ranks_df, ["name"], ["x"], probabilities
        )
    )
    assert {name: row[name] / n for name in probabilities} == pytest.approx(
        probabilities, abs=0.0005
    )
