"""Tests for feature engineering and feature serving, with hand-computed expected values."""

import re
from datetime import timedelta

import pytest

from tests.support.plans import get_query_plan
from tests.support.tables import at, collect_column, create_df, job, collect_rows
from wattledger.features import serving, steps
from wattledger.schemas import FEATURE_REQUESTS, JOBS
from wattledger.sources.versions import VersionedFolder


def feature(spark, step, name, jobs):
    return collect_column(
        steps.with_features(create_df(spark, JOBS, jobs), [step]), name, "id"
    )


def test_rolling_features_use_partial_windows_without_lookahead(spark):
    jobs = [job(n, energy) for n, energy in enumerate([1, 3, 5, 10])]
    stddevs = feature(spark, steps.history, "total_energy_j_roll3_std", jobs)
    assert feature(spark, steps.history, "total_energy_j_roll3_mean", jobs) == [
        1,
        2,
        3,
        6,
    ]
    assert stddevs == pytest.approx([0, 2**0.5, 2, 13**0.5])
    assert feature(spark, steps.history, "total_energy_lag2", jobs) == [0, 0, 1, 3]


def test_tied_energies_get_same_percentile(spark, any_size):
    jobs = [job(n, energy) for n, energy in enumerate([1, 2, 2, 3])]
    assert feature(spark, steps.job_percentile, "job_energy_percentile", jobs) == [
        0.25,
        0.625,
        0.625,
        1,
    ]


def test_large_lookups_prune_unused_columns(spark, as_if_huge):
    jobs_df = create_df(
        spark, JOBS, [job(n, float(n), pipeline_id="1") for n in range(4)]
    )
    features_df = steps.with_features(jobs_df, [steps.history, steps.earlier_run_jobs])
    selected_df = features_df.select("id", "total_energy_lag1", "earlier_run_jobs")

    assert "stddev" not in get_query_plan(
        selected_df
    ) and "source_file" not in get_query_plan(selected_df)
    assert sorted(selected_df.collect()) == [(0, 0, 0), (1, 0, 1), (2, 1, 2), (3, 2, 3)]


def test_shuffle_free_features_are_not_shuffled(spark, as_if_huge):
    jobs_df = create_df(spark, JOBS, [job(n, float(n)) for n in range(4)])
    feature_steps = [steps.energy_ratios, steps.history, steps.job_percentile]
    features_df = steps.with_features(jobs_df, feature_steps)
    expected_df = jobs_df
    for step in feature_steps:
        expected_df = step(jobs_df)(expected_df)

    shuffle_inputs = " ".join(
        re.findall(r"\) Exchange\nInput .*", get_query_plan(features_df))
    )
    assert (
        "job_name" in shuffle_inputs
        and "log_energy" not in shuffle_inputs
        and "roll3_mean" not in shuffle_inputs
    )
    assert features_df.columns == expected_df.columns
    assert features_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_repositories_are_encoded_in_order_of_first_appearance(spark):
    labels = [
        ("test", "a"),
        ("build", "z"),
        ("build", None),
        (None, "b"),
        ("build", "a"),
    ]
    jobs = [
        job(n, job_name=name, repo_name=repo) for n, (name, repo) in enumerate(labels)
    ]
    assert feature(spark, steps.repo_code, "repo_encoded", jobs) == [1, 0, -1, 2, 1]
    assert feature(spark, steps.job_code, "job_encoded", jobs) == [1, 0, 0, -1, 0]


def test_high_cardinality_encoding_is_contiguous(spark, as_if_huge):
    jobs = [job(n, repo_name=f"repo {n * 7 % 300}") for n in range(600)]
    assert feature(spark, steps.repo_code, "repo_encoded", jobs) == [
        *range(300),
        *range(300),
    ]


def test_point_in_time_join_excludes_future_and_expired_rows(spark):
    run_at = at("2026-04-01")
    epsilon = timedelta(microseconds=1)
    ttl = serving.TIME_TO_LIVE
    features_df = serving.build_feature_rows(
        create_df(
            spark, JOBS, [job(1, date=run_at, site="b"), job(2, date=run_at, site="a")]
        )
    )
    request_times = [
        run_at - epsilon,
        run_at,
        run_at + ttl,
        run_at + ttl + epsilon,
        None,
    ]
    requests = [
        {"request_id": n, "job_name": "build", "requested_at": time}
        for n, time in enumerate(request_times)
    ]

    joined_df = serving.point_in_time_join(
        create_df(spark, FEATURE_REQUESTS, requests * 2), features_df
    )

    assert collect_column(joined_df, "job_id", "request_id") == [None, 1, 1, None, None]


def test_serving_table_upserts_latest_and_drops_expired_rows(spark, tmp_path):
    table = VersionedFolder(spark, str(tmp_path))

    def upsert(as_of, *jobs):
        serving.update_serving_table(
            table, serving.build_feature_rows(create_df(spark, JOBS, jobs)), at(as_of)
        )
        return {row["job_name"]: row["job_id"] for row in collect_rows(table.read())}

    old_jobs = [
        job(1, job_name="retired", date=at("2026-02-01")),
        job(2, job_name="lint"),
        job(3),
    ]
    new_jobs = [
        job(4, date=at("2026-05-20")),
        job(5, date=at("2026-07-01")),
        job(6, job_name="lint", date=at("2026-03-20")),
    ]
    assert upsert("2026-05-01", *old_jobs) == {"retired": 1, "lint": 2, "build": 3}
    assert (
        upsert("2026-06-01", *new_jobs)
        == upsert("2026-06-01", *new_jobs)
        == {"lint": 2, "build": 4}
    )
