"""Tests for the cleaning rules, with hand-computed expected values."""

import pytest

from tests.support.tables import collect_column, create_df, job, collect_rows
from wattledger.cleaning import reports, series
from wattledger.cleaning.jobs import clean_jobs, filter_and_tag
from wattledger.schemas import ENERGY_COLUMN, JOBS, LAKE_JOBS


def create_job_history(spark, energies):
    return create_df(spark, JOBS, [job(n, energy) for n, energy in enumerate(energies)])


def test_winsorize_caps_outliers_and_nulls_negatives(spark):
    capped_df = series.winsorize(
        create_job_history(spark, [1, 2, 3, 4, 100, -7]), [ENERGY_COLUMN], ["job_name"]
    )
    assert collect_column(capped_df, ENERGY_COLUMN, "id") == pytest.approx(
        [1, 2, 3, 4, 96.16, None]
    )


@pytest.mark.parametrize(
    ("readings", "filled"),
    [
        ([None, 2, None, None, 8, None], [None, 2, 4, 6, 8, 8]),
        ([0, *[None] * 5, 6], [0, 1, 2, 3, 4, 5, 6]),
        ([1, *[None] * 6, 8], [*[1] * 7, 8]),
        ([1, *[None] * 20, 8], [*[1] * 21, 8]),
        ([1, *[None] * 21, 8], [1, *[None] * 21, 8]),
        ([1, *[None] * 21], [1, *[None] * 21]),
    ],
)
def test_fill_strategy_depends_on_gap_length(spark, readings, filled):
    assert (
        collect_column(
            series.fill_gaps(
                create_job_history(spark, readings),
                [ENERGY_COLUMN],
                ["job_name"],
                ["id"],
            ),
            ENERGY_COLUMN,
            "id",
        )
        == filled
    )


def test_fills_gaps_across_slice_boundaries(spark, as_if_huge):
    readings = [0, *[None] * 5, 6, *[None] * 20, 7, *[None] * 21] * 80
    filled = [0, 1, 2, 3, 4, 5, *[6] * 21, 7, *[None] * 21] * 80
    assert (
        collect_column(
            series.fill_gaps(
                create_job_history(spark, readings),
                [ENERGY_COLUMN],
                ["job_name"],
                ["id"],
            ),
            ENERGY_COLUMN,
            "id",
        )
        == filled
    )


def test_gaps_are_filled_before_deduplication(spark):
    records = [
        job(1, 2.0),
        job(2, -1.0),
        job(2, -1.0),
        job(3, 8.0),
        job(3, 8.0, record_id=4),
        job(5, 8.0, date=None),
    ]
    cleaned_rows = collect_rows(
        clean_jobs(create_df(spark, LAKE_JOBS, records)), "record_id"
    )
    assert [(row["record_id"], row[ENERGY_COLUMN]) for row in cleaned_rows] == [
        (1, 2),
        (2, 4),
        (3, 8),
    ]


def test_all_duplicates_count_toward_gap_length(spark):
    records = [
        job(1, 2.0),
        *[job(2, -1.0)] * 19,
        job(3, -1.0),
        job(4, 2.0),
        *[job(5, -1.0)] * 20,
        job(6, -1.0),
    ]
    assert collect_column(
        clean_jobs(create_df(spark, LAKE_JOBS, records)), "record_id"
    ) == [1, 2, 3, 4]


def test_zscore_outliers_use_population_stddev(spark):
    (outlier,) = collect_rows(
        series.zscore_outliers(
            create_job_history(spark, [0] * 10 + [11]), [ENERGY_COLUMN, "cpu_j"]
        )
    )
    assert (outlier["id"], outlier["z"]) == (10, pytest.approx(10**0.5))


def test_detects_zero_streaks_across_slice_boundaries(spark, any_size):
    energies = [0, 0, 1, *[0] * 500, None, 0, 0, 0]
    streaks_df = series.zero_streaks(
        create_job_history(spark, energies),
        [ENERGY_COLUMN],
        ["job_name"],
        ["id"],
        ends=["id"],
    )
    actual = [
        (row["first_id"], row["last_id"], row["streak_rows"])
        for row in collect_rows(streaks_df, "first_id")
    ]
    assert actual == [(3, 502, 500), (504, 506, 3)]


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    sites = sorted(
        ["", " padded ", 'a,"b"', "two\nlines", "back\\slash\\", "#hash", "s\xfcd"]
    )
    cleaned_df = filter_and_tag(
        create_df(spark, JOBS, [job(n, 0.1, site=site) for n, site in enumerate(sites)])
    )
    reports.write_monthly_summary(cleaned_df, str(tmp_path / "summary"))
    exported = collect_rows(
        reports.read_monthly_summary(spark, str(tmp_path / "summary")), "site"
    )
    assert [(row["site"], row["total_j"]) for row in exported] == [
        (site, 0.1) for site in sites
    ]
