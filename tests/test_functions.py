"""Tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.tables import at, collect_column
from wattledger.functions import dates, labels, numbers, probability, text
from wattledger.functions.bands import Bands, lower_is_better


def evaluate(spark, expression, values):
    """Evaluate the expression with ``values`` as column ``x`` and return the results in input order."""
    df = spark.createDataFrame(pa.table({"n": range(len(values)), "x": list(values)}))
    return collect_column(df.withColumn("y", expression), "y", "n")


def check(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases)), strict=True)) == cases
    )


def test_parse_timestamp_accepts_only_supported_formats(spark):
    cases = {
        "2026-04-01_10:00:00": at("2026-04-01T10:00"),
        "2026-04-01T9:00:00.1234567": at("2026-04-01T09:00:00.123456"),
        "2026-04-01 9:05": at("2026-04-01T09:05"),
        "2026-04-01": at("2026-04-01"),
        "2026-03-08 02:30:00": at("2026-03-08T02:30"),
    }
    invalid = [
        "01/04/2026",
        "2026-02-30",
        "2026-04-01 24:00",
        "2026-04-01T10:00",
        "2026-4-1",
        "0000-01-01",
        "",
        None,
    ]
    check(spark, dates.parse_timestamp(F.col("x")), cases | dict.fromkeys(invalid))


def test_seconds_timestamp_pattern_rejects_other_formats(spark):
    cases = {
        "2026-04-01_10:00:00": at("2026-04-01T10:00"),
        "2026-04-01T10:00:00": None,
        "2026-04-01": None,
    }
    check(
        spark, dates.parse_timestamp(F.col("x"), dates.SECONDS_TIMESTAMP_PATTERN), cases
    )


def test_date_functions_use_utc(spark):
    times = [at("2026-04-05T23:59:59.999999"), at("2026-06-01"), at("1969-12-31T23:30")]
    assert evaluate(spark, dates.utc_day("x"), times) == [
        date(2026, 4, 5),
        date(2026, 6, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, dates.week_start("x"), times) == [
        date(2026, 3, 30),
        date(2026, 6, 1),
        date(1969, 12, 29),
    ]
    assert evaluate(spark, dates.month_label("x"), times) == [
        "2026-04",
        "2026-06",
        "1969-12",
    ]
    assert evaluate(spark, dates.utc_hour("x"), times) == [23, 0, 23]


def test_time_window_boundaries(spark):
    now = datetime(2026, 6, 29, 1, tzinfo=timezone(timedelta(hours=2)))
    check(
        spark,
        dates.in_last_days(now, 1, "x"),
        {at("2026-06-27T23:00"): False, at("2026-06-27T23:00:01"): True},
    )
    check(
        spark,
        dates.in_last_whole_days(now, 1, "x"),
        {at("2026-06-27T23:30"): False, at("2026-06-28"): True},
    )
    december_cases = {
        at("2026-12-01"): True,
        at("2027-01-01"): False,
        at("2025-12-15"): False,
    }
    check(spark, dates.in_month("2026-12", "x"), december_cases)


def test_parse_number_accepts_only_supported_formats(spark):
    cases = {"1,5": 1.5, "5.": 5.0, ".5": 0.5, "+3e1": 30.0, "-2": -2.0}
    invalid = ["", "abc", "1,234.5", "1d", "NaN", "Infinity", "0x10", "1\n", None]
    check(spark, numbers.parse_number(F.col("x")), cases | dict.fromkeys(invalid))


def test_missing_and_non_finite_measures(spark):
    values = [1.5, None, math.nan, -math.inf]
    assert evaluate(spark, numbers.zero_if_non_finite("x"), values) == [1.5, None, 0, 0]
    assert evaluate(spark, numbers.zero_if_missing("x"), values) == [1.5, 0, 0, 0]
    assert evaluate(spark, numbers.null_if_non_finite("x"), values) == [
        1.5,
        None,
        None,
        None,
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(' \t,"a\xe9', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(
            spark,
            F.when(text.is_well_quoted(F.col("x")), text.split_cells(F.col("x"))),
            lines,
        )
        == records
    )


def test_detects_malformed_quoting(spark):
    cases = {
        'a"b,c': False,
        '"a,b': False,
        '"a"b,c': False,
        '"a" ,b': False,
        '"a"",b': False,
        ' \t"a",b': True,
    }
    check(spark, text.is_well_quoted(F.col("x")), cases)


def test_parses_very_long_quoted_line(spark):
    line = '"' + 'a""' * 200_000 + '"' + ',"b"' * 50_000
    cell_count = F.when(
        text.is_well_quoted(F.col("x")), F.size(text.split_cells(F.col("x")))
    )
    assert evaluate(spark, cell_count, [line, line + '"']) == [50_001, None]


def test_normalizes_headers_and_keeps_last_duplicate(spark):
    positions = text.last_positions(
        text.parse_header_names(F.col("x")), ["job_name", "cpu_j", "date"]
    )
    assert evaluate(spark, positions, ['CPU-J," Job Name\xa0",cpu_j']) == [[1, 2, None]]


def test_ingestion_and_analysis_infer_categories_differently(spark):
    repos = ["mlops-kit", "DevOps-tools", "biology", "world", "verl", None]
    ingestion_categories = evaluate(
        spark, labels.ingestion_category(F.lit("null"), F.col("x")), repos
    )
    analysis_categories = evaluate(
        spark, labels.analysis_category(F.lit(" nan\t"), F.col("x")), repos
    )
    assert ingestion_categories == [
        "ML",
        "MLOPS",
        "UNKNOWN",
        "UNKNOWN",
        "RL",
        "UNKNOWN",
    ]
    assert analysis_categories == ["MLOPS", "MLOPS", "HPC", "RL", "RL", "UNKNOWN"]


def test_project_name_falls_back_to_repo_name(spark):
    check(
        spark,
        labels.ingestion_project(F.lit(""), F.col("x")),
        {"org_web": "web", "fork_org_web": "fork_org_web"},
    )
    check(
        spark,
        labels.analysis_project(F.lit(" "), F.col("x")),
        {"fork_org_web": "FORK_WEB", None: None},
    )


def test_normalizes_measurement_methods(spark):
    cases = {
        " BPF\t": "ebpf",
        "eBPF": "ebpf",
        "Proc": "process",
        "meter": "unknown",
        None: "unknown",
    }
    check(spark, labels.normalize_measurement_method(F.col("x")), cases)


def test_band_boundaries(spark):
    check(
        spark,
        lower_is_better(5, 20).label(F.col("x")),
        {4.9: "green", 5.0: "yellow", 20.0: "red", None: None},
    )
    check(
        spark,
        Bands(("low", "high"), (10,), edge_is_below=True).label(F.col("x")),
        {10.0: "low", 10.1: "high"},
    )


def test_normal_tail_matches_erfc_up_to_extreme_z_scores(spark):
    z_scores = [step / 10 for step in range(360)]
    expected = [math.erfc(z / math.sqrt(2)) for z in z_scores]
    p_value = probability.two_sided_normal_tail(F.col("x"))
    assert evaluate(spark, p_value, z_scores) == pytest.approx(
        expected, rel=1e-11, abs=0
    )
    check(spark, p_value, {-0.3: 1.0, 37.3: 0.0})


def test_kolmogorov_tail_at_critical_values(spark):
    p_values = evaluate(
        spark, probability.kolmogorov_tail(F.col("x")), [0.1, 1.3581, 1.6276, 30.0]
    )
    assert p_values == pytest.approx([1, 0.05, 0.01, 0], abs=1e-5)
