"""Clean raw job records from the lake into one validated, fully labelled row per job execution."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from wattledger.cleaning.series import (
    MAX_FORWARD_FILL_GAP,
    fill_gaps_over,
    fit_winsorizer,
)
from wattledger.functions.dates import month_label, utc_hour, week_start
from wattledger.functions.energy import zero_suspect
from wattledger.functions.labels import (
    analysis_category,
    analysis_project,
    normalize_measurement_method,
)
from wattledger.functions.numbers import zero_if_missing
from wattledger.operators.concurrency import run_concurrently
from wattledger.operators.copies import collapse_frequent_duplicates
from wattledger.operators.joins import Transform
from wattledger.operators.ordered import prepare_window, max_window_sample_rows
from wattledger.operators.sampling import Sample
from wattledger.schemas import (
    COMPONENT_COLUMNS,
    ENERGY_COLUMN,
    ENERGY_COLUMNS,
    JOB_MEASURES,
    MAX_ENERGY_J,
)
from wattledger.settings import ORGANISATION_PREFIX

EXECUTION_KEY = ("date", "site", "pipeline_id")
RECORD_ORDER = (*EXECUTION_KEY, "record_id")
PROVENANCE_COLUMNS = ("source_file", "converted_at")

_LABEL_COLUMNS = (
    "pipeline_id",
    "commit_id",
    "repo_name",
    "project_name",
    "category",
    "branch",
    "trigger",
    "job_name",
)
_MEASURE_COLUMNS = ("duration_s", *COMPONENT_COLUMNS, ENERGY_COLUMN)
_DERIVED_COLUMNS = ("zero_suspect", "month", "week", "hour")
CLEAN_COLUMNS = (
    "record_id",
    "date",
    *_LABEL_COLUMNS,
    "site",
    "arch",
    "measurement_src",
    *_MEASURE_COLUMNS,
    *_DERIVED_COLUMNS,
)


def clean_jobs(records: DataFrame, prefix: str = ORGANISATION_PREFIX) -> DataFrame:
    """Return the cleaned jobs with ``CLEAN_COLUMNS`` and ``PROVENANCE_COLUMNS``.

    Within each job name's history, energy values are winsorized and the gaps left by negative
    readings are filled. Deduplication and filtering happen afterwards, so every record contributes
    to the quantile caps and to the row positions used for gap filling.
    """
    zero_filled = records.withColumns(
        {name: zero_if_missing(name) for name in JOB_MEASURES}
    )
    spark = records.sparkSession
    context_rows = MAX_FORWARD_FILL_GAP

    def prepare_skew_handling() -> tuple[DataFrame, Transform]:
        key_sample = Sample.whole(zero_filled.select("job_name", *RECORD_ORDER)).stored(
            max_window_sample_rows(spark, 2 * context_rows)
        )
        weighted = collapse_frequent_duplicates(
            zero_filled, "record_id", "copies", key_sample
        )
        return weighted, prepare_window(
            zero_filled,
            ["job_name"],
            RECORD_ORDER,
            _fill_gaps_and_deduplicate,
            context_rows,
            context_rows,
            key_sample,
        )

    # Each task scans only a few columns. The full records are then shuffled just once.
    setup_tasks = [
        prepare_skew_handling,
        lambda: fit_winsorizer(zero_filled, ENERGY_COLUMNS, ["job_name"]),
    ]
    (weighted, fill_gaps_and_flag_duplicates), apply_caps = run_concurrently(
        spark, setup_tasks
    )
    deduplicated = fill_gaps_and_flag_duplicates(
        apply_caps(fill_labels(weighted, prefix))
    ).where("not is_repeat")
    return filter_and_tag(deduplicated).select(*CLEAN_COLUMNS, *PROVENANCE_COLUMNS)


def fill_labels(records: DataFrame, prefix: str = ORGANISATION_PREFIX) -> DataFrame:
    """Standardise category, project and measurement method, inferring the first two from the repository if missing."""
    repo = F.col("repo_name")
    return records.withColumns(
        {
            "category": analysis_category(F.col("category"), repo),
            "project_name": analysis_project(F.col("project_name"), repo, prefix),
            "measurement_src": normalize_measurement_method(F.col("measurement")),
        }
    )


def filter_and_tag(jobs: DataFrame) -> DataFrame:
    """Keep jobs with a non-null date and in-range energy, and add ``zero_suspect`` and the calendar columns."""
    usable = jobs.where(
        f"date is not null and {ENERGY_COLUMN} >= 0 and {ENERGY_COLUMN} < {MAX_ENERGY_J}D"
    )
    return usable.withColumns(
        {
            "zero_suspect": zero_suspect(),
            "month": month_label(),
            "week": week_start(),
            "hour": utc_hour(),
        }
    )


def _fill_gaps_and_deduplicate(rows: DataFrame, history: WindowSpec) -> DataFrame:
    """Fill energy gaps and flag duplicate executions as ``is_repeat`` for the caller to drop.

    Duplicates are adjacent in the ``history`` window, so detecting them needs no extra shuffle.
    """
    execution_key = F.struct(*EXECUTION_KEY)
    flagged = rows.withColumn(
        "is_repeat", execution_key.eqNullSafe(F.lag(execution_key).over(history))
    )
    return fill_gaps_over(flagged, history, ENERGY_COLUMNS, weight="copies")
