"""Metadata derived from raw file paths: file type, site and, for history files, job and component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import join_lookup
from wattledger.schemas import JOBS, READINGS, RUNS
from wattledger.settings import DEFAULT_ARCH
from wattledger.sources.raw_zone import RawZone

UNKNOWN = "unknown"

# Case-sensitive file name globs for each file type that the meters write.
FILE_NAMES = {
    JOBS.file_type: "master_energy_database.csv",
    READINGS.file_type: "history_*.csv",
    RUNS.file_type: "pipeline_summary.csv",
}

_SITE_PATTERN = r"(?:^|/)raw/([^/]*)"
_JOB_AND_COMPONENT_PATTERN = r"(?s)^history_(.*)_([^_]*)\.csv\z"
_JOB_ONLY_PATTERN = r"(?s)^history_(.*)\.csv\z"


def is_csv() -> Column:
    return F.col("path").endswith(".csv")


def file_type() -> Column:
    """Classify a file by name as ``master``, ``granularity``, ``pipeline`` or ``unknown``."""
    file_name = F.substring_index("path", "/", -1)
    matches = [
        F.when(file_name.like(glob.replace("_", r"\_").replace("*", "%")), type_name)
        for type_name, glob in FILE_NAMES.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))


def path_labels() -> dict[str, Column]:
    """Extract ``file_type``, ``site`` (the folder after ``raw``) and, for history files, ``history_job`` and ``component``."""
    path = F.col("path")
    file_name = F.substring_index(path, "/", -1)
    has_component = file_name.rlike(_JOB_AND_COMPONENT_PATTERN)
    is_history = file_name.rlike(_JOB_ONLY_PATTERN)
    return {
        "file_type": file_type(),
        "site": F.when(
            path.rlike(_SITE_PATTERN), F.regexp_extract(path, _SITE_PATTERN, 1)
        ).otherwise(UNKNOWN),
        "history_job": F.when(
            has_component, F.regexp_extract(file_name, _JOB_AND_COMPONENT_PATTERN, 1)
        ).when(is_history, F.regexp_extract(file_name, _JOB_ONLY_PATTERN, 1)),
        "component": F.when(
            has_component, F.regexp_extract(file_name, _JOB_AND_COMPONENT_PATTERN, 2)
        ).when(is_history, UNKNOWN),
    }


def with_arch(df: DataFrame, site_config: DataFrame) -> DataFrame:
    """Add the processor architecture of each row's site, or the default for a site that is not listed."""
    joined_df = join_lookup(df, site_config.select("site", "arch"), ["site"])
    return joined_df.withColumn("arch", F.coalesce("arch", F.lit(DEFAULT_ARCH)))


def catalog(zone: RawZone, site_config: DataFrame) -> DataFrame:
    """Return one row per CSV file version, including files of unknown type."""
    files_df = with_arch(
        zone.files.where(is_csv()).withColumns(path_labels()), site_config
    )
    return files_df.selectExpr(
        "file_id",
        "path",
        "file_type",
        "site",
        "arch",
        "history_job as job_name",
        "component",
        "checksum",
    )
