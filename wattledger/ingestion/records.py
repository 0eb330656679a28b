"""Convert CSV lines into typed, validated records in three steps: ``parse``, ``normalize``, ``validate``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import ANY_TIMESTAMP_PATTERN, parse_timestamp
from wattledger.functions.labels import (
    ingestion_category,
    ingestion_project,
    normalize_measurement_method,
)
from wattledger.functions.numbers import null_if_non_finite, parse_number
from wattledger.functions.text import (
    parse_header_names,
    is_well_quoted,
    last_positions,
    split_cells,
    strip,
)
from wattledger.ingestion.catalog import file_type, path_labels
from wattledger.schemas import (
    COMPONENT_COLUMNS,
    ENERGY_COLUMN,
    FACT_TABLES,
    MAX_ENERGY_J,
    RUN_ENERGY_COLUMN,
    RUNS,
    SUSPECT_DURATION_S,
    FactTable,
)
from wattledger.settings import ORGANISATION_PREFIX
from wattledger.sources.raw_zone import RawZone

LABEL_CELLS = (
    "pipeline_id",
    "commit_id",
    "repo_name",
    "project_name",
    "category",
    "branch",
    "trigger",
    "job_name",
)
NUMBER_CELLS = (
    "duration_s",
    *COMPONENT_COLUMNS,
    ENERGY_COLUMN,
    "avg_power_w",
    "samples",
    RUN_ENERGY_COLUMN,
)
_SCHEMA_CELLS = ("date", *LABEL_CELLS, *NUMBER_CELLS)
CELLS = (*_SCHEMA_CELLS, "measurement", "measurement_source")

# Each rule is (flag, SQL condition, whether it invalidates the record). Flags are reported in this order.
VALIDATION_RULES = (
    ("missing_date", "date is null", True),
    ("missing_pipeline_id", "pipeline_id = ''", False),
    ("negative_energy", "_energy < 0", True),
    ("negative_duration", "_duration < 0", True),
    (
        "zero_energy_suspect",
        f"_energy = 0 and _duration > {SUSPECT_DURATION_S}D",
        False,
    ),
    ("energy_outlier", f"_energy > {MAX_ENERGY_J}D", True),
)


def extract_record_lines(
    zone: RawZone, tables: Sequence[FactTable] = FACT_TABLES, balanced: bool = True
) -> DataFrame:
    """Return one row per data line in the source files of ``tables``.

    Skips empty lines, lines with malformed quoting, and files whose header has malformed quoting.
    ``balanced`` first repartitions the blocks so that large files are spread across tasks.
    """
    blocks = zone.blocks.where(file_type().isin([table.file_type for table in tables]))
    if balanced:
        blocks = blocks.repartition("file_id", "lines_before")
    header = F.col("header")
    blocks = blocks.withColumns(
        {
            **path_labels(),
            "_names": F.when(is_well_quoted(header), parse_header_names(header)),
        }
    )
    extra_names = F.array_except("_names", F.lit(["", *_SCHEMA_CELLS]))
    extra_positions = F.map_from_arrays(
        extra_names, last_positions(F.col("_names"), extra_names)
    )
    positions = last_positions(F.col("_names"), list(CELLS))
    blocks = blocks.withColumns(
        {"_positions": positions, "_extra_positions": extra_positions}
    )
    lines = blocks.selectExpr(
        "* except (header, _names, lines)",
        "posexplode(nvl2(_names, lines, null)) as (_nth, line)",
    )
    return (
        lines.withColumn("line_no", F.expr("lines_before + _nth + 1"))
        .where(
            F.expr("line_no > header_line_no and line != ''")
            & is_well_quoted(F.col("line"))
        )
        .drop("lines_before", "_nth", "header_line_no")
    )


def parse(
    zone: RawZone, tables: Sequence[FactTable] = FACT_TABLES, with_extra: bool = False
) -> DataFrame:
    """Parse lines into ``CELLS`` using each file's header, keeping file metadata, path labels and ``line_no``.

    Each field is a trimmed string, or null if the file has no such column or the line has too few fields.
    ``with_extra`` adds ``extra``, a map from column name to value for the columns outside the schema.
    """
    lines = extract_record_lines(zone, tables).withColumn(
        "_cells", split_cells(F.col("line"))
    )
    fields = {
        name: strip(F.expr(f"get(_cells, _positions[{index}])"))
        for index, name in enumerate(CELLS)
    }
    if with_extra:
        in_bounds = F.map_filter(
            "_extra_positions", lambda _, position: position < F.size("_cells")
        )
        fields["extra"] = F.transform_values(
            in_bounds, lambda _, position: strip(F.col("_cells")[position])
        )
    return lines.withColumns(fields).drop(
        "line", "_cells", "_positions", "_extra_positions"
    )


def cast_fields(
    parsed: DataFrame, timestamp_pattern: str = ANY_TIMESTAMP_PATTERN
) -> DataFrame:
    """Cast the date and numeric fields (null if unparseable) and resolve the job name and measurement method."""
    # A single transform over the numeric fields keeps the generated code small enough for the JVM to compile.
    with_numbers = parsed.withColumn(
        "_numbers", F.transform(F.array(*NUMBER_CELLS), parse_number)
    )
    typed = with_numbers.withColumns(
        {
            **{
                name: null_if_non_finite(f"_numbers[{index}]")
                for index, name in enumerate(NUMBER_CELLS)
            },
            "samples": F.expr(
                f"try_cast(_numbers[{NUMBER_CELLS.index('samples')}] as int)"
            ),
            "date": parse_timestamp(F.col("date"), timestamp_pattern),
            "measurement": F.coalesce("measurement", "measurement_source"),
            "job_name": F.coalesce("history_job", "job_name"),
        }
    )
    return typed.withColumn(
        "measurement_src", normalize_measurement_method(F.col("measurement"))
    ).drop("_numbers")


def normalize(parsed: DataFrame, prefix: str = ORGANISATION_PREFIX) -> DataFrame:
    """Cast parsed records for storage. Missing numbers default to 0; missing labels are inferred or set to ''."""
    filled = cast_fields(parsed).fillna(
        {**dict.fromkeys(NUMBER_CELLS, 0), **dict.fromkeys(LABEL_CELLS, "")}
    )
    repo = F.col("repo_name")
    return filled.withColumns(
        {
            "project_name": ingestion_project(F.col("project_name"), repo, prefix),
            "category": ingestion_category(F.col("category"), repo),
        }
    )


def validate(normalized: DataFrame) -> DataFrame:
    """Add ``is_valid`` and the comma-separated ``validation_flags``. No record is dropped."""
    is_run = f"file_type = '{RUNS.file_type}'"
    flags = ", ".join(
        f"if({condition}, '{flag}', null)" for flag, condition, _ in VALIDATION_RULES
    )
    is_invalid = " or ".join(
        f"({condition})"
        for _, condition, invalidates in VALIDATION_RULES
        if invalidates
    )
    return (
        normalized.selectExpr(
            "*",
            f"if({is_run}, {RUN_ENERGY_COLUMN}, {ENERGY_COLUMN}) as _energy",
            f"if({is_run}, 0D, duration_s) as _duration",
        )
        .selectExpr(
            "*",
            f"not ({is_invalid}) as is_valid",
            f"concat_ws(',', {flags}) as validation_flags",
        )
        .drop("_energy", "_duration")
    )
