"""Feature engineering steps.

Each step computes the statistics it needs from the jobs DataFrame and returns a transform that adds
its columns. All steps read the same input and never depend on each other's output, so they are
prepared concurrently and each scans only a few columns. Jobs must have a unique ``id``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.functions.energy import mean_power
from wattledger.operators.checkpoints import measure, materialize
from wattledger.operators.concurrency import run_concurrently
from wattledger.operators.joins import Transform, prepare_lookup_join
from wattledger.operators.ordered import (
    prepare_window,
    with_running_totals,
    sort_key,
    with_row_number,
)
from wattledger.operators.quantiles import overall_quantiles
from wattledger.schemas import COMPONENT_COLUMNS, ENERGY_COLUMN, HISTORY_ORDER

Step = Callable[[DataFrame], Transform]
Dictionaries = Mapping[str, DataFrame]

HEAVY_QUANTILE = 0.75
ROLLING_COLUMNS = (ENERGY_COLUMN, "cpu_j", "ram_j")
ROLLING_WINDOW_SIZES = (3, 7)
LAGS = (1, 2)

# Fixed encodings that are stable across training runs.
ARCH_CODES = {"x86_64": 0, "aarch64": 1, "arm64": 1}
METHOD_CODES = {"process": 0, "ebpf": 1}
UNKNOWN_CODE = -1

# Encodings fitted on the jobs: (label column, ordering that defines first appearance, or None to sort by label).
DICTIONARY_CODES = {
    "category_code": ("category", None),
    "job_encoded": ("job_name", None),
    "repo_encoded": ("repo_name", ("job_name", *HISTORY_ORDER)),
}


def with_features(jobs: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Append feature columns in step order. Steps that shuffle are applied first, while rows are narrow."""
    transforms = run_concurrently(
        jobs.sparkSession, [partial(step, jobs) for step in steps]
    )
    features_df, step_by_column = jobs, dict.fromkeys(jobs.columns, -1)
    for index in sorted(
        range(len(steps)), key=lambda index: _step_priority(steps[index])
    ):
        features_df = transforms[index](features_df)
        step_by_column = dict.fromkeys(features_df.columns, index) | step_by_column
    return features_df.select(
        *[f"`{name}`" for name in sorted(features_df.columns, key=step_by_column.get)]
    )


def energy_ratios(jobs: DataFrame) -> Transform:
    """Add mean power, log and square-root energy, component ratios and a zero-energy flag."""
    columns = {
        "energy_per_second": mean_power(),
        "log_energy": F.log1p(ENERGY_COLUMN),
        "sqrt_energy": F.sqrt(ENERGY_COLUMN),
        **{
            f"{name}_ratio": F.expr(
                f"if({ENERGY_COLUMN} > 0, {name} / {ENERGY_COLUMN}, 0D)"
            )
            for name in COMPONENT_COLUMNS
        },
        "cpu_ram_ratio": F.expr("try_divide(cpu_j, ram_j + 1e-6)"),
        "gpu_total_ratio": F.expr(f"try_divide(gpu_j, {ENERGY_COLUMN} + 1e-6)"),
        "is_zero_energy": F.expr(f"{ENERGY_COLUMN} = 0"),
    }
    return lambda df: df.withColumns(columns)


def job_flags(jobs: DataFrame, decimals: int | None = None) -> Transform:
    """Flag jobs in the top energy quartile and jobs that were triggered manually."""
    energy = _energy_for_ranking(decimals)
    threshold = overall_quantiles(
        jobs.select(energy.alias(ENERGY_COLUMN)), [ENERGY_COLUMN], HEAVY_QUANTILE
    )[ENERGY_COLUMN]
    is_manual = F.expr("coalesce(trigger ilike '%manual%', false)")
    return lambda df: df.withColumns(
        {"is_heavy_job": energy > threshold, "is_manual": is_manual}
    )


def history(jobs: DataFrame) -> Transform:
    """Add rolling means, rolling standard deviations and lags per job name, with no leakage from later jobs."""

    def add_window_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        frames = {
            size: window.rowsBetween(1 - size, Window.currentRow)
            for size in ROLLING_WINDOW_SIZES
        }
        columns = {}
        for name in ROLLING_COLUMNS:
            for size, frame in frames.items():
                columns[f"{name}_roll{size}_mean"] = F.avg(name).over(frame)
                columns[f"{name}_roll{size}_std"] = F.coalesce(
                    F.stddev_samp(name).over(frame), F.lit(0.0)
                )
        lags = {
            f"total_energy_lag{lag}": F.lag(ENERGY_COLUMN, lag, 0.0).over(window)
            for lag in LAGS
        }
        return df.withColumns({**columns, **lags})

    return prepare_window(
        jobs,
        ["job_name"],
        HISTORY_ORDER,
        add_window_features,
        before=max(max(ROLLING_WINDOW_SIZES) - 1, *LAGS),
    )


def site_relative_energy(jobs: DataFrame) -> Transform:
    """Add the ratio of each job's energy to its site's mean."""
    ratio = F.expr(f"try_divide({ENERGY_COLUMN}, _mean)")
    return _prepare_group_features(
        jobs, "site", {"_mean": F.avg(ENERGY_COLUMN)}, {"energy_vs_site_avg": ratio}
    )


def job_percentile(jobs: DataFrame, decimals: int | None = None) -> Transform:
    """Add the percentile rank of energy within each job name, as a fraction. Ties get their average rank."""
    energy = _energy_for_ranking(decimals)
    join_keys = ["job_name", "_energy"]
    keyed_df = jobs.withColumn("_energy", energy)
    tie_counts = measure(keyed_df.groupBy(*join_keys).agg(F.expr("count(*) as _ties")))
    group_sizes_df = tie_counts.table.groupBy("job_name").agg(
        F.expr("sum(_ties) as _size")
    )
    ranked_df = with_running_totals(
        tie_counts, ["job_name"], ["_energy"], {"_up_to": F.col("_ties")}
    )
    percentiles_df = prepare_lookup_join(
        tie_counts.table, group_sizes_df, ["job_name"]
    )(ranked_df).selectExpr(
        *join_keys, "(_up_to - (_ties - 1) / 2) / _size as job_energy_percentile"
    )
    join_percentiles = prepare_lookup_join(
        keyed_df, percentiles_df, join_keys, row_id="id"
    )
    return lambda df: join_percentiles(df.withColumn("_energy", energy)).drop("_energy")


def efficiency_score(jobs: DataFrame) -> Transform:
    """Add a min-max scaled score per category, from 1 for the lowest energy to 0 for the highest."""
    score = F.expr(f"1 - ({ENERGY_COLUMN} - _min) / (_max - _min + 1e-9)")
    bounds = {"_min": F.min(ENERGY_COLUMN), "_max": F.max(ENERGY_COLUMN)}
    return _prepare_group_features(
        jobs, "category", bounds, {"energy_efficiency_score": score}
    )


def run_size(jobs: DataFrame) -> Transform:
    """Add the job count per ``pipeline_id`` across all sites. Unlike ``run_position``, this needs no sort."""
    return _prepare_group_features(
        jobs,
        "pipeline_id",
        {"_jobs": F.count("*")},
        {"pipeline_job_count": F.col("_jobs")},
    )


def run_position(
    jobs: DataFrame, order: Sequence[str] = ("job_name", *HISTORY_ORDER)
) -> Transform:
    """Add the job count per ``pipeline_id`` across all sites, and flag its first and last job."""
    order_key = sort_key(jobs, order)
    return _prepare_group_features(
        jobs,
        "pipeline_id",
        {
            "_jobs": F.count("*"),
            "_first": F.min_by("id", order_key),
            "_last": F.max_by("id", order_key),
        },
        {
            "pipeline_job_count": F.col("_jobs"),
            "is_first_job": F.expr("id = _first"),
            "is_last_job": F.expr("id = _last"),
        },
    )


def earlier_run_jobs(jobs: DataFrame) -> Transform:
    """Add the count of earlier jobs with the same ``pipeline_id``. Unlike the total, it is known at prediction time."""
    join_keys = ["pipeline_id", "date"]
    start_counts = measure(
        jobs.groupBy(*join_keys).agg(F.expr("count(*) as _together"))
    )
    cumulative_df = with_running_totals(
        start_counts, ["pipeline_id"], ["date"], {"_up_to": F.col("_together")}
    )
    return prepare_lookup_join(
        jobs,
        cumulative_df.selectExpr(*join_keys, "_up_to - _together as earlier_run_jobs"),
        join_keys,
        row_id="id",
    )


def fixed_codes(jobs: DataFrame) -> Transform:
    """Encode the architecture and measurement method using fixed mappings."""

    def encode(column: str, codes: dict[str, int], default: int) -> Column:
        cases = " ".join(
            f"when '{label}' then {code}L" for label, code in codes.items()
        )
        return F.expr(f"case {column} {cases} else {default}L end")

    columns = {
        "arch_code": encode("arch", ARCH_CODES, 0),
        "msrc_code": encode("measurement_src", METHOD_CODES, UNKNOWN_CODE),
    }
    return lambda df: df.withColumns(columns)


def build_label_dictionary(jobs: DataFrame, name: str) -> DataFrame:
    """Map each distinct label to a zero-based code for one of the ``DICTIONARY_CODES``."""
    column, appearance_order = DICTIONARY_CODES[name]
    labelled_df = jobs.where(F.col(column).isNotNull())
    if appearance_order:
        labels_df = labelled_df.groupBy(column).agg(
            F.min(sort_key(jobs, appearance_order)).alias("_seen")
        )
        order = "_seen"
    else:
        labels_df = labelled_df.select(column).distinct()
        order = column
    return with_row_number(labels_df, [], [order]).selectExpr(
        column, f"position - 1 as {name}"
    )


def build_label_dictionaries(jobs: DataFrame) -> Dictionaries:
    """Build all label dictionaries. New labels can shift codes, so a model must keep its training dictionaries."""
    tasks = [
        lambda name=name: materialize(build_label_dictionary(jobs, name))
        for name in DICTIONARY_CODES
    ]
    return dict(
        zip(DICTIONARY_CODES, run_concurrently(jobs.sparkSession, tasks), strict=True)
    )


def dictionary_code(
    jobs: DataFrame, name: str, dictionaries: Dictionaries | None = None
) -> Transform:
    """Encode labels using ``dictionaries``, or a dictionary built from ``jobs``. Unmatched labels get ``UNKNOWN_CODE``."""
    dictionary_df = (
        dictionaries[name] if dictionaries else build_label_dictionary(jobs, name)
    )
    join_codes = prepare_lookup_join(
        jobs, dictionary_df, [DICTIONARY_CODES[name][0]], row_id="id"
    )
    return lambda df: join_codes(df).withColumn(
        name, F.coalesce(name, F.lit(UNKNOWN_CODE))
    )


def encoding_steps(dictionaries: Dictionaries | None = None) -> tuple[Step, ...]:
    return fixed_codes, *[
        partial(dictionary_code, name=name, dictionaries=dictionaries)
        for name in DICTIONARY_CODES
    ]


category_code, job_code, repo_code = (
    partial(dictionary_code, name=name) for name in DICTIONARY_CODES
)

RATIO_STEPS = (energy_ratios, job_flags)
CONTEXT_STEPS = (site_relative_energy, job_percentile, efficiency_score, run_position)
ENCODING_STEPS = encoding_steps()

# Steps that shuffle a large table, ordered from fewest to most added columns.
_SHUFFLING_STEPS = (job_percentile, run_size, earlier_run_jobs, run_position, history)


def all_steps(decimals: int | None = None) -> list[Step]:
    """Return all feature steps. Set ``decimals`` to round interpolated energy values before ranking."""
    steps = (*RATIO_STEPS, history, *CONTEXT_STEPS, *ENCODING_STEPS)
    return [
        (
            partial(step, decimals=decimals)
            if step in (job_flags, job_percentile)
            else step
        )
        for step in steps
    ]


def _step_priority(step: Step) -> int:
    function = step.func if isinstance(step, partial) else step
    return (
        _SHUFFLING_STEPS.index(function)
        if function in _SHUFFLING_STEPS
        else len(_SHUFFLING_STEPS)
    )


def _energy_for_ranking(decimals: int | None) -> Column:
    return (
        F.col(ENERGY_COLUMN) if decimals is None else F.round(ENERGY_COLUMN, decimals)
    )


def _prepare_group_features(
    jobs: DataFrame,
    key: str,
    aggregates: dict[str, Column],
    features: dict[str, Column],
) -> Transform:
    """Derive features from group aggregates using an aggregation and a lookup join instead of a window."""
    aggregates_df = jobs.groupBy(key).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    join_aggregates = prepare_lookup_join(jobs, aggregates_df, [key], row_id="id")
    return lambda df: join_aggregates(df).withColumns(features).drop(*aggregates)
