"""Window functions over groups that are too large for one task.

``Window.partitionBy("job_name")`` sends a job's whole history to one task. This module range-partitions
the table into slices of roughly equal size using sampled boundaries, then evaluates windows per group
and slice. Results remain exact across slice boundaries:

* Bounded frames (``prepare_window``) replicate the rows around each boundary. At least k rows of the
  table lie between a boundary and the k-th sampled row before it, so the sample alone determines
  how far the overlap must extend.
* Cumulative operations (``with_running_totals``, ``forward_fill``) start from aggregates of earlier slices.

The sample only affects load balancing, not results. Boundaries are literals in the query plan, so a
retried task assigns every row to the same slice. Sort order is ascending with nulls last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.operators.checkpoints import MeasuredCheckpoint, measure
from wattledger.operators.joins import Transform, null_safe_join
from wattledger.operators.sampling import Sample
from wattledger.settings import MIN_SLICE_ROWS, get_shuffle_partitions

_MAX_SLICES = 20_000
_SLICES_PER_TASK = 4
_MIN_SAMPLES_PER_SLICE = 24
_SAMPLES_PER_OVERLAP_ROW = 8
_SLICE = "_slice"


def sort_key(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a struct that sorts like the ``order_by`` columns, ascending with nulls last."""
    dtypes = dict(df.dtypes)
    fields = []
    for i, column in enumerate(order_by):
        value = (
            f"unix_micros(`{column}`)"
            if dtypes[column] == "timestamp"
            else f"`{column}`"
        )
        # Nulls sort first in a struct, so prefix each value with a flag that is null for non-null values.
        fields.append(f"if(`{column}` is null, true, null) as n{i}, {value} as v{i}")
    return F.expr(f"struct({', '.join(fields)})")


def apply_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window columns computed over each group's ordered rows; see ``prepare_window``."""
    return prepare_window(df, group_by, order_by, window_fn, before, after)(df)


def prepare_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    before: int,
    after: int = 0,
    sample: Sample | None = None,
) -> Transform:
    """Choose slice boundaries for ``df`` and return a transform that applies ``window_fn`` to its rows.

    ``window_fn`` takes a DataFrame and a window spec, and adds columns that read at most ``before``
    preceding and ``after`` following rows. Rows that tie on ``order_by`` stay in the same slice.
    A ``sample`` shared with other operators should be sized with ``max_window_sample_rows``.
    """
    bounds = _SliceBoundaries.sample(
        sample or Sample.whole(df), [*group_by, *order_by], offsets=(-before, 0, after)
    )
    if bounds is None:
        return lambda input_df: window_fn(input_df, _window(group_by, order_by))

    def apply_per_slice(input_df: DataFrame) -> DataFrame:
        # Each boundary has three marks: the overlap start, the boundary itself and the overlap end.
        marked_df = bounds.count_passed(input_df, "_marks")
        padded_df = marked_df.withColumn(
            _SLICE, F.expr("explode(sequence(_marks div 3, (_marks + 2) div 3))")
        )
        windowed_df = window_fn(padded_df, _window([*group_by, _SLICE], order_by))
        return windowed_df.where(f"{_SLICE} = (_marks + 1) div 3").drop(
            "_marks", _SLICE
        )

    return apply_per_slice


def max_window_sample_rows(spark: SparkSession, overlap_rows: int) -> int:
    """Return the maximum sample size for ``prepare_window``, where ``overlap_rows`` is ``before + after``."""
    return _max_slice_count(spark) * _samples_per_slice(overlap_rows)


def with_running_totals(
    df: DataFrame | MeasuredCheckpoint,
    group_by: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression in ``amounts``.

    Amounts must not be null.
    """
    input_df, num_rows = _get_df_and_row_count(df)
    bounds = _SliceBoundaries.sample(Sample(input_df, num_rows), [*group_by, *order_by])
    if bounds is None:
        return input_df.withColumns(
            {
                name: F.sum(amount).over(_cumulative_window(group_by, order_by))
                for name, amount in amounts.items()
            }
        )

    slice_aggs = {f"_earlier_{name}": F.sum(amount) for name, amount in amounts.items()}
    window = _cumulative_window([*group_by, _SLICE], order_by)
    totals = {
        name: F.sum(amount).over(window) + F.coalesce(f"_earlier_{name}", F.lit(0))
        for name, amount in amounts.items()
    }
    return (
        _with_prefix_aggregates(input_df, group_by, bounds, slice_aggs, F.sum)
        .withColumns(totals)
        .drop(_SLICE, *slice_aggs)
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. ``df`` is computed only once."""
    return with_running_totals(measure(df), group_by, order_by, {name: F.lit(1)})


def forward_fill(
    df: DataFrame | MeasuredCheckpoint,
    group_by: Sequence[str],
    order_by: Sequence[str],
    column: str,
) -> DataFrame:
    """Replace nulls in ``column`` with the group's last preceding non-null value, with no lookback limit."""

    def last_non_null(name: str) -> Column:
        return F.last(name, ignorenulls=True)

    input_df, num_rows = _get_df_and_row_count(df)
    bounds = _SliceBoundaries.sample(Sample(input_df, num_rows), [*group_by, *order_by])
    if bounds is None:
        return input_df.withColumn(
            column, last_non_null(column).over(_cumulative_window(group_by, order_by))
        )

    slice_aggs = {
        "_earlier": F.max_by(
            column, F.when(F.col(column).isNotNull(), sort_key(input_df, order_by))
        )
    }
    filled = F.coalesce(
        last_non_null(column).over(_cumulative_window([*group_by, _SLICE], order_by)),
        "_earlier",
    )
    sliced_df = _with_prefix_aggregates(
        input_df, group_by, bounds, slice_aggs, last_non_null
    )
    return sliced_df.withColumn(column, filled).drop(_SLICE, *slice_aggs)


def is_in_first_n(
    df: DataFrame, order_by: Sequence[str], limit_fn: Callable[[int], int]
) -> Column:
    """Return a predicate matching the first ``limit_fn(row count)`` rows, including ties with the last one.

    Only one slice is sorted to find the cutoff.
    """
    num_rows = df.count()
    remaining = min(limit_fn(num_rows), num_rows)
    if remaining <= 0:
        return F.lit(False)

    key = sort_key(df, order_by)
    key_type = _get_column_type(df, key)
    candidates_df = df.select(key.alias("key"))
    if bounds := _SliceBoundaries.sample(Sample(df, num_rows), order_by):
        slice_sizes = dict(
            bounds.count_passed(df, _SLICE).groupBy(_SLICE).count().collect()
        )
        slice_id = 0
        while remaining > slice_sizes.get(slice_id, 0):
            remaining -= slice_sizes.get(slice_id, 0)
            slice_id += 1
        if slice_id > 0:
            candidates_df = candidates_df.where(
                F.col("key") >= _json_literal(bounds.marks[slice_id - 1], key_type)
            )
        if slice_id < len(bounds.marks):
            candidates_df = candidates_df.where(
                F.col("key") < _json_literal(bounds.marks[slice_id], key_type)
            )
    (cutoff_key,) = _collect_keys_at(
        candidates_df.repartition(1), f"position = {remaining - 1}"
    ).values()
    return key <= _json_literal(cutoff_key, key_type)


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries for a table. ``marks`` holds ascending values of the sort ``key``, encoded as JSON."""

    key: Column
    key_type: str
    marks: Sequence[str]

    @staticmethod
    def sample(
        source: Sample, order_by: Sequence[str], offsets: Sequence[int] = (0,)
    ) -> _SliceBoundaries | None:
        """Select the sampled keys at ``offsets`` from each boundary, or return None if there is only one slice."""
        df = source.table
        stride = _samples_per_slice(offsets[-1] - offsets[0])
        num_slices = min(
            source.rows // max(MIN_SLICE_ROWS.get(df.sparkSession), stride),
            _max_slice_count(df.sparkSession),
        )
        if num_slices < 2:
            return None

        key = sort_key(df, order_by)
        sample_df = source.draw(num_slices * stride).select(key.alias("key"))
        remainders = ", ".join(str(offset % stride) for offset in offsets)
        sampled_keys = _collect_keys_at(
            sample_df.repartition(1).distinct(),
            f"position % {stride} in ({remainders})",
        )
        positions = [
            pos
            for pos in sorted(sampled_keys)
            if pos > 0 and pos % stride == 0 and pos + offsets[-1] in sampled_keys
        ]
        marks = [sampled_keys[pos + offset] for pos in positions for offset in offsets]
        return (
            _SliceBoundaries(key, _get_column_type(df, key), marks) if marks else None
        )

    def count_passed(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column counting the ``marks`` that are less than or equal to each row's sort key.

        Uses a binary search unrolled into one projection per step, so it stays within codegen.
        Each step embeds only the pivots it could compare against.
        """
        search_df = df.withColumns(
            {"_sought": self.key.cast(self.key_type), name: F.lit(0)}
        )
        for bit in reversed(range(len(self.marks).bit_length())):
            pivots = _json_literal(
                f"[{','.join(self.marks[2**bit - 1 :: 2 ** (bit + 1)])}]",
                f"array<{self.key_type}>",
            )
            go_right = F.when(F.get(pivots, name) <= F.col("_sought"), 1).otherwise(0)
            search_df = search_df.withColumn(name, 2 * F.col(name) + go_right)
        return search_df.drop("_sought")


def _samples_per_slice(overlap_rows: int) -> int:
    return max(_MIN_SAMPLES_PER_SLICE, _SAMPLES_PER_OVERLAP_ROW * overlap_rows)


def _max_slice_count(spark: SparkSession) -> int:
    return min(_SLICES_PER_TASK * get_shuffle_partitions(spark), _MAX_SLICES)


def _json_literal(json: str, ddl_type: str) -> Column:
    return F.from_json(F.lit(json), ddl_type)


def _collect_keys_at(keys_df: DataFrame, position_filter: str) -> dict[int, str]:
    """Sort a single-partition DataFrame and collect, as JSON, the keys whose zero-based position matches the filter."""
    indexed_df = keys_df.sortWithinPartitions("key").withColumn(
        "position", F.monotonically_increasing_id()
    )
    return dict(
        indexed_df.where(position_filter).select("position", F.to_json("key")).collect()
    )


def _with_prefix_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    bounds: _SliceBoundaries,
    slice_aggs: Mapping[str, Column],
    combine_fn: Callable[[str], Column],
) -> DataFrame:
    """Add each row's slice id and the combined aggregates of its group's preceding slices (null if there are none)."""
    sliced_df = bounds.count_passed(df, _SLICE)
    window = Window.partitionBy(*group_by).orderBy(_SLICE)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_df = (
        sliced_df.groupBy(*group_by, _SLICE)
        .agg(*[aggregate.alias(name) for name, aggregate in slice_aggs.items()])
        .withColumns(
            {
                "_nth": F.row_number().over(window),
                **{name: combine_fn(name).over(preceding) for name in slice_aggs},
            }
        )
        .where("_nth > 1")
        .drop("_nth")
    )
    # Safe to broadcast: a boundary splits at most one group, so there is at most one row per boundary.
    return null_safe_join(sliced_df, F.broadcast(prefix_df), [*group_by, _SLICE])


def _get_df_and_row_count(df: DataFrame | MeasuredCheckpoint) -> tuple[DataFrame, int]:
    return (
        (df.table, df.rows) if isinstance(df, MeasuredCheckpoint) else (df, df.count())
    )


def _get_column_type(df: DataFrame, column: Column) -> str:
    return df.select(column).dtypes[0][1]


def _window(group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_by).orderBy(
        *[F.asc_nulls_last(column) for column in order_by]
    )


def _cumulative_window(group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return _window(group_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
