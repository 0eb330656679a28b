"""Null-safe joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.checkpoints import MeasuredCheckpoint, measure
from wattledger.settings import BROADCAST_BYTES, get_shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]

_MAX_HOT_KEYS = 2_000
# Salts are hash-partitioned, so too few would be distributed unevenly across tasks.
_MIN_SALTS = 256


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    # Plain equality is cheaper, and equivalent when the key is non-nullable on either side.
    operators = {
        key: "<=>" if left.schema[key].nullable and right.schema[key].nullable else "="
        for key in keys
    }
    join_condition = F.expr(
        " and ".join(
            f"`{key}` {operators[key]} `{alias}`"
            for key, alias in right_aliases.items()
        )
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(checkpoint: MeasuredCheckpoint) -> bool:
    return checkpoint.size_bytes <= BROADCAST_BYTES.get(checkpoint.table.sparkSession)


def join_lookup(
    fact_df: DataFrame,
    lookup: DataFrame | MeasuredCheckpoint,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with one or a few rows per key; see ``prepare_lookup_join``."""
    return prepare_lookup_join(fact_df, lookup, keys, how, condition)(fact_df)


def prepare_lookup_join(
    fact_df: DataFrame,
    lookup: DataFrame | MeasuredCheckpoint,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    row_id: str | None = None,
) -> Transform:
    """Materialize ``lookup`` and return a transform that joins it to ``fact_df`` or any table with the same keys.

    The lookup is measured first. A small lookup is broadcast to avoid shuffling the fact table.
    Otherwise both sides are shuffled and hot keys are salted: their fact rows are spread across
    tasks and their lookup rows are replicated for every salt. ``how`` is ``left``, ``inner``,
    ``semi`` or ``anti``.

    The salt is derived from ``row_id``, a column that identifies each row. Without it, all hashable
    columns are used, so they must be computed and shuffled even if no downstream step reads them.
    """
    checkpoint = lookup if isinstance(lookup, MeasuredCheckpoint) else measure(lookup)
    if fits_broadcast(checkpoint):
        return lambda df: null_safe_join(
            df, F.broadcast(checkpoint.table), keys, how, condition
        )

    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    num_salts = max(num_partitions, _MIN_SALTS)
    is_hot = _is_hot_key(
        fact_df, keys, share=1 / min(2 * num_partitions, _MAX_HOT_KEYS)
    )
    max_salt = F.when(is_hot, num_salts - 1).otherwise(0)
    replicated_df = checkpoint.table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    ).hint("merge")

    def salted_join(df: DataFrame) -> DataFrame:
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        salt = F.pmod(
            (
                F.hash(row_id)
                if row_id
                else F.hash(F.spark_partition_id(), *hashable_cols)
            ),
            F.lit(num_salts),
        )
        salted_df = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
        return null_safe_join(
            salted_df, replicated_df, [*keys, "_salt"], how, condition
        ).drop("_salt")

    return salted_join


def _is_hot_key(fact_df: DataFrame, keys: Sequence[str], share: float) -> Column:
    """Return a predicate matching every key with more than ``share`` of the rows, and at most 1 / share keys."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    hot_hashes = (
        fact_df.selectExpr(f"{key_hash} as key_hash")
        .freqItems(["key_hash"], share)
        .first()[0]
    )
    return (
        F.expr(f"{key_hash} in ({', '.join(map(str, hot_hashes))})")
        if hot_hashes
        else F.lit(False)
    )
