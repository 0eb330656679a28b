"""Helpers for generating synthetic text and small test DataFrames."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.tables import create_literal_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé zü".split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(
    spark: SparkSession,
    rows: list,
    schema: str = "doc_id long, text string",
    clash: str = "",
) -> DataFrame:
    """Create a three-partition DataFrame, adding a column for each name in ``clash`` to test name collisions."""
    extra_columns = [f"'other' as {name}" for name in clash.split()]
    return (
        create_literal_df(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )
