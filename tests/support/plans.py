"""Helpers for inspecting physical query plans."""

from __future__ import annotations

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

_UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_no_cross_join_or_python_udf(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in _UNWANTED_OPERATORS if operator in plan]


@contextmanager
def intermediate_results(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that is checkpointed or written, since downstream plans omit its lineage."""
    df_class, captured = type(spark.range(0)), []

    def spy(method):
        return lambda df, *args: captured.append(df) or method(df, *args)

    with patch.multiple(
        df_class,
        checkpoint=spy(df_class.checkpoint),
        write=property(spy(df_class.write.fget)),
    ):
        yield captured
