"""Idempotent repairs and backfills for the stored tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import in_last_days
from wattledger.functions.labels import UNKNOWN_CATEGORY, UNKNOWN_METHOD
from wattledger.functions.text import default_if_empty
from wattledger.operators.checkpoints import measure
from wattledger.operators.concurrency import run_concurrently
from wattledger.operators.joins import join_lookup
from wattledger.operators.ranking import deduplicate
from wattledger.schemas import (
    FACT_TABLES,
    JOBS,
    LINEAGE,
    RUN_ENERGY_COLUMN,
    RUNS,
    FactTable,
)
from wattledger.settings import DEFAULT_ARCH
from wattledger.sources.store import Store

SEED_SOURCE = "ingestion_log_seed"


def repair_expressions(table: FactTable) -> dict[str, Column]:
    """Return column expressions that fill in default labels and invalidate zero-energy runs, which never finished."""
    repairs = {
        "measurement_src": default_if_empty(F.col("measurement_src"), UNKNOWN_METHOD)
    }
    if table == JOBS:
        repairs["arch"] = default_if_empty(F.col("arch"), DEFAULT_ARCH)
        repairs["category"] = default_if_empty(F.col("category"), UNKNOWN_CATEGORY)
    if table == RUNS:
        repairs["is_valid"] = F.expr(
            f"if(is_valid and {RUN_ENERGY_COLUMN} = 0, false, is_valid)"
        )
    return repairs


def repair_store(store: Store) -> DataFrame:
    """Repair the three fact tables and return the updated rows."""
    repaired_dfs = run_concurrently(
        store.spark, [partial(repair_table, store, table) for table in FACT_TABLES]
    )
    return reduce(DataFrame.unionByName, repaired_dfs)


def repair_table(store: Store, table: FactTable) -> DataFrame:
    """Rewrite the buckets that contain rows needing repair and return the updated rows."""
    df = store.read(table)
    repairs = repair_expressions(table)
    is_unchanged = F.struct(*repairs).eqNullSafe(
        F.struct(*[expr.alias(name) for name, expr in repairs.items()])
    )
    to_repair = df.where(~is_unchanged).selectExpr("id", f"{table.bucket} as bucket")
    affected = measure(to_repair, buckets=F.collect_set("bucket"))
    buckets = list(affected.metrics["buckets"])
    if buckets:
        store.rewrite(table, lambda stored_df: stored_df.withColumns(repairs), buckets)
    repaired = join_lookup(
        store.read(table, buckets), affected.select("id"), ["id"], "semi"
    )
    return repaired.selectExpr(
        f"'{table.name}' as table_name",
        "id",
        "measurement_src",
        "arch",
        "category",
        "is_valid",
    )


def seed_lineage(
    store: Store, ingestion_log: DataFrame, now: datetime, days: int = 7
) -> None:
    """Backfill one lineage entry per recent ingestion cycle, for history that predates per-file lineage."""
    cycles = deduplicate(
        ingestion_log.where(in_last_days(now, days, "run_at")), ["run_at"], ["id"]
    )
    entries = cycles.selectExpr(
        "run_at as recorded_at",
        f"'{SEED_SOURCE}' as source_file",
        "'all_sites' as site",
        f"'{JOBS.file_type}' as file_type",
        "rows_ingested + rows_rejected as rows_parsed",
        "rows_ingested as rows_inserted",
        "rows_rejected as rows_invalid",
        "'seeded from ingestion_log' as notes",
    )
    store.insert_absent(LINEAGE, entries)
