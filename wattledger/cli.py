"""Command-line interface. Run with ``python -m wattledger <job> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from wattledger.ingestion import fallback, maintenance, service
from wattledger.ingestion.lake import Lake
from wattledger.models.registry import ModelStore, retrain_and_promote
from wattledger.plans import analysis_run, curation, dashboards
from wattledger.reporting.overview import CO2_GRAMS_PER_JOULE
from wattledger.schemas import (
    FACT_TABLES,
    INGESTION_LOG,
    JOBS,
    RAW_FILES,
    RUNS,
    SITE_CONFIG,
)
from wattledger.session import build_session
from wattledger.sources.database import Database
from wattledger.sources.store import Store
from wattledger.sources.tables import read_table, read_usable_jobs
from wattledger.sources.versions import VersionedFolder
from wattledger.streaming import feeds, rollups, watcher
from wattledger.streaming.runtime import read_parquet_stream

_QUERY_PACKAGES = "sources ingestion cleaning features reporting analysis stats deferral models plans".split()
_ROLLUPS = {
    "daily-site-energy": (JOBS, rollups.keep_daily_site_energy),
    "ingestion-health": (INGESTION_LOG, rollups.keep_ingestion_health),
    "branch-regressions": (RUNS, rollups.keep_branch_regressions),
}


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"wattledger.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new records from the raw CSV files into the data folder."""
    store = Store(spark, args.data)
    service.ingest_folder(args.raw, store, store.read(SITE_CONFIG), args.now)


def lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new and changed raw CSV files into the Parquet lake."""
    target_lake = Lake(spark, args.lake)
    changed_files = target_lake.read_changed_files(args.raw, args.now)
    target_lake.refresh(changed_files, Store(spark, args.data).read(SITE_CONFIG))
    target_lake.remember(changed_files)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll for new and changed raw CSV files and update the data folder and the lake."""
    watcher.watch(
        args.raw, Store(spark, args.data), Lake(spark, args.lake), args.interval
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill default labels and invalidate runs without energy."""
    maintenance.repair_store(Store(spark, args.data)).groupBy(
        "table_name"
    ).count().show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the fact tables and, optionally, in the lake."""
    for table in FACT_TABLES:
        Store(spark, args.data).compact(table)
        if args.lake:
            Lake(spark, args.lake).compact(table)


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert missing fact table rows into a relational database."""
    database = Database(spark, args.jdbc_url)
    for table in FACT_TABLES:
        database.create_if_missing(table)
        database.insert_absent(table, read_table(spark, args.data, table))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the overview and repository dashboard panels."""
    dashboards.refresh_repositories(
        spark, args.data, f"{args.output}/repositories", args.now, args.repo
    )
    overview = dashboards.refresh_overview(
        spark,
        args.data,
        f"{args.output}/overview",
        args.now,
        args.co2,
        args.site,
        args.category,
        args.repo,
    )
    overview.read("headline_figures").show()


def curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the curated feature table."""
    curation.curate(_load_job_records(spark, args), args.output)


def analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full analysis and publish the results."""
    published = analysis_run.run_analysis(_load_job_records(spark, args), args.output)
    published.read("summary").show(vertical=True, truncate=False)


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain the energy model if energy has drifted, and promote it if it performs better."""
    model_store = ModelStore(spark, args.models)
    retrain_and_promote(read_usable_jobs(spark, args.data), model_store, args.force)
    model_store.attempts().orderBy("attempt", ascending=False).show(1)


def stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw file snapshots from a Parquet inbox folder into the data folder."""
    store = Store(spark, args.data)
    stream_df = read_parquet_stream(spark, args.inbox, RAW_FILES.schema)
    feeds.ingest_files(
        stream_df, store, store.read(SITE_CONFIG), args.progress, args.every
    ).awaitTermination()


def stream_lake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream raw file snapshots from a Parquet inbox folder into the lake."""
    site_config_df = Store(spark, args.data).read(SITE_CONFIG)
    stream_df = read_parquet_stream(spark, args.inbox, RAW_FILES.schema)
    feeds.refresh_lake(
        stream_df, Lake(spark, args.lake), site_config_df, args.progress, args.every
    ).awaitTermination()


def stream_rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a dashboard table as rows arrive in an inbox folder."""
    source_table, start_rollup = _ROLLUPS[args.rollup]
    stream_df = read_parquet_stream(
        spark, args.inbox, source_table.schema, state_partitions=args.state_partitions
    )
    start_rollup(
        stream_df, VersionedFolder(spark, args.output), args.progress, args.every
    ).awaitTermination()


def stream_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score feature rows with the champion model as they arrive in an inbox folder."""
    champion = ModelStore(spark, args.models).champion()
    if champion is None:
        raise SystemExit(
            f"There is no champion in {args.models}; run 'retrain --force' first."
        )
    stream_df = read_parquet_stream(
        spark, args.inbox, feeds.build_feature_row_schema(champion.scaling.features)
    )
    feeds.score_jobs(
        stream_df, champion, args.output, args.progress, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and show its first rows, or publish the full result."""
    query_fn = named_queries()[args.name]
    time_params = {"now": args.now, "month": f"{args.now:%Y-%m}"}
    query_kwargs = {
        name: value
        for name, value in time_params.items()
        if name in inspect.signature(query_fn).parameters
    }
    result_df = query_fn(spark, args.data, **query_kwargs)
    if args.output:
        VersionedFolder(spark, args.output).replace(result_df)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "data": {"help": "folder of the stored tables"},
        "raw": {"help": "folder tree of the raw CSV files"},
        "lake": {"help": "folder of the Parquet lake"},
        "output": {"help": "folder to publish to"},
        "models": {"help": "folder of the model store"},
        "inbox": {"help": "folder in which Parquet files arrive"},
        "progress": {"help": "folder in which the stream saves its progress"},
        "jdbc_url": {"help": "JDBC URL of the database"},
        "database": {
            "help": "JDBC URL of a database to read in place of the stored tables"
        },
        "interval": {
            "type": float,
            "default": watcher.POLL_SECONDS,
            "help": "seconds from one poll to the next",
        },
        "state-partitions": {
            "type": int,
            "help": "partitions of the stream's state, fixed at its first start",
        },
        "rollup": {"choices": list(_ROLLUPS)},
        "name": {
            "choices": sorted(named_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "now": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "ISO time, by default in UTC",
        },
        "every": {
            "help": "keep polling at this interval, such as '5 minutes'; without it, catch up and stop"
        },
        "co2": {
            "type": float,
            "default": CO2_GRAMS_PER_JOULE,
            "help": "grams of CO2 per joule",
        },
        "force": {"action": "store_true", "help": "retrain even without drift"},
        **{
            label: {"nargs": "+", "help": f"only this {label}"}
            for label in ("site", "category", "repo")
        },
    }
    job_arguments = {
        ingest: "raw data --now",
        lake: "raw data lake --now",
        watch: "raw data lake --interval",
        repair: "data",
        compact: "data --lake",
        sync: "data jdbc_url",
        refresh: "data output --now --co2 --site --category --repo",
        curate: "data output --database --lake --raw",
        analyze: "data output --database --lake --raw",
        retrain: "data models --force",
        stream_ingest: "inbox data progress --every",
        stream_lake: "inbox data lake progress --every",
        stream_rollup: "rollup inbox output progress --every --state-partitions",
        stream_score: "inbox models output progress --every",
        query: "name data --now --output",
    }
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Energy analytics for CI/CD jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, argument_names in job_arguments.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in argument_names.split():
            subparser.add_argument(name, **argument_specs[name.removeprefix("--")])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.job(build_session(), args)


def _load_job_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load jobs from the store. If it has none, fall back to the lake or raw files when provided."""
    store = Database(spark, args.database) if args.database else args.data
    site_config_df = Store(spark, args.data).read(SITE_CONFIG)
    return fallback.load_datasets(store, args.lake, args.raw, site_config_df, ["jobs"])[
        "jobs"
    ].rows
