"""Dashboard tables updated after every micro-batch. Only the affected buckets are rewritten.

Each job takes a checkpoint location, ``progress``, and an optional trigger interval, ``every``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.numbers import percent_change
from wattledger.operators.checkpoints import materialize
from wattledger.operators.joins import null_safe_join
from wattledger.operators.ranking import top_per_group
from wattledger.reporting import views
from wattledger.reporting.views import BRANCH_KEYS
from wattledger.schemas import HISTORY_ORDER, RUN_ENERGY_COLUMN
from wattledger.sources.tables import filter_valid_rows
from wattledger.sources.versions import VersionedFolder
from wattledger.streaming.runtime import start

_DAYS_PER_BUCKET = 30
_BRANCH_BUCKETS = 32
_RUN_COLUMNS = (*HISTORY_ORDER, "commit_id", RUN_ENERGY_COLUMN)


def keep_daily_site_energy(
    jobs: DataFrame, table: VersionedFolder, progress: str, every: str | None = None
) -> StreamingQuery:
    return _start_totals_upsert_stream(
        views.daily_energy_by_site(jobs),
        ["day", "site", "arch"],
        table,
        progress,
        every,
    )


def keep_ingestion_health(
    log: DataFrame, table: VersionedFolder, progress: str, every: str | None = None
) -> StreamingQuery:
    return _start_totals_upsert_stream(
        views.hourly_ingestion_totals(log), ["hour"], table, progress, every
    )


def keep_branch_regressions(
    runs: DataFrame, table: VersionedFolder, progress: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each branch's latest energy change, ordering runs by event time rather than arrival time.

    The output table stores the state: a run count and the latest two runs per branch. Each version is
    labelled with its batch ID, so a batch replayed after a restart is not double-counted.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current = table.current()
        if current is None or current.label != str(batch_id):
            bucket_expr = F.pmod(F.xxhash64(*BRANCH_KEYS), F.lit(_BRANCH_BUCKETS))
            table.update(
                batch_df,
                bucket_expr,
                lambda branch_state: update_branch_state(branch_state, batch_df),
                str(batch_id),
            )

    return start(runs.writeStream.foreachBatch(process_batch), progress, every)


def update_branch_state(
    branch_state: DataFrame | None, new_runs: DataFrame
) -> DataFrame:
    """Merge new runs into the branch state. To limit skew, each task keeps two runs per branch before the shuffle."""
    candidate_runs = filter_valid_rows(new_runs).select(*BRANCH_KEYS, *_RUN_COLUMNS)
    run_counts = candidate_runs.selectExpr(*BRANCH_KEYS, "1L as runs")
    if branch_state is not None:
        candidate_runs = candidate_runs.unionByName(
            branch_state.select(*BRANCH_KEYS, F.inline("last_runs"))
        )
        run_counts = run_counts.unionByName(branch_state.select(*BRANCH_KEYS, "runs"))

    latest_two_runs = (
        top_per_group(
            candidate_runs, BRANCH_KEYS, [F.desc(column) for column in HISTORY_ORDER], 2
        )
        .groupBy(*BRANCH_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_RUN_COLUMNS)), asc=False).alias(
                "last_runs"
            )
        )
    )
    updated_state = null_safe_join(
        latest_two_runs,
        run_counts.groupBy(*BRANCH_KEYS).agg(F.expr("sum(runs) as runs")),
        BRANCH_KEYS,
    ).selectExpr(
        *BRANCH_KEYS,
        "runs",
        "last_runs[0].commit_id as commit_id",
        "last_runs[0].date as date",
        f"last_runs[0].{RUN_ENERGY_COLUMN} as current_j",
        f"get(last_runs, 1).{RUN_ENERGY_COLUMN} as prev_j",
        "last_runs",
    )
    delta_pct = percent_change(F.col("current_j"), F.col("prev_j"))
    return updated_state.withColumns(
        {"delta_pct": delta_pct, "status": views.RUN_CHANGE_BANDS.label(delta_pct)}
    )


def _start_totals_upsert_stream(
    totals: DataFrame,
    key_columns: Sequence[str],
    table: VersionedFolder,
    progress: str,
    every: str | None,
) -> StreamingQuery:
    """Start a stream that upserts changed totals into ``table``.

    Spark's state store holds the running totals and emits full values rather than deltas, so batch
    replays are idempotent. The first key column must be a date or an hourly timestamp.
    """
    epoch_days = (
        F.unix_date(key_columns[0])
        if dict(totals.dtypes)[key_columns[0]] == "date"
        else F.unix_seconds(key_columns[0]) / 86_400
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_totals = materialize(batch_df)

        def merge(existing_totals: DataFrame | None) -> DataFrame:
            if existing_totals is None:
                return updated_totals
            return updated_totals.unionByName(
                null_safe_join(
                    existing_totals,
                    updated_totals.select(*key_columns),
                    key_columns,
                    "anti",
                )
            )

        table.update(
            updated_totals,
            F.coalesce(F.floor(epoch_days / _DAYS_PER_BUCKET), F.lit(0)),
            merge,
            str(batch_id),
        )

    return start(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        progress,
        every,
    )
