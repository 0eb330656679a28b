"""Build each job's scheduling state and compute the reward for each possible delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wattledger.functions.dates import utc_hour
from wattledger.functions.energy import mean_power
from wattledger.functions.labels import UNKNOWN_CATEGORY
from wattledger.functions.text import default_if_empty
from wattledger.operators.checkpoints import pin_columnar
from wattledger.operators.ordered import apply_window
from wattledger.operators.quantiles import values_at_positions
from wattledger.schemas import ENERGY_COLUMN, HISTORY_ORDER

STATE_COLUMNS = ("site", "category", "hour_bin", "load_bin", "lag1_bin")

# Action names, keyed by delay in hours.
ACTIONS = {0: "run_now", 1: "defer_1h", 2: "defer_2h"}

HOURS_PER_BIN = 6
BIN_COUNTS = {
    "hour_bin": 24 // HOURS_PER_BIN,
    "load_bin": 3,
    "lag1_bin": 3,
    "energy_bin": 4,
}

# Reward model parameters: an energy discount per hour of delay, and a fixed bonus for deferring.
OFF_PEAK_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
OFF_PEAK_DISCOUNT = 0.2
OFF_PEAK_BONUS = 2.0
FLAT_DISCOUNT = 0.15
DEFERRAL_BONUS = 0.5


def off_peak_reward(delay: int) -> Column:
    """Return the reward for ``delay``, discounting energy only if the job is deferred to an off-peak hour."""
    energy = F.col(ENERGY_COLUMN)
    if delay == 0:
        return -energy
    is_off_peak = ((F.col("hour") + delay) % 24).isin(*OFF_PEAK_HOURS)
    discounted_energy = energy * (1 - OFF_PEAK_DISCOUNT * delay)
    return F.when(is_off_peak, OFF_PEAK_BONUS - discounted_energy).otherwise(
        DEFERRAL_BONUS - energy
    )


def flat_reward(delay: int) -> Column:
    """Return the reward for ``delay``, applying the same discount regardless of the time of day."""
    energy = F.col(ENERGY_COLUMN)
    return (
        -energy if delay == 0 else DEFERRAL_BONUS - energy * (1 - FLAT_DISCOUNT * delay)
    )


REWARD_MODELS = {"off_peak": off_peak_reward, "flat": flat_reward}


def build_job_states(jobs_df: DataFrame, with_energy_bin: bool = False) -> DataFrame:
    """Return each job's ``id``, ``STATE_COLUMNS``, ``hour``, energy and, optionally, ``energy_bin`` (unused by policies).

    Load is the job's mean power, and lag is the energy of its previous execution. Both use quantile
    bins of roughly equal size; ties always fall in the same bin, so a bin may be empty.
    """

    def with_lag(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("lag1_bin", F.lag(ENERGY_COLUMN, 1, 0.0).over(window))

    states_df = apply_window(
        jobs_df, ["job_name"], HISTORY_ORDER, with_lag, before=1
    ).select(
        "id",
        "site",
        default_if_empty(F.col("category"), UNKNOWN_CATEGORY).alias("category"),
        F.floor(utc_hour() / HOURS_PER_BIN).cast("int").alias("hour_bin"),
        mean_power().alias("load_bin"),
        "lag1_bin",
        F.col(ENERGY_COLUMN).alias("energy_bin"),
        utc_hour().alias("hour"),
        ENERGY_COLUMN,
    )
    unbinned_df = pin_columnar(
        states_df if with_energy_bin else states_df.drop("energy_bin")
    )
    bin_columns = [
        name
        for name in ("load_bin", "lag1_bin", "energy_bin")
        if name in unbinned_df.columns
    ]
    edges = _compute_bin_edges(unbinned_df, bin_columns)
    return unbinned_df.withColumns(
        {
            name: sum(
                [(F.col(name) > edge).cast("int") for edge in edges.get(name, [])],
                F.lit(0),
            )
            for name in bin_columns
        }
    )


def with_rewards(states_df: DataFrame, reward_model: str = "off_peak") -> DataFrame:
    """Add one reward column per action, ``reward_0`` through ``reward_2``."""
    reward_fn = REWARD_MODELS[reward_model]
    return states_df.withColumns(
        {f"reward_{action}": reward_fn(action) for action in ACTIONS}
    )


def _compute_bin_edges(
    unbinned_df: DataFrame, bin_columns: list[str]
) -> dict[str, list[float]]:
    """Return each column's inner quantile bin edges, taken from observed values. Empty input gives an empty dict."""
    fractions = {
        (k, BIN_COUNTS[name])
        for name in bin_columns
        for k in range(1, BIN_COUNTS[name])
    }
    positions = {
        f"edge_{k}_{num_bins}": F.expr(f"{k} * (n - 1) div {num_bins}")
        for k, num_bins in sorted(fractions)
    }
    quantile_rows = values_at_positions(
        unbinned_df.unpivot([], bin_columns, "name", "x"), ["name"], "x", positions
    ).collect()
    edges = {}
    for row in quantile_rows:
        num_bins = BIN_COUNTS[row.name]
        edges[row.name] = [row[f"edge_{k}_{num_bins}"] for k in range(1, num_bins)]
    return edges
