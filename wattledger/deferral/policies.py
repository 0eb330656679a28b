"""Compute per-state action values, derive policies and estimate their savings.

Everything builds on ``aggregate_by_state`` (one row per state), so jobs are aggregated once and never joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.deferral.states import ACTIONS, BIN_COUNTS, REWARD_MODELS, STATE_COLUMNS
from wattledger.functions.numbers import argmax
from wattledger.operators.checkpoints import materialize
from wattledger.operators.joins import null_safe_join
from wattledger.operators.reshape import cross_join_labels, stack
from wattledger.schemas import ENERGY_COLUMN

DISCOUNT_FACTOR = 0.95

_TIE_TOLERANCE = 1e-6
_LOAD_NAMES = ("low", "mid", "high")


def aggregate_by_state(
    states_df: DataFrame, reward_models: Sequence[str] = ("off_peak",)
) -> DataFrame:
    """Aggregate jobs by reward model and state.

    Each row has the job count, total energy, each action's mean reward and total cost, and the best action.
    """
    rewards = {
        model: [REWARD_MODELS[model](action) for action in ACTIONS]
        for model in reward_models
    }
    totals_df = (
        states_df.select(
            stack(
                ["reward_model", *[f"reward_{action}" for action in ACTIONS]], rewards
            ),
            *STATE_COLUMNS,
            ENERGY_COLUMN,
        )
        .groupBy("reward_model", *STATE_COLUMNS)
        .agg(
            F.expr("count(*) as jobs"),
            F.expr(f"sum({ENERGY_COLUMN}) as baseline_j"),
            *[F.expr(f"avg(reward_{action}) as reward_{action}") for action in ACTIONS],
            *[
                F.expr(f"sum(abs(reward_{action})) as cost_{action}")
                for action in ACTIONS
            ],
        )
    )
    return materialize(
        totals_df.withColumn(
            "best_action", argmax(_columns_by_action("reward"), _TIE_TOLERANCE)
        )
    )


def action_values(totals_df: DataFrame, discount: float = DISCOUNT_FACTOR) -> DataFrame:
    """Compute, in closed form, the Q-values that Q-learning converges to.

    The next job does not depend on the current action, so the future value is the same for every
    action: the best mean reward per job, discounted as a geometric series.
    """
    best_reward = F.greatest(*_columns_by_action("reward").values())
    future_value = totals_df.agg(
        F.sum(F.col("jobs") * best_reward) / F.sum("jobs") * (discount / (1 - discount))
    ).scalar()
    actions_df = totals_df.select(
        *STATE_COLUMNS,
        "jobs",
        "best_action",
        stack(["action", "mean_reward"], _columns_by_action("reward")),
    )
    return actions_df.select(
        *STATE_COLUMNS,
        "action",
        "jobs",
        "mean_reward",
        (F.col("mean_reward") + future_value).alias("q_value"),
        F.expr("action = best_action as is_best"),
    )


def enumerate_states(totals_df: DataFrame) -> DataFrame:
    """Return every possible state for the observed sites and categories, including states with no jobs."""
    grid_df = cross_join_labels(
        totals_df.select("category").distinct(), totals_df.select("site")
    )
    for bin_column in STATE_COLUMNS[2:]:
        grid_df = grid_df.withColumn(
            bin_column, F.expr(f"explode(sequence(0, {BIN_COUNTS[bin_column] - 1}))")
        )
    return grid_df.select(*STATE_COLUMNS)


def policy_grid(totals_df: DataFrame, lag1_bin: int = 1) -> DataFrame:
    """Return the best action by time of day and load for one lag bin. Unseen states default to running now."""
    action_exprs = [
        F.expr(
            f"coalesce(max(if(load_bin = {load_bin}, best_action, null)), 0) as action_{name}"
        )
        for load_bin, name in enumerate(_LOAD_NAMES)
    ]
    states_df = enumerate_states(totals_df).where(F.col("lag1_bin") == lag1_bin)
    return (
        null_safe_join(states_df, totals_df, STATE_COLUMNS)
        .groupBy("site", "category", "hour_bin")
        .agg(*action_exprs)
    )


def savings_by_site(
    totals_df: DataFrame, policy_df: DataFrame | None = None
) -> DataFrame:
    """Estimate a policy's savings per site and overall.

    ``policy_df`` has one ``action`` per state; missing states run now. If omitted, the greedy policy is used.
    """
    if policy_df is None:
        actions_df = totals_df.withColumn("action", F.col("best_action"))
    else:
        actions_df = null_safe_join(
            totals_df, policy_df.select(*STATE_COLUMNS, "action"), STATE_COLUMNS
        ).fillna(0, "action")
    rollup_df = actions_df.rollup("site").agg(
        F.expr("if(grouping(site) = 1, 'all', 'site') as scope"),
        F.sum("baseline_j").alias("baseline_j"),
        F.sum(_action_cost(F.col("action"))).alias("cost_j"),
        *[
            F.expr(f"sum(if(action = {action}, jobs, 0)) as {name}")
            for action, name in ACTIONS.items()
        ],
    )
    savings = _savings_pct(F.col("cost_j")).alias("savings_pct")
    return rollup_df.select(
        "scope", "site", "baseline_j", "cost_j", savings, *ACTIONS.values()
    )


def compare_policies(totals_df: DataFrame) -> DataFrame:
    """Compare the three constant policies and the greedy policy per reward model, flagging the highest savings."""
    policies = {
        **{name: F.lit(action) for action, name in ACTIONS.items()},
        "greedy": F.col("best_action"),
    }
    costs_df = totals_df.groupBy("reward_model").agg(
        F.sum("baseline_j").alias("baseline_j"),
        *[F.sum(_action_cost(action)).alias(name) for name, action in policies.items()],
    )
    best_policy = argmax(
        {name: _savings_pct(F.col(name)) for name in policies}, _TIE_TOLERANCE
    )
    unpivoted_df = costs_df.withColumn("winner", best_policy).unpivot(
        ["reward_model", "baseline_j", "winner"], list(policies), "policy", "cost_j"
    )
    return unpivoted_df.select(
        "reward_model",
        "policy",
        "baseline_j",
        "cost_j",
        _savings_pct(F.col("cost_j")).alias("savings_pct"),
        F.expr("policy = winner as saves_most"),
    )


def _columns_by_action(metric: str) -> dict[int, Column]:
    return {action: F.col(f"{metric}_{action}") for action in ACTIONS}


def _action_cost(action: Column) -> Column:
    return F.array(*_columns_by_action("cost").values())[action]


def _savings_pct(cost: Column) -> Column:
    baseline = F.col("baseline_j")
    return 100 * (baseline - cost) / (baseline + 1e-9)
