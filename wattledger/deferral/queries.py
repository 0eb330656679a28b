"""Deferral queries over the usable jobs in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.deferral import policies
from wattledger.deferral.learning import LearnedPolicy
from wattledger.deferral.states import (
    ACTIONS,
    REWARD_MODELS,
    STATE_COLUMNS,
    build_job_states,
    with_rewards,
)
from wattledger.operators.checkpoints import scratch_folder
from wattledger.operators.joins import null_safe_join
from wattledger.schemas import ENERGY_COLUMN
from wattledger.sources.tables import read_usable_jobs
from wattledger.sources.versions import VersionedFolder


def deferral_states_and_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's scheduling state and the rewards for running it now or deferring it by one or two hours."""
    return with_rewards(
        build_job_states(read_usable_jobs(spark, data_dir), with_energy_bin=True)
    ).drop("hour", ENERGY_COLUMN)


def deferral_action_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the Q-value of each action in each observed state."""
    output_table = VersionedFolder(
        spark, output_dir or scratch_folder(spark, "action-values")
    )
    output_table.replace(policies.action_values(_load_state_totals(spark, data_dir)))
    return output_table.read()


def deferral_policy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table of the best action by time of day and load for every site and category."""
    return policies.policy_grid(_load_state_totals(spark, data_dir))


def deferral_savings_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the greedy policy's savings per site and overall."""
    return policies.savings_by_site(_load_state_totals(spark, data_dir))


def compare_deferral_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the savings of the greedy and constant policies under each reward model."""
    return policies.compare_policies(
        policies.aggregate_by_state(
            _load_job_states(spark, data_dir), list(REWARD_MODELS)
        )
    )


def learn_deferral_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a policy, then return its recommendations for all states, including unseen ones."""
    totals_df = _load_state_totals(spark, data_dir)
    states_df = null_safe_join(
        policies.enumerate_states(totals_df),
        totals_df.select(*STATE_COLUMNS, "jobs"),
        STATE_COLUMNS,
    ).fillna(0, "jobs")
    if totals_df.isEmpty():
        return states_df.withColumns(
            {
                **{f"p_{name}": F.lit(0.0) for name in ACTIONS.values()},
                "action": F.lit(0),
            }
        )
    policy = LearnedPolicy.fit(totals_df)
    with VersionedFolder(
        spark, output_dir or scratch_folder(spark, "policy")
    ).publishing() as version_dir:
        policy.save(version_dir)
    return policy.advise(states_df)


def learned_policy_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the savings from taking the learned policy's most probable action, per site and overall."""
    totals_df = _load_state_totals(spark, data_dir)
    policy_df = (
        None
        if totals_df.isEmpty()
        else LearnedPolicy.fit(totals_df).advise(totals_df.select(*STATE_COLUMNS))
    )
    return policies.savings_by_site(totals_df, policy_df)


def _load_job_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_job_states(read_usable_jobs(spark, data_dir))


def _load_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies.aggregate_by_state(_load_job_states(spark, data_dir))
