"""Tests for job deferral rewards, action values and the learned policy."""

import numpy as np
import pytest

from tests.support.sql_comparison import assert_same_rows
from tests.support.tables import at, collect_column, create_df, job, collect_rows
from wattledger.deferral import policies, queries
from wattledger.deferral.learning import LearnedPolicy
from wattledger.deferral.states import STATE_COLUMNS, build_job_states, with_rewards
from wattledger.schemas import JOBS
from wattledger.sources.tables import read_usable_jobs
from wattledger.sources.versions import VersionedFolder

PROBABILITIES = ["p_run_now", "p_defer_1h", "p_defer_2h"]
REWARDS = ["reward_0", "reward_1", "reward_2"]


@pytest.fixture(scope="module")
def totals(spark, sample_dir):
    return policies.aggregate_by_state(
        build_job_states(read_usable_jobs(spark, sample_dir))
    )


def normalized_policy_score(predictions):
    """Return the expected reward, scaled so a uniform random policy scores 0 and the optimal policy scores 1."""
    rewards = predictions[REWARDS].to_numpy()
    per_state = (
        rewards.mean(axis=1),
        (rewards * predictions[PROBABILITIES].to_numpy()).sum(axis=1),
        rewards.max(axis=1),
    )
    uniform, learned, optimal = (
        np.average(reward, weights=predictions["jobs"]) for reward in per_state
    )
    return (learned - uniform) / (optimal - uniform)


def test_discount_applies_only_when_deferred_to_night_hours(spark):
    states = build_job_states(
        create_df(spark, JOBS, [job(1, 100.0, date=at("2026-04-01T20:30"))])
    )
    assert list(collect_rows(with_rewards(states).select(REWARDS))[0].values()) == [
        -100,
        -99.5,
        -58,
    ]
    assert list(
        collect_rows(with_rewards(states, "flat").select(REWARDS))[0].values()
    ) == [-100, -84.5, -69.5]


def test_value_on_tercile_boundary_falls_in_lower_bin(spark):
    states = build_job_states(
        create_df(spark, JOBS, [job(n, float(n)) for n in range(1, 8)])
    )
    assert collect_column(states, "load_bin", "id") == [0, 0, 0, 1, 1, 2, 2]


def test_action_values_match_converged_value_iteration(totals):
    q_table = (
        policies.action_values(totals)
        .toPandas()
        .sort_values([*STATE_COLUMNS, "action"])
    )
    rewards = q_table["mean_reward"].to_numpy().reshape(-1, 3)
    job_counts = q_table["jobs"].to_numpy()[::3]
    q_values = np.zeros_like(rewards)
    for _ in range(1000):
        q_values = rewards + policies.DISCOUNT_FACTOR * np.average(
            q_values.max(axis=1), weights=job_counts
        )
    np.testing.assert_allclose(q_table["q_value"], q_values.ravel(), rtol=1e-10)


def test_states_missing_from_policy_default_to_run_now(totals):
    night_policy = totals.where("hour_bin = 0").selectExpr(
        *STATE_COLUMNS, "2 as action"
    )
    (overall,) = collect_rows(
        policies.savings_by_site(totals, night_policy).where("scope = 'all'")
    )
    night_jobs, other_jobs = (
        sum(collect_column(totals.where(f"hour_bin {op} 0"), "jobs"))
        for op in ("=", ">")
    )
    assert (overall["run_now"], overall["defer_1h"], overall["defer_2h"]) == (
        other_jobs,
        0,
        night_jobs,
    )


def test_policy_generalizes_to_held_out_states(totals):
    is_held_out = f"pmod(hash({', '.join(STATE_COLUMNS)}), 3) = 0"
    policy = LearnedPolicy.fit(totals.where(f"not {is_held_out}"))
    assert (
        normalized_policy_score(policy.advise(totals.where(is_held_out)).toPandas())
        > 0.9
    )


def test_saved_policy_covers_full_state_space(spark, sample_dir, totals, tmp_path):
    result = queries.learn_deferral_policy(spark, sample_dir, str(tmp_path))
    predictions = result.toPandas()
    observed = totals.toPandas()

    assert (
        len(predictions) == observed.site.nunique() * observed.category.nunique() * 36
    )
    assert not predictions.duplicated(list(STATE_COLUMNS)).any()
    np.testing.assert_allclose(predictions[PROBABILITIES].sum(axis=1), 1)
    assert (
        predictions["action"] == predictions[PROBABILITIES].to_numpy().argmax(axis=1)
    ).all()
    assert predictions["jobs"].sum() == observed["jobs"].sum()
    assert normalized_policy_score(predictions.merge(observed)) > 0.9

    reloaded = LearnedPolicy.load(spark, VersionedFolder(spark, str(tmp_path)).path())
    assert_same_rows(
        reloaded.advise(result.select(*STATE_COLUMNS, "jobs")).toArrow(),
        result.toArrow(),
    )


def test_learned_policy_savings_are_near_optimal(spark, sample_dir, totals):
    savings = collect_column(
        queries.learned_policy_savings(spark, sample_dir), "savings_pct", "site"
    )
    assert savings == pytest.approx(
        collect_column(policies.savings_by_site(totals), "savings_pct", "site"), abs=0.5
    )


def test_training_handles_single_job_and_empty_input(spark, empty_dir):
    single_state = policies.aggregate_by_state(
        build_job_states(create_df(spark, JOBS, [job(1, 100.0)]))
    )
    assert collect_column(
        LearnedPolicy.fit(single_state).advise(single_state), "action"
    ) == [2]
    assert queries.learn_deferral_policy(spark, empty_dir).isEmpty()
    assert queries.learned_policy_savings(spark, empty_dir).isEmpty()
