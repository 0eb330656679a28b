"""Learn a scheduling policy that generalises to unseen states.

The history gives the reward of every action for every job, so no exploration is needed. For each
delay, a ridge regression on the state features predicts the advantage over running now. That
prediction is the prior: it is used alone for unseen states, and observed advantages outweigh it as
a state's job count grows. The policy is the softmax of the advantages, which is what a policy gradient
with an entropy bonus converges to (Haarnoja et al., 2017). Training uses one weighted row per state.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.deferral.states import ACTIONS, STATE_COLUMNS
from wattledger.functions.numbers import argmax
from wattledger.operators.checkpoints import materialize
from wattledger.operators.concurrency import run_concurrently
from wattledger.operators.joins import join_lookup
from wattledger.sources.versions import write_parquet

# Softmax temperature: the reward difference that makes one action e times as likely as another.
TEMPERATURE = 0.2
# Weight of the regression prior, as a pseudo-count of jobs per state.
PRIOR_JOBS = 1.0

# Cross each feature with the hour: the hour determines whether deferring helps, and the others how much.
_FEATURE_CROSSES = {
    f"_hour_{name}": ("hour_bin", name)
    for name in ("load_bin", "lag1_bin", "site", "category")
}
_NUM_HASHED_FEATURES = 1024
_RIDGE_PENALTY = 1e-3
_DELAYS = [action for action in ACTIONS if action]


@dataclass(frozen=True)
class LearnedPolicy:
    """Softmax policy combining a regression ``prior`` with per-state job counts and observed advantages (``evidence``)."""

    prior: PipelineModel
    evidence: DataFrame

    @staticmethod
    def fit(totals_df: DataFrame) -> LearnedPolicy:
        """Fit a policy on the output of ``aggregate_by_state`` for one reward model. The input must not be empty."""
        advantage_exprs = [
            f"reward_{delay} - reward_0 as _observed_{delay}" for delay in _DELAYS
        ]
        evidence_df = totals_df.selectExpr(
            *STATE_COLUMNS, "jobs as _jobs", *advantage_exprs
        )
        hasher = FeatureHasher(
            inputCols=list(_FEATURE_CROSSES),
            outputCol="_traits",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        train_df = materialize(hasher.transform(_with_feature_crosses(evidence_df)))
        estimators = [
            LinearRegression(
                featuresCol="_traits",
                labelCol=f"_observed_{delay}",
                predictionCol=f"_expected_{delay}",
                weightCol="_jobs",
                regParam=_RIDGE_PENALTY,
                solver="normal",
            )
            for delay in _DELAYS
        ]
        models = run_concurrently(
            totals_df.sparkSession,
            [partial(estimator.fit, train_df) for estimator in estimators],
        )
        return LearnedPolicy(PipelineModel([hasher, *models]), evidence_df)

    @staticmethod
    def load(spark: SparkSession, path: str) -> LearnedPolicy:
        return LearnedPolicy(
            PipelineModel.load(f"{path}/prior"), spark.read.parquet(f"{path}/evidence")
        )

    def save(self, path: str) -> None:
        self.prior.save(f"{path}/prior")
        write_parquet(self.evidence, f"{path}/evidence")

    def advise(
        self, states_df: DataFrame, temperature: float = TEMPERATURE
    ) -> DataFrame:
        """Add each action's probability and the most probable ``action``. The input must contain ``STATE_COLUMNS``."""
        advantages = {action: _advantage(action) for action in ACTIONS}
        max_advantage = F.greatest(*advantages.values())
        weights = {
            action: F.exp((advantage - max_advantage) / temperature)
            for action, advantage in advantages.items()
        }
        total_weight = sum(weights.values())
        probabilities = [
            (weights[action] / total_weight).alias(f"p_{name}")
            for action, name in ACTIONS.items()
        ]

        predictions_df = self.prior.transform(
            _with_feature_crosses(join_lookup(states_df, self.evidence, STATE_COLUMNS))
        )
        most_probable_action = argmax(
            {action: F.col(f"p_{name}") for action, name in ACTIONS.items()}
        )
        return predictions_df.select(*states_df.columns, *probabilities).withColumn(
            "action", most_probable_action
        )


def _advantage(delay: int) -> Column:
    if delay == 0:
        return F.lit(0.0)
    weighted_mean_sql = f"(_jobs * _observed_{delay} + {PRIOR_JOBS}D * _expected_{delay}) / (_jobs + {PRIOR_JOBS}D)"
    return F.expr(f"coalesce({weighted_mean_sql}, _expected_{delay})")


def _with_feature_crosses(states_df: DataFrame) -> DataFrame:
    return states_df.withColumns(
        {name: F.concat_ws("/", *columns) for name, columns in _FEATURE_CROSSES.items()}
    )
