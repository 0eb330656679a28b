"""End-to-end analysis job: cleaning, quality checks, feature engineering, training, recommendations and export."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.analysis.advice import finding, optimization_report
from wattledger.cleaning import reports
from wattledger.cleaning.jobs import clean_jobs
from wattledger.deferral import policies
from wattledger.deferral.states import build_job_states
from wattledger.features.steps import DICTIONARY_CODES
from wattledger.models.evaluation import RELIABLE_R2, score
from wattledger.models.forest import FOREST, EnergyModel, ForestSpec
from wattledger.models.matrix import IS_TEST, IS_TRAIN, model_matrix
from wattledger.operators.checkpoints import pin_columnar
from wattledger.operators.concurrency import run_concurrently
from wattledger.plans.curation import build_curated_table, build_job_features
from wattledger.sources.tables import create_literal_df
from wattledger.sources.versions import VersionedFolder, write_parquet
from wattledger.stats.two_sample import energy_drift


def run_analysis(
    records: DataFrame, output: str, forest: ForestSpec = FOREST
) -> VersionedFolder:
    """Analyse job records from any source and publish all results atomically as parts of ``output``.

    The parts are ``summary``, ``quality_report``, ``anomaly_report``, ``drift_test``, ``monthly_summary``
    (CSV), ``curated``, ``model``, ``model_scores``, ``action_values``, ``savings`` and
    ``optimization_report``. ``model`` and ``model_scores`` are omitted if the training set is empty.
    """
    spark = records.sparkSession
    clean = pin_columnar(clean_jobs(records))
    jobs = clean.withColumnRenamed("record_id", "id")
    report_builders = {
        "summary": partial(reports.cleaning_funnel, records, clean),
        "quality_report": partial(reports.quality_report, clean),
        "anomaly_report": partial(reports.anomaly_report, clean),
        "drift_test": partial(energy_drift, jobs),
    }

    output_folder = VersionedFolder(spark, output)
    with output_folder.publishing() as folder:
        model_findings, deferral_findings, energy_findings, *_ = run_concurrently(
            spark,
            [
                partial(_curate_and_model, clean, folder, forest),
                partial(_analyze_deferral, jobs, folder),
                partial(optimization_report, jobs),
                partial(
                    reports.write_monthly_summary, clean, f"{folder}/monthly_summary"
                ),
                *[
                    partial(_build_and_write, build, f"{folder}/{name}")
                    for name, build in report_builders.items()
                ],
            ],
        )
        findings = reduce(
            DataFrame.unionByName, [energy_findings, deferral_findings, *model_findings]
        )
        write_parquet(findings, f"{folder}/optimization_report")
    return output_folder


def _build_and_write(build: Callable[[], DataFrame], folder: str) -> None:
    write_parquet(build(), folder)


def _curate_and_model(
    clean: DataFrame, folder: str, forest: ForestSpec
) -> list[DataFrame]:
    """Write the curated table, train and save the model, and return the model findings for the report."""
    spark = clean.sparkSession
    curated = build_curated_table(build_job_features(clean))
    write_parquet(curated, f"{folder}/curated")
    reloaded = spark.read.schema(curated.schema).parquet(f"{folder}/curated")
    matrix = model_matrix(reloaded.withColumnRenamed("record_id", "id"))
    if matrix.where(IS_TRAIN).isEmpty():
        return []

    codes = {
        name: reloaded.select(label, name).dropna().distinct()
        for name, (label, _) in DICTIONARY_CODES.items()
    }
    model = EnergyModel.fit(matrix.where(IS_TRAIN), forest, dictionaries=codes)
    scores, _ = run_concurrently(
        spark,
        [
            lambda: score(model.predict(matrix.where(IS_TEST))),
            lambda: model.save(spark, f"{folder}/model"),
        ],
    )
    write_parquet(scores.table(spark), f"{folder}/model_scores")

    reliability = F.when(F.col("r2") > RELIABLE_R2, "reliable").otherwise("unreliable")
    top_feature_row = max(model.importances().items(), key=lambda item: item[1])
    top_feature = create_literal_df(
        spark, [top_feature_row], "feature string, importance double"
    )
    return [
        finding(scores.table(spark), "model_quality", reliability, F.col("r2")),
        finding(
            top_feature,
            "top_feature",
            F.col("feature"),
            F.col("importance"),
            F.lit(1.0),
        ),
    ]


def _analyze_deferral(jobs: DataFrame, folder: str) -> DataFrame:
    """Write the action values and savings, and return the report finding for the best deferral policy."""
    totals = policies.aggregate_by_state(build_job_states(jobs))
    write_parquet(policies.action_values(totals), f"{folder}/action_values")
    write_parquet(policies.savings_by_site(totals), f"{folder}/savings")
    best_policy = policies.compare_policies(totals).where("saves_most")
    return finding(
        best_policy,
        "best_deferral_policy",
        F.col("policy"),
        F.expr("baseline_j - cost_j"),
        F.col("baseline_j"),
    )
