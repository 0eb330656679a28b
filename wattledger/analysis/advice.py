"""Optimisation report covering the top energy consumers and gaps in measurement coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.energy import zero_suspect
from wattledger.functions.numbers import argmax, percent
from wattledger.operators.checkpoints import materialize
from wattledger.operators.ranking import descending_order
from wattledger.operators.reshape import grand_total, stack
from wattledger.schemas import COMPONENT_COLUMNS, ENERGY_COLUMN, ENERGY_COLUMNS

MIN_EBPF_SHARE = 0.5


def optimization_report(jobs: DataFrame) -> DataFrame:
    """Report the top job, repo and component by energy, repos with suspect zero readings, and low eBPF coverage."""
    metrics = {
        **{name: F.col(name) for name in ENERGY_COLUMNS},
        "jobs": F.lit(1),
        "suspects": zero_suspect().cast("int"),
        "ebpf_jobs": F.expr("if(measurement_src = 'ebpf', 1, 0)"),
    }
    totals_df = materialize(
        jobs.select(
            stack(
                ["kind", "name"], {"job": F.col("job_name"), "repo": F.col("repo_name")}
            ),
            "*",
        )
        .groupBy("kind", "name")
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
    )
    by_job_df = totals_df.where("kind = 'job'")
    by_repo_df = totals_df.where("kind = 'repo'")
    overall_df = by_repo_df.groupBy("kind").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )

    name = F.col("name")
    energy = F.col(ENERGY_COLUMN)
    job_count = F.col("jobs")
    total_energy = grand_total(by_repo_df, ENERGY_COLUMN)
    sort_order = descending_order(ENERGY_COLUMN, "name")
    components = {column: F.col(column) for column in COMPONENT_COLUMNS}
    max_component_energy = F.greatest(*COMPONENT_COLUMNS)
    total_component_energy = F.expr(" + ".join(COMPONENT_COLUMNS))
    low_coverage_df = overall_df.where(f"ebpf_jobs < {MIN_EBPF_SHARE} * jobs")
    findings = [
        finding(
            by_job_df.orderBy(*sort_order).limit(1),
            "costliest_job",
            name,
            energy,
            total_energy,
        ),
        finding(
            by_repo_df.orderBy(*sort_order).limit(1),
            "costliest_repo",
            name,
            energy,
            total_energy,
        ),
        finding(
            overall_df,
            "dominant_component",
            argmax(components),
            max_component_energy,
            total_component_energy,
        ),
        finding(
            by_repo_df.where("suspects > 0"),
            "zero_suspects",
            name,
            F.col("suspects"),
            job_count,
        ),
        finding(
            low_coverage_df,
            "low_ebpf_coverage",
            F.lit("ebpf"),
            F.col("ebpf_jobs"),
            job_count,
        ),
    ]
    return reduce(DataFrame.unionByName, findings)


def finding(
    df: DataFrame,
    kind: str,
    subject: Column,
    value: Column,
    total: Column | None = None,
) -> DataFrame:
    """Project ``df`` to the report schema. ``share_pct`` is ``value`` as a percentage of ``total``, null if omitted."""
    share_pct = F.lit(None).cast("double") if total is None else percent(value, total)
    return df.select(
        F.lit(kind).alias("finding"),
        subject.alias("subject"),
        value.cast("double").alias("value"),
        share_pct.alias("share_pct"),
    )
