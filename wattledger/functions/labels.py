"""Normalization of category, project and measurement method labels.

Ingestion rules are conservative and only fill labels that are clearly missing. Analysis rules
treat more placeholders as missing and match more repository keywords. Both are defined here.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.text import strip
from wattledger.settings import ORGANISATION_PREFIX

UNKNOWN_CATEGORY = "UNKNOWN"
UNKNOWN_METHOD = "unknown"

# Keywords used to infer the category from a repository name. The first matching category takes precedence.
INGESTION_KEYWORDS = {
    "HPC": ("hpc",),
    "ML": ("ml", "ai", "llm"),
    "MLOPS": ("devops",),
    "RL": ("verl",),
}
ANALYSIS_KEYWORDS = {
    "HPC": ("hpc", "biology", "picasso", "pipefunc"),
    "RL": ("rl",),
    "MLOPS": ("mlops", "devops"),
    "ML": ("ml", "ai", "llm", "agent", "anomaly"),
}

# Placeholder strings treated as a missing label.
INGESTION_PLACEHOLDERS = ("", "null")
ANALYSIS_PLACEHOLDERS = ("", "NAN", "NONE", "UNKNOWN")

# Aliases that meters report for each measurement method.
METHOD_ALIASES = {"ebpf": ("ebpf", "bpf"), "process": ("process", "proc")}


def category_from_repo(repo: Column, keywords: Mapping[str, Sequence[str]]) -> Column:
    name = F.lower(repo)
    matches = [
        F.when(name.rlike("|".join(map(re.escape, words))), category)
        for category, words in keywords.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN_CATEGORY))


def ingestion_category(category: Column, repo: Column) -> Column:
    inferred = category_from_repo(repo, INGESTION_KEYWORDS)
    return F.when(~category.isin(*INGESTION_PLACEHOLDERS), F.upper(category)).otherwise(
        inferred
    )


def analysis_category(category: Column, repo: Column) -> Column:
    normalized = F.upper(strip(category))
    inferred = category_from_repo(repo, ANALYSIS_KEYWORDS)
    return F.when(~normalized.isin(*ANALYSIS_PLACEHOLDERS), normalized).otherwise(
        inferred
    )


def ingestion_project(
    project: Column, repo: Column, prefix: str = ORGANISATION_PREFIX
) -> Column:
    """Return the project, falling back to the repository name without a leading organisation prefix."""
    fallback = F.when(
        repo.startswith(prefix), F.substr(repo, F.lit(len(prefix) + 1))
    ).otherwise(repo)
    return F.when(~project.isin(*INGESTION_PLACEHOLDERS), project).otherwise(fallback)


def analysis_project(
    project: Column, repo: Column, prefix: str = ORGANISATION_PREFIX
) -> Column:
    """Return the project, falling back to the short repository name in upper case."""
    return F.when(strip(project) != "", project).otherwise(
        F.upper(short_repo_name(repo, prefix))
    )


def short_repo_name(repo: Column, prefix: str = ORGANISATION_PREFIX) -> Column:
    """Remove every occurrence of the organisation prefix, since fork names contain it in the middle."""
    return F.replace(repo, F.lit(prefix), F.lit(""))


def normalize_measurement_method(raw_method: Column) -> Column:
    """Normalize a measurement method to ``ebpf``, ``process`` or ``unknown``."""
    map_entries = [
        f"'{alias}', '{method}'"
        for method, aliases in METHOD_ALIASES.items()
        for alias in aliases
    ]
    normalized = F.try_element_at(
        F.expr(f"map({', '.join(map_entries)})"), F.lower(strip(raw_method))
    )
    return F.coalesce(normalized, F.lit(UNKNOWN_METHOD))


def stored_method() -> Column:
    """Return the stored ``measurement_src``, replacing null with ``unknown``."""
    return F.coalesce("measurement_src", F.lit(UNKNOWN_METHOD))
