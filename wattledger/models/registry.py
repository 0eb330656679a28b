"""Model registry: stores the champion model that serves predictions and the history of retraining attempts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattledger.features.steps import Dictionaries, build_label_dictionaries
from wattledger.sources import filesystem
from wattledger.sources.tables import create_empty_df, create_literal_df
from wattledger.sources.versions import VersionedFolder, write_parquet

# Improvement in R-squared required for a candidate to replace the champion.
PROMOTION_MARGIN = 0.01

_ATTEMPT_SCHEMA = "attempt int, drift_columns int, retrained boolean, candidate_r2 double, champion_r2 double, promoted boolean"


def _encodings_match(left: Dictionaries, right: Dictionaries) -> bool:
    differences = (
        left[name].exceptAll(right[name]).union(right[name].exceptAll(left[name]))
        for name in left
    )
    return left.keys() == right.keys() and all(
        difference.isEmpty() for difference in differences
    )
