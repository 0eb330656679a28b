"""Metrics derived from a job's energy and duration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.schemas import ENERGY_COLUMN, SUSPECT_DURATION_S


def mean_power() -> Column:
    """Return mean power in joules per second, or 0 if the duration is not positive."""
    return F.expr(f"if(duration_s > 0, {ENERGY_COLUMN} / duration_s, 0D)")


def zero_suspect(energy_column: str = ENERGY_COLUMN) -> Column:
    """Flag jobs that ran longer than ``SUSPECT_DURATION_S`` with zero energy, which suggests a meter failure."""
    return F.expr(
        f"{energy_column} = 0 and duration_s > {SUSPECT_DURATION_S}D and duration_s < double('inf')"
    )
