"""Thresholds that bucket a metric into labelled bands, such as dashboard status colours."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Band labels in ascending order and the boundaries between them.

    A value on a boundary falls in the upper band, or in the lower band if ``edge_is_below`` is set.
    """

    labels: tuple[str, ...]
    edges: tuple[float, ...]
    edge_is_below: bool = False

    def label(self, value: Column) -> Column:
        """Return the band label for ``value``, or null if it is null."""
        upper_bound_checks = [
            value <= edge if self.edge_is_below else value < edge for edge in self.edges
        ]
        conditions = [*upper_bound_checks, value.isNotNull()]
        return F.coalesce(
            *[
                F.when(condition, label)
                for condition, label in zip(conditions, self.labels, strict=True)
            ]
        )


def lower_is_better(yellow_from: float, red_from: float) -> Bands:
    return Bands(("green", "yellow", "red"), (yellow_from, red_from))


def higher_is_better(yellow_from: float, green_from: float) -> Bands:
    return Bands(("red", "yellow", "green"), (yellow_from, green_from))
