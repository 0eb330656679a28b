"""Samples that operators use to balance partitions. They affect performance only, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattledger.operators.checkpoints import materialize


@dataclass(frozen=True)
class Sample:
    """A sample to draw subsamples from. ``rows`` is the source row count and ``share`` the sampling fraction."""

    table: DataFrame
    rows: int
    share: float = 1.0

    @staticmethod
    def whole(df: DataFrame) -> Sample:
        return Sample(df, df.count())

    def stored(self, size: int) -> Sample:
        """Materialize about ``size`` rows so that several operators can sample them without rescanning the table."""
        fraction = size / max(self.rows, 1)
        return (
            self
            if fraction >= self.share
            else Sample(materialize(self.draw(size, seed=1)), self.rows, fraction)
        )

    def draw(self, size: int, seed: int = 0) -> DataFrame:
        """Sample about ``size`` rows, or return all rows if there are fewer."""
        return self.table.sample(
            min(1.0, size / max(self.rows * self.share, 1)), seed=seed
        )
