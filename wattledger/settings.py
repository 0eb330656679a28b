"""Defaults for the named queries, and tuning settings read from the Spark session configuration."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Default as-of timestamp for the named queries. Every job takes its own ``now`` as an argument.
AS_OF = datetime(2026, 6, 29, tzinfo=UTC)
REPORT_MONTH = f"{AS_OF:%Y-%m}"

ORGANISATION_PREFIX = "org_"
DEFAULT_ARCH = "x86_64"

# Spark code generation settings. These do not affect query results.
CODEGEN_CONFIG = {
    # The JVM does not JIT-compile larger methods, so above this size Spark's row-based operators are faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The library adds no classes at runtime, so codegen can skip session artifact lookups.
    "spark.sql.artifact.isolation.enabled": "false",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer setting read from the Spark configuration, with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join. Larger tables use a salted join.
BROADCAST_BYTES = IntSetting("spark.wattledger.broadcastBytes", 32 * 2**20)
# Minimum number of rows per slice when splitting ordered operations.
MIN_SLICE_ROWS = IntSetting("spark.wattledger.minSliceRows", 1_000)
# Quantile search switches to a sort once at most this many candidate rows remain.
QUANTILE_SORT_ROWS = IntSetting("spark.wattledger.quantileSortRows", 1_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions for this session."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def create_session_with_overrides(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the current config plus ``overrides``, for settings that have no per-job option."""
    new_session = spark.newSession()
    initial_config = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if initial_config.get(key) != value:
            new_session.conf.set(key, value)
    return new_session
