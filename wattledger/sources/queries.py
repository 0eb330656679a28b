"""Database jobs over the tables in a data directory."""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.concurrency import run_concurrently
from wattledger.schemas import FACT_TABLES, FactTable
from wattledger.sources.tables import read_table
