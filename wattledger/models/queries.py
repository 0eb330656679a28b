"""Model queries over the usable jobs in a data folder. Models are saved to a scratch folder if ``output`` is unset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.models import registry
from wattledger.operators.checkpoints import materialize, scratch_folder
from wattledger.schemas import ENERGY_COLUMN
from wattledger.sources.tables import read_usable_jobs
