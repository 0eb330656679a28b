"""Training data preparation for language models: extraction, filtering, deduplication, mixing and packing."""

from pyspark import cloudpickle

import wattledger

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(wattledger)
