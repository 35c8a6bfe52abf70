"""Cleaning, warehousing, reports and models for the play telemetry of a deck-building game."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle helpers that run in Python workers by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
