"""Time-based train/test split of runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.functions.times import date_to_epoch_seconds

DEFAULT_CUTOFF = date(2024, 7, 1)


def split_by_cutoff(runs: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split runs into those before 00:00 UTC on `cutoff` and those at or after it, dropping null timestamps."""
    is_before_cutoff = F.col("epoch_time") < date_to_epoch_seconds(cutoff)
    return runs.where(is_before_cutoff), runs.where(~is_before_cutoff)
