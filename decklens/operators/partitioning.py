"""Partitioning helpers that control task parallelism."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.functions.paths import is_day_file
from decklens.session import max_partitions_per_task


def over_all_cores(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition a small scan by `order_by` across all cores, ahead of expensive per-row work.

    A scan that already has at least half as many partitions as cores is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartitionByRange(num_cores, *order_by)
        if df.rdd.getNumPartitions() * 2 < num_cores
        else df
    )


def split_into_month_ranges(df: DataFrame, shelves: int = 1) -> list[DataFrame]:
    """Split a scan into month ranges that a task can write without sorting, given `shelves` partitions per month.

    Every row is in exactly one range. The filters are on `file_path`, so Parquet scans can skip other row groups.
    """
    path = F.col("file_path")
    months_per_range = max(1, max_partitions_per_task(df.sparkSession) // shelves)
    months = (
        df.where(is_day_file(path)).select(F.substring(path, 1, 7)).distinct().collect()
    )
    boundaries = sorted(month for (month,) in months)[
        months_per_range::months_per_range
    ]
    if not boundaries:
        return [df]
    inner_predicates = [
        (path >= start) & (path < end) for start, end in pairwise(boundaries)
    ]
    return [
        df.where(predicate)
        for predicate in (
            path.isNull() | (path < boundaries[0]),
            *inner_predicates,
            path >= boundaries[-1],
        )
    ]


def limit_months_per_task(df: DataFrame, shelves: int = 1) -> DataFrame:
    """Give each month range its own tasks ahead of a month-partitioned write, without a shuffle."""
    return reduce(DataFrame.union, split_into_month_ranges(df, shelves))
