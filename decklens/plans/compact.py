"""Compaction job: merge the small files that incremental loads leave in each month partition."""

from collections.abc import Collection
from functools import reduce
from itertools import groupby
from math import ceil

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from decklens.operators.concurrency import map_concurrently
from decklens.operators.joins import outer_join_counts
from decklens.schemas import MONTH_COLUMNS, LINEAGE_COLUMNS
from decklens.session import with_settings
from decklens.sources.table_folder import Transaction, Snapshot
from decklens.warehouse.store import MONTHLY_TABLES, Warehouse

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Bounds on acceptable file size, as ratios of the target size.
SMALLEST, LARGEST = 0.75, 1.5
MERGES_PER_JOB = 256
# Spark would otherwise collapse a union of single-partition DataFrames into one task.
MERGE_SETTINGS = {
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.files.maxRecordsPerFile": "0",
}


def compact_months(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, list[str]]:
    """Merge small files and split oversized ones in each month, and return the rewritten partitions per table.

    A partition of about the target size or less becomes one file. In larger ones, well-sized files are not read.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    with warehouse.change() as txn:
        tables = [table for table in MONTHLY_TABLES if txn.folders(table)]
        rewritten_partitions = map_concurrently(
            txn.spark, lambda table: _compact_table(txn, table, target_bytes), tables
        )
    return dict(zip(tables, rewritten_partitions))


def compact_and_count(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Run compaction and return each month's row counts, with the `runs` table's file counts before and after."""
    files_before_df = _count_files_per_month(
        warehouse.tables().table("runs"), "files_before"
    )
    compact_months(warehouse, target_bytes)
    tables = warehouse.tables()
    run_counts_df = (
        tables.table("runs")
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("play_id").alias("distinct_ids"),
            F.count_if("victory").alias("wins"),
        )
    )
    deck_counts_df = (
        tables.table("master_deck")
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("deck_rows"))
    )
    return outer_join_counts(
        MONTH_COLUMNS,
        run_counts_df,
        deck_counts_df,
        files_before_df,
        _count_files_per_month(tables.table("runs"), "files_after"),
    )


def list_file_sizes(
    snapshot: Snapshot, table: str, partitions: Collection[str] | None = None
) -> DataFrame:
    """Return `partition, file, size_bytes` for a table's current data files without reading their contents."""
    paths = [
        snapshot.files.path(f"{table}/{folder}")
        for folder in snapshot.folders(table, partitions)
    ]
    files_df = (
        snapshot.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
    file, partition = (
        F.regexp_extract("path", r".*/(batch=[^/]+/(.*)/[^/]+)", group)
        for group in (1, 2)
    )
    return files_df.select(partition, file, "length").toDF(
        "partition", "file", "size_bytes"
    )


def _count_files_per_month(df: DataFrame, output_column: str) -> DataFrame:
    files_df = df.select(*MONTH_COLUMNS, F.input_file_name().alias("file"))
    return files_df.groupBy(*MONTH_COLUMNS).agg(
        F.count_distinct("file").alias(output_column)
    )


def _compact_table(txn: Transaction, table: str, target_bytes: int) -> list[str]:
    """Compact one table, rechecking file sizes in rewritten partitions because merged files compress better."""
    candidates = _find_compaction_candidates(list_file_sizes(txn, table), target_bytes)
    oversized = [candidate for candidate in candidates if candidate.share > LARGEST]
    rewritten_partitions = {candidate.partition for candidate in oversized}
    if oversized:
        _split_oversized_files(txn, table, oversized)
        candidates = _find_compaction_candidates(
            list_file_sizes(txn, table), target_bytes
        )
    while groups := _plan_merge_groups(candidates):
        for start in range(0, len(groups), MERGES_PER_JOB):
            _merge_files(txn, table, groups[start : start + MERGES_PER_JOB])
        rewritten_partitions.update(group[0].partition for group in groups)
        partitions_to_recheck = {
            group[0].partition for group in groups if not group[0].fits_one_file
        }
        candidates = (
            _find_compaction_candidates(
                list_file_sizes(txn, table, partitions_to_recheck), target_bytes
            )
            if partitions_to_recheck
            else []
        )
    return sorted(rewritten_partitions)


def _find_compaction_candidates(sizes_df: DataFrame, target_bytes: int) -> list[Row]:
    """Return candidate files with their ratio to the target size (`share`), sorted by partition and load order."""
    size_ratio = F.col("size_bytes") / target_bytes
    fits_one_file = F.sum(size_ratio).over(Window.partitionBy("partition")) < LARGEST
    files_df = sizes_df.select(
        "partition",
        "file",
        size_ratio.alias("share"),
        fits_one_file.alias("fits_one_file"),
    )
    return sorted(
        files_df.where(
            F.col("fits_one_file") | ~F.col("share").between(SMALLEST, LARGEST)
        ).collect()
    )


def _plan_merge_groups(candidates: list[Row]) -> list[list[Row]]:
    """Bin-pack each partition's consecutive candidates into groups of two or more, aiming for the target size."""
    groups: list[list[Row]] = []
    for _, files in groupby(candidates, lambda candidate: candidate.partition):
        fill_ratio = LARGEST
        for file in files:
            if fill_ratio + file.share >= LARGEST or (
                fill_ratio >= 1 and not file.fits_one_file
            ):
                groups.append([])
                fill_ratio = 0
            groups[-1].append(file)
            fill_ratio += file.share
    return [group for group in groups if len(group) > 1]


def _merge_files(txn: Transaction, table: str, groups: list[list[Row]]) -> None:
    """Coalesce each group into one file without a shuffle or sort, so each task reads about the target size.

    Input files are never split, so replacing a day file later touches no more Parquet files than before compaction.
    """
    file_groups = [[candidate.file for candidate in group] for group in groups]
    merged_df = reduce(
        DataFrame.union, [txn.read(table, files).coalesce(1) for files in file_groups]
    )
    txn.replace_files(
        table,
        [file for files in file_groups for file in files],
        with_settings(merged_df, MERGE_SETTINGS),
    )


def _split_oversized_files(txn: Transaction, table: str, oversized: list[Row]) -> None:
    """Split files by lineage range into files of at most about the target size, without a shuffle."""
    files = [candidate.file for candidate in oversized]
    df = txn.read(table, files)
    rows_per_file = ceil(
        df.count() / round(sum(candidate.share for candidate in oversized))
    )
    # Queries filter on one card context, so sorting by it lets them skip the other context's row groups.
    sort_columns = [
        name
        for name in (*txn.tables[table].partition_by, "context", *LINEAGE_COLUMNS)
        if name in df.columns
    ]
    output_df = with_settings(
        df, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
    )
    txn.replace_files(table, files, output_df.sortWithinPartitions(sort_columns))
