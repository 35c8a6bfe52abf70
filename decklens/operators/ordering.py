"""Row numbering and running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.operators.scratch import checkpoint

BLOCK_ROWS = 8192


def add_summary_row_numbers(
    summary_df: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based `row_no` to a pack, card or level aggregate. Uses a global window, so avoid it on fact tables."""
    return summary_df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def renumber_rows(
    df: DataFrame,
    key_column: str,
    position_column: str,
    output_column: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign consecutive 1-based row numbers per key, ordered by an integer `position_column` that may have gaps.

    Rows are numbered within blocks of positions, then offset by the row counts of the preceding blocks.
    """
    blocks_df = df.withColumn("_block", F.floor(F.col(position_column) / block_rows))
    running_count = F.sum("count").over(
        Window.partitionBy(key_column).orderBy("_block")
    )
    offsets_df = (
        blocks_df.groupBy(key_column, "_block")
        .count()
        .select(key_column, "_block", (running_count - F.col("count")).alias("_offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(key_column, "_block").orderBy(position_column)
    )
    return (
        blocks_df.join(offsets_df.hint("shuffle_hash"), [key_column, "_block"])
        .withColumn(output_column, F.col("_offset") + block_row_number)
        .drop("_block", "_offset")
    )


def split_into_ordered_chunks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into balanced, sorted chunks, ignoring group boundaries. `order_by` must have no ties.

    `chunk` increases with the sort order, and `position` is consecutive within a chunk. A long sequence
    can then be processed chunk by chunk and the partial results combined.
    """
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "chunk": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a running total of each amount, including the current row. `order_by` must have no ties.

    Chunks are summed in parallel, then offset by the totals of the preceding chunks (one row per task).
    """
    chunked_df = checkpoint(
        split_into_ordered_chunks(df.withColumns(amounts), order_by)
    )
    totals_df = chunked_df.groupBy("chunk").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offsets = [
        (F.sum(name).over(Window.orderBy("chunk")) - F.col(name)).alias(name)
        for name in amounts
    ]
    chunk_window = Window.partitionBy("chunk").orderBy("position")
    return (
        chunked_df.join(
            F.broadcast(
                totals_df.select("chunk", F.struct(*offsets).alias("_earlier"))
            ),
            "chunk",
        )
        .withColumns(
            {
                name: F.col("_earlier")[name] + F.sum(name).over(chunk_window)
                for name in amounts
            }
        )
        .drop("chunk", "position", "_earlier")
    )
