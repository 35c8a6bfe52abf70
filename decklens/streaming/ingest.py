"""Streaming jobs that ingest logs into the warehouse and deduplicate runs."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from decklens.logs.parsing import parse_lines
from decklens.operators.partitioning import split_into_month_ranges, over_all_cores
from decklens.plans.load import load_logs
from decklens.schemas import LINEAGE_COLUMNS, RUN_RECORDS_SCHEMA, TEXT
from decklens.session import with_settings
from decklens.sources.logs import LogFolder
from decklens.sources.table_folder import Transaction, TableFolder
from decklens.streaming.runner import foreach_batch_idempotent, start
from decklens.warehouse.store import LINE_CATEGORIES, Warehouse, append_lines

UNIQUE_RECORDS = "unique_records"
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def ingest_file_stream(
    logs: LogFolder, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load each daily log file once on arrival, and replace its rows if the file later changes.

    Spark's file streams skip names that start with `_` or `.`, so each micro-batch compares the folder listing
    with the load ledger instead. This also makes a replayed batch a no-op.
    """
    trigger_df = (
        logs.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = trigger_df.writeStream.foreachBatch(lambda *_: load_logs(logs, warehouse))
    return start(writer, warehouse, "folder_watch", interval)


def ingest_line_stream(
    lines_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of `file_path, line_no, raw_line` to the warehouse."""

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        range_dfs = [
            over_all_cores(df, LINEAGE_COLUMNS)
            for df in split_into_month_ranges(batch_df, len(LINE_CATEGORIES))
        ]
        append_lines(txn, parse_lines(reduce(DataFrame.union, range_dfs)))

    return foreach_batch_idempotent(
        lines_df, warehouse, "arriving_lines", load_batch, interval
    )


def write_deduplicated_runs(
    records_df: DataFrame, output: TableFolder, interval: str | None = None
) -> StreamingQuery:
    """Write the first record per play id to partition `shelf=runs`, and records with no id to `shelf=without_id`.

    The deduplication state never expires, so it is stored on disk in RocksDB rather than in memory.
    """
    partition_value = F.when(F.isnull("event.play_id"), "without_id").otherwise("runs")
    deduplicated_df = deduplicate_stream(records_df, "event.play_id").withColumn(
        "shelf", partition_value
    )
    writer = (
        with_settings(deduplicated_df, ROCKSDB_STATE_SETTINGS)
        .writeStream.format("parquet")
        .partitionBy("shelf")
    )
    writer = writer.options(path=output.files.path(UNIQUE_RECORDS), compression="zstd")
    return start(writer, output, UNIQUE_RECORDS, interval)


def deduplicate_stream(stream_df: DataFrame, play_id: str = "play_id") -> DataFrame:
    """Keep the first row to arrive for each play id, and all rows with a null id."""

    # Streaming deduplication has no map-side combine; without this pre-filter, a hot key would overload one task.
    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[
            np.unique(
                ids.dictionary_encode("encode").indices.to_numpy(), return_index=True
            )[1]
        ] = True
        return pa.array(is_first)

    keyed_df = stream_df.where(F.isnotnull(play_id)).withColumn("_id", F.col(play_id))
    deduplicated_df = keyed_df.where(
        is_first_in_batch.asNondeterministic()("_id")
    ).dropDuplicates(["_id"])
    return deduplicated_df.drop("_id").union(stream_df.where(F.isnull(play_id)))


def read_deduplicated_records(output: TableFolder, shelf: str = "runs") -> DataFrame:
    """Read the records that `write_deduplicated_runs` wrote to the given `shelf` partition."""
    schema = StructType([*RUN_RECORDS_SCHEMA, StructField("shelf", TEXT)])
    records_df = output.spark.read.schema(schema).parquet(
        output.files.path(UNIQUE_RECORDS)
    )
    return records_df.where(F.col("shelf") == shelf).drop("shelf")
