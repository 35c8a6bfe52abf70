"""Readers for a landing folder, where each telemetry table is a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from decklens import schemas

TABLE_SCHEMAS = {
    "run_records": schemas.RUN_RECORDS_SCHEMA,
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "log_files": schemas.LOG_FILES_SCHEMA,
    "ingested_files": schemas.LEDGER_SCHEMA,
    "cleaner_state": schemas.CLEANER_STATE_SCHEMA,
    "mapping_files": schemas.MAPPING_FILES_SCHEMA,
}
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table as a file stream."""
    # A file stream source requires a directory or a glob. Use a glob so the table can also be a single file.
    return file_stream_reader(spark, TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a reader that processes a backlog in micro-batches sized to the cluster and never skips old files."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
