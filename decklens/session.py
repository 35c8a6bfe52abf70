"""Spark session setup for the CLI, and configuration overrides scoped to a single job step."""

import uuid
from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use concurrent writers to avoid sorting each task's rows. This covers 12 months in two line categories.
    MAX_WRITERS_SETTING: "32",
    # Reuse generated code in iterative jobs and streaming queries, including across cloned streaming sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start or join a session. Master, memory and `spark.checkpoint.dir` are left to the cluster."""
    return (
        SparkSession.builder.appName("decklens")
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def with_settings(df: DataFrame, settings: dict[str, str]) -> DataFrame:
    """Return the DataFrame bound to a new session, so that `settings` apply only to its jobs."""
    spark = df.sparkSession
    view_name = f"frame_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # A reused session can contain cluster settings that never took effect and cannot be set at runtime.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def max_partitions_per_task(spark: SparkSession) -> int:
    """Return how many partitions a `partitioned_writer` task can write to without sorting its remaining rows."""
    return max(
        1,
        (int(spark.conf.get(MAX_WRITERS_SETTING)) or int(SETTINGS[MAX_WRITERS_SETTING]))
        - 1,
    )


def partitioned_writer(
    df: DataFrame, partition_columns: Sequence[str]
) -> DataFrameWriter:
    """Return a partitioned writer that uses concurrent file writers, even if the session has them disabled.

    By default Spark sorts each task's rows by partition first, which spills many times the size of the output.
    """
    if partition_columns and df.sparkSession.conf.get(MAX_WRITERS_SETTING) == "0":
        df = with_settings(df, {MAX_WRITERS_SETTING: SETTINGS[MAX_WRITERS_SETTING]})
    return df.write.partitionBy(*partition_columns)
