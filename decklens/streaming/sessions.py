"""Sessionisation of each host's runs, where a late-arriving run can still merge two sessions.

Spark's session windows need a watermark or else rewrite all sessions in every batch, and they send all of a
skewed host's runs to one task. Here the stored table is the state. Sessions are partitioned by month, with an extra
partition for those that span months, and range-partitioned into files by host. A batch rewrites only the files
that contain its hosts in the months within the session gap of its runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType

from decklens.analytics.hosts import timed_runs
from decklens.functions.statistics import outcome_counts, sum_columns
from decklens.functions.times import epoch_to_timestamp, utc_month
from decklens.operators.joins import Lookup
from decklens.operators.scratch import checkpoint
from decklens.schemas import TEXT, struct_of
from decklens.sources.table_folder import (
    Transaction,
    TableFolder,
    format_partition_name,
)
from decklens.streaming.runner import foreach_batch_idempotent

PLAY_SESSIONS = "play_sessions"
SESSION_GAP_SECONDS = 7200
SPANNING = "spanning"
INTERVAL_SCHEMA = struct_of(
    host=TEXT,
    first_time=DoubleType(),
    last_time=DoubleType(),
    runs=LongType(),
    wins=LongType(),
)


def track_sessions(
    runs: DataFrame, output: TableFolder, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the sessions table, including open sessions."""
    session_events = timed_runs(runs).select("host", "epoch_time", "victory")
    return foreach_batch_idempotent(
        session_events, output, PLAY_SESSIONS, _add_runs, interval
    )


def read_sessions(output: TableFolder) -> DataFrame:
    """Return `host, first_ts, last_ts, runs, wins` for every session."""
    bounds = [
        epoch_to_timestamp(F.col(f"{bound}_time")).alias(f"{bound}_ts")
        for bound in ("first", "last")
    ]
    return (
        output.latest()
        .read(PLAY_SESSIONS, if_missing=INTERVAL_SCHEMA)
        .select("host", *bounds, "runs", "wins")
    )


def aggregate_hourly_intervals(runs: DataFrame) -> DataFrame:
    """Pre-aggregate runs into one interval per host and clock hour.

    A host's runs in the same hour always share a session, so even a relay host has at most 24 intervals a day.
    """
    hourly_groups = runs.groupBy("host", F.floor(F.col("epoch_time") / 3600))
    bounds = F.min("epoch_time").alias("first_time"), F.max("epoch_time").alias(
        "last_time"
    )
    return hourly_groups.agg(*bounds, *outcome_counts()).select(*INTERVAL_SCHEMA.names)


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each host's intervals that overlap or are at most `SESSION_GAP_SECONDS` apart."""
    host_window = Window.partitionBy("host").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("first_time") - max_previous_end > SESSION_GAP_SECONDS
        )
        .withColumn("session", F.count_if("opens").over(host_window))
        .groupBy("host", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *sum_columns("runs", "wins"),
        )
        .drop("session")
    )


def _add_runs(draft: Transaction, runs: DataFrame) -> None:
    intervals = checkpoint(aggregate_hourly_intervals(runs))
    first = F.col("first_time")
    last = F.col("last_time")
    affected_month = F.explode(
        F.array(_month(first - SESSION_GAP_SECONDS), _month(last + SESSION_GAP_SECONDS))
    )
    months = [
        row.month
        for row in intervals.select(affected_month.alias("month")).distinct().collect()
    ]
    folders = draft.folders(
        PLAY_SESSIONS,
        [format_partition_name(period=period) for period in (*months, SPANNING)],
    )
    files, sessions = [], merge_intervals(intervals)
    if folders:
        hosts = Lookup(intervals.select("host").distinct(), "host")
        files = draft.files_holding(PLAY_SESSIONS, folders, hosts)
        stored = draft.read(PLAY_SESSIONS, files).select(*INTERVAL_SCHEMA.names)
        sessions = merge_intervals(
            hosts.join(stored, "left_semi").union(intervals)
        ).union(hosts.join(stored, "left_anti"))
    period = F.when(_month(first) == _month(last), _month(first)).otherwise(SPANNING)
    range_partitioned = sessions.withColumn("period", period).repartitionByRange(
        "period", "host"
    )
    draft.replace_files(PLAY_SESSIONS, files, range_partitioned, ["period"])


def _month(epoch_time: Column) -> Column:
    return utc_month(epoch_time).cast("string")
