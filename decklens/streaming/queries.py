"""Run the streaming jobs over a landing folder's tables until all available files are processed.

Each query writes to a new folder in the cluster's shared scratch space and returns the final stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators.scratch import new_scratch_path
from decklens.schemas import MONTH_COLUMNS, LINEAGE_COLUMNS
from decklens.sources.landing import stream_table
from decklens.sources.mappings import read_landed_catalogue
from decklens.sources.table_folder import TableFolder
from decklens.streaming import alerts, ingest, live_rates, sessions
from decklens.warehouse.store import Warehouse
from decklens.warehouse.tables import TABLE_BUILDERS, normalise_runs


def stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log lines into the warehouse and return each table's row count per month."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    ingest.ingest_line_stream(
        stream_table(spark, data_dir, "log_lines"), warehouse
    ).awaitTermination()
    monthly_pivot = (
        warehouse.tables()
        .row_counts()
        .groupBy(*MONTH_COLUMNS)
        .pivot("table_name", list(TABLE_BUILDERS))
    )
    counts_df = monthly_pivot.sum("row_count").fillna(0)
    return counts_df.toDF(
        *MONTH_COLUMNS,
        "runs",
        "deck_rows",
        "pack_rows",
        "pack_choice_rows",
        "card_rows"
    )


def stream_dedup_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs by play id, no matter how late a duplicate arrives."""
    output = _create_output_folder(spark)
    ingest.write_deduplicated_runs(
        stream_table(spark, data_dir, "run_records"), output
    ).awaitTermination()
    victory = F.coalesce("event.victory", F.lit(False)).alias("victory")
    return ingest.read_deduplicated_records(output).select(
        "event.play_id", *LINEAGE_COLUMNS, "host", victory
    )


def stream_win_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the win rate per difficulty level."""
    output = _create_output_folder(spark)
    live_rates.track_level_win_rates(
        _read_runs_stream(spark, data_dir), output
    ).awaitTermination()
    return output.read(live_rates.LEVEL_WIN_RATES)


def stream_card_pick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track card pick rates, enriched with pack and rarity."""
    output = _create_output_folder(spark)
    catalogue = read_landed_catalogue(spark, data_dir)
    live_rates.track_card_pick_rates(
        _read_runs_stream(spark, data_dir), catalogue, output
    ).awaitTermination()
    return output.read(live_rates.CARD_PICK_RATES)


def stream_recent_pack_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each pack's win rate over sliding four-week event-time windows."""
    output = _create_output_folder(spark)
    live_rates.track_recent_pack_wins(
        _read_runs_stream(spark, data_dir), output
    ).awaitTermination()
    return output.read(live_rates.RECENT_PACK_WINS)


def stream_daily_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily adoption of each game version and of the expansion packs."""
    output = _create_output_folder(spark)
    live_rates.track_daily_adoption(
        _read_runs_stream(spark, data_dir), output
    ).awaitTermination()
    return output.read(live_rates.DAILY_ADOPTION)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each host's incoming runs into play sessions."""
    output = _create_output_folder(spark)
    sessions.track_sessions(
        _read_runs_stream(spark, data_dir), output
    ).awaitTermination()
    return sessions.read_sessions(output)


def stream_balance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a pack's recent win rate deviates from its historical baseline."""
    output = _create_output_folder(spark)
    alerts.monitor_balance(
        _read_runs_stream(spark, data_dir), output
    ).awaitTermination()
    return output.read(alerts.BALANCE_ALERTS)


def _read_runs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalise_runs(stream_table(spark, data_dir, "run_records"))


def _create_output_folder(spark: SparkSession) -> TableFolder:
    return TableFolder(spark, new_scratch_path(spark, "live"))
