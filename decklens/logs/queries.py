"""Read-only queries over the raw logs in a landing folder."""

from pyspark.sql import DataFrame, SparkSession

from decklens.logs.cleaning import audit_lines
from decklens.logs.drift import schema_drift
from decklens.logs.ledger import classify_files
from decklens.logs.parsing import parse_records
from decklens.operators.partitioning import over_all_cores
from decklens.plans.load import preview_pending_runs
from decklens.schemas import LINEAGE_COLUMNS
from decklens.sources.landing import read_table
from decklens.sources.logs import LandedLogs
from decklens.warehouse.tables import flatten_runs


def parse_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw JSON lines into typed, flattened runs, tagged with their source file and its month."""
    return flatten_runs(parse_records(_read_log_lines(spark, data_dir)))


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per log file and in total, without rewriting any files."""
    return audit_lines(
        read_table(spark, data_dir, "log_files"), _read_log_lines(spark, data_dir)
    )


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files the next load will read or skip, and which have been deleted."""
    return classify_files(
        read_table(spark, data_dir, "log_files"),
        read_table(spark, data_dir, "ingested_files"),
    )


def rows_of_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning the runs in new or changed files."""
    return preview_pending_runs(
        LandedLogs(spark, data_dir), read_table(spark, data_dir, "ingested_files")
    )


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types in each month's logs."""
    return schema_drift(_read_log_lines(spark, data_dir))


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return over_all_cores(read_table(spark, data_dir, "log_lines"), LINEAGE_COLUMNS)
