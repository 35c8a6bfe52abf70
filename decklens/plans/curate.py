"""Curation jobs: write deduplicated or validated run records, or plain Parquet tables, for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.analytics.quality import latest_records, with_rule_violations
from decklens.functions.paths import parse_partition_columns
from decklens.operators.concurrency import map_concurrently
from decklens.operators.partitioning import limit_months_per_task
from decklens.schemas import MONTH_COLUMNS
from decklens.session import partitioned_writer
from decklens.sources.table_folder import TableFolder
from decklens.warehouse.store import StoredTables
from decklens.warehouse.tables import TABLE_BUILDERS


def write_latest_records(records_df: DataFrame, output: TableFolder) -> DataFrame:
    """Write the latest record for each run to the `latest_records` table and return that table."""
    latest_df = latest_records(limit_months_per_task(records_df))
    return output.store(
        "latest_records",
        latest_df.withColumns(parse_partition_columns()),
        MONTH_COLUMNS,
    )


def write_validated_records(
    records_df: DataFrame, output: TableFolder
) -> tuple[DataFrame, DataFrame]:
    """Validate and write the records in one pass, then return the valid and the quarantined records.

    They are stored in the `shelf=sound` and `shelf=quarantine` partitions of the `validated_records` table.
    """
    status = F.when(F.array_size("rules") > 0, "quarantine").otherwise("sound")
    validated_df = with_rule_violations(
        limit_months_per_task(records_df, shelves=2)
    ).withColumns({"shelf": status} | parse_partition_columns())
    stored_df = output.store(
        "validated_records", validated_df, ("shelf", *MONTH_COLUMNS)
    )
    valid_df, quarantined_df = (
        stored_df.where(F.col("shelf") == name).drop("shelf")
        for name in ("sound", "quarantine")
    )
    return valid_df.drop("rules"), quarantined_df


def export_parquet_tables(tables: StoredTables, output_dir: str) -> None:
    """Export the current rows of the five tables to new directories `<output_dir>/<table>/year=<year>/month=<month>`.

    All tables come from the same warehouse snapshot, and any Parquet reader can scan them without manifest support.
    """

    def export_table(name: str) -> None:
        folders = tables.snapshot.folders(name)
        df = (
            tables.snapshot.read_for_writing(name, folders)
            if folders
            else tables.table(name)
        )
        # Write empty tables unpartitioned; otherwise there would be no file to preserve the schema.
        partitioned_writer(df, MONTH_COLUMNS if folders else ()).parquet(
            f"{output_dir}/{name}", compression="zstd"
        )

    map_concurrently(tables.snapshot.spark, export_table, TABLE_BUILDERS)
