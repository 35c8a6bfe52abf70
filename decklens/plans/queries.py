"""Entry points that run the batch jobs against a landing folder.

Each job writes to a new directory in the cluster's shared scratch space, then reads its output back and returns it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.functions.paths import parse_partition_columns
from decklens.functions.statistics import outcome_counts
from decklens.insights.reports import ReportInputs, ReportOptions
from decklens.logs.cleaning import number_clean_lines
from decklens.logs.ledger import find_files_to_load, classify_files
from decklens.operators.joins import outer_join_counts
from decklens.operators.scratch import new_scratch_path
from decklens.plans.clean import CleanedLogs, clean_changed_files
from decklens.plans.curate import (
    write_latest_records,
    write_validated_records,
    export_parquet_tables,
)
from decklens.plans.export import export_csv, read_export
from decklens.plans.load import bootstrap_warehouse, load_logs, write_ledger
from decklens.plans.monthly import CARD_TOTALS, refresh_totals
from decklens.plans.nightly import run_nightly
from decklens.plans.propose import propose_pack_cards
from decklens.plans.publish import (
    ReportFolder,
    preview_reports,
    publish_reports,
    publish_summary,
)
from decklens.plans.reconcile import reconcile_runs
from decklens.schemas import MONTH_COLUMNS, LINEAGE_COLUMNS
from decklens.sources.landing import read_table
from decklens.sources.logs import LandedLogs
from decklens.sources.mappings import read_landed_catalogue
from decklens.sources.table_folder import TableFolder
from decklens.warehouse.store import LEDGER, Warehouse
from decklens.warehouse.tables import ParquetTables, read_landed_tables


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all logs and return the retained lines as compact JSON, numbered within each file."""
    output = CleanedLogs(spark, new_scratch_path(spark, "cleaned"))
    clean_changed_files(LandedLogs(spark, data_dir), output)
    return number_clean_lines(output.kept_lines())


def incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the files that changed since `cleaner_state` and return the action taken for each file."""
    output = CleanedLogs(spark, new_scratch_path(spark, "cleaned"))
    output.adopt_state(read_table(spark, data_dir, "cleaner_state"))
    return clean_changed_files(LandedLogs(spark, data_dir), output).files


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs into an empty warehouse and return row counts per table and month."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    load_logs(LandedLogs(spark, data_dir), warehouse)
    return warehouse.tables().row_counts()


def warehouse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse from previously loaded records and read back its `runs` table."""
    return (
        _create_warehouse_with_history(spark, data_dir)
        .tables()
        .table("runs")
        .drop(*LINEAGE_COLUMNS)
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending files to a bootstrapped warehouse and return each month's additions and new totals."""
    warehouse = _create_warehouse_with_history(spark, data_dir)
    counts_before = (
        warehouse.tables()
        .table("runs")
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("runs_before"))
    )
    loaded_files = load_logs(
        LandedLogs(spark, data_dir), warehouse, replace=False
    ).loaded
    file_counts = (
        loaded_files.withColumns(parse_partition_columns())
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("files_loaded"))
    )
    return outer_join_counts(
        MONTH_COLUMNS,
        file_counts,
        counts_before,
        *_count_stored_rows(warehouse, MONTH_COLUMNS),
    ).select(
        *MONTH_COLUMNS,
        "files_loaded",
        (F.col("runs_after") - F.col("runs_before")).alias("runs_added"),
        "runs_after",
        "wins_after",
        "deck_rows_after",
    )


def replace_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files, replacing their existing rows, and return each file's run counts before and after."""
    logs = LandedLogs(spark, data_dir)
    keys = ("file_path",)
    warehouse = _create_warehouse_with_history(spark, data_dir, logs.listing())
    counts_before = (
        warehouse.tables()
        .table("runs")
        .groupBy(*keys)
        .agg(F.count("*").alias("runs_before"))
    )
    loaded_files = load_logs(logs, warehouse).loaded.select(
        *keys, F.lit(1).alias("due")
    )
    action = (
        F.when(F.col("due") == 0, "kept")
        .when(F.col("runs_before") > 0, "replaced")
        .otherwise("added")
    )
    return outer_join_counts(
        keys, loaded_files, counts_before, *_count_stored_rows(warehouse, keys)
    ).select(
        *keys,
        action.alias("action"),
        "runs_before",
        "runs_after",
        "wins_after",
        "deck_rows_after",
    )


def refresh_card_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly card totals, load the pending files, refresh only the affected months and return the totals."""
    logs = LandedLogs(spark, data_dir)
    warehouse = _create_warehouse_with_history(spark, data_dir, logs.listing())
    refresh_totals(warehouse)
    load_logs(logs, warehouse)
    refreshed_months = refresh_totals(warehouse)
    snapshot = warehouse.latest()
    return snapshot.read(CARD_TOTALS).withColumn(
        "refreshed", snapshot.partition_column(CARD_TOTALS).isin(refreshed_months)
    )


def plain_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files, replacing their existing rows, then export plain Parquet tables for external readers.

    Returns the exported row counts per table and month.
    """
    logs = LandedLogs(spark, data_dir)
    output_dir = new_scratch_path(spark, "plain")
    warehouse = _create_warehouse_with_history(spark, data_dir, logs.listing())
    load_logs(logs, warehouse)
    export_parquet_tables(warehouse.tables(), output_dir)
    return ParquetTables(spark, f"{output_dir}/{{table}}").row_counts()


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile previously loaded runs with the logs and return the missing and surplus run counts per file."""
    stored_runs = read_landed_tables(spark, data_dir).table("runs")
    ledger = read_table(spark, data_dir, "ingested_files")
    output = TableFolder(spark, new_scratch_path(spark, "reconciled"))
    return reconcile_runs(LandedLogs(spark, data_dir), stored_runs, ledger, output)


def infer_card_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose packs for the unmapped cards and return each card's inferred and currently mapped pack."""
    mapping_files = read_table(spark, data_dir, "mapping_files")
    return propose_pack_cards(
        read_landed_tables(spark, data_dir).runs,
        mapping_files,
        new_scratch_path(spark, "proposal"),
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending files into the ledger and return it with the action taken for each entry."""
    listing = read_table(spark, data_dir, "log_files")
    previous_ledger = read_table(spark, data_dir, "ingested_files")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.change() as txn:
        txn.replace(LEDGER, previous_ledger)
    with warehouse.change() as txn:
        write_ledger(txn, find_files_to_load(listing, txn.read(LEDGER)))
    file_statuses = classify_files(listing, previous_ledger).select(
        "file_path", "status"
    )
    status = F.col("status")
    action = (
        F.when(status == "new", "inserted")
        .when(status == "changed", "replaced")
        .otherwise("kept")
    )
    return (
        warehouse.tables()
        .ledger()
        .join(file_statuses, "file_path")
        .withColumn("action", action)
        .drop("status")
    )


def dedup_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated run records and return each with its number of copies and whether they conflict."""
    output = TableFolder(spark, new_scratch_path(spark, "deduplicated"))
    deduplicated_df = write_latest_records(
        read_table(spark, data_dir, "run_records"), output
    )
    victory = F.coalesce("event.victory", F.lit(False)).alias("victory")
    return deduplicated_df.select(
        *LINEAGE_COLUMNS, "event.play_id", "host", victory, "copies", "conflicting"
    )


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that would distort the insights and return one row per record and violated rule."""
    output = TableFolder(spark, new_scratch_path(spark, "validated"))
    _, quarantined_df = write_validated_records(
        read_table(spark, data_dir, "run_records"), output
    )
    return quarantined_df.select(
        *LINEAGE_COLUMNS, F.explode("rules").alias("rule"), "event.play_id"
    )


def report_win_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the win rate per difficulty level, with the overall rate in the first row."""
    return _publish_and_read_report(spark, data_dir, "win_by_asc")


def report_median_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the median deck size of winning runs per difficulty level."""
    return _publish_and_read_report(spark, data_dir, "median_deck_size")


def report_pack_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pack pick rates with readable labels and percentages."""
    return _publish_and_read_report(spark, data_dir, "pack_pick")


def report_pack_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish pack win rates with readable labels and percentages."""
    return _publish_and_read_report(spark, data_dir, "pack_win")


def report_card_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish card pick rates with each card's pack and rarity."""
    return _publish_and_read_report(
        spark, data_dir, "card_pick", read_landed_catalogue(spark, data_dir)
    )


def report_card_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish card win rates with each card's pack and rarity."""
    return _publish_and_read_report(
        spark, data_dir, "card_win", read_landed_catalogue(spark, data_dir)
    )


def report_pack_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pivot table of win percentages by pack and difficulty level."""
    return _publish_and_read_report(spark, data_dir, "win_by_asc_and_pack")


def report_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the percentage of runs with expansion packs enabled."""
    return _publish_and_read_report(spark, data_dir, "expansion_enabled")


def publish_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eight reports and return their rows as text cells."""
    return _publish_all(spark, data_dir).cells()


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eight reports, then publish and return their summary."""
    return publish_summary(_publish_all(spark, data_dir))


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's row count and first ten rows as a dry run of publishing. Nothing is written."""
    return preview_reports(_load_report_inputs(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and export all reports, repeat with a minimum support of 200, and return the exported CSV records."""
    folder = ReportFolder(spark, new_scratch_path(spark, "reports"))
    output_dir = new_scratch_path(spark, "export")
    tables = read_landed_tables(spark, data_dir)
    catalogue = read_landed_catalogue(spark, data_dir)
    for min_support in (1, 200):
        publish_reports(
            ReportInputs(tables, catalogue, ReportOptions(min_support)), folder
        )
        export_csv(folder, output_dir)
    return read_export(spark, output_dir)


def logs_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on an empty warehouse and return the published pack win report."""
    root = new_scratch_path(spark, "nightly")
    report_folder = ReportFolder(spark, f"{root}/reports")
    run_nightly(
        LandedLogs(spark, data_dir),
        read_landed_catalogue(spark, data_dir),
        CleanedLogs(spark, f"{root}/cleaned"),
        Warehouse(spark, f"{root}/warehouse"),
        report_folder,
    )
    return report_folder.report("pack_win")


def _create_warehouse_with_history(
    spark: SparkSession, data_dir: str, listing: DataFrame | None = None
) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    records = read_table(spark, data_dir, "run_records")
    bootstrap_warehouse(
        warehouse, records, read_table(spark, data_dir, "ingested_files"), listing
    )
    return warehouse


def _count_stored_rows(
    warehouse: Warehouse, keys: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    tables = warehouse.tables()
    return (
        tables.table("runs")
        .groupBy(*keys)
        .agg(*outcome_counts("runs_after", "wins_after")),
        tables.table("master_deck")
        .groupBy(*keys)
        .agg(F.count("*").alias("deck_rows_after")),
    )


def _load_report_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    return ReportInputs(
        read_landed_tables(spark, data_dir), read_landed_catalogue(spark, data_dir)
    )


def _publish_and_read_report(
    spark: SparkSession, data_dir: str, kind: str, catalogue: DataFrame | None = None
) -> DataFrame:
    folder = ReportFolder(spark, new_scratch_path(spark, "reports"))
    publish_reports(
        ReportInputs(read_landed_tables(spark, data_dir), catalogue), folder, [kind]
    )
    return folder.report(kind)


def _publish_all(spark: SparkSession, data_dir: str) -> ReportFolder:
    folder = ReportFolder(spark, new_scratch_path(spark, "reports"))
    publish_reports(_load_report_inputs(spark, data_dir), folder)
    return folder
