"""Reconciliation job: compare stored runs with log contents, including files the ledger considers unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.functions.paths import is_day_file
from decklens.functions.statistics import sum_columns
from decklens.logs.ledger import classify_files
from decklens.logs.parsing import parse_records
from decklens.operators.joins import Lookup
from decklens.operators.scratch import checkpoint
from decklens.sources.logs import LogSource
from decklens.sources.table_folder import TableFolder
from decklens.warehouse.store import Warehouse
from decklens.warehouse.tables import normalise_runs, run_rows

UNMATCHED_RUNS = "unmatched_runs"
COUNT_COLUMNS = ["stored_runs", "logged_runs", "missing_runs", "surplus_runs"]


def reconcile_with_logs(
    source: LogSource, warehouse: Warehouse, output: TableFolder
) -> DataFrame:
    """Run `reconcile_runs` against a warehouse without modifying it."""
    tables = warehouse.tables()
    return reconcile_runs(source, tables.table("runs"), tables.ledger(), output)


def reconcile_runs(
    source: LogSource, stored_runs: DataFrame, ledger: DataFrame, output: TableFolder
) -> DataFrame:
    """Compare stored and logged runs and return the run counts and `status` of each daily file.

    Runs are matched on file path and every other column except the line number. For files still in the source
    listing, runs whose stored and logged counts differ are written to `output`.

    The status is `gone` if the file is no longer in the logs, `equal` if all its runs match, `pending` if the
    next load will read it, and `drifted` otherwise.
    """
    matches_layout = is_day_file(F.col("file_path"))
    files = Lookup(source.listing().where(matches_layout), "file_path")
    logged_runs = run_rows(normalise_runs(parse_records(source.lines(files))))
    all_runs = stored_runs.withColumn("stored", F.lit(True)).unionByName(
        logged_runs.withColumn("stored", F.lit(False))
    )
    counts_by_run = all_runs.groupBy(logged_runs.drop("line_no").columns).agg(
        F.count_if("stored").alias("stored_runs"),
        F.count_if(~F.col("stored")).alias("logged_runs"),
    )
    matched_count = F.least("stored_runs", "logged_runs")
    unmatched_counts = {
        "missing_runs": F.col("logged_runs") - matched_count,
        "surplus_runs": F.col("stored_runs") - matched_count,
    }
    counts_by_run = checkpoint(counts_by_run.withColumns(unmatched_counts))
    output.store(
        UNMATCHED_RUNS,
        files.join(counts_by_run.where("stored_runs != logged_runs"), "left_semi"),
    )

    counts_by_file = counts_by_run.groupBy("file_path").agg(
        *sum_columns(*COUNT_COLUMNS)
    )
    file_stats = (
        classify_files(files.frame, ledger)
        .join(counts_by_file, "file_path", "full")
        .where(matches_layout)
        .fillna(0, COUNT_COLUMNS)
    )
    is_listed = F.coalesce(F.col("status") != "deleted", F.lit(False))
    status = (
        F.when(~is_listed, "gone")
        .when(F.col("missing_runs") + F.col("surplus_runs") == 0, "equal")
        .when(F.col("status") != "unchanged", "pending")
        .otherwise("drifted")
    )
    log_count_columns = [
        F.when(is_listed, F.col(name)).alias(name) for name in COUNT_COLUMNS[1:]
    ]
    return file_stats.select(
        "file_path", status.alias("status"), "stored_runs", *log_count_columns
    )
