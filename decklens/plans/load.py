"""Incremental load job: ingest new and changed daily log files into the warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.functions.paths import is_day_file, parse_partition_columns
from decklens.logs.ledger import find_files_to_load, upsert_ledger
from decklens.logs.parsing import parse_lines, parse_records
from decklens.operators.joins import Lookup, split_match_candidates
from decklens.operators.partitioning import split_into_month_ranges
from decklens.operators.scratch import checkpoint
from decklens.schemas import MONTH_COLUMNS
from decklens.sources.logs import LogSource
from decklens.sources.table_folder import Transaction, format_partition_name
from decklens.warehouse import store
from decklens.warehouse.store import StoredTables, Warehouse
from decklens.warehouse.tables import flatten_runs


@dataclass(frozen=True)
class LoadResult:
    """Result of a load.

    `loaded` holds the ledger entries of the loaded files. `outside_layout` holds the listed files that do not
    match the daily path layout and are never loaded.
    """

    files_loaded: int
    loaded: DataFrame
    outside_layout: DataFrame


def load_logs(
    source: LogSource,
    warehouse: Warehouse,
    replace: bool = True,
    paths: Sequence[str] | None = None,
) -> LoadResult:
    """Load the daily files that are new or changed according to the ledger. Writes nothing if there are none.

    A changed file is reread in full. Its runs overwrite its existing runs if `replace` is true and are appended
    otherwise. Runs from deleted files are retained. Pass `paths` to avoid listing the whole folder.
    """
    listing = checkpoint(source.listing(paths))
    with warehouse.change() as txn:
        pending_files = Lookup(
            find_files_to_load(listing, StoredTables(txn).ledger()), "file_path"
        )
        load_files(txn, source, pending_files, replace)
    return LoadResult(
        pending_files.rows,
        pending_files.frame,
        listing.where(~is_day_file(F.col("file_path"))),
    )


def preview_pending_runs(source: LogSource, ledger: DataFrame) -> DataFrame:
    """Return the flattened runs that `load_logs` would store, without writing anything."""
    pending_files = Lookup(find_files_to_load(source.listing(), ledger), "file_path")
    return flatten_runs(parse_records(source.lines(pending_files)))


def load_files(
    txn: Transaction, source: LogSource, files: Lookup, replace: bool
) -> None:
    """Write the files' rows to all tables before recording the files in the ledger."""
    if not files.rows:
        return
    file_months = (
        files.frame.withColumns(parse_partition_columns())
        .select(*MONTH_COLUMNS)
        .distinct()
    )
    months = [format_partition_name(**row.asDict()) for row in file_months.collect()]
    if replace:
        store.delete_rows_from_files(txn, files, months)
    month_ranges = split_into_month_ranges(files.frame, len(store.LINE_CATEGORIES))
    file_groups = (
        [Lookup(df, *files.keys) for df in month_ranges]
        if len(month_ranges) > 1
        else [files]
    )
    store.append_lines(
        txn, parse_lines(reduce(DataFrame.union, map(source.lines, file_groups)))
    )
    store.mark_months_changed(txn, months)
    write_ledger(txn, files.frame)


def write_ledger(txn: Transaction, entries: DataFrame) -> None:
    """Upsert the entries into the ledger, creating it if it does not exist."""
    txn.replace(store.LEDGER, upsert_ledger(StoredTables(txn).ledger(), entries))


def bootstrap_warehouse(
    warehouse: Warehouse,
    records: DataFrame,
    ledger: DataFrame,
    listing: DataFrame | None = None,
) -> bool:
    """Initialise a warehouse from externally loaded records and their ledger.

    Only files still in the log folder can change. If the folder's `listing` is given, their records are written to
    separate Parquet files, so that replacing them later does not rewrite the rest of the history.
    Returns False without making changes if the warehouse is not empty.
    """
    with warehouse.change() as txn:
        if txn.tables:
            return False
        splits = (
            [records]
            if listing is None
            else split_match_candidates(records, listing, ["file_path"])
        )
        for split_df in splits:
            store.append_records(txn, split_df)
        txn.replace(store.LEDGER, ledger)
    return True
