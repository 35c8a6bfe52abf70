"""Warehouse storage layer.

Besides the five tables, the warehouse stores the `ledger` of loaded files and the `parsed_lines` table. Its
`shelf=records` partition contains the nested records that feed the five tables and all downstream analyses,
and its `shelf=quarantine` partition contains the lines that could not be parsed into runs.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens import schemas
from decklens.functions.json_lines import OBJECT
from decklens.functions.paths import parse_partition_columns
from decklens.operators.concurrency import map_concurrently
from decklens.operators.joins import Lookup
from decklens.operators.partitioning import limit_months_per_task
from decklens.schemas import MONTH_COLUMNS, LINEAGE_COLUMNS
from decklens.sources.table_folder import (
    Transaction,
    Snapshot,
    TableFolder,
    create_empty_df,
)
from decklens.warehouse.tables import TABLE_BUILDERS, RunTables, normalise_runs

PARSED_LINES = "parsed_lines"
LINE_CATEGORIES = ("records", "quarantine")
LEDGER = "ledger"
MONTHLY_TABLES = (*TABLE_BUILDERS, PARSED_LINES)
MONTH_VERSIONS = "month_versions"


class StoredTables(RunTables):
    """A consistent snapshot of a warehouse. All tables are empty before the first load."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot

    def table(self, name: str, months: Collection[str] | None = None) -> DataFrame:
        if name not in self.snapshot.tables:
            return TABLE_BUILDERS[name](normalise_runs(self.records()))
        return self.snapshot.read(name, self.snapshot.folders(name, months))

    def records(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the nested run records, optionally limited to the given month partitions."""
        return self._shelf("records", months).select(*schemas.RUN_RECORDS_SCHEMA.names)

    def quarantine(self) -> DataFrame:
        """Return the raw lines classified as `broken` or `not_object`."""
        return self._shelf("quarantine").select(*LINEAGE_COLUMNS, "verdict", "raw_line")

    def ledger(self) -> DataFrame:
        """Return each file's size and modification time as of its last load."""
        return self.snapshot.read(LEDGER, if_missing=schemas.LEDGER_SCHEMA)

    def month_versions(self) -> dict[str, int]:
        """Map each month partition to the warehouse version in which a load last modified it."""
        return self.snapshot.notes.get(MONTH_VERSIONS, {})

    def _shelf(self, category: str, months: Collection[str] | None = None) -> DataFrame:
        if PARSED_LINES not in self.snapshot.tables:
            return as_parsed_lines(
                create_empty_df(self.snapshot.spark, schemas.RUN_RECORDS_SCHEMA)
            )
        return self.table(PARSED_LINES, months).where(F.col("shelf") == category)


class Warehouse(TableFolder):
    """A warehouse folder. No setup is required; the first load creates it."""

    def tables(self) -> StoredTables:
        return StoredTables(self.latest())


def as_parsed_lines(records: DataFrame) -> DataFrame:
    """Convert typed records to the parsed-lines schema."""
    return records.withColumns(
        {"verdict": F.lit(OBJECT), "raw_line": F.lit(None).cast("binary")}
    )


def append_records(txn: Transaction, records: DataFrame) -> None:
    """Append typed records to all tables. The records may be unsorted and span any number of months."""
    append_lines(txn, as_parsed_lines(limit_months_per_task(records)))


def append_lines(txn: Transaction, parsed_lines: DataFrame) -> None:
    """Append parsed lines to all tables. The five tables read the written records, so JSON is parsed only once."""
    category = F.when(F.col("verdict") == OBJECT, "records").otherwise("quarantine")
    categorised_lines = parsed_lines.withColumns(
        parse_partition_columns() | {"shelf": category}
    )
    written_paths = txn.append(
        PARSED_LINES, categorised_lines, (*MONTH_COLUMNS, "shelf")
    )
    runs = normalise_runs(
        txn.read_for_writing(PARSED_LINES, written_paths).where(
            F.col("shelf") == "records"
        )
    )
    map_concurrently(
        txn.spark,
        lambda name: txn.append(name, TABLE_BUILDERS[name](runs), MONTH_COLUMNS),
        TABLE_BUILDERS,
    )
    mark_months_changed(txn, _extract_month_partitions(written_paths))


def delete_rows_from_files(
    txn: Transaction, source_files: Lookup, months: Collection[str]
) -> None:
    """Delete the rows loaded from `source_files` from all tables. The files must belong to `months`.

    The parsed lines are used to prune the month partitions of the larger tables, and only the Parquet
    files that contain matching rows are rewritten.
    """
    parsed_paths = txn.files_holding(
        PARSED_LINES, txn.folders(PARSED_LINES, months), source_files
    )

    def delete_from_table(table: str) -> None:
        folders = txn.folders(table, _extract_month_partitions(parsed_paths))
        if paths := (
            parsed_paths
            if table == PARSED_LINES
            else txn.files_holding(table, folders, source_files)
        ):
            txn.replace_files(
                table,
                paths,
                source_files.join(txn.read_for_writing(table, paths), "left_anti"),
            )

    map_concurrently(txn.spark, delete_from_table, MONTHLY_TABLES)


def mark_months_changed(txn: Transaction, months: Collection[str]) -> None:
    """Record that a load modified these month partitions, so downstream consumers can refresh incrementally."""
    txn.notes.setdefault(MONTH_VERSIONS, {}).update(
        dict.fromkeys(sorted(months), txn.version + 1)
    )


def _extract_month_partitions(paths: Collection[str]) -> set[str]:
    return {"/".join(path.split("/")[1 : 1 + len(MONTH_COLUMNS)]) for path in paths}
