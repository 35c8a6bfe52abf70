"""Plain Parquet tables with atomic, manifest-based commits.

Overwriting in place loses or duplicates rows if a job fails midway. Instead, every write goes to a new
folder, `<table>/batch=<id>/<partitions>`, and a job commits by adding one small manifest that lists the
current folders of all tables. A failed job writes no manifest, so it has no visible effect and is safe
to retry. Nothing is ever deleted; `superseded` lists the paths that a retention policy may remove.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from decklens.operators.joins import Lookup
from decklens.schemas import TEXT
from decklens.session import partitioned_writer, max_partitions_per_task, with_settings
from decklens.sources.files import Folder

# Otherwise Spark reapplies the lookup side's key filters, including pattern matches, to every scanned row.
SEARCH_SETTINGS = {"spark.sql.constraintPropagation.enabled": "false"}


@dataclass
class TableEntry:
    """Manifest entry for a table. `folders` lists relative leaf folders, or their remaining files if partly replaced."""

    schema: dict
    partition_by: list[str]
    folders: list[str] = field(default_factory=list)


def partition_from_path(folder: str) -> str:
    """Strip the batch prefix, so that `batch=<id>/year=2024/month=9` becomes `year=2024/month=9`."""
    return folder.partition("/")[2]


def format_partition_name(**values: Any) -> str:
    """Return the Hive-style partition path for values that need no escaping."""
    return "/".join(f"{column}={value}" for column, value in values.items())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).where(F.lit(False)).select(*null_columns)


class Snapshot:
    """The tables at one manifest version, plus the `notes` metadata that jobs persist for their next run."""

    def __init__(self, spark: SparkSession, files: Folder, afresh: bool = False):
        self.spark, self.files = spark, files
        manifest_path = files.last("_manifests/*.json")
        manifest = (
            json.loads(files.read_text(manifest_path))
            if manifest_path and not afresh
            else {}
        )
        self.version = (
            int(basename(manifest_path).removesuffix(".json")) if manifest_path else 0
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.tables = {
            name: TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the table's current folders, optionally only those in or under the given partitions."""
        folders = self.tables[table].folders if table in self.tables else []
        if partitions is None:
            return list(folders)
        prefixes = tuple(f"{partition}/" for partition in partitions)
        return [
            folder
            for folder in folders
            if f"{partition_from_path(folder)}/".startswith(prefixes)
        ]

    def read(
        self,
        table: str,
        folders: Sequence[str] | None = None,
        if_missing: StructType | None = None,
    ) -> DataFrame:
        """Read a table or some of its folders. Given an `if_missing` schema, a missing table reads as empty."""
        if table not in self.tables:
            if if_missing is None:
                raise FileNotFoundError(f"no table {table!r} in {self.files.root}")
            return create_empty_df(self.spark, if_missing)
        return self._read_with_batch(table, folders).drop("batch")

    def read_for_writing(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Like `read`, but limit each task to the number of table partitions it can write without sorting."""
        depth = len(self.tables[table].partition_by)
        chunk_size = max_partitions_per_task(self.spark)
        folders_by_partition: dict[tuple[str, ...], list[str]] = {}
        for folder in folders:
            folders_by_partition.setdefault(
                tuple(partition_from_path(folder).split("/")[:depth]), []
            ).append(folder)
        partitions = list(folders_by_partition.values())
        scans = [
            self.read(
                table,
                [
                    folder
                    for partition in partitions[start : start + chunk_size]
                    for folder in partition
                ],
            )
            for start in range(0, len(partitions), chunk_size)
        ]
        return reduce(DataFrame.union, scans) if scans else self.read(table, [])

    def scan(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Like `read`, but append each row's source `folder` as the last column."""
        folder = _path_column(["batch", *self.tables[table].partition_by])
        return (
            self._read_with_batch(table, folders)
            .withColumn("folder", folder)
            .drop("batch")
        )

    def files_holding(
        self, table: str, folders: Sequence[str], lookup: Lookup
    ) -> list[str]:
        """List the files in the given table folders that contain any of the lookup's keys."""
        if not folders:
            return []
        partition_columns = ["batch", *self.tables[table].partition_by]
        keys_df = (
            self._read_with_batch(table, folders)
            .select(*lookup.keys, *partition_columns, "_metadata.file_name")
            .distinct()
        )
        matched_df = lookup.join(keys_df, "left_semi").select(
            F.concat_ws("/", _path_column(partition_columns), "file_name")
        )
        return [
            file
            for (file,) in with_settings(
                matched_df.distinct(), SEARCH_SETTINGS
            ).collect()
        ]

    def partition_column(self, table: str) -> Column:
        """Return a column expression for each row's partition path."""
        return _path_column(self.tables[table].partition_by)

    def _read_with_batch(self, table: str, folders: Sequence[str] | None) -> DataFrame:
        entry = self.tables[table]
        base_path = self.files.path(table)
        schema = StructType(
            [*StructType.fromJson(entry.schema), StructField("batch", TEXT)]
        )
        paths = [
            f"{base_path}/{folder}"
            for folder in (entry.folders if folders is None else folders)
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )


class Transaction(Snapshot):
    """An uncommitted snapshot that reads its own writes. Different tables may be written concurrently."""

    def new_batch(self) -> str:
        """Generate a batch folder name unique to this write attempt."""
        return f"batch={self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> list[str]:
        """Append `df` to the table as ZSTD Parquet and return the new folders."""
        entry = self.tables.setdefault(
            table, TableEntry(df.schema.jsonValue(), list(partition_by))
        )
        batch_path = f"{table}/{self.new_batch()}"
        partitioned_writer(df, entry.partition_by).parquet(
            self.files.path(batch_path), compression="zstd"
        )
        leaf_folders = self.files.glob(
            "/".join([batch_path, *[f"{column}=*" for column in entry.partition_by]])
        )
        new_folders = [leaf.removeprefix(f"{table}/") for leaf in leaf_folders]
        entry.folders += new_folders
        return new_folders

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the whole table with `df`."""
        self.tables.pop(table, None)
        self.append(table, df, partition_by)

    def replace_folders(
        self,
        table: str,
        folders: Collection[str],
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the given table folders with `df`, which may be empty."""
        replaced_folders = set(folders)
        self.append(table, df, partition_by)
        entry = self.tables[table]
        entry.folders = [
            folder for folder in entry.folders if folder not in replaced_folders
        ]

    def replace_files(
        self,
        table: str,
        files: Collection[str],
        df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the given table files with `df`, keeping the other files in their folders."""
        affected_folders = {dirname(file) for file in files}.intersection(
            self.folders(table)
        )
        for folder in sorted(affected_folders):
            part_files = self.files.glob(f"{table}/{folder}/part-*")
            self.tables[table].folders += [
                part_file.removeprefix(f"{table}/") for part_file in part_files
            ]
        self.replace_folders(table, {*affected_folders, *files}, df, partition_by)

    def content(self) -> dict:
        return {
            "tables": {name: asdict(entry) for name, entry in self.tables.items()},
            "notes": self.notes,
        }


class TableFolder:
    """A folder of tables that are committed together. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = Folder(spark, root)

    def latest(self) -> Snapshot:
        return Snapshot(self.spark, self.files)

    def read(self, table: str) -> DataFrame:
        return self.latest().read(table)

    def store(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table and return its committed contents."""
        with self.change() as txn:
            txn.replace(table, df, partition_by)
        return txn.read(table)

    @contextmanager
    def change(self, afresh: bool = False) -> Iterator[Transaction]:
        """Yield a transaction, and commit it if the block makes changes and exits without an error.

        The transaction starts from the latest snapshot, or from an empty one if `afresh` is set.
        """
        txn = Transaction(self.spark, self.files, afresh)
        initial_state = json.dumps(txn.content())
        yield txn
        if json.dumps(txn.content()) != initial_state:
            version = txn.version + 1
            manifest = json.dumps({"version": version, **txn.content()})
            self.files.create_text(f"_manifests/{version:010d}.json", manifest)

    def superseded(self) -> list[str]:
        """List the folders and files orphaned by overwrites or failed jobs. Call only while no job is writing."""
        orphaned_paths = []
        for name, entry in self.latest().tables.items():
            pattern = "/".join(
                [name, "batch=*", *[f"{column}=*" for column in entry.partition_by]]
            )
            active_paths = {f"{name}/{folder}" for folder in entry.folders}
            active_parents = set(map(dirname, active_paths))
            for leaf in self.files.glob(pattern):
                paths = (
                    self.files.glob(f"{leaf}/part-*")
                    if leaf in active_parents
                    else [leaf]
                )
                orphaned_paths += [
                    self.files.path(path) for path in paths if path not in active_paths
                ]
        return orphaned_paths


def _path_column(partition_columns: Sequence[str]) -> Column:
    return F.concat_ws(
        "/",
        *[
            F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
            for name in partition_columns
        ],
    )
