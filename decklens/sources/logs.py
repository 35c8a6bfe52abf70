"""Raw log sources, backed by either log files or two landing tables."""

import io
import os
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from operator import or_
from pathlib import PurePosixPath
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decklens import schemas
from decklens.operators.joins import Lookup
from decklens.operators.partitioning import over_all_cores
from decklens.operators.scratch import checkpoint
from decklens.schemas import Batches
from decklens.sources.files import Folder
from decklens.sources.landing import read_table

MAX_PUSHED_MONTHS = 36
LINES_PER_BATCH = 2000
FOLDER_ENTRY_SCHEMA = (
    "file_path string, size_bytes bigint, mtime_ns bigint, is_folder boolean"
)
# Paths that Spark does not treat as hidden or as globs, and suffixes that make it skip or decompress a file.
SAFE_PATH_PATTERN = r"\A(\p{Alnum}[\w.-]*/)*\p{Alnum}[\w.-]*\z"
SPECIAL_SUFFIX_PATTERN = r"(?i)\.(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


class LogSource(Protocol):
    """Interface that the cleaning and loading jobs use to read a log folder."""

    def listing(self, paths: Sequence[str] | None = None) -> DataFrame:
        """List `file_path, size_bytes, mtime_ns` for all files recursively, or only for the given paths."""

    def lines(self, files: Lookup) -> DataFrame:
        """Return `file_path, line_no, raw_line` for `files`, which must have `file_path` and `size_bytes`."""


def filter_by_paths(listing_df: DataFrame, paths: Sequence[str] | None) -> DataFrame:
    """Filter the file listing to `paths`, if any are given."""
    return (
        listing_df.where(F.col("file_path").isin(list(paths))) if paths else listing_df
    )


class LandedLogs:
    """Log source backed by the `log_files` and `log_lines` tables of a landing folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._files = read_table(spark, data_dir, "log_files")
        self._lines = read_table(spark, data_dir, "log_lines")

    def listing(self, paths: Sequence[str] | None = None) -> DataFrame:
        return filter_by_paths(self._files, paths)

    def lines(self, files: Lookup) -> DataFrame:
        """Return the files' lines. If they span few months, push down a filter to skip other months' row groups."""
        lines_df, path = self._lines, F.col("file_path")
        months = (
            files.frame.select(F.substring(path, 1, 7))
            .distinct()
            .take(MAX_PUSHED_MONTHS + 1)
        )
        if len(months) <= MAX_PUSHED_MONTHS:
            lines_df = lines_df.where(
                reduce(
                    or_, [path.startswith(month) for (month,) in months], F.lit(False)
                )
            )
        return files.join(
            over_all_cores(lines_df, schemas.LINEAGE_COLUMNS), "left_semi"
        )


class LogFolder:
    """Log source backed by the files under a mounted path or an Arrow-supported file system URI.

    Files are listed in Spark tasks, since the built-in sources skip empty files and names starting with `_` or `.`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if ":/" in str(root) else os.path.abspath(root)
        )
        self._fs, self._base = arrow_fs.FileSystem.from_uri(
            self.root.replace("s3a://", "s3://", 1)
        )

    def listing(self, paths: Sequence[str] | None = None) -> DataFrame:
        """List files without opening them. `paths` may name files or folders under the root."""
        start_paths = {
            str(path).removeprefix(f"{self.root}/").strip("/") for path in paths or [""]
        }
        start_paths = [
            path
            for path in start_paths
            if start_paths.isdisjoint(map(str, PurePosixPath(path).parents))
        ]
        infos = self._fs.get_file_info(
            [f"{self._base}/{path}".rstrip("/") for path in start_paths]
        )
        missing_paths = [
            info.path for info in infos if info.type == arrow_fs.FileType.NotFound
        ]
        if missing_paths:
            raise FileNotFoundError(", ".join(missing_paths))
        entries_df = self.spark.createDataFrame(
            pa.table(_file_infos_to_batch(infos, self._base)), FOLDER_ENTRY_SCHEMA
        )
        # Distribute the year folders, then the month folders, across tasks before listing each month recursively.
        for recursive in (False, False, True):
            repartitioned_df = entries_df.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            )
            entries_df = repartitioned_df.mapInArrow(
                partial(_expand_folders, self._fs, self._base, recursive),
                FOLDER_ENTRY_SCHEMA,
            )
        return entries_df.where(~F.col("is_folder")).drop("is_folder")

    def lines(self, files: Lookup) -> DataFrame:
        """Return the files' raw lines, reading each file once.

        Uses Spark's text source except for files it would misread: those with an unusual name or a byte-order
        mark, and those that have grown since they were listed, which are read only up to their listed size.
        """
        path = F.col("file_path")
        parallelism = self.spark.sparkContext.defaultParallelism
        nonempty_df = (
            files.frame.select(path, "size_bytes")
            .where("size_bytes > 0")
            .repartition(parallelism, path)
        )
        classified_df = nonempty_df.mapInArrow(
            partial(_detect_plain_files, self._fs, self._base),
            "file_path string, size long, plain boolean",
        )
        is_plain = (
            F.col("plain")
            & path.rlike(SAFE_PATH_PATTERN)
            & ~path.rlike(SPECIAL_SUFFIX_PATTERN)
        )
        classified_df = checkpoint(classified_df.withColumn("plain", is_plain))
        fallback_df = classified_df.where("NOT plain").mapInArrow(
            partial(_read_lines, self._fs, self._base), schemas.LOG_LINES_SCHEMA
        )

        by_folder = classified_df.where("plain").groupBy(
            F.regexp_extract(path, "(.*/)?", 0)
        )
        # One scan per folder keeps months in separate partitions, so later writes by month avoid a shuffle.
        scans = [
            self._scan(*row)
            for row in by_folder.agg(
                F.collect_list(F.substring_index(path, "/", -1))
            ).collect()
        ]
        return (
            _add_line_numbers(checkpoint(reduce(DataFrame.union, scans))).union(
                fallback_df
            )
            if scans
            else fallback_df
        )

    def _scan(self, folder: str, file_names: list[str]) -> DataFrame:
        """Read lines from the named files in a folder, with a consecutive `position` within each file `split`."""
        qualified_path = Folder(
            self.spark,
            f"{unquote(self.root) if ':/' in self.root else self.root}/{folder}",
        ).path("")
        escaped_path = re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", qualified_path)
        parent_path = qualified_path.partition(":")[2]
        decoded_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        return (
            # Recursive lookup disables partition discovery for subfolders named like `a=b`.
            self.spark.read.text(escaped_path, recursiveFileLookup=True)
            .where(
                decoded_path.endswith(
                    F.concat(F.lit(parent_path), "_metadata.file_name")
                )
            )
            .where(f"_metadata.file_name IN ({', '.join(map(repr, file_names))})")
            .select(
                F.concat(F.lit(folder), "_metadata.file_name").alias("file_path"),
                F.col("_metadata.file_block_start").alias("split"),
                F.monotonically_increasing_id().alias("position"),
                F.col("value").cast("binary").alias("raw_line"),
            )
        )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    splits_df = lines_df.groupBy("file_path", "split").agg(
        F.max("position").alias("last"), F.count("*").alias("lines")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split")
    ) - F.col("last")
    joined_df = Lookup(
        splits_df.select("file_path", "split", offset.alias("shift")),
        "file_path",
        "split",
    ).join(lines_df)
    return joined_df.select(
        "file_path", (F.col("position") + F.col("shift")).alias("line_no"), "raw_line"
    )


def _file_infos_to_batch(
    infos: Sequence[arrow_fs.FileInfo], base: str
) -> pa.RecordBatch:
    infos = [
        info
        for info in infos
        if info.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory)
    ]
    return pa.record_batch(
        {
            "file_path": pa.array(
                [info.path[len(base) + 1 :] for info in infos], pa.string()
            ),
            "size_bytes": pa.array([info.size for info in infos], pa.int64()),
            "mtime_ns": pa.array([info.mtime_ns for info in infos], pa.int64()),
            "is_folder": pa.array([not info.is_file for info in infos], pa.bool_()),
        }
    )


def _expand_folders(
    fs: arrow_fs.FileSystem, base: str, recursive: bool, batches: Batches
) -> Batches:
    """Yield file entries unchanged and replace each folder entry with its contents."""
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch.filter(batch["is_folder"])["file_path"].to_pylist():
            selector = arrow_fs.FileSelector(
                f"{base}/{folder}".rstrip("/"), True, recursive
            )
            yield _file_infos_to_batch(fs.get_file_info(selector), base)


def _detect_plain_files(
    fs: arrow_fs.FileSystem, base: str, batches: Batches
) -> Batches:
    def is_plain(file_path: str, size_bytes: int) -> bool:
        with fs.open_input_file(f"{base}/{file_path}") as file:
            return file.size() == size_bytes and file.read(len(BOM_UTF8)) != BOM_UTF8

    for batch in batches:
        yield batch.append_column(
            "plain",
            pa.array([is_plain(**file) for file in batch.to_pylist()], pa.bool_()),
        )


def _file_lines(fs: arrow_fs.FileSystem, path: str, size: int) -> Iterator[bytes]:
    with io.BufferedReader(fs.open_input_file(path)) as file:
        while size > 0 and (line := file.readline(size)):
            size -= len(line)
            yield from line.splitlines()


def _read_lines(fs: arrow_fs.FileSystem, base: str, batches: Batches) -> Batches:
    for file in (file for batch in batches for file in batch.to_pylist()):
        numbered_lines = enumerate(
            _file_lines(fs, f"{base}/{file['file_path']}", file["size"]), 1
        )
        while chunk := list(islice(numbered_lines, LINES_PER_BATCH)):
            yield pa.record_batch(
                [pa.repeat(file["file_path"], len(chunk)), *zip(*chunk)],
                schemas.LOG_LINES_SCHEMA.names,
            )
