"""Cleaning job: incrementally maintain a cleaned copy of the log directory. Raw logs are never modified."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from decklens import schemas
from decklens.logs.cleaning import clean_lines, plan_cleaning
from decklens.operators.joins import Lookup, upsert
from decklens.operators.scratch import checkpoint
from decklens.schemas import LINEAGE_COLUMNS, TEXT, struct_of
from decklens.session import with_settings
from decklens.sources.logs import LogSource, filter_by_paths
from decklens.sources.table_folder import Transaction, TableFolder, create_empty_df

log = logging.getLogger(__name__)

# With concurrent output writers, a task may fall back to a sort that does not preserve line order.
ORDERED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "0"}

# One row per source file: listing metadata, output batch folder, and kept and skipped line counts.
STATE_SCHEMA = struct_of(
    file_path=TEXT,
    mtime_ns=LongType(),
    size_bytes=LongType(),
    folder=TEXT,
    kept=LongType(),
    skipped=LongType(),
)


class CleanedLogs(TableFolder):
    """The cleaning job's output directory, which can also serve as the log source for a load.

    `text/batch=<id>/file=<name>/` holds a source file's cleaned text, in line order across its part files.
    The `lines` table holds the kept and rejected lines with their original line numbers. The `state` table
    maps each file to its current batch `folder` in both `text` and `lines`.
    """

    def state(self) -> DataFrame:
        return self.latest().read("state", if_missing=STATE_SCHEMA)

    def kept_lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return `file_path, line_no, clean_line` for all files, or only those in `files_df`."""
        return self._current_lines("clean_line", files_df)

    def rejected_lines(self) -> DataFrame:
        """Return `file_path, line_no, rejected_line`, where `rejected_line` holds the raw bytes."""
        return self._current_lines("rejected_line", None)

    def text_folders(self) -> DataFrame:
        """Return `file_path, text_folder`, locating the current cleaned text of each file that has kept lines."""
        folder = F.concat(
            F.lit(self.files.path("text/")),
            "folder",
            F.lit("/file="),
            _safe_folder_name(F.col("file_path")),
        )
        return (
            self.state()
            .where(F.col("kept") > 0)
            .select("file_path", folder.alias("text_folder"))
        )

    def listing(self, paths: Sequence[str] | None = None) -> DataFrame:
        return filter_by_paths(
            self.state()
            .dropna(subset="folder")
            .select(*schemas.LOG_FILES_SCHEMA.names),
            paths,
        )

    def lines(self, files: Lookup) -> DataFrame:
        return self.kept_lines(files.frame).select(
            *LINEAGE_COLUMNS, F.col("clean_line").cast("binary").alias("raw_line")
        )

    def adopt_state(self, external_state_df: DataFrame) -> None:
        """Import the `file_path, mtime_ns` state of files that were cleaned elsewhere and have no copy here."""
        imported_df = create_empty_df(self.spark, STATE_SCHEMA).unionByName(
            external_state_df, allowMissingColumns=True
        )
        with self.change() as txn:
            txn.replace(
                "state",
                upsert(
                    imported_df,
                    txn.read("state", if_missing=STATE_SCHEMA),
                    ["file_path"],
                ),
            )

    def superseded(self) -> list[str]:
        """Return superseded paths, including `lines` and `text` batches that are no longer current for any file."""
        current_folders = {
            row.folder for row in self.state().select("folder").distinct().collect()
        }
        stale_batches = [
            batch
            for batch in self.files.glob("{lines,text}/batch=*")
            if batch.split("/")[1] not in current_folders
        ]
        return sorted({*super().superseded(), *map(self.files.path, stale_batches)})

    def _current_lines(self, column: str, files_df: DataFrame | None) -> DataFrame:
        snapshot = self.latest()
        if "lines" not in snapshot.tables:
            return clean_lines(
                create_empty_df(self.spark, schemas.LOG_LINES_SCHEMA)
            ).select(*LINEAGE_COLUMNS, column)
        state_df = snapshot.read("state").select("file_path", "folder").dropna()
        if files_df is not None:
            state_df = state_df.join(files_df, "file_path", "left_semi")
        batch_lookup = Lookup(state_df, "file_path", "folder")
        folders = [
            row.folder
            for row in batch_lookup.frame.select("folder").distinct().collect()
        ]
        lines_df = (
            snapshot.scan("lines", folders)
            .select(*LINEAGE_COLUMNS, column, "folder")
            .dropna(subset=column)
        )
        return batch_lookup.join(lines_df, "left_semi").select(*LINEAGE_COLUMNS, column)


@dataclass(frozen=True)
class CleaningResult:
    """`files` holds each listed file's `action` and, if it was cleaned, its `kept` and `skipped` line counts."""

    files: DataFrame

    def totals(self) -> dict[str, int]:
        totals_df = self.files.agg(
            F.sum("kept").alias("kept_lines"),
            F.sum("skipped").alias("skipped_lines"),
            F.count_if(F.col("action") == "unchanged").alias("unchanged_files"),
        )
        return totals_df.fillna(0).first().asDict()


def clean_changed_files(
    source: LogSource, output: CleanedLogs, copy_adopted: bool = False
) -> CleaningResult:
    """Clean files whose modification time differs from the stored state, then update the state.

    Set `copy_adopted` to also clean files that have no copy in `output`, before using it as the source for a load.
    """
    state_df = _try_read_state(output)
    with output.change(afresh=state_df is None) as txn:
        state_df = (
            create_empty_df(output.spark, STATE_SCHEMA)
            if state_df is None
            else state_df
        )
        plan_df = checkpoint(
            plan_cleaning(
                source.listing(),
                state_df.dropna(subset="folder") if copy_adopted else state_df,
            )
        )
        changed_files = Lookup(
            plan_df.where(F.col("action") == "cleaned").drop("action"), "file_path"
        )
        if changed_files.rows:
            updates_df = _write_cleaned_lines(
                txn, changed_files, clean_lines(source.lines(changed_files))
            )
            txn.replace("state", upsert(state_df, updates_df, ["file_path"]))
            state_df = txn.read("state")
    counts_df = state_df.select(
        "file_path", F.lit("cleaned").alias("action"), "kept", "skipped"
    )
    return CleaningResult(
        plan_df.select("file_path", "action").join(
            counts_df, ["file_path", "action"], "left"
        )
    )


def _try_read_state(output: CleanedLogs) -> DataFrame | None:
    try:
        snapshot = output.latest()
        return (
            checkpoint(snapshot.read("state"))
            if "state" in snapshot.tables
            else create_empty_df(output.spark, STATE_SCHEMA)
        )
    except (PySparkException, Py4JJavaError, ValueError):
        log.warning(
            "the state in %s is unreadable; cleaning every file", output.files.root
        )
        return None


def _write_cleaned_lines(
    txn: Transaction, files: Lookup, cleaned_df: DataFrame
) -> DataFrame:
    """Append to the `lines` table, write the kept lines as text, and return the files' new state rows."""
    [folder] = txn.append("lines", cleaned_df)
    lines_df = txn.read("lines", [folder])
    # Partition by line range rather than by file, so a large file is written in parallel as consecutive part files.
    valid_df = lines_df.dropna(subset="clean_line").withColumn(
        "file", _safe_folder_name(F.col("file_path"))
    )
    sorted_df = valid_df.repartitionByRange("file", "line_no").sortWithinPartitions(
        "file", "line_no"
    )
    text_df = with_settings(
        sorted_df.select("file", "clean_line"), ORDERED_WRITE_SETTINGS
    )
    text_df.write.partitionBy("file").text(txn.files.path(f"text/{folder}"))
    counts_df = lines_df.groupBy("file_path").agg(
        F.count_if(F.col("rejected_line").isNull()).alias("kept"),
        F.count("rejected_line").alias("skipped"),
    )
    updates_df = files.frame.join(counts_df, "file_path", "left").fillna(
        0, ["kept", "skipped"]
    )
    return updates_df.withColumn("folder", F.lit(folder)).select(*STATE_SCHEMA.names)


def _safe_folder_name(path: Column) -> Column:
    """Build a filesystem-safe folder name from the path's suffix (for readability) and hash (for uniqueness)."""
    return F.concat_ws(
        "-", F.regexp_replace(F.right(path, F.lit(60)), r"[^\w.-]", "-"), F.md5(path)
    )
