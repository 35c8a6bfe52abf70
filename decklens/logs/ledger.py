"""Compare a listing of the log folder with the ledger of the files already loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decklens.functions.paths import is_day_file, parse_partition_columns
from decklens.operators.joins import upsert
from decklens.schemas import LEDGER_SCHEMA

# Use integer arithmetic because a double cannot represent a nanosecond timestamp exactly.
MTIME_SECONDS_SQL = "(mtime_ns - pmod(mtime_ns, 1000000000)) div 1000000000"


def to_ledger_entries(listing: DataFrame) -> DataFrame:
    """Convert a file listing to ledger entries: path, size and mtime in whole seconds."""
    return listing.select(
        "file_path", "size_bytes", F.expr(MTIME_SECONDS_SQL).alias("mtime_s")
    )


def find_files_to_load(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return ledger entries for the day files that are new or whose size or mtime has changed."""
    day_files = to_ledger_entries(listing).where(is_day_file(F.col("file_path")))
    return day_files.join(ledger, LEDGER_SCHEMA.names, "left_anti")


def upsert_ledger(ledger: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Upsert the entries of the loaded files into the ledger, keyed by file path."""
    return upsert(ledger, loaded_files, ["file_path"])


def classify_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file in the listing or ledger as `deleted`, `ignored`, `new`, `unchanged` or `changed`."""
    signature = F.struct("size_bytes", "mtime_s")
    joined = (
        to_ledger_entries(listing)
        .select("file_path", signature.alias("listed"))
        .join(
            ledger.select("file_path", signature.alias("recorded")), "file_path", "full"
        )
    )
    listed = F.col("listed")
    recorded = F.col("recorded")
    path = F.col("file_path")
    status = (
        F.when(listed.isNull(), "deleted")
        .when(~is_day_file(path), "ignored")
        .when(recorded.isNull(), "new")
        .when(listed == recorded, "unchanged")
        .otherwise("changed")
    )
    classified = joined.withColumns(
        {"status": status, "shown": F.coalesce(listed, recorded)}
        | parse_partition_columns(F.when(is_day_file(path), path))
    )
    return classified.select("file_path", "status", "year", "month", "shown.*")
