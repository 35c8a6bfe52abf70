"""Column expressions for the log directory layout. Paths are relative to the log root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FILE_PATTERN = r"\A[0-9]{4}/[0-9]{2}/[^/]+\z"
TEMP_FILE_SUFFIX = ".cleaning"


def is_temp_file(path: Column) -> Column:
    """Check whether the path is a temporary file left by an interrupted in-place cleaning job."""
    return path.endswith(TEMP_FILE_SUFFIX)


def is_day_file(path: Column) -> Column:
    """Check whether the path matches `YYYY/MM/name` and is not a temporary file. Only these files are loaded."""
    return path.rlike(DAY_FILE_PATTERN) & ~is_temp_file(path)


def parse_partition_columns(path: Column | str = "file_path") -> dict[str, Column]:
    """Derive the `year` and `month` partition columns from a daily log file's path, regardless of event time."""
    return {
        "year": F.substring(path, 1, 4).try_cast("int"),
        "month": F.substring(path, 6, 2).try_cast("int"),
    }
