"""Classify log lines as valid or malformed, and rewrite the valid ones as compact JSON."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from decklens.functions.json_lines import (
    BLANK,
    MALFORMED,
    OBJECT,
    compact,
    is_compact,
    parse_strict_object,
    parse_json_line,
)
from decklens.functions.paths import is_temp_file
from decklens.functions.statistics import sum_columns
from decklens.operators.ordering import renumber_rows


def exclude_temp_files(df: DataFrame) -> DataFrame:
    """Drop rows from temporary files left behind by an interrupted in-place cleaning."""
    return df.where(~is_temp_file(F.col("file_path")))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with `clean_line` if it is valid or the unmodified `rejected_line` if not.

    Only lines that need rewriting or rejecting are parsed in Python.
    """
    raw_line = F.col("raw_line")
    parse_status = F.col("reading.verdict")
    return (
        exclude_temp_files(lines)
        .withColumn(
            "reading", parse_json_line(F.when(~is_compact(raw_line), raw_line), compact)
        )
        .where(~parse_status.eqNullSafe(BLANK))
        .select(
            "file_path",
            "line_no",
            F.when(parse_status.isNull(), raw_line.cast("string"))
            .otherwise(F.col("reading.text"))
            .alias("clean_line"),
            F.when(parse_status == MALFORMED, raw_line).alias("rejected_line"),
        )
    )


def number_clean_lines(valid_lines: DataFrame) -> DataFrame:
    """Add `clean_line_no`, the line number of each valid line in its cleaned file."""
    numbered = renumber_rows(valid_lines, "file_path", "line_no", "clean_line_no")
    return numbered.select("file_path", "line_no", "clean_line_no", "clean_line")


def audit_lines(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines that cleaning would keep and skip per file, plus a grand total row with a null path."""
    fallback_line = F.when(
        parse_strict_object(F.col("raw_line"), StructType()).isNull(), F.col("raw_line")
    )
    parse_status = F.coalesce("reading.verdict", F.lit(OBJECT))
    counts = (
        exclude_temp_files(lines)
        .select(
            "file_path",
            parse_json_line(fallback_line, lambda value: None).alias("reading"),
        )
        .where(parse_status != BLANK)
        .groupBy("file_path")
        .agg(
            F.count_if(parse_status != MALFORMED).alias("kept"),
            F.count_if(parse_status == MALFORMED).alias("skipped"),
        )
    )
    # Add rows with null counts so that empty files appear, and the total appears even when there are no files.
    total_row = listing.sparkSession.range(1).select(F.lit(None).cast("string"))
    all_counts = counts.unionByName(
        exclude_temp_files(listing).select("file_path").union(total_row),
        allowMissingColumns=True,
    )
    rollup_rows = all_counts.withColumn(
        "file_path", F.explode(F.array("file_path", F.lit(None)))
    )
    return (
        rollup_rows.groupBy("file_path").agg(*sum_columns("kept", "skipped")).fillna(0)
    )


def plan_cleaning(listing: DataFrame, state: DataFrame) -> DataFrame:
    """Add an `action` to the listing: `unchanged` if the file's mtime exactly matches the state, else `cleaned`."""
    cleaned_files = state.select(
        "file_path", "mtime_ns", F.lit("unchanged").alias("action")
    )
    planned = exclude_temp_files(listing).join(
        cleaned_files, ["file_path", "mtime_ns"], "left"
    )
    return planned.fillna({"action": "cleaned"})
