"""Derived views that filter or reshape a report without modifying it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.labels import format_percent
from decklens.insights.rates import LEVELS

PREVIEW_ROWS = 10


def filter_own_packs(report: DataFrame) -> DataFrame:
    """Drop rows whose pack label still has a namespace. Reports without a `pack` column are returned unchanged."""
    if "pack" not in report.columns:
        return report
    return report.where(F.col("pack").isNull() | ~F.col("pack").contains(":"))


def to_report_cells(title: str, report: DataFrame) -> DataFrame:
    """Convert a report to the common `title, row_no, cells` schema."""
    cells = F.array(
        *[F.col(name).cast("string") for name in report.columns if name != "row_no"]
    )
    return report.select(F.lit(title).alias("title"), "row_no", cells.alias("cells"))


def preview_report(
    title: str, report: DataFrame, max_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `max_rows` rows, each as one `line` of text, with the full report's `total_rows`."""
    lines = to_report_cells(title, report).select(
        "title",
        "row_no",
        F.array_join("cells", ", ", "None").alias("line"),
        F.count("*").over(Window.partitionBy()).alias("total_rows"),
    )
    return lines.where(F.col("row_no") <= max_rows)


def compare_levels_to_overall(pivot: DataFrame) -> DataFrame:
    """Unpivot to one row per pack and level, flagged as `below` or `above` the pack's overall win rate.

    Percentages are compared after formatting, so values that display as equal are never flagged.
    """
    level_rates = F.array(*[f"a{level}" for level in sorted(LEVELS)])
    unpivoted = pivot.select(
        "pack",
        "overall_win_rate",
        F.posexplode(level_rates).alias("ascension_level", "rate"),
    )
    return unpivoted.select(
        "pack",
        "ascension_level",
        format_percent(F.col("rate")).alias("level_percent"),
        format_percent(F.col("overall_win_rate")).alias("overall_percent"),
    ).withColumn("direction", _compare_percents("level_percent", "overall_percent"))


def marks(pivot_report: DataFrame) -> DataFrame:
    """Replace each level's percentage in the pack-by-level report with `below`, `above` or null."""
    return pivot_report.withColumns(
        {
            f"a{level}": _compare_percents(f"a{level}", "overall_win_rate")
            for level in LEVELS
        }
    )


def _compare_percents(level_column: str, overall_column: str) -> Column:
    level = F.col(level_column).try_cast("double")
    overall = F.col(overall_column).try_cast("double")
    return F.when(level < overall, "below").when(level > overall, "above")
