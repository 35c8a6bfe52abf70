"""Publishing job: maintain the current version of each report, plus a summary, in a report folder."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from decklens.insights import views
from decklens.insights.rates import pack_level_outcomes, resolve_kind
from decklens.insights.reports import Report, ReportInputs, select_reports
from decklens.operators.concurrency import map_concurrently
from decklens.schemas import TEXT, struct_of
from decklens.sources.table_folder import Snapshot, TableFolder, create_empty_df

SUMMARY = "summary"
SUMMARY_SCHEMA = struct_of(title=TEXT, description=TEXT, row_count=LongType())
PREVIEW_SCHEMA = struct_of(
    title=TEXT, row_no=LongType(), line=TEXT, total_rows=LongType()
)
PIVOT = "win_by_asc_and_pack"
PIVOT_MARKS = "pivot_marks"
PACK_OUTCOME_KINDS = {"pack_win", PIVOT}


class ReportFolder(TableFolder):
    """Published reports, stored as one table per kind with the title, description and headers in the manifest."""

    def captions(self) -> dict[str, dict]:
        """Return the `title`, `description` and `headers` of each published report, keyed by kind."""
        return get_captions(self.latest())

    def report(self, kind: str) -> DataFrame:
        """Read a published report, sorted by row number."""
        return self.read(resolve_kind(kind)).coalesce(1).sortWithinPartitions("row_no")

    def cells(self) -> DataFrame:
        """Return the union of all published reports with the columns `title`, `row_no` and `cells`."""
        snapshot = self.latest()
        cell_dfs = [
            views.to_report_cells(caption["title"], snapshot.read(kind))
            for kind, caption in get_captions(snapshot).items()
        ]
        if not cell_dfs:
            raise FileNotFoundError(f"no reports in {self.files.root}")
        return reduce(DataFrame.unionByName, cell_dfs)

    def as_sheet(
        self, kind: str, all_packs: bool = False, marks: bool = False
    ) -> DataFrame:
        """Read a published report with its display headers as column names.

        Packs from other namespaces are excluded unless `all_packs` is set. With `marks`, the pivot report shows
        whether each level's win rate is above or below the pack's overall rate.
        """
        if marks and kind != PIVOT:
            raise ValueError(f"only {PIVOT} has marks")
        df = self.read(PIVOT_MARKS).orderBy("row_no") if marks else self.report(kind)
        df = df if all_packs else views.filter_own_packs(df)
        return df.drop("row_no").toDF(*self.captions()[resolve_kind(kind)]["headers"])


def publish_reports(
    inputs: ReportInputs, folder: ReportFolder, kinds: Iterable[str] | None = None
) -> None:
    """Compute the given report kinds (all eight by default) and atomically replace their previous versions."""
    reports = select_reports(kinds)

    def write_report(report: Report, df: DataFrame) -> None:
        txn.replace(report.kind, df)
        if report.kind == PIVOT:
            txn.replace(PIVOT_MARKS, views.marks(txn.read(PIVOT)))

    with folder.change() as txn:
        _map_reports(inputs, reports, write_report)
        txn.notes["reports"] = get_captions(txn) | {
            report.kind: {
                "title": report.title,
                "description": report.description,
                "headers": report.headers,
            }
            for report in reports
        }


def preview_reports(
    inputs: ReportInputs, kinds: Iterable[str] | None = None
) -> DataFrame:
    """Return each report's first rows and row count as a dry run of `publish_reports`. Nothing is written."""
    previews = _map_reports(
        inputs,
        select_reports(kinds),
        lambda report, df: views.preview_report(report.title, df).toArrow(),
    )
    # Combine the chunks, or Spark would stop reading at the empty chunk produced by an empty report.
    arrow_table = pa.concat_tables(previews, promote_options="default").combine_chunks()
    return inputs.spark.createDataFrame(
        arrow_table if len(arrow_table) else [], PREVIEW_SCHEMA
    )


def format_preview(inputs: ReportInputs, kinds: list[str] | None = None) -> str:
    """Format the preview for a terminal, with the row count and headers of every report, including empty ones."""
    rows = sorted(preview_reports(inputs, kinds).collect())
    sections = []
    for report in select_reports(kinds):
        preview_rows = [row for row in rows if row.title == report.title]
        total_rows = preview_rows[0].total_rows if preview_rows else 0
        heading = f"{report.title} ({len(preview_rows)} of {total_rows} rows)"
        sections.append(
            "\n".join(
                [
                    heading,
                    ", ".join(report.headers),
                    *[row.line for row in preview_rows],
                ]
            )
        )
    return "\n\n".join(sections)


def publish_summary(
    folder: ReportFolder, updated_at: datetime | None = None, dry_run: bool = False
) -> DataFrame:
    """Overwrite the summary with the title, description and row count of each published report."""
    timestamp = (updated_at or datetime.now(UTC)).strftime("%Y/%m/%d %H:%M")
    with folder.change() as txn:
        entries = [
            txn.read(kind).select(
                F.lit(caption["title"]), F.lit(caption["description"]), F.count("*")
            )
            for kind, caption in get_captions(txn).items()
        ]
        summary_df = reduce(
            DataFrame.union, entries, create_empty_df(folder.spark, SUMMARY_SCHEMA)
        )
        summary_df = summary_df.withColumn("last_updated", F.lit(timestamp))
        if dry_run:
            return summary_df
        txn.replace(SUMMARY, summary_df.coalesce(1))
    return folder.read(SUMMARY)


def get_captions(snapshot: Snapshot) -> dict[str, dict]:
    """Return the captions stored in a report folder snapshot, keyed by report kind."""
    return snapshot.notes.get("reports", {})


def _map_reports(
    inputs: ReportInputs,
    reports: list[Report],
    func: Callable[[Report, DataFrame], object],
) -> list:
    """Build the reports concurrently and apply `func` to each. The two pack outcome reports share a cached join."""
    has_shared_join = PACK_OUTCOME_KINDS <= {report.kind for report in reports}
    cached_outcomes = (
        pack_level_outcomes(inputs.tables).persist() if has_shared_join else None
    )
    inputs = replace(inputs, pack_level_outcomes=cached_outcomes)
    try:
        return map_concurrently(
            inputs.spark, lambda report: func(report, report.build(inputs)), reports
        )
    finally:
        if cached_outcomes is not None:
            cached_outcomes.unpersist()
