"""Export job: write the published reports to CSV files with stable names that spreadsheets can link to."""

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.operators.concurrency import map_concurrently
from decklens.operators.parameters import collect_parameters
from decklens.plans.publish import (
    PIVOT,
    PIVOT_MARKS,
    SUMMARY,
    ReportFolder,
    get_captions,
)
from decklens.sources.files import Folder

MARKS_SUFFIX = " (marks)"
SUMMARY_CAPTION = {
    "title": "Summary",
    "description": "The published reports",
    "headers": ["Title", "Description", "Rows", "Last Updated"],
}


def export_csv(reports: ReportFolder, export_dir: str) -> None:
    """Write each report's description, headers and rows to `<title>.csv`, overwriting any existing file.

    The pivot's marks and the summary go to separate files. Reports have at most one row per pack, card or level.
    """
    snapshot = reports.latest()
    folder = Folder(reports.spark, export_dir)
    captions = get_captions(snapshot) | {SUMMARY: SUMMARY_CAPTION}
    if PIVOT in captions:
        captions[PIVOT_MARKS] = captions[PIVOT] | {
            "title": captions[PIVOT]["title"] + MARKS_SUFFIX
        }

    def export_report(table: str) -> None:
        caption = captions[table]
        report_df = snapshot.read(table)
        buffer = io.StringIO()
        string_columns = [
            F.col(name).cast("string") for name in report_df.columns if name != "row_no"
        ]
        report_pdf = collect_parameters(
            report_df.coalesce(1)
            .sortWithinPartitions(report_df.columns[0])
            .select(string_columns)
        )
        csv.writer(buffer).writerows(
            [
                [caption["description"]],
                caption["headers"],
                *report_pdf.fillna("").to_numpy(),
            ]
        )
        folder.write_text(f"{caption['title']}.csv", buffer.getvalue())

    map_concurrently(
        reports.spark, export_report, captions.keys() & snapshot.tables.keys()
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read each exported CSV record as `title, record_no, cells, marks`. Only pivot rows have `marks`."""
    folder = Folder(spark, export_dir)
    rows_by_title = {
        name.removesuffix(".csv"): list(
            csv.reader(io.StringIO(folder.read_text(name), newline=""))
        )
        for name in folder.glob("*.csv")
    }
    marks = {
        (title.removesuffix(MARKS_SUFFIX), record_no): [
            mark or None for mark in cells[2:]
        ]
        for title in rows_by_title
        if title.endswith(MARKS_SUFFIX)
        for record_no, cells in enumerate(rows_by_title[title][2:], 3)
    }
    records = [
        (title, record_no, cells, marks.get((title, record_no)))
        for title in rows_by_title
        if not title.endswith(MARKS_SUFFIX)
        for record_no, cells in enumerate(rows_by_title[title], 1)
    ]
    return spark.createDataFrame(
        records,
        "title string, record_no bigint, cells array<string>, marks array<string>",
    )
