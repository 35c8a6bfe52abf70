"""The nightly job, from raw logs to published reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from decklens.insights.reports import ReportInputs, ReportOptions
from decklens.plans.clean import CleanedLogs, CleaningResult, clean_changed_files
from decklens.plans.load import LoadResult, load_logs
from decklens.plans.publish import ReportFolder, publish_reports, publish_summary
from decklens.sources.logs import LogSource
from decklens.warehouse.store import Warehouse


@dataclass(frozen=True)
class NightlyResult:
    """Results of each stage of the nightly job."""

    cleaning: CleaningResult
    load: LoadResult
    summary: DataFrame


def run_nightly(
    source: LogSource,
    catalogue: DataFrame,
    cleaned_logs: CleanedLogs,
    warehouse: Warehouse,
    report_folder: ReportFolder,
    options: ReportOptions = ReportOptions(),
) -> NightlyResult:
    """Clean the changed files, load the cleaned lines, and publish all reports and their summary.

    Each stage derives its pending work from the previous stage's stored output, so a restart skips completed work.
    """
    cleaning_result = clean_changed_files(source, cleaned_logs, copy_adopted=True)
    load_result = load_logs(cleaned_logs, warehouse)
    publish_reports(ReportInputs(warehouse.tables(), catalogue, options), report_folder)
    return NightlyResult(cleaning_result, load_result, publish_summary(report_folder))
