"""Test the raw log queries against a line-by-line reference implementation."""

import json
from collections import Counter
from itertools import groupby

import pytest

from decklens.logs import queries as logs
from decklens.plans import queries as plans
from decklens.sources.landing import read_table
from decklens.streaming import queries as streaming
from decklens.warehouse.tables import flatten_runs
from tests.plain_logs import ReferenceLogs, is_day_file, month_of, split_pack_list
from tests.support import assert_same_rows, read_landing, collect_rows

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


@pytest.fixture
def plain(data_dir):
    return ReferenceLogs(data_dir)


def expected_stored_counts(runs):
    return len(runs), sum(run.won for run in runs), sum(len(run.deck) for run in runs)


def expected_table_counts(runs):
    counts = Counter()
    for run in runs:
        counts.update(
            {(table, *run.month): count for table, count in run.table_rows().items()}
        )
    return counts


def test_clean_logs(spark, data_dir, plain):
    expected = [
        (
            path,
            line_no,
            output_line_no,
            json.dumps(value, ensure_ascii=False, separators=(",", ":")),
        )
        for _, lines in groupby(plain.kept, lambda line: line[0])
        for output_line_no, (path, line_no, value) in enumerate(lines, 1)
    ]
    assert_same_rows(plans.clean_logs(spark, data_dir), expected)


def test_clean_audit(spark, data_dir, plain):
    expected = [
        (path, plain.kept_counts[path], plain.skipped_counts[path])
        for path in plain.files
    ]
    total = (None, plain.kept_counts.total(), plain.skipped_counts.total())
    assert_same_rows(logs.clean_audit(spark, data_dir), [*expected, total])


def test_incremental_clean(spark, data_dir, plain):
    state = {
        row["file_path"]: row["mtime_ns"]
        for row in read_landing(data_dir, "cleaner_state")
    }
    expected = [
        (
            (path, "unchanged", None, None)
            if state.get(path) == file["mtime_ns"]
            else (path, "cleaned", plain.kept_counts[path], plain.skipped_counts[path])
        )
        for path, file in plain.files.items()
    ]
    assert_same_rows(plans.incremental_clean(spark, data_dir), expected)


def test_parse_run_logs(spark, data_dir, plain):
    assert_same_rows(
        logs.parse_run_logs(spark, data_dir), [run.flat() for run in plain.runs]
    )


def test_rows_of_changed_files(spark, data_dir, plain):
    pending = plain.due()
    assert_same_rows(
        logs.rows_of_changed_files(spark, data_dir),
        [r.flat() for r in plain.runs if r.path in pending],
    )


def test_log_schema_drift(spark, data_dir, plain):
    lines_per_month = Counter(run.month for run in plain.runs)
    counts = Counter()
    for run in plain.runs:
        fields = [
            *run.sent.items(),
            *[(f"event.{key}", value) for key, value in run.event.items()],
        ]
        counts.update(
            {
                (*run.month, key, JSON_TYPES.get(type(value), "number"))
                for key, value in fields
            }
        )
    expected = [
        (*key, count, count / lines_per_month[key[:2]]) for key, count in counts.items()
    ]
    assert_same_rows(logs.log_schema_drift(spark, data_dir), expected)


def test_load_warehouse(spark, data_dir, plain):
    expected = [
        (*key, count)
        for key, count in expected_table_counts(plain.runs).items()
        if count
    ]
    assert_same_rows(plans.load_warehouse(spark, data_dir), expected)


def test_stream_load(spark, data_dir, plain):
    counts = expected_table_counts(plain.runs)
    expected = {
        (*run.month, *[counts[table, *run.month] for table in run.table_rows()])
        for run in plain.runs
    }
    assert_same_rows(streaming.stream_load(spark, data_dir), expected)


def test_incremental_load(spark, data_dir, plain):
    pending = plain.due()
    added = [run for run in plain.runs if run.path in pending]
    after = plain.history() + added
    files = Counter(map(month_of, pending))
    runs_added = Counter(r.month for r in added)
    expected = [
        (
            *month,
            files[month],
            runs_added[month],
            *expected_stored_counts([run for run in after if run.month == month]),
        )
        for month in {run.month for run in after} | set(files)
    ]
    assert_same_rows(plans.incremental_load(spark, data_dir), expected)


def test_replace_changed_files(spark, data_dir, plain):
    pending = plain.due()
    before = Counter(run.path for run in plain.history())
    after = plain.after_replacing()
    actions = dict.fromkeys(before, "kept") | {
        path: "replaced" if path in before else "added" for path in pending
    }
    expected = [
        (
            path,
            action,
            before[path],
            *expected_stored_counts([run for run in after if run.path == path]),
        )
        for path, action in actions.items()
    ]
    assert_same_rows(plans.replace_changed_files(spark, data_dir), expected)


def test_plain_tables(spark, data_dir, plain):
    expected = [
        (*key, count)
        for key, count in expected_table_counts(plain.after_replacing()).items()
        if count
    ]
    assert_same_rows(plans.plain_tables(spark, data_dir), expected)


def test_reconcile_warehouse(spark, data_dir, plain):
    history = collect_rows(flatten_runs(read_table(spark, data_dir, "run_records")))
    datasets = (history, [run.flat() for run in plain.runs])
    pending = plain.due()

    def reconcile_file(path):
        # Exclude the pack list and choice counts, which the runs table does not store.
        stored, logged = (
            Counter(run[2:10] + run[11:-2] for run in runs if run[0] == path)
            for runs in datasets
        )
        if path not in plain.files:
            return path, "gone", stored.total(), None, None, None
        status = (
            "equal" if stored == logged else "pending" if path in pending else "drifted"
        )
        return (
            path,
            status,
            stored.total(),
            logged.total(),
            (logged - stored).total(),
            (stored - logged).total(),
        )

    ingested_paths = [
        row["file_path"] for row in read_landing(data_dir, "ingested_files")
    ]
    paths = filter(
        is_day_file, {*plain.files, *ingested_paths, *(run[0] for run in history)}
    )
    assert_same_rows(
        plans.reconcile_warehouse(spark, data_dir), map(reconcile_file, paths)
    )


def test_refresh_card_totals(spark, data_dir, plain):
    offers = [
        ((*run.month, card), picked)
        for run in plain.after_replacing()
        for card, picked in run.offers()
    ]
    offer_counts = Counter(key for key, _ in offers if key[2] is not None)
    pick_counts = Counter(key for key, picked in offers if picked)
    refreshed_months = set(map(month_of, plain.due()))
    expected = [
        (*key, pick_counts[key], offer_counts[key], key[:2] in refreshed_months)
        for key in offer_counts
    ]
    assert_same_rows(plans.refresh_card_totals(spark, data_dir), expected)


def test_logs_to_reports(spark, data_dir, plain):
    outcomes = {}
    runs_with_id = [run for run in plain.runs if run.event.get("play_id") is not None]
    for run in runs_with_id:
        matches = [
            other.won
            for other in runs_with_id
            if other.event["play_id"] == run.event["play_id"]
        ]
        for pack in split_pack_list(run.event.get("currentPacks")):
            outcomes.setdefault(pack, []).extend(matches)
    ranked = sorted(
        (-sum(wins) / len(wins), pack, sum(wins), len(wins))
        for pack, wins in outcomes.items()
    )
    expected = [
        (
            row_no,
            (
                pack[: pack.rfind("Pack")].replace("mod:", "")
                if "Pack" in pack
                else pack.replace("mod:", "")
            ),
        )
        + (wins, total, f"{wins / total * 100:.2f}")
        for row_no, (_, pack, wins, total) in enumerate(ranked, 1)
    ]
    assert collect_rows(plans.logs_to_reports(spark, data_dir)) == expected
