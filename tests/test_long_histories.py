"""Test that no task writes enough partitions to fall back to sorting, however many months the input spans."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from decklens.operators import partitioning
from decklens.plans import queries
from decklens.session import MAX_WRITERS_SETTING
from decklens.sources import logs
from decklens.streaming import ingest
from decklens.streaming.queries import stream_load
from tests.support import (
    assert_same_rows,
    choice,
    make_log_line,
    add_line_numbers,
    record,
    write_landing,
)

MONTHS = [(year, month) for year in range(2020, 2024) for month in (3, 11)]


def day_files(day):
    return [f"{year}/{month:02}/{day}" for year, month in MONTHS]


@pytest.fixture
def history(tmp_path):
    """Two files per month, each with one stored loss. The first now contains a win and a synthetic malformed line."""
    fields = {
        "master_deck": ["mod:Bolt", "mod:Ward"],
        "card_choices": [choice("mod:Ward", "mod:Bolt")],
    }
    lines = (make_log_line("new", victory=True).encode(), b"{broken")
    return write_landing(
        tmp_path,
        run_records=add_line_numbers(
            [
                record(path=path, play_id=path, **fields)
                for path in day_files("01") + day_files("02")
            ]
        ),
        log_files=[
            {"file_path": path, "size_bytes": 1, "mtime_ns": 1}
            for path in day_files("01")
        ],
        log_lines=add_line_numbers(
            [
                {"file_path": path, "raw_line": line}
                for line in lines
                for path in day_files("01")
            ]
        ),
    )


@pytest.fixture
def session(spark, monkeypatch):
    """A session with fewer concurrent writers than months and one task per scan. Writes fail if a task would sort."""
    session = spark.newSession()
    original_partition_by = DataFrameWriter.partitionBy
    session.conf.set(MAX_WRITERS_SETTING, "7")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def partition_by_with_limit_check(writer, *columns):
        if columns:
            task_partitions = [
                tuple(row)
                for row in writer._df.select(F.spark_partition_id(), *columns).collect()
            ]
            task_ids = [task_id for task_id, *_ in set(task_partitions)]
            assert max(map(task_ids.count, task_ids), default=0) < int(
                writer._spark.conf.get(MAX_WRITERS_SETTING)
            )
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", partition_by_with_limit_check)
    for module in (logs, ingest):
        monkeypatch.setattr(module, "over_all_cores", lambda scan, order: scan)
    return session


def test_each_row_is_in_exactly_one_month_range(session):
    paths = [
        (path,)
        for path in (
            *day_files("01"),
            *day_files("01"),
            None,
            "",
            "2021/11",
            "2021/11/a/b",
            "notes.txt",
        )
    ]
    range_dfs = partitioning.split_into_month_ranges(
        session.createDataFrame(paths, "file_path string"), shelves=2
    )
    assert len(range_dfs) == 3
    assert_same_rows([row for df in range_dfs for row in df.collect()], paths)


def test_replaces_files_across_many_months_without_sorting(session, history):
    replaced = [(path, "replaced", 1, 1, 1, 1) for path in day_files("01")]
    unchanged = [(path, "kept", 1, 1, 0, 2) for path in day_files("02")]
    assert_same_rows(
        queries.replace_changed_files(session, history), replaced + unchanged
    )


def test_refreshes_totals_across_many_months_without_sorting(session, history):
    expected = [
        (*month, card, 1, 2, True)
        for month in MONTHS
        for card in ("mod:Bolt", "mod:Ward")
    ]
    totals_df = queries.refresh_card_totals(session, history)
    assert_same_rows(
        totals_df.select("year", "month", "card", "picked", "seen", "refreshed"),
        expected,
    )


def test_backfills_warehouse_across_many_months_without_sorting(session, history):
    expected = [
        (path, *month)
        for day in ("01", "02")
        for path, month in zip(day_files(day), MONTHS)
    ]
    assert_same_rows(
        queries.warehouse_roundtrip(session, history).select(
            "play_id", "year", "month"
        ),
        expected,
    )


def test_copies_warehouse_across_many_months_without_sorting(session, history):
    row_counts = {
        "runs": 2,
        "master_deck": 3,
        "packs_present": 1,
        "pack_choices": 1,
        "cards": 7,
    }
    expected = [
        (table, *month, count)
        for table, count in row_counts.items()
        for month in MONTHS
    ]
    assert_same_rows(queries.plain_tables(session, history), expected)


def test_appends_files_across_many_months_without_sorting(session, history):
    assert_same_rows(
        queries.incremental_load(session, history),
        [(*month, 1, 1, 3, 1, 5) for month in MONTHS],
    )


def test_appends_streamed_lines_across_many_months_without_sorting(session, history):
    assert_same_rows(
        stream_load(session, history), [(*month, 1, 1, 1, 1, 3) for month in MONTHS]
    )


def test_validates_records_across_multiple_years_without_sorting(session, tmp_path):
    session.conf.set(MAX_WRITERS_SETTING, "0")
    paths = [
        f"{year}/{month:02}/01" for month in range(1, 13) for year in range(2021, 2024)
    ]
    valid = {
        "victory": False,
        "ascension_level": 1,
        "current_packs": "mod:AlphaPack",
        "master_deck": ["mod:Bolt"],
    }
    records = add_line_numbers(
        [
            record(path=path, play_id=play_id, **valid)
            for play_id in ("a", None)
            for path in paths
        ]
    )
    violations = [
        (path, line_no, "missing_id", None)
        for line_no, path in enumerate(paths, len(paths) + 1)
    ]
    assert_same_rows(
        queries.validate_runs(session, write_landing(tmp_path, run_records=records)),
        violations,
    )


def test_writes_deduplicated_records_across_many_months_without_sorting(
    session, history
):
    deduplicated_df = queries.dedup_runs(session, history).select("file_path", "copies")
    assert_same_rows(
        deduplicated_df, [(path, 1) for path in day_files("01") + day_files("02")]
    )
