"""Test that replacing a few daily files does not rewrite or regex-filter the rest of the bootstrapped history."""

import pytest
from pyspark.sql import functions as F

from decklens.functions.paths import is_day_file
from decklens.operators import joins
from decklens.plans import queries
from decklens.plans.load import bootstrap_warehouse, load_logs
from decklens.plans.monthly import CARD_TOTALS, refresh_totals
from decklens.sources.landing import read_table
from decklens.sources.logs import LandedLogs
from decklens.sources.table_folder import Transaction, TableFolder
from decklens.warehouse.store import MONTHLY_TABLES, Warehouse
from tests.support import (
    assert_same_rows,
    choice,
    make_log_line,
    add_line_numbers,
    record,
    write_landing,
)

GONE = "2024/01/01"
CHANGED = "2024/01/02"
UNCHANGED = "2024/01/03"
EXPECTED_TOTALS = [
    (2024, 1, "mod:Gone", 1, 1),
    (2024, 1, "mod:Kept", 1, 1),
    (2024, 1, "mod:Bolt", 1, 1),
    (2024, 1, "mod:Ward", 0, 3),
]


@pytest.fixture
def history(tmp_path):
    """Write landing data for three single-run files in the same month: one deleted, one changed, one unchanged."""
    fields = {
        "current_packs": "mod:AlphaPack",
        "pack_choices": [choice("mod:AlphaPack")],
        "master_deck": ["mod:Bolt"],
    }
    picks = {GONE: "mod:Gone", CHANGED: "mod:Old", UNCHANGED: "mod:Kept"}
    records = [
        record(path=path, card_choices=[choice(card, "mod:Ward")], **fields)
        for path, card in picks.items()
    ]
    return write_landing(
        tmp_path,
        run_records=add_line_numbers(records),
        ingested_files=[
            {"file_path": path, "size_bytes": 1, "mtime_s": 0} for path in picks
        ],
        log_files=[
            {"file_path": CHANGED, "size_bytes": 2, "mtime_ns": 0},
            {"file_path": UNCHANGED, "size_bytes": 1, "mtime_ns": 0},
        ],
        log_lines=add_line_numbers(
            [{"file_path": CHANGED, "raw_line": make_log_line("new").encode()}]
        ),
    )


def test_runs_from_deleted_file_are_written_once(spark, history, monkeypatch):
    written_tables = []
    original_append = Transaction.append

    def spy_append(txn, table, df, *partitions):
        folders = original_append(txn, table, df, *partitions)
        if (
            table in MONTHLY_TABLES
            and not txn.read(table, folders).where(F.col("file_path") == GONE).isEmpty()
        ):
            written_tables.append(table)
        return folders

    monkeypatch.setattr(Transaction, "append", spy_append)
    assert_same_rows(
        queries.refresh_card_totals(spark, history),
        [(*total, True) for total in EXPECTED_TOTALS],
    )
    assert sorted(written_tables) == sorted(MONTHLY_TABLES)


def test_file_missing_at_bootstrap_is_replaced_when_it_reappears(
    spark, history, tmp_path
):
    logs = LandedLogs(spark, history)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    history_dfs = [
        read_table(spark, history, name) for name in ("run_records", "ingested_files")
    ]
    bootstrap_warehouse(warehouse, *history_dfs, logs.listing([UNCHANGED]))
    assert load_logs(logs, warehouse).files_loaded == 1
    refresh_totals(warehouse)
    assert_same_rows(warehouse.read(CARD_TOTALS), EXPECTED_TOTALS)


def test_bitmap_collisions_cause_no_row_loss_or_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "REPEAT_FILTER_WORDS", 1)
    keys = [(str(number % 100),) for number in range(200)] + [(None,)]
    df, lookup_df = (
        spark.createDataFrame(part, "name string") for part in (keys, keys[:20])
    )
    unmatched, candidates = (
        part.collect() for part in joins.split_match_candidates(df, lookup_df, ["name"])
    )
    assert_same_rows(unmatched + candidates, keys)
    assert (
        unmatched
        and set(keys[:20]) <= set(candidates)
        and set(unmatched).isdisjoint(candidates)
    )


def test_file_search_does_not_reapply_lookup_filters(
    spark, tmp_path, monkeypatch, capsys
):
    folder = TableFolder(spark, tmp_path)
    paths_df = folder.store(
        "paths", spark.createDataFrame([(CHANGED,), ("notes.txt",)], "file_path string")
    )
    lookup = joins.Lookup(paths_df.where(is_day_file(F.col("file_path"))), "file_path")
    snapshot = folder.latest()
    original_collect = type(paths_df).collect
    monkeypatch.setattr(
        type(paths_df), "collect", lambda df: df.explain() or original_collect(df)
    )
    assert len(snapshot.files_holding("paths", snapshot.folders("paths"), lookup)) == 1
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "RLIKE" not in plan
