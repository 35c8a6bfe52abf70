"""Tests for streaming queries across multiple micro-batches, failures, restarts and batch replays."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from decklens.plans.load import load_logs
from decklens.sources.files import Folder
from decklens.sources.landing import stream_table
from decklens.sources.logs import LogFolder
from decklens.sources.mappings import read_landed_catalogue
from decklens.sources.table_folder import TableFolder
from decklens.streaming import alerts, ingest, live_rates, queries, runner, sessions
from decklens.warehouse.store import Warehouse
from decklens.warehouse.tables import TABLE_BUILDERS, normalise_runs
from tests.support import (
    DAY,
    JULY_1,
    make_arrow_table,
    assert_same_rows,
    make_log_line,
    add_line_numbers,
    read_landing,
    record,
    collect_rows,
    write_log,
)

TRACKERS = {
    live_rates.LEVEL_WIN_RATES: (
        live_rates.track_level_win_rates,
        queries.stream_win_rate_by_level,
    ),
    live_rates.CARD_PICK_RATES: (
        live_rates.track_card_pick_rates,
        queries.stream_card_pick_report,
    ),
    live_rates.RECENT_PACK_WINS: (
        live_rates.track_recent_pack_wins,
        queries.stream_recent_pack_win,
    ),
    live_rates.DAILY_ADOPTION: (
        live_rates.track_daily_adoption,
        queries.stream_daily_adoption,
    ),
    sessions.PLAY_SESSIONS: (sessions.track_sessions, queries.stream_play_sessions),
}


class FileStreamSource:
    """A streaming source backed by a landing table that receives one Parquet file at a time."""

    def __init__(self, spark, folder, table="run_records"):
        self.table = table
        self.folder = folder / f"{table}.parquet"
        self.folder.mkdir()
        self.stream = stream_table(spark, str(folder), table)

    def deliver(self, rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def output(spark, tmp_path):
    return TableFolder(spark, tmp_path / "output")


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Run a stream that fails after writing a batch but before the checkpoint commit, forcing a replay on restart."""

    def run_until_failure(start_query):
        original_create_text = Folder.create_text

        def create_text_then_fail(*args):
            original_create_text(*args)
            raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "create_text", create_text_then_fail)
            start_query().awaitTermination()

    return run_until_failure


@pytest.mark.parametrize("table", TRACKERS)
def test_output_matches_single_batch_after_late_data_restarts_and_replays(
    spark, landings, inbox, output, stop_at, stop_after_publishing, table
):
    start_tracker, single_batch_query = TRACKERS[table]
    static_inputs = (
        [read_landed_catalogue(spark, landings["odd"])]
        if table == live_rates.CARD_PICK_RATES
        else []
    )
    records = read_landing(landings["odd"], "run_records")

    def start_query():
        return start_tracker(normalise_runs(inbox.stream), *static_inputs, output)

    inbox.deliver(records[0::3])
    stop_after_publishing(start_query)
    inbox.deliver(records[1::3])
    stop_at("manifest", lambda: start_query().awaitTermination())
    inbox.deliver(records[2::3])
    start_query().awaitTermination()
    actual_df = (
        sessions.read_sessions(output)
        if table == sessions.PLAY_SESSIONS
        else output.read(table)
    )
    assert_same_rows(actual_df, single_batch_query(spark, landings["odd"]))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_run_merges_sessions_across_months_without_rewriting_other_partitions(
    inbox, output
):
    def process_batch(*offsets_seconds):
        inbox.deliver(
            add_line_numbers(
                [
                    record(time=JULY_1 + offset, victory=offset == 0)
                    for offset in offsets_seconds
                ]
            )
        )
        sessions.track_sessions(normalise_runs(inbox.stream), output).awaitTermination()
        return [
            (
                (start - datetime(2024, 7, 1)).total_seconds(),
                (end - start).total_seconds(),
                runs,
                wins,
            )
            for _, start, end, runs, wins in sorted(
                collect_rows(sessions.read_sessions(output))
            )
        ]

    may_session = (-50 * DAY, 0, 1, 0)
    assert process_batch(-50 * DAY, -7200, 7200, 14400.5) == [
        may_session,
        (-7200, 0, 1, 0),
        (7200, 0, 1, 0),
        (14400.5, 0, 1, 0),
    ]
    may_folders = output.latest().folders(sessions.PLAY_SESSIONS, ["period=2024-05-01"])
    assert process_batch(0) == [may_session, (-7200, 14400, 3, 1), (14400.5, 0, 1, 0)]
    assert process_batch(14400, 1) == [may_session, (-7200, 21600.5, 6, 1)]
    assert may_folders and may_folders == output.latest().folders(
        sessions.PLAY_SESSIONS, ["period=2024-05-01"]
    )


def test_batch_does_not_rewrite_session_files_of_other_hosts(inbox, output):
    def process_batch(*hosts):
        inbox.deliver(add_line_numbers([record(host) for host in hosts]))
        sessions.track_sessions(normalise_runs(inbox.stream), output).awaitTermination()
        return set(output.read(sessions.PLAY_SESSIONS).inputFiles())

    first_files = process_batch("a")
    second_files = process_batch("b", "c")
    third_files = process_batch("b")
    assert second_files & third_files == first_files
    assert_same_rows(
        sessions.read_sessions(output).select("host", "runs"),
        [("a", 1), ("b", 2), ("c", 1)],
    )


def test_restart_fails_when_checkpoint_is_missing(inbox, output, monkeypatch):
    inbox.deliver(add_line_numbers([record()]))
    sessions.track_sessions(normalise_runs(inbox.stream), output).awaitTermination()
    monkeypatch.setattr(runner, "CHECKPOINTS", "_fresh")
    with pytest.raises(Exception, match="checkpoint is gone"):
        sessions.track_sessions(normalise_runs(inbox.stream), output).awaitTermination()


def test_deduplication_state_persists_across_restarts(spark, landings, inbox, output):
    records = read_landing(landings["odd"], "run_records")
    first_batch_by_id = {}
    for batch_index, batch in enumerate((records[0::2], records[1::2])):
        inbox.deliver(batch)
        ingest.write_deduplicated_runs(inbox.stream, output).awaitTermination()
        for row in batch:
            first_batch_by_id.setdefault(
                (row["event"] or {}).get("play_id"), batch_index
            )

    deduplicated_rows = ingest.read_deduplicated_records(output).toArrow().to_pylist()
    assert sorted(row["event"]["play_id"] for row in deduplicated_rows) == sorted(
        first_batch_by_id.keys() - {None}
    )
    assert all(
        row in records[first_batch_by_id[row["event"]["play_id"]] :: 2]
        for row in deduplicated_rows
    )
    rows_without_id = [
        row for row in records if (row["event"] or {}).get("play_id") is None
    ]
    assert_same_rows(
        ingest.read_deduplicated_records(output, "without_id"),
        make_arrow_table("run_records", rows_without_id),
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_stream_dedup_runs_keeps_one_row_per_play_id(spark, data_dir):
    source_rows = {
        (
            row["event"]["play_id"],
            row["file_path"],
            row["line_no"],
            row["host"],
            bool(row["event"]["victory"]),
        )
        for row in read_landing(data_dir, "run_records")
        if row["event"] and row["event"]["play_id"] is not None
    }
    deduplicated_rows = collect_rows(queries.stream_dedup_runs(spark, data_dir))
    assert set(deduplicated_rows) <= source_rows and sorted(
        row[0] for row in deduplicated_rows
    ) == sorted({row[0] for row in source_rows})


def test_file_stream_ingestion_matches_batch_load(
    spark, tmp_path, stop_after_publishing
):
    stream_warehouse = Warehouse(spark, tmp_path / "streamed")
    batch_warehouse = Warehouse(spark, tmp_path / "batch")
    logs = LogFolder(spark, tmp_path / "my logs")
    # The line with a byte-order mark and the truncated line are synthetic test data.
    write_log(
        tmp_path,
        "my logs/2024/02/a b%20c",
        f"\ufeff{make_log_line('x')}",
        make_log_line("a"),
        '{"cut',
    )
    write_log(tmp_path, "my logs/2024/02/old/01", make_log_line("x"))
    stop_after_publishing(lambda: ingest.ingest_file_stream(logs, stream_warehouse))
    for file_name, play_id in (("01", "b"), ("_16", "c"), (".17", "d")):
        write_log(tmp_path, f"my logs/2019/01/{file_name}", make_log_line(play_id))
    write_log(tmp_path, "my logs/2019/01/01.cleaning", make_log_line("x"))
    ingest.ingest_file_stream(logs, stream_warehouse).awaitTermination()

    load_logs(logs, batch_warehouse)
    assert sorted(row.play_id for row in stream_warehouse.read("runs").collect()) == [
        "a",
        "b",
        "c",
        "d",
    ]
    for table in (*TABLE_BUILDERS, "parsed_lines", "ledger"):
        assert_same_rows(stream_warehouse.read(table), batch_warehouse.read(table))
    assert load_logs(logs, stream_warehouse).files_loaded == 0


def test_line_stream_batch_replay_is_idempotent(spark, tmp_path, stop_after_publishing):
    line_source = FileStreamSource(spark, tmp_path, "log_lines")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for play_id in "ab":
        line_source.deliver(
            [
                {
                    "file_path": f"2024/01/{play_id}",
                    "line_no": 1,
                    "raw_line": make_log_line(play_id).encode(),
                }
            ]
        )
        stop_after_publishing(
            lambda: ingest.ingest_line_stream(line_source.stream, warehouse)
        )
    ingest.ingest_line_stream(line_source.stream, warehouse).awaitTermination()
    assert sorted(row.play_id for row in warehouse.read("runs").collect()) == ["a", "b"]


def test_pack_win_rate_shift_after_release_triggers_one_timely_alert(inbox, output):
    rng, notifications = random.Random(2), []

    def process_batch(days, version, win_rates):
        records = [
            record(
                time=JULY_1 + day * DAY,
                pmversion=version,
                current_packs=pack,
                victory=rng.random() < win_rate,
            )
            for day in days
            for pack, win_rate in list(win_rates.items()) * 20
        ]
        inbox.deliver(
            add_line_numbers(
                [*records, record(time=None, current_packs="Steady"), record()]
            )
        )
        runs_df = normalise_runs(inbox.stream)
        alerts.monitor_balance(
            runs_df,
            output,
            notify=lambda new_alerts_df: notifications.extend(new_alerts_df.collect()),
        ).awaitTermination()

    process_batch(range(-90, 0), "1.0.0", {"Steady": 0.4, "Broken": 0.4})
    inbox.deliver(
        add_line_numbers(
            [
                record(
                    time=JULY_1 - DAY,
                    play_id="resent",
                    current_packs="Steady",
                    victory=True,
                )
            ]
            * 100
        )
    )
    process_batch([], "1.0.0", {})
    assert notifications == []
    # Data for the release's first days arrives last, which moves the start of the alert episode earlier.
    for days in (range(3, 10), range(10, 40), range(3)):
        process_batch(days, "1.1.0", {"Steady": 0.4, "Broken": 0.8})
        assert [
            (alert.pack, alert.direction, alert.pmversion) for alert in notifications
        ] == [("Broken", "up", "1.1.0")]
    assert notifications[0].alert_date - date(2024, 7, 1) < timedelta(days=10)
    [stored_alert] = output.read(alerts.BALANCE_ALERTS).collect()
    assert (
        stored_alert.pack == "Broken"
        and stored_alert.alert_date
        < notifications[0].alert_date
        <= stored_alert.last_date
    )
