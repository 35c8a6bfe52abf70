"""Test that jobs write monthly partitions without sorting, even in an externally configured session."""

import pytest
from pyspark.sql import DataFrameWriter

from decklens.plans import queries
from tests.support import choice, make_log_line, add_line_numbers, record, write_landing

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
EXPECTED_ROW_COUNTS = {
    queries.plain_tables: 38,
    queries.replace_changed_files: 12,
    queries.refresh_card_totals: 24,
    queries.warehouse_roundtrip: 12,
    queries.incremental_load: 12,
    queries.validate_runs: 36,
}


@pytest.fixture
def year_of_runs(tmp_path):
    fields = {
        "master_deck": ["mod:Bolt"],
        "card_choices": [choice("mod:Bolt", "mod:Ward")],
    }
    records = [
        record(path=f"2024/{month:02}/01", play_id=str(month), **fields)
        for month in range(1, 13)
    ]
    return write_landing(
        tmp_path,
        run_records=add_line_numbers(records),
        log_files=[{"file_path": "2024/01/01", "size_bytes": 1, "mtime_ns": 1}],
        log_lines=add_line_numbers(
            [{"file_path": "2024/01/01", "raw_line": make_log_line("new").encode()}]
        ),
    )


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS)
def test_concurrent_writer_limit_covers_a_year_of_partitions(
    spark, year_of_runs, monkeypatch, job
):
    session = spark.newSession()
    writer_limits = []
    original_partition_by = DataFrameWriter.partitionBy
    session.conf.set(MAX_WRITERS_KEY, "0")

    def spy_partition_by(writer, *columns):
        if columns:
            writer_limits.append(int(writer._spark.conf.get(MAX_WRITERS_KEY)))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", spy_partition_by)
    assert job(session, year_of_runs).count() == EXPECTED_ROW_COUNTS[job]
    assert min(writer_limits) >= 2 * 12 and session.conf.get(MAX_WRITERS_KEY) == "0"
