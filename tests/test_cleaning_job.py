"""Test the cleaning job against files on disk. The malformed lines are synthetic."""

import os
import random
from pathlib import Path

import pytest

from decklens.plans.clean import CleanedLogs, clean_changed_files
from decklens.plans.nightly import run_nightly
from decklens.plans.publish import ReportFolder
from decklens.sources.logs import LandedLogs, LogFolder
from decklens.warehouse.store import Warehouse
from tests.support import (
    list_all_files,
    assert_same_rows,
    make_catalogue_df,
    write_landing,
    write_log,
)


@pytest.fixture
def logs(tmp_path):
    write_log(tmp_path / "logs", "2024/01/15", '{"a": 1}', "", '{"cut', "[ 2 ]")
    write_log(tmp_path / "logs", "deep/er/still/notes", b"\xff", "3")
    write_log(tmp_path / "logs", "2024/01/15.cleaning", "{}")
    return tmp_path / "logs"


@pytest.fixture
def output(spark, tmp_path):
    return CleanedLogs(spark, tmp_path / "cleaned")


@pytest.fixture
def clean(spark, logs, output):
    return lambda: tuple(
        clean_changed_files(LogFolder(spark, logs), output).totals().values()
    )


@pytest.fixture
def text_parts(output):
    def read_parts(path):
        folder = Path(dict(output.text_folders().collect())[path].removeprefix("file:"))
        return [part.read_text() for part in sorted(folder.glob("part-*"))]

    return read_parts


def test_writes_valid_lines_per_file_and_quarantines_rejected_lines(
    clean, output, text_parts
):
    assert clean() == (3, 2, 0)
    assert "".join(text_parts("2024/01/15")) == '{"a":1}\n[2]\n'
    assert_same_rows(
        output.rejected_lines(),
        [("2024/01/15", 3, b'{"cut'), ("deep/er/still/notes", 1, b"\xff")],
    )


def test_deeply_nested_and_special_character_paths_get_separate_outputs(
    clean, logs, text_parts
):
    paths = ["deep/" * 80 + "x", "a/" * 39 + "aa", "é", "è", "a b=c%d:*"]
    for index, path in enumerate(paths):
        write_log(logs, path, str(index))
    clean()
    assert [text_parts(path) for path in paths] == [
        [f"{index}\n"] for index in range(len(paths))
    ]


def test_rerun_writes_nothing(clean, tmp_path):
    clean()
    files_before = list_all_files(tmp_path)
    assert clean() == (0, 0, 2)
    assert list_all_files(tmp_path) == files_before


def test_change_detection_uses_only_mtime(clean, logs, output):
    clean()
    mtimes = {
        path: (logs / path).stat().st_mtime_ns
        for path in ("2024/01/15", "deep/er/still/notes")
    }
    for (path, mtime), offset in zip(mtimes.items(), (-1, 0)):
        os.utime(write_log(logs, path, "true"), ns=(mtime, mtime + offset))
    assert clean() == (1, 0, 1)
    assert_same_rows(
        output.kept_lines(),
        [("2024/01/15", 1, "true"), ("deep/er/still/notes", 2, "3")],
    )


def test_large_file_is_written_by_multiple_tasks_in_order(
    clean, logs, text_parts, as_if_large
):
    write_log(logs, "2024/02/01", *map(str, range(5000)))
    clean()
    parts = text_parts("2024/02/01")
    assert len(parts) > 4 and "".join(parts).split() == list(map(str, range(5000)))


def test_large_file_landed_out_of_order_is_sorted_by_line_number(
    spark, tmp_path, output, text_parts, as_if_large
):
    line_numbers = random.Random(0).sample(range(1, 3001), 3000)
    lines = [
        {"file_path": "long", "line_no": line_no, "raw_line": b"%d" % line_no}
        for line_no in line_numbers
    ]
    listing = [{"file_path": "long", "size_bytes": 1, "mtime_ns": 1}]
    clean_changed_files(
        LandedLogs(spark, write_landing(tmp_path, log_lines=lines, log_files=listing)),
        output,
    )
    assert "".join(text_parts("long")).split() == list(map(str, sorted(line_numbers)))


@pytest.mark.parametrize("step", ["lines", "state", "manifest"])
def test_interrupted_run_commits_nothing_and_completes_on_restart(
    clean, output, stop_at, step
):
    stop_at(step, clean)
    assert output.kept_lines().count() == output.state().count() == 0
    assert clean() == (3, 2, 0)
    assert output.kept_lines().count() == 3


@pytest.mark.parametrize("damaged", ["state/*/*.parquet", "_manifests/*.json"])
def test_corrupt_state_triggers_full_reprocessing(clean, output, tmp_path, damaged):
    clean()
    for part in (tmp_path / "cleaned").glob(damaged):
        part.write_bytes(b"damaged")
    assert clean() == (3, 2, 0)
    assert output.kept_lines().count() == 3


def test_nightly_job_loads_externally_cleaned_files(
    spark, clean, logs, output, tmp_path
):
    source = LogFolder(spark, logs)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    output.adopt_state(source.listing().drop("size_bytes"))
    assert clean() == (0, 0, 2)
    run_nightly(
        source,
        make_catalogue_df(spark, {}),
        output,
        warehouse,
        ReportFolder(spark, tmp_path / "reports"),
    )
    assert_same_rows(
        warehouse.read("runs").select("file_path", "line_no"), [("2024/01/15", 1)]
    )


def test_batch_is_superseded_only_after_all_its_files_are_replaced(clean, logs, output):
    clean()
    first_batch_path = output.files.path(f"text/{output.state().first().folder}")
    for path, is_superseded in (("2024/01/15", False), ("deep/er/still/notes", True)):
        write_log(logs, path, "true")
        clean()
        assert (first_batch_path in output.superseded()) == is_superseded
