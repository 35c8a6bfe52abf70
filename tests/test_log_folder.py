"""Test listing and reading log files on disk."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from decklens.operators.joins import Lookup
from decklens.sources import logs
from decklens.sources.logs import LogFolder
from tests.support import assert_same_rows, collect_rows, write_log

PATHS = [
    "notes.txt",
    "2024/01/_under",
    "2024/01/.dot",
    "2024/01/a b:c*%20.gz",
    "2024/01/old/deep/er/01",
    "2024/x",
]


def test_listing_finds_all_files_recursively(spark, tmp_path):
    files = {path: write_log(tmp_path, path, "line") for path in PATHS}
    files["2024/02/empty"] = write_log(tmp_path, "2024/02/empty")
    (tmp_path / "2025/01").mkdir(parents=True)
    os.utime(files["notes.txt"], ns=(0, 1_700_000_000_123_456_789))
    expected = [
        (path, file.stat().st_size, file.stat().st_mtime_ns)
        for path, file in files.items()
    ]
    for root in (tmp_path, f"{tmp_path.as_uri()}/"):
        assert_same_rows(LogFolder(spark, root).listing(), expected)


def test_listing_deduplicates_overlapping_paths(spark, tmp_path):
    for path in PATHS:
        write_log(tmp_path, path, "line")
    listing_df = LogFolder(spark, tmp_path).listing(
        [tmp_path / "notes.txt", "notes.txt", "2024/01/old", PATHS[4]]
    )
    assert sorted(row.file_path for row in listing_df.collect()) == [
        PATHS[4],
        "notes.txt",
    ]


def test_missing_root_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LogFolder(spark, tmp_path / "nowhere").listing()


@pytest.fixture
def split_at(spark):
    yield lambda max_bytes: spark.conf.set(
        "spark.sql.files.maxPartitionBytes", max_bytes
    )
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_lines_and_numbering_do_not_depend_on_split_size_or_file_name(
    spark, tmp_path, split_at, split_bytes
):
    # Synthetic content with invalid UTF-8 and every line ending style. One file starts with a byte-order mark.
    lines = [
        b"first",
        b"",
        b"x" * 10,
        b"\xff\x00",
        b"dos",
        b"mac",
        b"",
        b"\xef\xbb\xbfunfinished",
    ]
    endings = [b"\n", b"\n", b"\n", b"\n", b"\r\n", b"\r", b"\r\n", b""]
    files = dict.fromkeys([*PATHS, "2024/01/x", "2024/01/x.gz"], lines) | {
        "marked": [b"\xef\xbb\xbf", *lines[1:]]
    }
    for path, file_lines in files.items():
        write_log(tmp_path, path).write_bytes(
            b"".join(line + ending for line, ending in zip(file_lines, endings))
        )
    split_at(split_bytes)
    folder = LogFolder(spark, tmp_path)
    expected = [
        (path, n, line)
        for path, file_lines in files.items()
        for n, line in enumerate(file_lines, 1)
    ]
    assert_same_rows(folder.lines(Lookup(folder.listing(), "file_path")), expected)


def test_typical_files_are_read_without_python_fallback(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "_file_lines", None)
    for path in ("2024/01/01", "2024/01/02", "2024/01/old=1/02"):
        write_log(tmp_path / "a+b [1] 5%", path, "one", "two")
    folder = LogFolder(spark, (tmp_path / "a+b [1] 5%").as_uri())
    lines_df = folder.lines(Lookup(folder.listing(["2024/01/02"]), "file_path"))
    assert_same_rows(lines_df, [("2024/01/02", 1, b"one"), ("2024/01/02", 2, b"two")])


def test_growing_file_is_read_up_to_listed_size(spark, tmp_path):
    write_log(tmp_path, "2024/01/01", "one", "two")
    folder = LogFolder(spark, tmp_path)
    listed_files = Lookup(folder.listing(), "file_path")
    write_log(tmp_path, "2024/01/01", "one", "two", "three")
    assert sorted(line for _, _, line in collect_rows(folder.lines(listed_files))) == [
        b"one",
        b"two",
    ]


def test_skewed_files_are_balanced_across_partitions_without_mixing_months(
    spark, tmp_path, split_at
):
    write_log(tmp_path, "2024/01/long", *["x" * 999] * 20_000)
    for day in range(60):
        write_log(tmp_path, f"2024/0{day % 3 + 1}/{day}", "short")
    split_at(2_000_000)
    folder = LogFolder(spark, tmp_path)
    lines_df = folder.lines(Lookup(folder.listing(), "file_path"))
    row_counts = Counter(
        collect_rows(
            lines_df.select(F.spark_partition_id(), F.substring("file_path", 1, 7))
        )
    )
    assert len({partition_id for partition_id, _ in row_counts}) == len(row_counts)
    assert (
        max(row_counts.values())
        < 2 * row_counts.total() / spark.sparkContext.defaultParallelism
    )


def test_empty_folder_returns_no_lines(spark, tmp_path):
    folder = LogFolder(spark, tmp_path)
    assert folder.lines(Lookup(folder.listing(), "file_path")).count() == 0
