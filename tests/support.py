"""Helpers for building small test inputs and comparing result rows."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from decklens import schemas
from decklens.sources.landing import TABLE_SCHEMAS
from decklens.sources.mappings import build_card_catalogue
from decklens.warehouse.tables import normalise_runs

JANUARY_15 = 1_705_276_800.0
JULY_1 = 1_719_792_000.0
DAY = 86_400


def record(host="h", time=JANUARY_15, path="2024/01/15", **event):
    """Build a run record without a line number; use `add_line_numbers` to assign one."""
    return {"file_path": path, "epoch_time": time, "host": host, "event": event}


def choice(picked, *not_picked):
    return {"picked": picked, "not_picked": list(not_picked)}


def add_line_numbers(records, start=1):
    return [{"line_no": line_no} | row for line_no, row in enumerate(records, start)]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_records_df(spark, records):
    return spark.createDataFrame(
        make_arrow_table("run_records", add_line_numbers(records)) if records else [],
        schemas.RUN_RECORDS_SCHEMA,
    )


def make_runs_df(spark, records, partitions=3):
    return normalise_runs(make_records_df(spark, records).repartition(partitions))


def make_lines_df(spark, lines, path="2024/01/15"):
    rows = [
        (path, line_no, line.encode() if isinstance(line, str) else line)
        for line_no, line in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, schemas.LOG_LINES_SCHEMA)


def make_catalogue_df(spark, pack_cards, rarities=None):
    files = [
        ("packCards.json", json.dumps(pack_cards)),
        ("rarities.json", json.dumps(rarities or {})),
    ]
    return build_card_catalogue(
        spark.createDataFrame(files, schemas.MAPPING_FILES_SCHEMA)
    )


def make_log_line(play_id, **event):
    """Serialise one run as a JSON log line in the client's payload format."""
    defaults = {"currentPacks": "mod:AlphaPack", "master_deck": ["mod:Bolt"]}
    default_choices = {
        "packChoices": [choice("mod:AlphaPack")],
        "card_choices": [choice("mod:Bolt", "mod:Ward")],
    }
    return json.dumps(
        {
            "time": JANUARY_15,
            "host": "h",
            "event": {"play_id": play_id} | defaults | default_choices | event,
        }
    )


def write_log(root: Path, path: str, *lines):
    file = root / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(
        b"".join(
            (line.encode() if isinstance(line, str) else line) + b"\n" for line in lines
        )
    )
    return file


def write_landing(folder: Path, **tables) -> str:
    """Write the landing tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_landing(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def list_all_files(folder: Path):
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def collect_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples, with timestamps converted to naive UTC."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return [tuple(map(_normalise_value, row)) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_is_close, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
