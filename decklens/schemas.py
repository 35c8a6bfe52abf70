"""Explicit schemas for the logs and landing tables, so that types never depend on schema inference."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Input and output type of a function passed to `mapInArrow`.
Batches = Iterator[pa.RecordBatch]


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TEXT = StringType()
TEXTS = ArrayType(TEXT)
CHOICES_TYPE = ArrayType(struct_of(picked=TEXT, not_picked=TEXTS))

# Columns that identify a log line and the record and table rows derived from it.
LINEAGE_COLUMNS = ("file_path", "line_no")
MONTH_COLUMNS = ("year", "month")

# Raw record as sent by clients. Scalars are read as strings because clients send both 7 and "7".
RAW_RECORD_SCHEMA = struct_of(
    time=TEXT,
    host=TEXT,
    event=struct_of(
        play_id=TEXT,
        victory=TEXT,
        ascension_level=TEXT,
        character_chosen=TEXT,
        currentPacks=TEXT,
        pmversion=TEXT,
        pickedHat=TEXT,
        enabledExpansionPacks=TEXT,
        playtime=TEXT,
        floor_reached=TEXT,
        killed_by=TEXT,
        packChoices=CHOICES_TYPE,
        card_choices=CHOICES_TYPE,
        master_deck=TEXTS,
    ),
)

RUN_RECORDS_SCHEMA = struct_of(
    file_path=TEXT,
    line_no=LongType(),
    epoch_time=DoubleType(),
    host=TEXT,
    event=struct_of(
        play_id=TEXT,
        victory=BooleanType(),
        ascension_level=IntegerType(),
        character_chosen=TEXT,
        current_packs=TEXT,
        pmversion=TEXT,
        picked_hat=TEXT,
        enabled_expansion_packs=BooleanType(),
        playtime=IntegerType(),
        floor_reached=IntegerType(),
        killed_by=TEXT,
        pack_choices=CHOICES_TYPE,
        card_choices=CHOICES_TYPE,
        master_deck=TEXTS,
    ),
)

LOG_LINES_SCHEMA = struct_of(file_path=TEXT, line_no=LongType(), raw_line=BinaryType())
LOG_FILES_SCHEMA = struct_of(file_path=TEXT, size_bytes=LongType(), mtime_ns=LongType())
LEDGER_SCHEMA = struct_of(file_path=TEXT, size_bytes=LongType(), mtime_s=LongType())
CLEANER_STATE_SCHEMA = struct_of(file_path=TEXT, mtime_ns=LongType())
MAPPING_FILES_SCHEMA = struct_of(file_name=TEXT, json_text=TEXT)
