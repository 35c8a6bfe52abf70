"""Parse the lines of day files into typed run records."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decklens.functions.conversions import to_epoch_time, to_boolean, to_integer
from decklens.functions.json_lines import (
    BLANK,
    OBJECT,
    conformed_json,
    parse_strict_object,
    parse_json_line,
)
from decklens.functions.paths import is_day_file
from decklens.schemas import LINEAGE_COLUMNS, RUN_RECORDS_SCHEMA, RAW_RECORD_SCHEMA


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return one row per non-blank line of a day file, with the run record columns and a `verdict`.

    Lines that are not JSON objects keep their `raw_line` for quarantine. Only the few lines that fail strict
    parsing in the JVM fall back to Python, which either rejects them or conforms them to the schema.
    """
    raw_line = F.col("raw_line")
    strict_record = F.col("plain")
    fallback_result = parse_json_line(
        raw_line, partial(conformed_json, RAW_RECORD_SCHEMA)
    )
    parsed = (
        lines.where(is_day_file(F.col("file_path")))
        .withColumn("plain", parse_strict_object(raw_line, RAW_RECORD_SCHEMA))
        .select(
            *LINEAGE_COLUMNS,
            strict_record,
            F.when(strict_record.isNull(), raw_line).alias("raw_line"),
        )
        .withColumn("reading", fallback_result)
        .withColumns(
            {
                "verdict": F.coalesce("reading.verdict", F.lit(OBJECT)),
                "sent": F.coalesce(
                    strict_record, F.from_json("reading.text", RAW_RECORD_SCHEMA)
                ),
            }
        )
    )
    return parsed.where(F.col("verdict") != BLANK).select(
        *LINEAGE_COLUMNS,
        to_epoch_time(F.col("sent.time")).alias("epoch_time"),
        "sent.host",
        _cast_event(F.col("sent.event")).alias("event"),
        "verdict",
        F.when(F.col("verdict") != OBJECT, raw_line).alias("raw_line"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse lines into run records, dropping malformed lines and non-object JSON values."""
    return (
        parse_lines(lines)
        .where(F.col("verdict") == OBJECT)
        .select(*RUN_RECORDS_SCHEMA.names)
    )


def _cast_event(raw_event: Column) -> Column:
    fields = {
        "play_id": raw_event["play_id"],
        "victory": to_boolean(raw_event["victory"]),
        "ascension_level": to_integer(raw_event["ascension_level"]),
        "character_chosen": raw_event["character_chosen"],
        "current_packs": raw_event["currentPacks"],
        "pmversion": raw_event["pmversion"],
        "picked_hat": raw_event["pickedHat"],
        "enabled_expansion_packs": to_boolean(raw_event["enabledExpansionPacks"]),
        "playtime": to_integer(raw_event["playtime"]),
        "floor_reached": to_integer(raw_event["floor_reached"]),
        "killed_by": raw_event["killed_by"],
        "pack_choices": raw_event["packChoices"],
        "card_choices": raw_event["card_choices"],
        "master_deck": raw_event["master_deck"],
    }
    return F.when(
        raw_event.isNotNull(),
        F.struct(*[value.alias(name) for name, value in fields.items()]),
    )
