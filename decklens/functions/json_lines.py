"""JSON parsing and validation for raw log lines.

A line is valid if it is exactly one JSON value; `NaN`, `Infinity` and duplicate keys are allowed.
Spark's parsers cannot check this alone because they stop after the first of two concatenated records, so
Python's `json` is authoritative. `parse_strict_object` and `parse_strict_variant` provide a JVM-only
fast path for typical lines.
"""

import json
import math
import re
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StructField, StructType

from decklens.schemas import TEXT, struct_of

BLANK = "blank"
MALFORMED = "broken"
OBJECT = "object"
NOT_OBJECT = "not_object"

PARSE_RESULT_SCHEMA = struct_of(verdict=TEXT, text=TEXT)
LONE_SURROGATE = re.compile("[\ud800-\udfff]")
# Matches tokens that `compact` leaves unchanged: strings without escapes, integers, and decimals with no exponent,
# no redundant zeros and at most 15 digits (so they round-trip through a double).
COMPACT_JSON_PATTERN = (
    r'\A(?:"[^"\\]*+"|[\[\]{}:,]|true|false|null'
    r"|(?:0|-?[1-9]\d*+|-?(?![\d.]{17}|0\.0000)\d++\.(?:0|\d*[1-9]))(?![\d.]))*+\z"
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_strict_object(raw_line: Column, shape: StructType) -> Column:
    """Parse the line as a struct; return null unless it is one standard JSON object matching the `shape` schema.

    The line is wrapped in an array and followed by a sentinel element containing the line's hash.
    The sentinel is parsed as the second element only if the line has no content after its first value.
    """
    text = raw_line.cast("string")
    line_hash = F.xxhash64(raw_line)
    wrapped_json = F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(',{"_seal":'),
        line_hash.cast("string"),
        F.lit("}]}"),
    )
    element_schema = StructType([*shape, StructField("_seal", LongType())])
    parsed = F.from_json(
        F.when(_has_safe_encoding(text), wrapped_json),
        struct_of(pair=ArrayType(element_schema), unparsed=TEXT),
        STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(result: Column) -> Column:
        is_valid = result["unparsed"].isNull() & (
            F.get(result["pair"], 1)["_seal"] == line_hash
        )
        value = F.get(result["pair"], 0)
        return F.when(
            is_valid & value.isNotNull(),
            F.struct(*[value[name].alias(name) for name in shape.names]),
        )

    # Binding the result to a lambda variable keeps the optimiser from parsing once per field access.
    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)


def parse_strict_variant(raw_line: Column) -> Column:
    """Parse the line as a variant; return null unless it is one standard JSON value without duplicate keys.

    Uses the same hash sentinel check as `parse_strict_object`.
    """
    text = raw_line.cast("string")
    line_hash = F.xxhash64(raw_line).cast("string")
    parsed = F.try_parse_json(
        F.when(
            _has_safe_encoding(text),
            F.concat(F.lit("["), text, F.lit(","), line_hash, F.lit("]")),
        )
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "string") == line_hash,
            F.variant_get(pair, "$[0]", "variant"),
        )

    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)


def is_compact(raw_line: Column) -> Column:
    """Check whether the line is valid JSON that is guaranteed to match the output of `compact`."""
    return (
        raw_line.cast("string").rlike(COMPACT_JSON_PATTERN)
        & parse_strict_variant(raw_line).isNotNull()
    )


def parse_json_line(raw_line: Column, render: Callable[[Any], str | None]) -> Column:
    """Parse the line into a struct of its parse status (`verdict`) and, if valid, the `render` output (`text`)."""

    @F.arrow_udf(PARSE_RESULT_SCHEMA)
    def read_json_line(lines: pa.Array) -> pa.Array:
        sys.set_int_max_str_digits(0)
        results = [_parse_and_render(line, render) for line in lines.to_pylist()]
        return pa.array(
            results, pa.struct({"verdict": pa.string(), "text": pa.string()})
        )

    # Marking the UDF non-deterministic blocks predicate pushdown, so each line is parsed only once.
    return read_json_line.asNondeterministic()(raw_line)


def compact(value: Any) -> str:
    """Serialise the value as JSON without whitespace between tokens or unnecessary escapes."""
    return json.dumps(
        value, ensure_ascii=False, check_circular=False, separators=(",", ":")
    )


def conformed_json(shape: StructType, value: Any) -> str:
    """Project the value onto the `shape` schema and serialise it as JSON.

    Scalars become strings. Values that are not the expected array or object become null.
    """
    return compact(_conform_to_schema(value, shape))


def _has_safe_encoding(text: Column) -> Column:
    return F.is_valid_utf8(text) & ~text.contains("\\ud") & ~text.contains("\\uD")


def _conform_to_schema(value: Any, shape: DataType) -> Any:
    if isinstance(shape, StructType):
        if not isinstance(value, dict):
            return None
        return {
            field.name: _conform_to_schema(value.get(field.name), field.dataType)
            for field in shape
        }
    if isinstance(shape, ArrayType):
        return (
            [_conform_to_schema(item, shape.elementType) for item in value]
            if isinstance(value, list)
            else None
        )
    if value is None or isinstance(value, str):
        return value
    return (
        None
        if isinstance(value, float) and not math.isfinite(value)
        else compact(value)
    )


def _parse_and_render(
    raw_line: bytes | None, render: Callable[[Any], str | None]
) -> tuple[str | None, str | None]:
    if raw_line is None:
        return None, None
    text = raw_line.decode("utf-8", "replace")
    if not text or text.isspace():
        return BLANK, None
    try:
        value = json.loads(text)
        if "\\ud" in text or "\\uD" in text:
            value = json.loads(LONE_SURROGATE.sub("\ufffd", compact(value)))
        return OBJECT if isinstance(value, dict) else NOT_OBJECT, render(value)
    except (ValueError, RecursionError):
        return MALFORMED, None
