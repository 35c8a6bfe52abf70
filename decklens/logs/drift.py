"""Profile the JSON keys and value types in the logs to detect schema drift: new fields and changed types."""

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.json_lines import compact, parse_strict_variant, parse_json_line
from decklens.functions.lists import evaluate_once, coalesce_to_empty
from decklens.functions.paths import is_day_file, parse_partition_columns
from decklens.schemas import MONTH_COLUMNS

JSON_TYPES = {
    "NoneType": "null",
    "bool": "boolean",
    "int": "number",
    "float": "number",
    "str": "string",
    "list": "array",
    "dict": "object",
}


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return the count and share of objects in the day files by month, field and JSON type.

    Fields are the top-level keys and the keys of `event`. There are few distinct schemas, so lines are counted
    by schema first and only the schemas are exploded. Only lines that fail strict parsing fall back to Python.
    """
    value = F.col("value")
    fallback_line = F.when(F.isnull("value"), F.col("raw_line")).alias("raw_line")
    schema_counts = (
        lines.where(is_day_file(F.col("file_path")))
        .withColumns(parse_partition_columns())
        .withColumn("value", evaluate_once(parse_strict_variant(F.col("raw_line"))))
        .select(
            *MONTH_COLUMNS,
            fallback_line,
            F.concat(
                _extract_field_types(value, ""),
                coalesce_to_empty(_extract_field_types(value, "event.")),
            ).alias("fields"),
        )
        .select(
            *MONTH_COLUMNS,
            "fields",
            parse_json_line(F.col("raw_line"), _serialise_field_types)["text"].alias(
                "text"
            ),
        )
        .groupBy(
            *MONTH_COLUMNS,
            F.coalesce("fields", F.from_json("text", "array<array<string>>")).alias(
                "fields"
            ),
        )
        .count()
    )
    # Append a null sentinel field to every object; its count is the month's total.
    fields = F.array_append(F.array_distinct("fields"), F.lit(None))
    field_counts = (
        schema_counts.withColumn("typed_field", F.explode(fields))
        .groupBy(
            *MONTH_COLUMNS,
            F.get("typed_field", 0).alias("field"),
            F.get("typed_field", 1).alias("json_type"),
        )
        .agg(F.sum("count").alias("line_count"))
    )
    share = F.col("line_count") / F.max("line_count").over(
        Window.partitionBy(*MONTH_COLUMNS)
    )
    return field_counts.withColumn("share", share).where(F.col("field").isNotNull())


def _extract_field_types(line: Column, prefix: str) -> Column:
    """Return `[field, type]` for each key of the object at `prefix` (the root if empty), or null for a non-object."""

    def to_typed_field(entry: Column) -> Column:
        value = entry["value"]
        scalar_type = F.lower(F.schema_of_variant(entry["value"]))
        json_type = (
            F.when(F.is_variant_null(value), "null")
            .when(F.try_variant_get(value, "$", "array<variant>").isNotNull(), "array")
            .when(
                F.try_variant_get(value, "$", "map<string, variant>").isNotNull(),
                "object",
            )
            .when(scalar_type.isin("string", "boolean"), scalar_type)
        )
        return F.array(
            F.concat(F.lit(prefix), entry["key"]), json_type.otherwise("number")
        )

    return F.transform(
        F.map_entries(
            F.try_variant_get(line, f"$.{prefix}"[:-1], "map<string, variant>")
        ),
        to_typed_field,
    )


def _serialise_field_types(value: Any) -> str | None:
    if not isinstance(value, dict):
        return None
    fields = list(value.items())
    if isinstance(value.get("event"), dict):
        fields += [(f"event.{key}", item) for key, item in value["event"].items()]
    return compact(
        sorted((key, JSON_TYPES[type(item).__name__]) for key, item in fields)
    )
