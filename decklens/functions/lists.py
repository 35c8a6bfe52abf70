"""Helpers for array columns where both the array and its elements may be null."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def list_size(values: Column | str) -> Column:
    """Return the number of elements including nulls, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0)).cast("bigint")


def distinct_non_null(values: Column | str) -> Column:
    """Return the distinct non-null elements, or an empty array for null input."""
    return F.array_except(coalesce_to_empty(values), F.array(F.lit(None)))


def options_with_pick_first() -> Column:
    """Return the options of a draft or reward: `picked` (even if null) followed by the `not_picked` values."""
    return F.concat(F.array("picked"), coalesce_to_empty("not_picked"))


def list_sum(numbers: Column | str) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def evaluate_once(value: Column) -> Column:
    """Wrap the expression in a one-row generator so that downstream filters cannot inline and re-evaluate it.

    A plain projection does not prevent this.
    """
    return F.explode(F.array(value))


def collection_literal(value: Any, data_type: str) -> Column:
    """Build a literal from a list or dict, sending it to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
