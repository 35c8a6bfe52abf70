"""Type conversions for JSON scalars read as strings. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"

# Epoch second bounds for the years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double. Validate it first because Java also accepts `7f` and `0x1p3`."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a decimal string as a 32-bit integer, rounding half to even."""
    return F.rint(to_number(text)).try_cast("int")


def to_boolean(text: Column) -> Column:
    """Parse `true` or `false`, whether it was a boolean or a string in the source JSON."""
    return F.when(text == "true", True).when(text == "false", False)


def to_epoch_time(text: Column) -> Column:
    """Parse epoch seconds, returning null outside the supported timestamp range."""
    seconds = to_number(text)
    return F.when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
