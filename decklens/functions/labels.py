"""Display formatting for ids and rates in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "mod:"
MISSING_LABEL = "N/A"


def card_label(card: Column | str, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """Remove all occurrences of the game's namespace from the id."""
    return F.replace(card, F.lit(namespace), F.lit(""))


def pack_label(pack: Column | str, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """The id cut before its last `Pack`, without the namespace: `mod:PackMulePack` gives `PackMule`."""
    return card_label(F.regexp_replace(pack, r"(?s)\A(.*)Pack.*\z", "$1"), namespace)


def format_percent(rate: Column, missing_label: str = MISSING_LABEL) -> Column:
    """Format a rate from 0 to 1 as a percentage with two decimal places.

    Uses `format_number` because it rounds half to even (1/32 gives `3.12`), unlike `format_string`.
    """
    return F.coalesce(F.format_number(rate * 100, 2), F.lit(missing_label))
