"""Column expressions for parsing a run's comma-separated pack list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from decklens.functions.lists import coalesce_to_empty

# Matches one comma-delimited entry, excluding leading and trailing Unicode spaces. Tabs are not trimmed.
PACK_ENTRY_PATTERN = r"[^,\p{Zs}](?:[^,]*[^,\p{Zs}])?"


def pack_pieces(pack_list: Column | str) -> Column:
    """Split a pack list into trimmed, non-empty entries, keeping duplicates."""
    return coalesce_to_empty(
        F.regexp_extract_all(pack_list, F.lit(PACK_ENTRY_PATTERN), 0)
    )


def distinct_packs(pack_list: Column | str) -> Column:
    """Return the distinct packs in a pack list."""
    return F.array_distinct(pack_pieces(pack_list))
