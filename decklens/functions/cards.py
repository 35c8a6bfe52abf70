"""Column expressions for card ids, upgrade levels and reward picks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from decklens.functions.lists import distinct_non_null

# Use `\z` because Java's `$` also matches before a trailing line break.
UPGRADE_SUFFIX_PATTERN = r"\+([0-9]+)\z"

# Sentinel picks that clients send when the player took no card. Only the first is matched case-insensitively.
SKIPPED_REWARD = "SKIP"
TRADED_REWARD = "Singing Bowl"


def card_id(text: Column) -> Column:
    """Strip one trailing `+digits` upgrade suffix. Base and `+1` cards take a fast path that avoids the regex."""
    return (
        F.when(~text.contains("+"), text)
        .when(text.endswith("+1"), F.left(text, F.length(text) - 2))
        .otherwise(F.regexp_replace(text, UPGRADE_SUFFIX_PATTERN, ""))
    )


def upgrade_level(text: Column) -> Column:
    """Extract the number from a `+digits` suffix, or return 0 if it is missing or overflows a 32-bit integer."""
    digits = F.concat(F.lit("0"), F.regexp_extract(text, UPGRADE_SUFFIX_PATTERN, 1))
    return F.coalesce(F.when(text.contains("+"), digits.try_cast("int")), F.lit(0))


def is_real_pick(picked: Column) -> Column:
    """Check whether a raw reward pick is a card. Never returns null; `SKIP+1` counts as a card."""
    is_skip = (F.length(picked) == len(SKIPPED_REWARD)) & picked.rlike(
        f"(?iu){SKIPPED_REWARD}"
    )
    return picked.isNotNull() & ~is_skip & (picked != TRADED_REWARD)


def taken_card(picked: Column) -> Column:
    """Return the id of the card picked from a reward, or null if no card was picked."""
    return F.when(is_real_pick(picked), card_id(picked))


def distinct_cards(raw_cards: Column) -> Column:
    """Return the distinct non-null card ids in an array after stripping upgrade suffixes."""
    return distinct_non_null(F.transform(raw_cards, card_id))
