"""Streaming rate aggregations. State is a few counts per level, card, or pack and day, regardless of run volume."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decklens.analytics.packs import aggregate_pack_outcomes
from decklens.functions.statistics import sum_columns
from decklens.functions.times import utc_date
from decklens.insights.rates import level_win_rates, compute_pick_rates
from decklens.operators.joins import upsert
from decklens.session import with_settings
from decklens.sources.mappings import get_mapped_cards
from decklens.sources.table_folder import Transaction, TableFolder
from decklens.streaming.runner import start
from decklens.warehouse.tables import card_offers

LEVEL_WIN_RATES = "level_win_rates"
CARD_PICK_RATES = "card_pick_rates"
RECENT_PACK_WINS = "recent_pack_wins"
DAILY_ADOPTION = "daily_adoption"
PERIOD_WEEKS = 4

# Rows are partially aggregated before the shuffle, so a few state partitions suffice on any cluster.
STATE_PARTITIONS = 4


def upsert_streaming_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    output: TableFolder,
    table: str,
    settings: dict[str, str],
    update_derived_tables: Callable[[Transaction, DataFrame], None] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate, then pass the full table to `update_derived_tables`.

    Rows hold totals rather than increments, so replaying a micro-batch is idempotent.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        with output.change() as txn:
            txn.replace(
                table,
                upsert(txn.read(table, if_missing=updates_df.schema), updates_df, keys),
            )
            if update_derived_tables:
                update_derived_tables(txn, txn.read(table))

    writer = (
        with_settings(counts_df, settings)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start(writer, output, table, interval)


def track_level_win_rates(
    runs: DataFrame,
    output: TableFolder,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain the win rate per difficulty level."""
    rates_df = level_win_rates(runs)
    settings = _state_settings(state_partitions)
    return upsert_streaming_counts(
        rates_df,
        ["ascension_level"],
        output,
        LEVEL_WIN_RATES,
        settings,
        interval=interval,
    )


def track_card_pick_rates(
    runs: DataFrame,
    catalogue: DataFrame,
    output: TableFolder,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain the pick rates of mapped cards. All cards are counted, so a card mapped later keeps its history."""

    def update_pick_rates(txn: Transaction, cards_df: DataFrame) -> None:
        txn.replace(CARD_PICK_RATES, get_mapped_cards(catalogue).join(cards_df, "card"))

    rates_df = compute_pick_rates(card_offers(runs), "card")
    return upsert_streaming_counts(
        rates_df,
        ["card"],
        output,
        "card_offers",
        _state_settings(state_partitions),
        update_pick_rates,
        interval,
    )


def track_recent_pack_wins(
    runs: DataFrame,
    output: TableFolder,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain each pack's win rate over sliding four-week windows that start every Monday.

    Each run is counted once in a weekly aggregate, which is then rolled up into the overlapping windows.
    """

    def update_win_rates(txn: Transaction, weekly_totals_df: DataFrame) -> None:
        period_starts = F.array(
            *[
                F.date_sub("week", 7 * week_offset)
                for week_offset in range(PERIOD_WEEKS)
            ]
        )
        by_period = weekly_totals_df.withColumn(
            "period_start", F.explode(period_starts)
        ).groupBy("period_start", "pack")
        totals_df = by_period.agg(*sum_columns("runs", "wins"))
        txn.replace(
            RECENT_PACK_WINS,
            totals_df.withColumn("win_rate", F.try_divide("wins", "runs")),
        )

    weekly_df = aggregate_pack_outcomes(
        with_play_date(runs).withColumn("week", F.trunc("play_date", "week")), "week"
    )
    settings = _state_settings(state_partitions)
    return upsert_streaming_counts(
        weekly_df,
        ["pack", "week"],
        output,
        "weekly_pack_outcomes",
        settings,
        update_win_rates,
        interval,
    )


def track_daily_adoption(
    runs: DataFrame,
    output: TableFolder,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain daily run counts, share of runs and expansion usage per game version."""

    def update_adoption(txn: Transaction, daily_totals_df: DataFrame) -> None:
        version_share = F.col("runs") / F.sum("runs").over(
            Window.partitionBy("play_date")
        )
        txn.replace(
            DAILY_ADOPTION, daily_totals_df.withColumn("version_share", version_share)
        )

    keys = ["play_date", "pmversion"]
    counts = F.count("*").alias("runs"), F.count_if("expansion_enabled").alias(
        "with_expansion"
    )
    daily_df = with_play_date(runs).groupBy(*keys).agg(*counts)
    return upsert_streaming_counts(
        daily_df,
        keys,
        output,
        "daily_versions",
        _state_settings(state_partitions),
        update_adoption,
        interval,
    )


def with_play_date(runs: DataFrame) -> DataFrame:
    """Drop runs without a timestamp and add the UTC date as `play_date`."""
    return runs.where(F.col("epoch_time").isNotNull()).withColumn(
        "play_date", utc_date(F.col("epoch_time"))
    )


def _state_settings(num_partitions: int) -> dict[str, str]:
    return {"spark.sql.shuffle.partitions": str(num_partitions)}
