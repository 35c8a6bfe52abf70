"""Data quality checks, deduplication and the impact of bad records on published metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.analytics.cards import aggregate_card_usage
from decklens.functions.cards import distinct_cards, taken_card
from decklens.functions.lists import distinct_non_null, evaluate_once, list_size
from decklens.functions.packs import distinct_packs, pack_pieces
from decklens.functions.paths import parse_partition_columns
from decklens.functions.statistics import outcome_counts
from decklens.functions.times import month_index, utc_month
from decklens.insights.rates import LEVELS, pack_win_rate
from decklens.operators.joins import split_duplicate_candidates
from decklens.schemas import MONTH_COLUMNS, LINEAGE_COLUMNS
from decklens.sources.mappings import get_mapped_cards
from decklens.warehouse.tables import DerivedTables

ARRIVAL_ORDER = ("epoch_time", *LINEAGE_COLUMNS)


def run_dedup_keys(play_id: Column) -> list[Column]:
    """Return deduplication keys: the play ID, plus lineage columns that keep records with a null ID distinct."""
    return [
        play_id,
        *[F.when(play_id.isNull(), F.col(name)) for name in LINEAGE_COLUMNS],
    ]


def latest_records(records: DataFrame) -> DataFrame:
    """Return each run's latest record, with its record count (`copies`) and an outcome mismatch flag (`conflicting`).

    Runs with a single record skip the shuffle. The rest use an aggregate rather than a ranking window, so partial
    aggregation drops most duplicates of a hot key before the shuffle. They are then rebalanced by month to avoid
    writing many small files.
    """
    victory = F.coalesce("event.victory", F.lit(False))
    dedup_keys = run_dedup_keys(F.col("event.play_id"))
    unique_records, duplicate_candidates = split_duplicate_candidates(
        records, dedup_keys
    )
    deduplicated = duplicate_candidates.groupBy(*dedup_keys).agg(
        F.max_by(F.struct(*records.columns), F.struct(*ARRIVAL_ORDER)).alias("record"),
        F.count("*").alias("copies"),
        (F.max(victory) != F.min(victory)).alias("conflicting"),
    )
    rebalanced = deduplicated.withColumns(
        parse_partition_columns("record.file_path")
    ).hint("rebalance", *MONTH_COLUMNS)
    unique_with_defaults = unique_records.select("*", F.lit(1), F.lit(False))
    return rebalanced.select("record.*", "copies", "conflicting").union(
        unique_with_defaults
    )


def get_latest_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each run's latest record."""
    latest = F.max_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("latest")
    return (
        runs.groupBy(*run_dedup_keys(F.col("play_id"))).agg(latest).select("latest.*")
    )


def duplicate_bias(runs: DataFrame) -> DataFrame:
    """Compare each pack's published win rate with its rate after deduplicating runs and their pack lists."""
    reported_rates = pack_win_rate(DerivedTables(runs), min_support=1).select(
        "pack",
        F.col("total").alias("reported_total"),
        F.col("win_rate").alias("reported_rate"),
    )
    deduplicated_rates = (
        get_latest_runs(
            runs.where(F.col("play_id").isNotNull()), "victory", "current_packs_csv"
        )
        .select("victory", F.explode(distinct_packs("current_packs_csv")).alias("pack"))
        .groupBy("pack")
        .agg(*outcome_counts("clean_total"))
        .select(
            "pack",
            "clean_total",
            F.try_divide("wins", "clean_total").alias("clean_rate"),
        )
    )
    return reported_rates.join(deduplicated_rates, "pack", "left").fillna(
        {"clean_total": 0}
    )


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add a `rules` column listing the validation rules that each record violates."""
    event = F.col("event")
    violations = {
        "missing_id": F.coalesce(event["play_id"], F.lit("")) == "",
        "missing_time": F.coalesce("epoch_time", F.lit(0.0)) <= 0,
        "missing_outcome": event["victory"].isNull(),
        "bad_level": ~F.coalesce(
            event["ascension_level"].between(min(LEVELS), max(LEVELS)), F.lit(False)
        ),
        "negative_number": F.least(event["playtime"], event["floor_reached"]) < 0,
        "killed_winner": event["victory"] & event["killed_by"].isNotNull(),
        "no_packs": list_size(pack_pieces(event["current_packs"])) == 0,
        "empty_deck": list_size(event["master_deck"]) == 0,
        "pickless_draft": F.exists(
            event["pack_choices"], lambda choice: choice["picked"].isNull()
        ),
    }
    rule_names = F.array(
        *[F.when(condition, name) for name, condition in violations.items()]
    )
    return records.withColumn("rules", F.array_compact(rule_names))


def late_arrivals(runs: DataFrame) -> DataFrame:
    """Count runs by partition month and event month to measure late-arriving data."""
    event_month = F.col("played_month")
    months_late = month_index(F.col("year"), F.col("month")) - month_index(
        F.year(event_month), F.month(event_month)
    )
    counts = runs.groupBy(
        *MONTH_COLUMNS, utc_month(F.col("epoch_time")).alias("played_month")
    ).count()
    return counts.select(
        *MONTH_COLUMNS,
        event_month,
        months_late.alias("months_late"),
        F.col("count").alias("runs"),
        (
            F.col("count") / F.sum("count").over(Window.partitionBy(*MONTH_COLUMNS))
        ).alias("share"),
    )


def unmapped_cards(runs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return played cards missing a pack or rarity, with counts of the offers and copies reports drop or mislabel."""
    return (
        aggregate_card_usage(runs)
        .join(catalogue, "card", "left")
        .select(
            "card",
            (F.coalesce("pack", F.lit("")) == "").alias("lacks_pack"),
            F.col("rarity").isNull().alias("lacks_rarity"),
            F.col("seen").alias("offers"),
            "copies",
        )
        .where(F.col("lacks_pack") | F.col("lacks_rarity"))
    )


def infer_card_packs(
    runs: DataFrame, catalogue: DataFrame, min_runs: int = 20, min_share: float = 0.9
) -> DataFrame:
    """Infer each offered card's pack from co-occurrence and compare it with the catalogue mapping.

    `likely_pack` is the pack most often in play when the card is offered, with ties going to the less-played pack.
    `status` is `unsure` below `min_runs` or `min_share`; otherwise it is `missing`, `agrees` or `differs`.
    """
    picked = distinct_non_null(F.transform("card_choices.picked", taken_card))
    offered = F.array_union(
        picked, distinct_cards(F.flatten(F.array_compact("card_choices.not_picked")))
    )
    choices_and_packs = runs.select(
        "card_choices",
        evaluate_once(distinct_packs("current_packs_csv")).alias("packs"),
    )
    # Append a null sentinel to both arrays so one scan yields the pair counts and the per-card and per-pack totals.
    pair_counts = (
        choices_and_packs.where(F.size("packs") > 0)
        .withColumn("card", F.explode(F.array_append(offered, F.lit(None))))
        .withColumn("pack", F.explode(F.array_append("packs", F.lit(None))))
        .groupBy("card", "pack")
        .count()
        .withColumn("pack_runs", F.max("count").over(Window.partitionBy("pack")))
    )
    sort_key = F.when(
        F.isnotnull("pack"), F.struct(-F.col("count"), "pack_runs", "pack", "count")
    )
    by_card = pair_counts.dropna(subset="card").groupBy("card")
    best_matches = by_card.agg(
        F.max("count").alias("runs"), F.min(sort_key).alias("best")
    )
    share = F.col("best.count") / F.col("runs")
    mapped_pack = F.col("pack")
    status = (
        F.when((F.col("runs") < min_runs) | (share < min_share), "unsure")
        .when(mapped_pack.isNull(), "missing")
        .when(mapped_pack == F.col("best.pack"), "agrees")
        .otherwise("differs")
    )
    with_mappings = best_matches.join(get_mapped_cards(catalogue), "card", "left")
    with_status = with_mappings.select(
        "card", "runs", "best.pack", share, mapped_pack, status
    )
    return with_status.toDF(
        "card", "offered_runs", "likely_pack", "share", "mapped_pack", "status"
    )
