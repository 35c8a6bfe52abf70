"""Alerts for packs whose recent win rate deviates from their historical baseline."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from decklens.analytics.packs import aggregate_pack_outcomes
from decklens.functions.statistics import sum_columns, two_proportion_z
from decklens.sources.table_folder import Transaction, TableFolder
from decklens.streaming.ingest import ROCKSDB_STATE_SETTINGS, deduplicate_stream
from decklens.streaming.live_rates import with_play_date, upsert_streaming_counts

log = logging.getLogger(__name__)

BALANCE_ALERTS = "balance_alerts"
RAISED_EPISODES = "raised_episodes"


@dataclass(frozen=True)
class AlertRule:
    """Thresholds for comparing the last `recent_days` with the preceding `history_days`; each needs `min_runs`."""

    recent_days: int = 21
    history_days: int = 180
    min_runs: int = 20
    min_z_score: float = 3.5
    min_rate_change: float = 0.03


def balance_alerts(outcomes_df: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Detect episodes of anomalous win rates from `runs` and `wins` per pack, day and version.

    A deviation must meet both the significance and effect size thresholds. Each episode is one row regardless
    of duration, with the metrics and most played version of its first day, and its `last_date` so far.
    """
    daily_df = outcomes_df.groupBy("pack", "play_date").agg(
        *sum_columns("runs", "wins"),
        F.max(F.struct("runs", "pmversion"))["pmversion"].alias("pmversion"),
    )
    pack_window = Window.partitionBy("pack").orderBy(F.unix_date("play_date"))
    windows = {
        "recent": pack_window.rangeBetween(1 - rule.recent_days, 0),
        "history": pack_window.rangeBetween(
            1 - rule.recent_days - rule.history_days, -rule.recent_days
        ),
    }
    totals = {
        f"{period}_{name}": F.sum(name).over(windows[period])
        for period in windows
        for name in ("wins", "runs")
    }
    comparison_df = daily_df.withColumns(totals).select(
        "pack",
        F.col("play_date").alias("alert_date"),
        "pmversion",
        "recent_runs",
        F.try_divide("recent_wins", "recent_runs").alias("recent_win_rate"),
        "history_runs",
        F.try_divide("history_wins", "history_runs").alias("history_win_rate"),
        two_proportion_z(*map(F.col, totals)).alias("z_score"),
    )
    anomalies_df = comparison_df.where(
        (F.least("recent_runs", "history_runs") >= rule.min_runs)
        & (F.abs("z_score") >= rule.min_z_score)
        & (
            F.abs(F.col("recent_win_rate") - F.col("history_win_rate"))
            >= rule.min_rate_change
        )
    ).withColumn("direction", F.when(F.col("z_score") > 0, "up").otherwise("down"))
    alert_window = Window.partitionBy("pack", "direction").orderBy("alert_date")
    return (
        anomalies_df.withColumn(
            "opens",
            F.datediff("alert_date", F.lag("alert_date").over(alert_window))
            > rule.recent_days,
        )
        .withColumn("episode", F.count_if("opens").over(alert_window))
        .groupBy("pack", "direction", "episode")
        .agg(
            F.min(F.struct(*anomalies_df.columns)).alias("first"),
            F.max("alert_date").alias("last_date"),
        )
        .select("first.*", "last_date")
    )


def log_alerts(alerts: DataFrame) -> None:
    """Log a warning for each alert. This is the standard `notify` callback."""
    for alert in alerts.toLocalIterator():
        log.warning(
            "the win rate of %s went %s on %s",
            alert.pack,
            alert.direction,
            alert.alert_date,
        )


def monitor_balance(
    runs: DataFrame,
    output: TableFolder,
    rule: AlertRule = AlertRule(),
    notify: Callable[[DataFrame], None] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the alerts table and pass each micro-batch's new alerts to `notify`, with at-least-once delivery.

    Resent runs are deduplicated. Late data can shift or temporarily remove an episode, so it counts as new only
    if it is more than `rule.recent_days` from every episode already raised for the same pack and direction.
    """

    def update_alerts(txn: Transaction, outcomes_df: DataFrame) -> None:
        txn.replace(BALANCE_ALERTS, balance_alerts(outcomes_df, rule))
        alerts = txn.read(BALANCE_ALERTS)
        date_bounds = F.date_sub("alert_date", rule.recent_days), F.date_add(
            "last_date", rule.recent_days
        )
        episodes_df = alerts.select("pack", "direction", *date_bounds).toDF(
            "known_pack", "known_direction", "since", "until"
        )
        raised_df = txn.read(RAISED_EPISODES, if_missing=episodes_df.schema)
        if notify:
            overlap_condition = "pack = known_pack AND direction = known_direction AND alert_date <= until AND last_date >= since"
            notify(alerts.join(raised_df, F.expr(overlap_condition), "left_anti"))
        grouped_episodes = raised_df.union(episodes_df).groupBy(
            "known_pack", "known_direction", "since"
        )
        txn.replace(
            RAISED_EPISODES, grouped_episodes.agg(F.max("until").alias("until"))
        )

    group_keys = ["play_date", "pmversion"]
    deduplicated_df = deduplicate_stream(
        with_play_date(runs).select(
            "play_id", "current_packs_csv", "victory", *group_keys
        )
    )
    daily_df = aggregate_pack_outcomes(deduplicated_df, *group_keys)
    return upsert_streaming_counts(
        daily_df,
        ["pack", *group_keys],
        output,
        "daily_pack_outcomes",
        ROCKSDB_STATE_SETTINGS,
        update_alerts,
        interval,
    )
