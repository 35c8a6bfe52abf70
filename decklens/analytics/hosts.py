"""Player analytics, using host as a proxy for player. One host may be a relay that sends a large share of all runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.analytics.quality import ARRIVAL_ORDER, run_dedup_keys
from decklens.functions.statistics import outcome_counts, sum_columns
from decklens.functions.times import utc_month
from decklens.operators.components import connected_components
from decklens.operators.joins import Lookup
from decklens.operators.ordering import split_into_ordered_chunks
from decklens.operators.scratch import checkpoint


def timed_runs(runs: DataFrame) -> DataFrame:
    """Return runs with a non-null host and timestamp."""
    return runs.where(F.col("host").isNotNull() & F.col("epoch_time").isNotNull())


def deduplicate_timed_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate timestamped runs, keeping the latest record per host and play ID."""
    latest = F.max(F.struct(*ARRIVAL_ORDER, "victory", "ascension_level")).alias("last")
    return (
        timed_runs(runs)
        .groupBy("host", *run_dedup_keys(F.col("play_id")))
        .agg(latest)
        .select("host", "last.*")
    )


def host_win_streaks(runs: DataFrame) -> DataFrame:
    """Compute each host's run and win counts, longest and current win streaks, and highest level won.

    Each chunk of a host's history is reduced to its leading, longest and trailing streaks. These are then merged
    across chunk boundaries, so no single task has to sort a host's entire history.
    """
    chunk_window = Window.partitionBy("host", "chunk").orderBy("position")
    streaks = (
        split_into_ordered_chunks(
            deduplicate_timed_runs(runs), ("host", *ARRIVAL_ORDER)
        )
        .withColumn("losses", F.count_if(~F.col("victory")).over(chunk_window))
        .groupBy("host", "chunk", "losses")
        .agg(
            *outcome_counts(),
            F.max(F.when(F.col("victory"), F.col("ascension_level"))).alias(
                "best_level"
            ),
        )
    )
    chunk_stats = streaks.groupBy("host", "chunk").agg(
        *sum_columns("runs", "wins"),
        F.sum(F.when(F.col("losses") == 0, F.col("wins")).otherwise(0)).alias(
            "leading"
        ),
        F.max("wins").alias("longest"),
        F.max_by("wins", "losses").alias("trailing"),
        F.max("best_level").alias("best_level"),
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("chunk", "runs", "leading", "longest", "trailing"))
    )
    initial_state = _build_streak_state(
        F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
    )
    host_stats = chunk_stats.groupBy("host").agg(
        *sum_columns("runs", "wins"),
        F.aggregate(sorted_chunks, initial_state, _merge_streaks).alias("streaks"),
        F.max("best_level").alias("best_level"),
    )
    return host_stats.select("host", "runs", "wins", "streaks.*", "best_level")


def level_progression(runs: DataFrame) -> DataFrame:
    """Count the hosts that attempted and cleared each level, with mean and median attempts to first win."""
    keys = ("host", "ascension_level")
    attempts_to_win = (
        F.min(F.when(F.col("victory"), F.col("position"))) - F.min("position") + 1
    )
    chunk_stats = (
        split_into_ordered_chunks(deduplicate_timed_runs(runs), (*keys, *ARRIVAL_ORDER))
        .groupBy(*keys, "chunk")
        .agg(F.count("*").alias("runs"), attempts_to_win.alias("until_win"))
    )
    earlier_runs = F.sum("runs").over(
        Window.partitionBy(*keys).orderBy("chunk")
    ) - F.col("runs")
    return (
        chunk_stats.withColumn("attempts", earlier_runs + F.col("until_win"))
        .groupBy(*keys)
        .agg(F.min("attempts").alias("attempts"))
        .groupBy("ascension_level")
        .agg(
            F.count("*").alias("hosts_tried"),
            F.count("attempts").alias("hosts_cleared"),
            F.avg("attempts").alias("mean_attempts"),
            F.median("attempts").alias("median_attempts"),
        )
    )


def host_retention(runs: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, assigning each host to the month of its first run."""
    cohort = F.col("cohort_month")
    activity = (
        timed_runs(runs)
        .where(F.col("epoch_time") > 0)
        .groupBy("host")
        .agg(F.collect_set(utc_month(F.col("epoch_time"))).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            cohort, F.months_between("month", cohort).cast("int").alias("months_since")
        )
        .agg(F.count("*").alias("active_hosts"))
    )
    with_cohort_size = activity.withColumn(
        "cohort_hosts", F.max("active_hosts").over(Window.partitionBy(cohort))
    )
    return with_cohort_size.withColumn(
        "retention", F.try_divide("active_hosts", "cohort_hosts")
    )


def hat_popularity(runs: DataFrame) -> DataFrame:
    """Compute each hat's runs, win rate, host count and number of hosts whose most-used hat it is (including ties)."""
    hat_usage = (
        runs.dropna(subset="picked_hat")
        .groupBy("picked_hat", "host")
        .agg(*outcome_counts())
    )
    is_favourite = F.col("runs") == F.max("runs").over(Window.partitionBy("host"))
    return (
        hat_usage.withColumn("fan", F.when(is_favourite, F.col("host")))
        .groupBy("picked_hat")
        .agg(
            *sum_columns("runs"),
            (F.sum("wins") / F.sum("runs")).alias("win_rate"),
            F.count("host").alias("hosts"),
            F.count("fan").alias("favourite_of"),
        )
    )


def linked_hosts(runs: DataFrame) -> DataFrame:
    """Assign each host to a connected component of hosts linked by shared play IDs.

    Each host that sent an ID is linked to the minimum host for that ID, which avoids generating all pairwise edges.
    """
    host_plays = runs.where(F.col("host").isNotNull()).select("host", "play_id")
    by_id = host_plays.where(F.col("play_id") != "").groupBy("play_id")
    play_stats = checkpoint(
        by_id.agg(
            F.min("host").alias("first"),
            (F.min("host") != F.max("host")).alias("shared"),
        )
    )
    shared_ids = Lookup(play_stats.where("shared").drop("shared"), "play_id")
    components = connected_components(
        shared_ids.join(host_plays).select("host", "first").toDF("node", "other")
    )

    attributed_plays = play_stats.select(
        F.col("first").alias("host"), F.lit(1).alias("ids")
    )
    host_counts = (
        attributed_plays.union(host_plays.select("host", F.lit(0)))
        .groupBy("host")
        .agg(*sum_columns("ids"))
    )
    host_components = checkpoint(
        host_counts.join(
            components.toDF("host", "component"), "host", "left"
        ).withColumn("component", F.coalesce("component", "host"))
    )
    component_stats = host_components.groupBy("component").agg(
        F.min("host").alias("group_host"),
        F.count("*").alias("group_size"),
        F.sum("ids").alias("group_runs"),
    )
    return (
        Lookup(component_stats, "component")
        .join(host_components.select("host", "component"))
        .drop("component")
    )


def _build_streak_state(longest: Column, current: Column) -> Column:
    return F.struct(longest.alias("longest_streak"), current.alias("current_streak"))


def _merge_streaks(so_far: Column, chunk: Column) -> Column:
    merged_streak = so_far["current_streak"] + chunk["leading"]
    return _build_streak_state(
        F.greatest(so_far["longest_streak"], merged_streak, chunk["longest"]),
        F.when(chunk["leading"] == chunk["runs"], merged_streak).otherwise(
            chunk["trailing"]
        ),
    )
