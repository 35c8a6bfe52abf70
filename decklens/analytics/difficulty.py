"""Game difficulty metrics by setting, floor and enemy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decklens.functions.statistics import outcome_counts, sum_columns

CUBE_DIMENSIONS = ("pmversion", "character", "ascension_level", "expansion_enabled")


def is_death() -> Column:
    """Return a predicate for runs lost to an enemy. Wins and abandoned runs do not count as deaths."""
    return ~F.col("victory") & F.col("killed_by").isNotNull()


def win_rate_cube(runs: DataFrame) -> DataFrame:
    """Compute the win rate and mean positive playtime for every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is the grouping ID: one bit per rolled-up dimension, with the first dimension as the most significant
    bit. Runs are pre-aggregated at the finest grain so the cube does not expand each run into sixteen rows.
    """
    playtime = F.when(F.col("playtime") > 0, F.col("playtime").cast("double"))
    pre_aggregated = runs.groupBy(*CUBE_DIMENSIONS).agg(
        *outcome_counts(),
        F.sum(playtime).alias("seconds"),
        F.count(playtime).alias("timed_runs"),
    )
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_columns("runs", "wins", "seconds", "timed_runs"),
    )
    return cube.select(
        "rolled_up",
        *CUBE_DIMENSIONS,
        "runs",
        "wins",
        F.try_divide("wins", "runs").alias("win_rate"),
        F.try_divide("seconds", "timed_runs").alias("mean_playtime"),
    )


def floor_survival(runs: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier probability of surviving past each floor, per ascension level."""
    floor_counts = (
        runs.where(F.col("floor_reached") >= 0)
        .groupBy("ascension_level", "floor_reached")
        .agg(F.count("*").alias("endings"), F.count_if(is_death()).alias("deaths"))
    )
    level_window = Window.partitionBy("ascension_level")
    at_risk = (
        F.sum("endings")
        .over(level_window.orderBy(F.desc("floor_reached")))
        .alias("at_risk")
    )
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(
        level_window.orderBy("floor_reached")
    )
    return floor_counts.select(
        "ascension_level", "floor_reached", at_risk, "deaths"
    ).withColumn("survival", survival)


def deadliest_enemies(runs: DataFrame, places: int = 5) -> DataFrame:
    """Return the top `places` enemies by deaths caused at each level, with their share of that level's deaths."""
    enemy_stats = (
        runs.where(is_death())
        .groupBy("ascension_level", "killed_by")
        .agg(F.count("*").alias("deaths"), F.avg("floor_reached").alias("mean_floor"))
    )
    level_window = Window.partitionBy("ascension_level")
    ranked = enemy_stats.select(
        "ascension_level",
        F.row_number()
        .over(level_window.orderBy(F.desc("deaths"), "killed_by"))
        .alias("place"),
        "killed_by",
        "deaths",
        (F.col("deaths") / F.sum("deaths").over(level_window)).alias("share"),
        "mean_floor",
    )
    return ranked.where(F.col("place") <= places)
