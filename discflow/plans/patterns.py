"""Throw patterns: field zones, score lead, mirrored paths, seasons and the
data-driven long-throw cut-off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discflow.functions import columns as C
from discflow.operators.quantiles import quantiles, value_counts
from discflow.sources.feed import THROWS_SQL


def _mirrored_path(throws: DataFrame) -> DataFrame:
    return throws.withColumn(
        "throw_path", C.wing_path(C.mirrored("thrower_x"), C.mirrored("receiver_x")))


def zone_shares(throws: DataFrame) -> DataFrame:
    """Each zone's share of all goals and of all turnovers (NULL zone included)."""
    t = throws.withColumn("zone", C.field_zone("thrower_y"))
    events = t.select("zone", F.explode(F.array(
        F.when(F.col("goal") == 1, F.lit("goal")),
        F.when(F.col("turnover") == 1, F.lit("turnover")))).alias("event"))
    counts = (events.where(F.col("event").isNotNull()).groupBy("zone", "event")
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("event").agg(F.sum("n").alias("_t"))
    return (counts.join(totals, "event")
            .select("zone", "event", "n", C.safe_div("n", "_t").alias("share")))


def throws_by_lead(throws: DataFrame, completed_only: bool = False) -> DataFrame:
    """Median distance and mean downfield gain at each lead of the throwing side."""
    t = throws if not completed_only else throws.where(F.col("turnover") == 0)
    t = t.withColumns({"lead": C.possession_lead(), "_d": C.distance(), "_g": C.gain()})
    medians = quantiles(value_counts(t, ["lead"], "_d"), {"median_distance": 0.5})
    return (t.groupBy("lead").agg(F.count(F.lit(1)).alias("n"), F.avg("_g").alias("mean_gain"))
            .join(medians.select("grp.lead", "median_distance"), "lead", "left")
            .select("lead", "n", "median_distance", "mean_gain"))


def path_distribution(throws: DataFrame) -> DataFrame:
    """Completed throws by four mirrored paths (crosses split by direction)
    and goals by three, each with its share of the subset."""
    t = _mirrored_path(throws).where(F.col("throw_path").isNotNull())
    four = F.when(F.col("throw_path") != "cross_throw", F.col("throw_path")).when(
        C.mirrored("thrower_x") < 0, F.lit("left_to_right")).otherwise(F.lit("right_to_left"))
    completed = (t.where(F.col("turnover") == 0)
                 .select(F.lit("completed").alias("subset"), four.alias("throw_path")))
    goals = t.where(F.col("goal") == 1).select(F.lit("goals").alias("subset"), "throw_path")
    counts = (completed.unionByName(goals).groupBy("subset", "throw_path")
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("subset").agg(F.sum("n").alias("_t"))
    return (counts.join(totals, "subset")
            .select("subset", "throw_path", "n", C.safe_div("n", "_t").alias("share")))


def season_path_trends(throws: DataFrame) -> DataFrame:
    """Throws per game on each mirrored path, by season; throws without a known
    path have a row of their own."""
    t = _mirrored_path(throws).withColumn("season", C.season_of("gameID"))
    games = t.groupBy("season").agg(F.count_distinct("gameID").alias("_games"))
    counts = t.groupBy("season", "throw_path").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(games, "season")
            .select("season", "throw_path", "n", C.safe_div("n", "_games").alias("per_game")))


def path_distance(throws: DataFrame, subset: str = "turnovers", by_season: bool = False) -> DataFrame:
    """Mean distance and downfield gain by mirrored path for a subset of throws."""
    t = _mirrored_path(throws)
    if subset == "turnovers":
        t = t.where(F.col("turnover") == 1)
    elif subset == "completed":
        t = t.where(F.col("turnover") == 0)
    elif subset != "all":
        raise ValueError("subset must be 'turnovers', 'completed' or 'all'")
    season = C.season_of("gameID") if by_season else F.lit(0)
    t = t.withColumns({"season": season.cast("int"), "_d": C.distance(), "_g": C.gain()})
    return (t.groupBy("season", "throw_path")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_d").alias("mean_distance"),
                 F.avg("_g").alias("mean_gain")))


def long_throw_threshold(throws: DataFrame, z: float = 1.6) -> DataFrame:
    """Mean distance plus ``z`` sample standard deviations."""
    d = C.distance()
    return (throws.agg(F.count(d).alias("n"), F.avg(d).alias("mean"),
                       F.stddev_samp(d).alias("sd"))
            .withColumn("threshold", F.col("mean") + F.lit(z) * F.col("sd")))


# Reference SQL (DuckDB) over the raw tables.
ZONE_SHARES_SQL = THROWS_SQL + """
, z_ AS (
  SELECT CASE WHEN thrower_y >= 0 AND thrower_y <= 20 THEN 'own_end_zone'
              WHEN thrower_y > 20 AND thrower_y <= 60 THEN 'before_midpoint'
              WHEN thrower_y > 60 THEN 'after_midpoint' END AS zone, goal, turnover
  FROM throws
), e_ AS (
  SELECT zone, 'goal' AS event FROM z_ WHERE goal = 1
  UNION ALL SELECT zone, 'turnover' FROM z_ WHERE turnover = 1
)
SELECT zone, event, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY event) AS share
FROM e_ GROUP BY zone, event"""

THROWS_BY_LEAD_SQL = THROWS_SQL + """
SELECT CAST(CASE WHEN is_home_team THEN home_team_score - away_team_score
                 ELSE away_team_score - home_team_score END AS INTEGER) AS lead,
       count(*) AS n, median(d_) AS median_distance, avg(receiver_y - thrower_y) AS mean_gain
FROM throws GROUP BY 1"""

PATH_DISTRIBUTION_SQL = THROWS_SQL + """
, p_ AS (SELECT * FROM throws WHERE mpath_ IS NOT NULL)
, s_ AS (
  SELECT 'completed' AS subset,
         CASE WHEN mpath_ <> 'cross_throw' THEN mpath_
              WHEN 0 - thrower_x < 0 THEN 'left_to_right' ELSE 'right_to_left' END AS throw_path
  FROM p_ WHERE turnover = 0
  UNION ALL SELECT 'goals', mpath_ FROM p_ WHERE goal = 1
)
SELECT subset, throw_path, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY subset) AS share
FROM s_ GROUP BY subset, throw_path"""

SEASON_PATH_TRENDS_SQL = THROWS_SQL + """
, g_ AS (SELECT CAST(year(date_) AS INTEGER) AS season, count(DISTINCT gameID) AS games
         FROM throws GROUP BY 1)
, c_ AS (SELECT CAST(year(date_) AS INTEGER) AS season, mpath_ AS throw_path, count(*) AS n
         FROM throws GROUP BY 1, 2)
SELECT c_.season, throw_path, n, n / games AS per_game FROM c_ JOIN g_ ON c_.season = g_.season"""

PATH_DISTANCE_SQL = THROWS_SQL + """
SELECT 0 AS season, mpath_ AS throw_path, count(*) AS n, avg(d_) AS mean_distance,
       avg(receiver_y - thrower_y) AS mean_gain
FROM throws WHERE turnover = 1 GROUP BY mpath_"""

LONG_THROW_THRESHOLD_SQL = THROWS_SQL + """
SELECT count(d_) AS n, avg(d_) AS mean, stddev_samp(d_) AS sd,
       avg(d_) + 1.6 * stddev_samp(d_) AS threshold
FROM league"""
