"""Readers for the league's tables and the clean throw view used by every analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from discflow.functions import columns as C

THROW_FEED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("gameID", T.StringType()),
    T.StructField("home_teamID", T.StringType()),
    T.StructField("away_teamID", T.StringType()),
    T.StructField("thrower", T.StringType()),
    T.StructField("thrower_x", T.DoubleType()),
    T.StructField("thrower_y", T.DoubleType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("receiver_x", T.DoubleType()),
    T.StructField("receiver_y", T.DoubleType()),
    T.StructField("turnover", T.IntegerType()),
    T.StructField("possession_num", T.IntegerType()),
    T.StructField("possession_throw", T.IntegerType()),
    T.StructField("game_quarter", T.IntegerType()),
    T.StructField("quarter_point", T.BooleanType()),
    T.StructField("is_home_team", T.BooleanType()),
    T.StructField("home_team_score", T.IntegerType()),
    T.StructField("away_team_score", T.IntegerType()),
    T.StructField("total_points", T.IntegerType()),
    T.StructField("times", T.DoubleType()),
    T.StructField("home_team_win", T.IntegerType()),
    T.StructField("current_line", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

GAMES_SCHEMA = T.StructType([
    T.StructField("gameID", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("home_teamID", T.StringType()),
    T.StructField("away_teamID", T.StringType()),
    T.StructField("game_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("attendance", T.IntegerType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_throw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed, with its declared schema."""
    return spark.read.schema(THROW_FEED_SCHEMA).parquet(table_path(data_dir, "throw_feed"))


def read_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game calendar. ``game_date`` is stored as a timestamp at midnight in
    some exports, so it is read as stored and cast to a date."""
    raw = spark.read.parquet(table_path(data_dir, "games"))
    return raw.withColumn("game_date", F.col("game_date").cast("date"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event_id.

    Repeated deliveries are exact copies, so the earliest delivered copy
    stands for the event. The feed is hash-partitioned by game first: copies
    share their game, and every later per-game window or aggregate reuses
    this partitioning instead of shuffling again. The de-duplicating window
    sorts each partition by game and event, which is also the order the
    possession windows need, so they add no sort of their own. A game holds
    a few hundred throws, so no window partition grows with the league.
    """
    w = Window.partitionBy("gameID", "event_id").orderBy("ingested_at")
    ranked = feed.repartition("gameID").select("*", F.row_number().over(w).alias("_copy"))
    return ranked.where(F.col("_copy") == 1).drop("_copy")


def clean_throws(feed: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct events with trimmed, lower-cased player ids, the throwing
    ``team`` and the ``goal`` flag. Without ``distinct`` repeated deliveries
    stay, for results they cannot change, and the feed isn't shuffled."""
    events = distinct_events(feed) if distinct else feed
    cleaned = {"thrower": C.player_id("thrower"), "receiver": C.player_id("receiver")}
    return events.select(*[cleaned[c].alias(c) if c in cleaned else F.col(c)
                           for c in events.columns],
                         C.throwing_team().alias("team"), C.goal_flag().alias("goal"))


def throws(spark: SparkSession, data_dir: str, exhibitions: bool = True,
           distinct: bool = True) -> DataFrame:
    """The clean throws of ``data_dir``; ``exhibitions=False`` drops the
    all-star games, a filter that reaches the Parquet scan."""
    feed = read_throw_feed(spark, data_dir)
    if not exhibitions:
        feed = feed.where(C.not_exhibition())
    return clean_throws(feed, distinct)


# Reference SQL (DuckDB) of the clean throws, as common table expressions
# over the raw ``throw_feed`` view: ``throws`` for all games and ``league``
# without the exhibition games. Query SQL elsewhere starts from these.
THROWS_SQL = """
WITH feed_ AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn_
    FROM throw_feed) WHERE rn_ = 1
), throws AS (
  SELECT * EXCLUDE (thrower, receiver),
         lower(trim(thrower)) AS thrower,
         lower(trim(receiver)) AS receiver,
         CASE WHEN is_home_team THEN home_teamID ELSE away_teamID END AS team,
         CASE WHEN turnover = 0 AND receiver_y > 100 THEN 1 ELSE 0 END AS goal,
         CASE WHEN (is_home_team AND home_team_win = 1)
                OR (NOT is_home_team AND home_team_win = 0) THEN 1 ELSE 0 END AS won_,
         CASE WHEN is_home_team THEN 'home' ELSE 'away' END AS loc_,
         sqrt((receiver_x - thrower_x) ^ 2 + (receiver_y - thrower_y) ^ 2) AS d_,
         atan2(receiver_y - thrower_y, receiver_x - thrower_x) AS ang_,
         CAST(try_strptime(substr(gameID, 1, 10), '%Y-%m-%d') AS DATE) AS date_,
         CASE WHEN receiver_x IS NULL THEN NULL
              WHEN 0 - thrower_x >= 0 AND 0 - receiver_x >= 0 THEN 'right_wing'
              WHEN 0 - thrower_x <= 0 AND 0 - receiver_x <= 0 THEN 'left_wing'
              ELSE 'cross_throw' END AS mpath_
  FROM feed_
), league AS (
  SELECT * FROM throws
  WHERE NOT coalesce(home_teamID IN ('allstars1', 'allstars2'), false)
    AND NOT coalesce(away_teamID IN ('allstars1', 'allstars2'), false)
)"""
