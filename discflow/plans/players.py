"""Player analytics: turnovers per season, volume, the five clustering
features, their z-scores and the low-volume long-thrower outliers.

Per-player aggregates use Spark's partial aggregation, so the few players who
throw far more than others only add rows to the map-side buffers; the
shuffle carries one partial row per player and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discflow.functions import columns as C
from discflow.operators.phases import PHASES_SQL
from discflow.operators.tables import attach_row, attach_scalars, ranked_position, standardize
from discflow.sources.feed import THROWS_SQL

FEATURES = ["avg_n_throw", "avg_n_receive", "avg_throw_distance", "avg_thrower_y", "avg_n_goal"]


def player_season_turnovers(throws: DataFrame) -> DataFrame:
    t = throws.withColumn("season", C.season_of("gameID"))
    return (t.groupBy("season", "thrower")
            .agg(F.sum("turnover").cast("long").alias("turnovers"),
                 F.count_distinct("gameID").alias("games"))
            .withColumn("per_game", C.safe_div("turnovers", "games")))


def turnover_prone_throwers(throws: DataFrame) -> DataFrame:
    """Throwers ranked by turnovers per game within each home club and season."""
    seasons = player_season_turnovers(throws)
    pairs = (throws.withColumn("season", C.season_of("gameID"))
             .select("home_teamID", "season", "thrower").distinct())
    joined = pairs.join(seasons.select("season", "thrower", "per_game"),
                        ["season", "thrower"], "left")
    w = Window.partitionBy("home_teamID", "season").orderBy(F.desc_nulls_last("per_game"))
    return joined.select("home_teamID", "season", "thrower", "per_game",
                         F.dense_rank().over(w).cast("int").alias("rank"))


def _thrower_side(throws: DataFrame) -> DataFrame:
    return (throws.groupBy(F.col("thrower").alias("player"))
            .agg(F.count(F.lit(1)).alias("throws"),
                 F.count_distinct("gameID").alias("games_thrown"),
                 F.avg(C.distance()).alias("avg_throw_distance"),
                 F.avg("thrower_y").alias("avg_thrower_y"),
                 C.count_when(F.col("goal") == 1).alias("goals")))


def _receiver_side(throws: DataFrame) -> DataFrame:
    caught = throws.where((F.col("turnover") == 0) & F.col("receiver").isNotNull())
    return (caught.groupBy(F.col("receiver").alias("player"))
            .agg(F.count(F.lit(1)).alias("catches"),
                 F.count_distinct("gameID").alias("games_caught")))


def player_volume(throws: DataFrame) -> DataFrame:
    """Throws and catches per game for every player who threw."""
    out = _thrower_side(throws).join(_receiver_side(throws), "player", "left")
    return out.select(
        "player", "throws", "games_thrown",
        F.coalesce("catches", F.lit(0)).cast("long").alias("catches"),
        F.coalesce("games_caught", F.lit(0)).cast("long").alias("games_caught"),
        C.safe_div("throws", "games_thrown").alias("avg_n_throw"),
        C.safe_div("catches", "games_caught").alias("avg_n_receive"))


def player_features(throws: DataFrame) -> DataFrame:
    """The five per-player features behind the archetypes."""
    out = _thrower_side(throws).join(_receiver_side(throws), "player", "left")
    return out.select(
        "player",
        C.safe_div("throws", "games_thrown").alias("avg_n_throw"),
        C.safe_div("catches", "games_caught").alias("avg_n_receive"),
        "avg_throw_distance", "avg_thrower_y",
        C.safe_div("goals", "games_thrown").alias("avg_n_goal"))


def player_features_scaled(features: DataFrame) -> DataFrame:
    """z-scores per column; a missing catch rate becomes 0 after scaling."""
    z = standardize(features, FEATURES)
    return z.withColumn("avg_n_receive", F.coalesce("avg_n_receive", F.lit(0.0))).select(
        "player", *FEATURES)


def _zone(y: str) -> F.Column:
    """The stretch of ten yards that a position lies in; what is beyond the
    field belongs to the last one."""
    return F.least(F.greatest(F.floor(F.col(y) / 10), F.lit(0)), F.lit(11)).cast("int")


def zone_values(throws: DataFrame) -> DataFrame:
    """Share of the throws from each stretch of the field whose possession
    scores: zone, value. ``throws`` carry their possession's attack_outcome."""
    scored = F.coalesce(F.col("attack_outcome") == 1, F.lit(False))
    return throws.groupBy(_zone("thrower_y").alias("zone")).agg(F.avg(scored.cast("int")).alias("value"))


def player_value_added(throws: DataFrame, values: DataFrame) -> DataFrame:
    """What each thrower's throws add to the chance of a goal.

    A goal adds what its zone lacked to 1, a turnover takes the zone's value
    away, another throw moves from one zone's value to the next. ``values`` is
    a table of ``zone_values``; a zone missing there is worth 0.
    """
    table = values.agg(F.map_from_entries(F.collect_list(F.struct("zone", "value"))).alias("_values"))

    def worth(y: str) -> F.Column:
        return F.coalesce(F.try_element_at("_values", _zone(y)), F.lit(0.0))

    start = worth("thrower_y")
    added = (F.when(F.col("goal") == 1, 1 - start).when(F.col("turnover") == 1, -start)
             .when(F.col("receiver_y").isNotNull(), worth("receiver_y") - start))
    return (attach_row(throws, table).select(F.col("thrower").alias("player"), added.alias("added")).dropna(subset="added")
            .groupBy("player").agg(F.count(F.lit(1)).alias("throws"), F.sum("added").alias("value_added"))
            .withColumn("per_throw", F.col("value_added") / F.col("throws")))


def player_outliers(scaled: DataFrame, max_volume: float = 0.0,
                    min_distance: float = 2.0) -> DataFrame:
    """Low-volume long throwers with the subset's medians, longest first."""
    sub = scaled.where((F.col("avg_n_throw") <= max_volume)
                       & (F.col("avg_throw_distance") >= min_distance))
    sub = attach_scalars(sub, [F.median("avg_n_throw").alias("median_n_throw"),
                               F.median("avg_throw_distance").alias("median_throw_distance")])
    return sub.select("player", "avg_n_throw", "avg_throw_distance", "median_n_throw",
                      "median_throw_distance",
                      ranked_position([F.desc("avg_throw_distance"), F.asc("player")]).alias("pos"))


# Reference SQL (DuckDB) over the raw tables.
_SEASON_TURNOVERS_SQL = """
, pst_ AS (
  SELECT CAST(year(date_) AS INTEGER) AS season, thrower, CAST(sum(turnover) AS BIGINT) AS turnovers,
         count(DISTINCT gameID) AS games, sum(turnover) / count(DISTINCT gameID) AS per_game
  FROM throws GROUP BY 1, 2
)"""

_PLAYER_SIDES_SQL = """
, thr_ AS (
  SELECT thrower AS player, count(*) AS throws, count(DISTINCT gameID) AS games_thrown,
         avg(d_) AS avg_throw_distance, avg(thrower_y) AS avg_thrower_y,
         count(*) FILTER (WHERE goal = 1) AS goals
  FROM league GROUP BY 1
), rec_ AS (
  SELECT receiver AS player, count(*) AS catches, count(DISTINCT gameID) AS games_caught
  FROM league WHERE turnover = 0 AND receiver IS NOT NULL GROUP BY 1
), feat_ AS (
  SELECT player, throws / games_thrown AS avg_n_throw, catches / NULLIF(games_caught, 0) AS avg_n_receive,
         avg_throw_distance, avg_thrower_y, goals / games_thrown AS avg_n_goal
  FROM thr_ LEFT JOIN rec_ USING (player)
), mom_ AS (
  SELECT avg(avg_n_throw) AS m1, stddev_samp(avg_n_throw) AS s1,
         avg(avg_n_receive) AS m2, stddev_samp(avg_n_receive) AS s2,
         avg(avg_throw_distance) AS m3, stddev_samp(avg_throw_distance) AS s3,
         avg(avg_thrower_y) AS m4, stddev_samp(avg_thrower_y) AS s4,
         avg(avg_n_goal) AS m5, stddev_samp(avg_n_goal) AS s5
  FROM feat_
), scaled_ AS (
  SELECT player,
         CASE WHEN s1 > 0 THEN (avg_n_throw - m1) / s1 END AS avg_n_throw,
         coalesce(CASE WHEN s2 > 0 THEN (avg_n_receive - m2) / s2 END, 0.0) AS avg_n_receive,
         CASE WHEN s3 > 0 THEN (avg_throw_distance - m3) / s3 END AS avg_throw_distance,
         CASE WHEN s4 > 0 THEN (avg_thrower_y - m4) / s4 END AS avg_thrower_y,
         CASE WHEN s5 > 0 THEN (avg_n_goal - m5) / s5 END AS avg_n_goal
  FROM feat_ CROSS JOIN mom_
)"""

PLAYER_SEASON_TURNOVERS_SQL = THROWS_SQL + _SEASON_TURNOVERS_SQL + "\nSELECT * FROM pst_"

TURNOVER_PRONE_THROWERS_SQL = THROWS_SQL + _SEASON_TURNOVERS_SQL + """
, pairs_ AS (SELECT DISTINCT home_teamID, CAST(year(date_) AS INTEGER) AS season, thrower FROM throws)
SELECT p.home_teamID, p.season, p.thrower, s.per_game,
       CAST(dense_rank() OVER (PARTITION BY p.home_teamID, p.season
                               ORDER BY s.per_game DESC NULLS LAST) AS INTEGER) AS rank
FROM pairs_ p LEFT JOIN pst_ s ON p.season = s.season AND p.thrower = s.thrower"""

PLAYER_VOLUME_SQL = THROWS_SQL + _PLAYER_SIDES_SQL + """
SELECT player, throws, games_thrown, CAST(coalesce(catches, 0) AS BIGINT) AS catches,
       CAST(coalesce(games_caught, 0) AS BIGINT) AS games_caught,
       throws / games_thrown AS avg_n_throw, catches / NULLIF(games_caught, 0) AS avg_n_receive
FROM thr_ LEFT JOIN rec_ USING (player)"""

PLAYER_FEATURES_SQL = THROWS_SQL + _PLAYER_SIDES_SQL + "\nSELECT * FROM feat_"

PLAYER_FEATURES_SCALED_SQL = THROWS_SQL + _PLAYER_SIDES_SQL + "\nSELECT * FROM scaled_"

PLAYER_OUTLIERS_SQL = THROWS_SQL + _PLAYER_SIDES_SQL + """
, sub_ AS (SELECT * FROM scaled_ WHERE avg_n_throw <= 0 AND avg_throw_distance >= 2)
SELECT player, avg_n_throw, avg_throw_distance,
       (SELECT median(avg_n_throw) FROM sub_) AS median_n_throw,
       (SELECT median(avg_throw_distance) FROM sub_) AS median_throw_distance,
       CAST(row_number() OVER (ORDER BY avg_throw_distance DESC, player) AS INTEGER) AS pos
FROM sub_"""

PLAYER_VALUE_ADDED_SQL = THROWS_SQL + PHASES_SQL + """
, valid_ AS (
  SELECT *, least(greatest(floor(thrower_y / 10), 0), 11) AS zone, least(greatest(floor(receiver_y / 10), 0), 11) AS next
  FROM phased_throws
  WHERE league_ AND date_ IS NOT NULL AND gameID IN (SELECT gameID FROM games) AND turnover IN (0, 1)
    AND game_quarter BETWEEN 1 AND 6 AND coalesce(isfinite(thrower_x), true) AND coalesce(isfinite(thrower_y), true)
), values_ AS (SELECT zone, avg(CASE WHEN attack_outcome = 1 THEN 1 ELSE 0 END) AS v FROM valid_ GROUP BY zone
), added_ AS (
  SELECT thrower, CASE WHEN goal = 1 THEN 1 - s.v WHEN turnover = 1 THEN -s.v
                       WHEN receiver_y IS NOT NULL THEN coalesce(e.v, 0) - s.v END AS added
  FROM valid_ t JOIN values_ s ON s.zone = t.zone LEFT JOIN values_ e ON e.zone = t.next)
SELECT thrower AS player, count(*) AS throws, sum(added) AS value_added, avg(added) AS per_throw
FROM added_ WHERE added IS NOT NULL GROUP BY thrower"""
