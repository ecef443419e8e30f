"""Games: clubs, schedule, results, per-club game rows, records and traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discflow.functions import columns as C
from discflow.operators.tables import ranked_position
from discflow.sources.feed import THROWS_SQL


def team_list(throws: DataFrame) -> DataFrame:
    """Distinct clubs found on either side, with their 1-based position in
    ascending byte order."""
    teams = (throws.select(F.explode(F.array("home_teamID", "away_teamID")).alias("team"))
             .where(F.col("team").isNotNull()).distinct())
    return teams.withColumn("pos", ranked_position([F.col("team").cast("binary").asc()]))


def season_schedule(throws: DataFrame) -> DataFrame:
    """Games with throws per season, and the first and last game date."""
    per_game = (throws.select("gameID").distinct()
                .withColumn("game_date", C.game_date("gameID"))
                .where(F.col("game_date").isNotNull()))
    return (per_game.groupBy(F.year("game_date").cast("int").alias("season"))
            .agg(F.count(F.lit(1)).alias("n_games"),
                 F.min("game_date").alias("first_date"),
                 F.max("game_date").alias("last_date")))


def match_results(throws: DataFrame) -> DataFrame:
    """One row per game from its first throw; anything but a home win is an
    away win, since draws cannot be represented."""
    first = (throws.groupBy("gameID")
             .agg(F.min_by(F.struct("home_teamID", "away_teamID", "home_team_win"),
                           "event_id").alias("f")))
    home, away = F.col("f.home_teamID"), F.col("f.away_teamID")
    home_won = F.coalesce(F.col("f.home_team_win") == 1, F.lit(False))
    return first.select(
        "gameID", C.game_date("gameID").alias("game_date"),
        home.alias("home_teamID"), away.alias("away_teamID"),
        F.when(home_won, home).otherwise(away).alias("winner"),
        F.when(home_won, away).otherwise(home).alias("loser"))


def game_flow(throws: DataFrame) -> DataFrame:
    """How each game went for its winner: final margin, highest lead and
    deficit, lead changes, and the quarter from which the winner stayed ahead.

    The score is read before every throw and once more after the last one. One
    scan forwards finds the side that led last; one backwards finds whether the
    winner leads in all readings to come. Both stay within a game.
    """
    home_won = F.coalesce(F.col("home_team_win") == 1, F.lit(False))
    diff = F.col("home_team_score") - F.col("away_team_score")
    after = diff + F.when(F.col("is_home_team"), F.col("goal")).otherwise(-F.col("goal"))
    in_order = Window.partitionBy("gameID").orderBy("event_id")
    is_last = F.lead("event_id").over(in_order).isNull()
    readings = F.when(is_last, F.array(diff, after)).otherwise(F.array(diff))
    read = (throws.select("gameID", "event_id", "game_quarter", "home_teamID", "away_teamID", home_won.alias("home_won"),
                          readings.alias("readings"))
            .select("*", F.posexplode("readings").alias("again", "diff"))
            .withColumn("lead", F.when(F.col("home_won"), F.col("diff")).otherwise(-F.col("diff"))))
    read = read.withColumn("ahead", F.when(F.col("lead") != 0, F.col("lead") > 0))
    w = Window.partitionBy("gameID").orderBy("event_id", "again")
    led_last = F.last("ahead", True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    to_come = F.min("lead").over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    read = read.select("*", (F.col("ahead") != led_last).alias("changed"), (to_come > 0).alias("held"),
                       F.struct("event_id", "again").alias("at"))
    out = read.groupBy("gameID").agg(
        F.min_by(F.struct("home_teamID", "away_teamID", "home_won"), "at").alias("f"),
        F.max_by("lead", "at").cast("int").alias("margin"), F.greatest(F.max("lead"), F.lit(0)).cast("int").alias("max_lead"),
        F.greatest(-F.min("lead"), F.lit(0)).cast("int").alias("max_deficit"),
        F.count_if("changed").cast("int").alias("lead_changes"),
        F.min_by("game_quarter", F.when(F.col("held"), F.col("at"))).alias("decided_in"))
    home, away = F.col("f.home_teamID"), F.col("f.away_teamID")
    return out.select("gameID", F.when(F.col("f.home_won"), home).otherwise(away).alias("winner"),
                      F.when(F.col("f.home_won"), away).otherwise(home).alias("loser"), "margin", "max_lead", "max_deficit",
                      "lead_changes", "decided_in", (F.col("margin") <= 2).alias("close"))


def team_games(throws: DataFrame) -> DataFrame:
    """Two rows per game, one per club, even for a side without throws."""
    m = match_results(throws)
    side = F.inline(F.array(
        F.struct(F.col("home_teamID").alias("team"), F.lit("home").alias("status")),
        F.struct(F.col("away_teamID").alias("team"), F.lit("away").alias("status"))))
    rows = m.select("gameID", "game_date", "winner", side)
    return rows.select(
        "gameID", "team", "game_date",
        F.year("game_date").cast("int").alias("season"),
        F.month("game_date").cast("int").alias("month"),
        "status",
        F.when(F.col("team") == F.col("winner"), 1).otherwise(0).alias("win"))


def season_records(games: DataFrame) -> DataFrame:
    """Wins and losses per club and season, ranked by wins within the season."""
    rec = (games.groupBy("season", "team")
           .agg(F.count(F.lit(1)).alias("games"), F.sum("win").cast("long").alias("wins"))
           .withColumn("losses", F.col("games") - F.col("wins")))
    return rec.withColumn("season_rank", ranked_position(
        [F.desc("wins"), F.asc("team")], partition=["season"]))


def team_appearances(games: DataFrame) -> DataFrame:
    return (games.groupBy("team")
            .agg(C.count_when(F.col("status") == "home").alias("home_games"),
                 C.count_when(F.col("status") == "away").alias("away_games"))
            .withColumn("total_games", F.col("home_games") + F.col("away_games")))


def standings(games: DataFrame) -> DataFrame:
    """League table, best first; clubs without a win are kept."""
    t = (games.groupBy("team")
         .agg(F.count(F.lit(1)).alias("games"), F.sum("win").cast("long").alias("wins"))
         .withColumn("losses", F.col("games") - F.col("wins"))
         .withColumn("win_share", C.safe_div("wins", "games")))
    return t.withColumn("pos", ranked_position(
        [F.desc_nulls_last("win_share"), F.desc("wins"), F.asc("team")]))


def venue_records(throws: DataFrame) -> DataFrame:
    """Wins, losses and own throws per club at home and away, from each
    club's own side of the result; both locations for every club."""
    per_side_throws = (throws.groupBy("gameID", "is_home_team")
                       .agg(F.count(F.lit(1)).alias("n")))
    games = (throws.groupBy("gameID")
             .agg(F.min_by(F.struct("home_teamID", "away_teamID", "home_team_win"),
                           "event_id").alias("f")))
    sides = games.select("gameID", F.inline(F.array(
        F.struct(F.col("f.home_teamID").alias("team"), F.lit("home").alias("location"),
                 F.lit(True).alias("is_home_team"),
                 F.when(F.col("f.home_team_win") == 1, 1).otherwise(0).alias("win")),
        F.struct(F.col("f.away_teamID").alias("team"), F.lit("away").alias("location"),
                 F.lit(False).alias("is_home_team"),
                 F.when(F.col("f.home_team_win") == 0, 1).otherwise(0).alias("win")))))
    sides = sides.join(per_side_throws, ["gameID", "is_home_team"], "left")
    rec = (sides.groupBy("team", "location")
           .agg(F.count(F.lit(1)).alias("games"), F.sum("win").cast("long").alias("wins"),
                F.sum(F.coalesce("n", F.lit(0))).cast("long").alias("throws")))
    clubs = rec.select("team").distinct()
    locs = clubs.select("team", F.explode(F.array(F.lit("home"), F.lit("away"))).alias("location"))
    out = locs.join(rec, ["team", "location"], "left")
    return out.select(
        "team", "location",
        F.coalesce("games", F.lit(0)).cast("long").alias("games"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
        (F.coalesce("games", F.lit(0)) - F.coalesce("wins", F.lit(0))).cast("long").alias("losses"),
        F.coalesce("throws", F.lit(0)).cast("long").alias("throws"))


def game_trace(throws: DataFrame, game: str | None, min_clock: float | None = None,
               goals_only: bool = False) -> DataFrame:
    """One game's throws as segments with score and possession state.

    ``throw_seq`` is numbered over the whole game before the clock and goal
    filters; the game filter reaches the Parquet scan. ``game=None`` keeps
    the games of ``throws``, for callers that already chose them.
    """
    g = throws if game is None else throws.where(F.col("gameID") == game)
    g = g.withColumn("throw_seq", F.row_number().over(
        Window.partitionBy("gameID").orderBy("event_id")).cast("int"))
    if min_clock is not None:
        g = g.where(F.col("times") >= min_clock)
    if goals_only:
        g = g.where(F.col("goal") == 1)
    return g.select("event_id", "throw_seq", "team", "thrower", "receiver",
                    F.col("thrower_x").alias("x_start"), F.col("thrower_y").alias("y_start"),
                    F.col("receiver_x").alias("x_end"), F.col("receiver_y").alias("y_end"),
                    "home_team_score", "away_team_score", "possession_num", "times", "goal",
                    "turnover")


# Reference SQL (DuckDB) over the raw tables.
_MATCH_SQL = """
, first_ AS (
  SELECT gameID, arg_min(home_teamID, event_id) AS h, arg_min(away_teamID, event_id) AS a,
         arg_min(home_team_win, event_id) AS hw,
         CAST(try_strptime(substr(gameID, 1, 10), '%Y-%m-%d') AS DATE) AS game_date
  FROM {src} GROUP BY gameID
), results_ AS (
  SELECT gameID, game_date, h AS home_teamID, a AS away_teamID,
         CASE WHEN hw = 1 THEN h ELSE a END AS winner, CASE WHEN hw = 1 THEN a ELSE h END AS loser
  FROM first_
)"""

_TEAM_GAMES_SQL = THROWS_SQL + _MATCH_SQL.format(src="league") + """
, tg_ AS (
  SELECT gameID, team, game_date, CAST(year(game_date) AS INTEGER) AS season,
         CAST(month(game_date) AS INTEGER) AS month, status,
         CASE WHEN team = winner THEN 1 ELSE 0 END AS win
  FROM (SELECT gameID, home_teamID AS team, game_date, 'home' AS status, winner FROM results_
        UNION ALL
        SELECT gameID, away_teamID, game_date, 'away', winner FROM results_)
)"""

TEAM_LIST_SQL = THROWS_SQL + """
SELECT team, CAST(row_number() OVER (ORDER BY team) AS INTEGER) AS pos
FROM (SELECT DISTINCT unnest([home_teamID, away_teamID]) AS team FROM league)
WHERE team IS NOT NULL"""

SEASON_SCHEDULE_SQL = THROWS_SQL + """
SELECT CAST(year(date_) AS INTEGER) AS season, count(DISTINCT gameID) AS n_games,
       min(date_) AS first_date, max(date_) AS last_date
FROM throws WHERE date_ IS NOT NULL GROUP BY 1"""

MATCH_RESULTS_SQL = THROWS_SQL + _MATCH_SQL.format(src="throws") + "\nSELECT * FROM results_"

TEAM_GAMES_SQL = _TEAM_GAMES_SQL + "\nSELECT * FROM tg_"

SEASON_RECORDS_SQL = _TEAM_GAMES_SQL + """
SELECT season, team, count(*) AS games, CAST(sum(win) AS BIGINT) AS wins,
       count(*) - CAST(sum(win) AS BIGINT) AS losses,
       CAST(row_number() OVER (PARTITION BY season ORDER BY sum(win) DESC, team) AS INTEGER) AS season_rank
FROM tg_ GROUP BY season, team"""

TEAM_APPEARANCES_SQL = _TEAM_GAMES_SQL + """
SELECT team, count(*) FILTER (WHERE status = 'home') AS home_games,
       count(*) FILTER (WHERE status = 'away') AS away_games, count(*) AS total_games
FROM tg_ GROUP BY team"""

STANDINGS_SQL = _TEAM_GAMES_SQL + """
SELECT team, count(*) AS games, CAST(sum(win) AS BIGINT) AS wins,
       count(*) - CAST(sum(win) AS BIGINT) AS losses, sum(win) / count(*) AS win_share,
       CAST(row_number() OVER (ORDER BY sum(win) / count(*) DESC, sum(win) DESC, team) AS INTEGER) AS pos
FROM tg_ GROUP BY team"""

VENUE_RECORDS_SQL = THROWS_SQL + """
, f_ AS (
  SELECT gameID, arg_min(home_teamID, event_id) AS h, arg_min(away_teamID, event_id) AS a,
         arg_min(home_team_win, event_id) AS hw,
         count(*) FILTER (WHERE is_home_team) AS nh, count(*) FILTER (WHERE NOT is_home_team) AS na
  FROM league GROUP BY gameID
), s_ AS (
  SELECT h AS team, 'home' AS location, CASE WHEN hw = 1 THEN 1 ELSE 0 END AS win, nh AS n FROM f_
  UNION ALL
  SELECT a, 'away', CASE WHEN hw = 0 THEN 1 ELSE 0 END, na FROM f_
), r_ AS (
  SELECT team, location, count(*) AS games, sum(win) AS wins, sum(n) AS throws FROM s_ GROUP BY ALL
), l_ AS (
  SELECT team, loc AS location FROM (SELECT DISTINCT team FROM r_)
  CROSS JOIN (VALUES ('home'), ('away')) v(loc)
)
SELECT team, location, CAST(coalesce(games, 0) AS BIGINT) AS games,
       CAST(coalesce(wins, 0) AS BIGINT) AS wins,
       CAST(coalesce(games, 0) - coalesce(wins, 0) AS BIGINT) AS losses,
       CAST(coalesce(throws, 0) AS BIGINT) AS throws
FROM l_ LEFT JOIN r_ USING (team, location)"""

GAME_TRACE_SQL = THROWS_SQL + """
SELECT event_id, CAST(row_number() OVER (PARTITION BY gameID ORDER BY event_id) AS INTEGER) AS throw_seq,
       team, thrower, receiver, thrower_x AS x_start, thrower_y AS y_start,
       receiver_x AS x_end, receiver_y AS y_end, home_team_score, away_team_score,
       possession_num, times, goal, turnover
FROM throws WHERE gameID = (SELECT arg_min(gameID, event_id) FROM throw_feed)"""

GAME_FLOW_SQL = THROWS_SQL + """
, read_ AS (
  SELECT gameID, event_id, 0 AS again, game_quarter, home_teamID, away_teamID, home_team_win,
         home_team_score - away_team_score AS diff FROM league
  UNION ALL
  SELECT gameID, event_id, 1, game_quarter, home_teamID, away_teamID, home_team_win,
         home_team_score - away_team_score + CASE WHEN is_home_team THEN goal ELSE -goal END
  FROM league QUALIFY row_number() OVER (PARTITION BY gameID ORDER BY event_id DESC) = 1
), lead_ AS (
  SELECT *, row_number() OVER (PARTITION BY gameID ORDER BY event_id, again) AS i,
         CASE WHEN home_team_win = 1 THEN diff ELSE -diff END AS lead FROM read_
), leaders_ AS (
  SELECT gameID, lead > 0 AS ahead, lag(lead > 0) OVER (PARTITION BY gameID ORDER BY i) AS before FROM lead_ WHERE lead <> 0
), changes_ AS (SELECT gameID, count(*) AS n FROM leaders_ WHERE ahead <> before GROUP BY gameID
), decided_ AS (
  SELECT l.gameID, arg_min(l.game_quarter, l.i) AS decided_in
  FROM lead_ l LEFT JOIN (SELECT gameID, max(i) AS i FROM lead_ WHERE lead <= 0 GROUP BY gameID) b USING (gameID)
  WHERE l.i > coalesce(b.i, 0) GROUP BY l.gameID)
SELECT gameID, CASE WHEN any_value(home_team_win) = 1 THEN any_value(home_teamID) ELSE any_value(away_teamID) END AS winner,
       CASE WHEN any_value(home_team_win) = 1 THEN any_value(away_teamID) ELSE any_value(home_teamID) END AS loser,
       CAST(arg_max(lead, i) AS INTEGER) AS margin, CAST(greatest(max(lead), 0) AS INTEGER) AS max_lead,
       CAST(greatest(-min(lead), 0) AS INTEGER) AS max_deficit, CAST(coalesce(any_value(n), 0) AS INTEGER) AS lead_changes,
       any_value(decided_in) AS decided_in, arg_max(lead, i) <= 2 AS close
FROM lead_ LEFT JOIN changes_ USING (gameID) LEFT JOIN decided_ USING (gameID) GROUP BY gameID"""
