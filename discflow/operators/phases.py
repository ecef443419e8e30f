"""Possessions ("phases"): maximal runs of consecutive throws of one game that
share the quarter, the throwing side, the possession number and the score.

A phase is numbered inside its game by a running count of key changes in
``event_id`` order. The window is partitioned by game only, so it reuses the
partitioning of :func:`discflow.sources.feed.distinct_events` and a task
never holds more than one game's throws at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discflow.functions.columns import count_when

PHASE_KEY = ["game_quarter", "is_home_team", "possession_num",
             "home_team_score", "away_team_score"]


def run_ids(df: DataFrame, keys: list[str], partition: list[str], order: list[str],
            name: str) -> DataFrame:
    """Number runs of equal ``keys`` 1.. inside each partition, in ``order``.

    A key that returns after a different key starts a new run. Keys compare
    null-safely.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    key = F.struct(*[F.col(k) for k in keys])
    starts = F.when(F.lag(key).over(w).eqNullSafe(key), 0).otherwise(1)
    return (df.withColumn("_run_start", starts)
            .withColumn(name, F.sum("_run_start").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
            .drop("_run_start"))


def assign_phases(throws: DataFrame) -> DataFrame:
    """Add ``phase_no`` to each throw."""
    return run_ids(throws, PHASE_KEY, ["gameID"], ["event_id"], "phase_no")


def attack_outcome(goals: F.Column, turnovers: F.Column) -> F.Column:
    """1 for exactly one goal, 0 for no goal and a turnover, -1 for neither,
    NULL for two or more goals."""
    return (F.when(goals == 1, 1)
            .when((goals == 0) & (turnovers >= 1), 0)
            .when((goals == 0) & (turnovers == 0), -1)
            .cast("int"))


def phase_table(phased: DataFrame) -> DataFrame:
    """One row per phase of throws that carry ``phase_no``, ``team`` and ``goal``."""
    return (phased.groupBy("gameID", "phase_no")
            .agg(F.min_by("team", "event_id").alias("team"),
                 F.min_by("game_quarter", "event_id").alias("game_quarter"),
                 F.min_by("possession_num", "event_id").alias("possession_num"),
                 F.count(F.lit(1)).alias("n_throws"),
                 F.sum("goal").cast("long").alias("goals"),
                 F.sum("turnover").cast("long").alias("turnovers"),
                 (F.max("times") - F.min("times")).alias("duration"),
                 F.max("possession_throw").alias("max_possession_throw"))
            .withColumn("attack_outcome", attack_outcome(F.col("goals"), F.col("turnovers"))))


def with_phase_outcome(phased: DataFrame) -> DataFrame:
    """Each throw with its phase's ``attack_outcome`` and highest
    ``possession_throw``, by a window over the phase instead of a join back."""
    w = Window.partitionBy("gameID", "phase_no")
    return phased.withColumns({
        "attack_outcome": attack_outcome(F.sum("goal").over(w), F.sum("turnover").over(w)),
        "phase_max_throw": F.max("possession_throw").over(w),
    })


def phase_result_by_key(throws: DataFrame) -> DataFrame:
    """Order-free split of throws by equal phase key (nulls equal): 'scoring'
    if any throw of the key is a goal, else 'turnover' if any is a turnover,
    else 'unfinished'."""
    w = Window.partitionBy("gameID", *PHASE_KEY)
    has_goal = F.max("goal").over(w)
    has_turnover = F.max("turnover").over(w)
    return throws.withColumn(
        "result",
        F.when(has_goal == 1, F.lit("scoring"))
        .when(has_turnover == 1, F.lit("turnover"))
        .otherwise(F.lit("unfinished")))


__all__ = ["PHASE_KEY", "run_ids", "assign_phases", "attack_outcome", "phase_table",
           "with_phase_outcome", "phase_result_by_key", "count_when"]


# Reference SQL (DuckDB): phases numbered over ``throws`` (appended to
# THROWS_SQL), ``phase_rows`` with one row per phase and ``phased_throws``
# with each throw's phase outcome and highest possession_throw.
PHASES_SQL = """
, marks_ AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR lag(game_quarter) OVER w IS DISTINCT FROM game_quarter
                   OR lag(is_home_team) OVER w IS DISTINCT FROM is_home_team
                   OR lag(possession_num) OVER w IS DISTINCT FROM possession_num
                   OR lag(home_team_score) OVER w IS DISTINCT FROM home_team_score
                   OR lag(away_team_score) OVER w IS DISTINCT FROM away_team_score
              THEN 1 ELSE 0 END AS start_
  FROM throws WINDOW w AS (PARTITION BY gameID ORDER BY event_id)
), numbered AS (
  SELECT * EXCLUDE (start_),
         CAST(sum(start_) OVER (PARTITION BY gameID ORDER BY event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS phase_no
  FROM marks_
), phase_rows AS (
  SELECT gameID, phase_no, arg_min(team, event_id) AS team,
         arg_min(game_quarter, event_id) AS game_quarter,
         arg_min(possession_num, event_id) AS possession_num,
         count(*) AS n_throws, CAST(sum(goal) AS BIGINT) AS goals,
         CAST(sum(turnover) AS BIGINT) AS turnovers,
         CAST(CASE WHEN sum(goal) = 1 THEN 1
                   WHEN sum(goal) = 0 AND sum(turnover) >= 1 THEN 0
                   WHEN sum(goal) = 0 AND sum(turnover) = 0 THEN -1 END AS INTEGER) AS attack_outcome,
         max(times) - min(times) AS duration,
         max(possession_throw) AS max_throw_,
         bool_and(NOT coalesce(home_teamID IN ('allstars1', 'allstars2'), false)
              AND NOT coalesce(away_teamID IN ('allstars1', 'allstars2'), false)) AS league_
  FROM numbered GROUP BY gameID, phase_no
), phased_throws AS (
  SELECT n.*, p.attack_outcome, p.max_throw_ AS phase_max_throw, p.league_
  FROM numbered n JOIN phase_rows p USING (gameID, phase_no)
)"""
