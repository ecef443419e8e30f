"""Possession analytics: phases, their outcomes, conversion, durations,
hockey assists, last throws, scoring paths and hucks.

Phases are numbered on all games; exhibition filters remove whole games, so
filtering before or after numbering gives the same phase numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discflow.config import FIELD
from discflow.functions import columns as C
from discflow.operators import phases as PH
from discflow.operators.phases import PHASES_SQL
from discflow.operators.tables import attach_row, ecdf, share_of_total
from discflow.plans.teams import conversion_from_phases
from discflow.sources.feed import THROWS_SQL


def phase_outcomes(throws: DataFrame) -> DataFrame:
    """One row per phase with its club, size, duration and outcome."""
    p = PH.phase_table(PH.assign_phases(throws))
    return p.select("gameID", "phase_no", "team", "game_quarter", "possession_num",
                    "n_throws", "goals", "turnovers", "attack_outcome", "duration")


def annotated_throws(throws: DataFrame) -> DataFrame:
    """Every throw, mirrored so that positive x is right, with club, season,
    path, phase and the phase's outcome."""
    t = PH.with_phase_outcome(PH.assign_phases(throws))
    t = t.withColumns({"thrower_x": C.mirrored("thrower_x"),
                       "receiver_x": C.mirrored("receiver_x")})
    t = t.withColumns({
        "x_diff": F.col("receiver_x") - F.col("thrower_x"),
        "y_diff": F.col("receiver_y") - F.col("thrower_y"),
        "season": C.season_of("gameID"),
        "throw_path": C.wing_path("thrower_x", "receiver_x"),
    })
    geo_ok = F.col("receiver_x").isNotNull() & F.col("receiver_y").isNotNull()
    t = t.withColumns({
        "x_diff": F.when(geo_ok, F.col("x_diff")),
        "y_diff": F.when(geo_ok, F.col("y_diff")),
    }).withColumns({
        "throw_distance": F.sqrt(F.col("x_diff") ** 2 + F.col("y_diff") ** 2),
        "throw_angle": F.atan2(F.col("y_diff"), F.col("x_diff")),
    })
    return t.select("event_id", "gameID", "team", "season", "thrower_x", "thrower_y",
                    "receiver_x", "receiver_y", "x_diff", "y_diff", "throw_distance",
                    "throw_angle", "goal", "turnover", "throw_path", "phase_no",
                    "attack_outcome")


def attack_buildup(throws: DataFrame) -> DataFrame:
    """How each club's possessions start, switch sides and end, and how many
    of those begun in its own half get past midfield and score.

    A switch is a throw from the other side of the field than the last one that
    wasn't thrown from its middle.
    """
    w = Window.partitionBy("gameID", "phase_no").orderBy("event_id")
    side = F.when(F.col("thrower_x") != 0, F.col("thrower_x") > 0)
    phased = PH.assign_phases(throws).withColumn("side", side)
    before = F.last("side", True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    past = (F.col("thrower_y") >= FIELD.midpoint) | ((F.col("turnover") == 0) & (F.col("receiver_y") >= FIELD.midpoint))
    phases = (phased.withColumn("switched", F.col("side") != before).groupBy("gameID", "phase_no")
              .agg(F.min_by("team", "event_id").alias("team"), F.min_by("thrower_y", "event_id").alias("start_y"),
                   F.max_by("thrower_y", "event_id").alias("end_y"), F.count_if("switched").alias("switches"),
                   F.coalesce(F.max(past), F.lit(False)).alias("past"),
                   PH.attack_outcome(F.sum("goal"), F.sum("turnover")).alias("outcome")))
    buildup = F.col("start_y") < FIELD.midpoint
    through = buildup & F.col("past")
    return (phases.groupBy("team")
            .agg(F.count(F.lit(1)).alias("possessions"), *[F.avg(c).alias(c) for c in ("start_y", "end_y", "switches")],
                 F.count_if(buildup).alias("buildups"), F.count_if(through).alias("breakthroughs"),
                 F.count_if(through & (F.col("outcome") == 1)).alias("goals"))
            .withColumns({"breakthrough_rate": C.safe_div("breakthroughs", "buildups"),
                          "scoring_rate": C.safe_div("goals", "breakthroughs")}))


def conversion_rates(throws: DataFrame) -> DataFrame:
    """Share of each club's phases that score, and that score on the point's
    first possession."""
    return conversion_from_phases(PH.phase_table(PH.assign_phases(throws)))


def _durations(phases: DataFrame, approx: bool) -> DataFrame:
    scoring = F.col("attack_outcome") == 1
    turnover = F.col("attack_outcome") == 0

    def med(cond):
        v = F.when(cond, F.col("duration"))
        return F.percentile_approx(v, 0.5, 10000) if approx else F.median(v)

    return (phases.groupBy("team")
            .agg(C.count_when(scoring).alias("n_scoring"),
                 med(scoring).cast("double").alias("median_scoring"),
                 C.count_when(turnover).alias("n_turnover"),
                 med(turnover).cast("double").alias("median_turnover")))


def phase_durations(throws: DataFrame) -> DataFrame:
    """Exact interpolated median duration of scoring and of turnover phases."""
    return _durations(PH.phase_table(PH.assign_phases(throws)), approx=False)


def phase_durations_approx(throws: DataFrame) -> DataFrame:
    """As :func:`phase_durations` with a mergeable quantile sketch in place of
    the exact median, whose state grows with the distinct durations."""
    return _durations(PH.phase_table(PH.assign_phases(throws)), approx=True)


def hockey_assists(throws: DataFrame) -> DataFrame:
    """In scoring phases whose highest throw number m exceeds 1, the throws
    numbered m - 1 (by value: a gap gives none)."""
    t = PH.with_phase_outcome(PH.assign_phases(throws))
    t = t.where((F.col("attack_outcome") == 1) & (F.col("phase_max_throw") > 1)
                & (F.col("possession_throw") == F.col("phase_max_throw") - 1))
    return t.select("event_id", "gameID", "phase_no", "team", "thrower", "receiver",
                    "possession_throw", "thrower_x", "thrower_y")


def phase_end_throws(throws: DataFrame, outcome: int | None = None) -> DataFrame:
    """The throws carrying each phase's highest throw number, with the outcome."""
    t = PH.with_phase_outcome(PH.assign_phases(throws))
    t = t.where(F.col("possession_throw") == F.col("phase_max_throw"))
    if outcome is not None:
        t = t.where(F.col("attack_outcome") == outcome)
    return t.select("event_id", "gameID", "phase_no", "team", "thrower", "receiver",
                    "possession_throw", "thrower_x", "thrower_y", "attack_outcome")


def throws_by_phase_result(throws: DataFrame) -> DataFrame:
    return PH.phase_result_by_key(throws).select("event_id", "result")


def scoring_path_mix(throws: DataFrame, unit: str = "phases") -> DataFrame:
    """How often each mirrored path appears in a club's scoring phases."""
    t = PH.with_phase_outcome(PH.assign_phases(throws))
    t = t.withColumn("throw_path", C.wing_path(C.mirrored("thrower_x"), C.mirrored("receiver_x")))
    t = t.where((F.col("attack_outcome") == 1) & F.col("throw_path").isNotNull())
    if unit == "phases":
        counts = (t.groupBy("team", "throw_path")
                  .agg(F.count_distinct("gameID", "phase_no").alias("n")))
    elif unit == "throws":
        counts = t.groupBy("team", "throw_path").agg(F.count(F.lit(1)).alias("n"))
    else:
        raise ValueError("unit must be 'phases' or 'throws'")
    return share_of_total(counts, "n", by=["team"]).select("team", "throw_path", "n", "share")


def goals_after_turnovers(throws: DataFrame) -> DataFrame:
    """Goals on the second or later possession of a point, and their share of all goals."""
    goals = throws.where(F.col("goal") == 1)
    total = goals.agg(F.count(F.lit(1)).alias("_all"))
    by_num = (goals.where(F.col("possession_num") > 1).groupBy("possession_num")
              .agg(F.count(F.lit(1)).alias("n_goals")))
    return (attach_row(by_num, total)
            .select("possession_num", "n_goals", C.safe_div("n_goals", "_all").alias("share")))


def scoring_phase_distance(throws: DataFrame) -> DataFrame:
    """Mean throw distance in scoring phases beside that of all completed throws."""
    t = PH.with_phase_outcome(PH.assign_phases(throws)).withColumn("_d", C.distance())
    per = (t.groupBy("team")
           .agg(F.avg(F.when(F.col("attack_outcome") == 1, F.col("_d"))).alias("scoring"),
                F.avg(F.when(F.col("turnover") == 0, F.col("_d"))).alias("completed")))
    return per.unpivot("team", ["scoring", "completed"], "kind", "avg_distance")


def huck_outcomes(throws: DataFrame, min_gain: float = FIELD.huck_gain) -> DataFrame:
    """Hucks (downfield gain of at least ``min_gain``) by their phase's outcome."""
    t = PH.with_phase_outcome(PH.assign_phases(throws))
    return (t.where(C.gain() >= min_gain).groupBy("attack_outcome")
            .agg(F.count(F.lit(1)).alias("n")))


def throws_to_score_ecdf(throws: DataFrame) -> DataFrame:
    """Cumulative share of goals thrown at or before each throw number of a possession."""
    goals = throws.where(F.col("goal") == 1).select(F.col("possession_throw").alias("throws"))
    return ecdf(goals, "throws").select("throws", "n", "cum_share")


# Reference SQL (DuckDB) over the raw tables.
_PHASED_SQL = THROWS_SQL + PHASES_SQL

PHASE_OUTCOMES_SQL = _PHASED_SQL + """
SELECT gameID, phase_no, team, game_quarter, possession_num, n_throws, goals, turnovers,
       attack_outcome, duration
FROM phase_rows"""

ANNOTATED_THROWS_SQL = _PHASED_SQL + """
, m_ AS (
  SELECT *, 0 - thrower_x AS mtx_, 0 - receiver_x AS mrx_,
         receiver_x IS NOT NULL AND receiver_y IS NOT NULL AS ok_
  FROM phased_throws
)
SELECT event_id, gameID, team, CAST(year(date_) AS INTEGER) AS season,
       mtx_ AS thrower_x, thrower_y, mrx_ AS receiver_x, receiver_y,
       CASE WHEN ok_ THEN mrx_ - mtx_ END AS x_diff,
       CASE WHEN ok_ THEN receiver_y - thrower_y END AS y_diff,
       CASE WHEN ok_ THEN sqrt((mrx_ - mtx_) ^ 2 + (receiver_y - thrower_y) ^ 2) END AS throw_distance,
       CASE WHEN ok_ THEN atan2(receiver_y - thrower_y, mrx_ - mtx_) END AS throw_angle,
       goal, turnover, mpath_ AS throw_path, phase_no, attack_outcome
FROM m_"""

PHASE_DURATIONS_SQL = _PHASED_SQL + """
SELECT team, count(*) FILTER (WHERE attack_outcome = 1) AS n_scoring,
       median(duration) FILTER (WHERE attack_outcome = 1) AS median_scoring,
       count(*) FILTER (WHERE attack_outcome = 0) AS n_turnover,
       median(duration) FILTER (WHERE attack_outcome = 0) AS median_turnover
FROM phase_rows WHERE league_ GROUP BY team"""

HOCKEY_ASSISTS_SQL = _PHASED_SQL + """
SELECT event_id, gameID, phase_no, team, thrower, receiver, possession_throw, thrower_x, thrower_y
FROM phased_throws
WHERE attack_outcome = 1 AND phase_max_throw > 1 AND possession_throw = phase_max_throw - 1"""

PHASE_END_THROWS_SQL = _PHASED_SQL + """
SELECT event_id, gameID, phase_no, team, thrower, receiver, possession_throw, thrower_x, thrower_y,
       attack_outcome
FROM phased_throws WHERE possession_throw = phase_max_throw"""

THROWS_BY_PHASE_RESULT_SQL = THROWS_SQL + """
SELECT event_id,
       CASE WHEN max(goal) OVER k = 1 THEN 'scoring'
            WHEN max(turnover) OVER k = 1 THEN 'turnover' ELSE 'unfinished' END AS result
FROM throws
WINDOW k AS (PARTITION BY gameID, game_quarter, is_home_team, possession_num,
                          home_team_score, away_team_score)"""

SCORING_PATH_MIX_SQL = _PHASED_SQL + """
, c_ AS (
  SELECT team, mpath_ AS throw_path, count(DISTINCT (gameID, phase_no)) AS n
  FROM phased_throws WHERE league_ AND attack_outcome = 1 AND mpath_ IS NOT NULL
  GROUP BY ALL
)
SELECT team, throw_path, n, n / sum(n) OVER (PARTITION BY team) AS share FROM c_"""

GOALS_AFTER_TURNOVERS_SQL = THROWS_SQL + """
SELECT possession_num, count(*) AS n_goals,
       count(*) / (SELECT count(*) FROM throws WHERE goal = 1) AS share
FROM throws WHERE goal = 1 AND possession_num > 1 GROUP BY possession_num"""

SCORING_PHASE_DISTANCE_SQL = _PHASED_SQL + """
, k_ AS (
  SELECT team, avg(d_) FILTER (WHERE attack_outcome = 1) AS scoring,
         avg(d_) FILTER (WHERE turnover = 0) AS completed
  FROM phased_throws WHERE league_ GROUP BY team
)
SELECT team, 'scoring' AS kind, scoring AS avg_distance FROM k_
UNION ALL SELECT team, 'completed', completed FROM k_"""

HUCK_OUTCOMES_SQL = _PHASED_SQL + """
SELECT attack_outcome, count(*) AS n FROM phased_throws
WHERE receiver_y - thrower_y >= 40 GROUP BY attack_outcome"""

THROWS_TO_SCORE_ECDF_SQL = THROWS_SQL + """
, v_ AS (SELECT possession_throw AS throws, count(*) AS n FROM throws
         WHERE goal = 1 AND possession_throw IS NOT NULL GROUP BY 1)
SELECT throws, n,
       sum(n) OVER (ORDER BY throws ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(n) OVER () AS cum_share
FROM v_"""

ATTACK_BUILDUP_SQL = THROWS_SQL + PHASES_SQL + """
, sides_ AS (
  SELECT gameID, phase_no, sign(thrower_x) AS side,
         lag(sign(thrower_x)) OVER (PARTITION BY gameID, phase_no ORDER BY event_id) AS before
  FROM phased_throws WHERE thrower_x <> 0
), switches_ AS (SELECT gameID, phase_no, count(*) AS n FROM sides_ WHERE side <> before GROUP BY ALL
), attacks_ AS (
  SELECT gameID, phase_no, arg_min(team, event_id) AS team, arg_min(thrower_y, event_id) AS start_y,
         arg_max(thrower_y, event_id) AS end_y, any_value(attack_outcome) AS outcome,
         coalesce(bool_or(thrower_y >= 60 OR (turnover = 0 AND receiver_y >= 60)), false) AS past
  FROM phased_throws WHERE league_ GROUP BY ALL)
SELECT team, count(*) AS possessions, avg(start_y) AS start_y, avg(end_y) AS end_y, avg(coalesce(n, 0)) AS switches,
       count(*) FILTER (start_y < 60) AS buildups, count(*) FILTER (start_y < 60 AND past) AS breakthroughs,
       count(*) FILTER (start_y < 60 AND past AND outcome = 1) AS goals,
       count(*) FILTER (start_y < 60 AND past) / nullif(count(*) FILTER (start_y < 60), 0) AS breakthrough_rate,
       count(*) FILTER (start_y < 60 AND past AND outcome = 1)
         / nullif(count(*) FILTER (start_y < 60 AND past), 0) AS scoring_rate
FROM attacks_ LEFT JOIN switches_ USING (gameID, phase_no) GROUP BY team"""
