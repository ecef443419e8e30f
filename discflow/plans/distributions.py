"""Distributions of throws: histograms, angular sectors, box summaries, and
the stacked distance bins of player clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discflow.functions import columns as C
from discflow.operators import phases as PH
from discflow.operators.tables import box_summary as _box
from discflow.operators.tables import histogram
from discflow.operators.phases import PHASES_SQL
from discflow.sources.feed import THROWS_SQL


def throw_distance_histogram(throws: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width distance bins over the range of all throws, by outcome."""
    t = throws.select(C.outcome_label().alias("outcome"), C.distance().alias("d"))
    return histogram(t, "d", bins, by=["outcome"]).select("outcome", "bin", "lower", "upper", "n")


def angle_histogram(throws: DataFrame, bins: int = 30, by_outcome: bool = False) -> DataFrame:
    """Throw directions in equal sectors over [-pi, pi]."""
    grp = C.outcome_label() if by_outcome else F.lit("all")
    t = throws.select(grp.alias("grp"), C.angle().alias("a"))
    h = histogram(t, "a", bins, by=["grp"], lo=-math.pi, hi=math.pi)
    return h.select("grp", F.col("bin").alias("sector"), "lower", "upper", "n")


def box_summary(throws: DataFrame) -> DataFrame:
    """Box-plot numbers of throw distance per outcome."""
    t = throws.select(C.outcome_label().alias("outcome"), C.distance().alias("d"))
    return _box(t, "d", ["outcome"]).select("outcome", "n", "q1", "median", "q3",
                                            "lower_whisker", "upper_whisker", "n_outliers")


def turnovers_per_game_histogram(throws: DataFrame, bins: int = 30) -> DataFrame:
    """Turnovers of each side in each game, in equal-width bins."""
    per = (throws.groupBy("gameID", "is_home_team")
           .agg(F.sum("turnover").cast("double").alias("tpg")))
    return histogram(per, "tpg", bins).select("bin", "lower", "n")


def cross_y_histogram(throws: DataFrame, subset: str = "completed", bins: int = 30,
                      margin: float = 5.0) -> DataFrame:
    """Downfield position of wide crosses by their phase's outcome."""
    t = PH.with_phase_outcome(PH.assign_phases(throws))
    path = C.wing_path(C.mirrored("thrower_x"), C.mirrored("receiver_x"))
    wide = (F.abs("thrower_x") >= margin) | (F.abs("receiver_x") >= margin)
    t = t.where((path == "cross_throw") & wide)
    if subset == "completed":
        t = t.where(F.col("turnover") == 0)
    elif subset == "ended":
        t = t.where(F.col("attack_outcome").isin(0, 1))
    else:
        raise ValueError("subset must be 'completed' or 'ended'")
    return histogram(t.select("attack_outcome", "thrower_y"), "thrower_y", bins,
                     by=["attack_outcome"]).select("attack_outcome", "bin", "lower", "n")


def dot_bins(annotated: DataFrame, clusters: DataFrame, bins: int = 30) -> DataFrame:
    """Distance bins shared by all groups, stacked by thrower cluster and turnover.

    ``annotated`` are annotated throws carrying ``thrower``; ``clusters``
    holds (player, cluster). Throws of unclustered throwers are dropped.
    """
    t = annotated.join(clusters.withColumnRenamed("player", "thrower"), "thrower")
    h = histogram(t.select("cluster", "turnover", "throw_distance"), "throw_distance", bins,
                  by=["cluster", "turnover"])
    return h.select("cluster", "turnover", "bin", "lower", "n")


# Reference SQL (DuckDB) over the raw tables.
_LOWER_SQL = "any_value(lo) + bin * any_value(w)"


def _histogram_sql(values: str, columns: str) -> str:
    """Bins the view ``v_`` (grp, val), defined by ``values``, into 30
    equal-width bins over the data range; ``columns`` is the select list."""
    return values + f"""
, r_ AS (SELECT min(val) AS lo, (max(val) - min(val)) / 30 AS w FROM v_)
, b_ AS (
  SELECT grp, CAST(CASE WHEN w > 0 THEN least(floor((val - lo) / w), 29) ELSE 0 END AS INTEGER) AS bin,
         lo, w
  FROM v_ CROSS JOIN r_
)
SELECT {columns} FROM b_ GROUP BY grp, bin"""


_OUTCOME_SQL = ("CASE WHEN goal = 1 THEN 'goal' WHEN turnover = 1 THEN 'turnover' "
                "ELSE 'pass' END")

THROW_DISTANCE_HISTOGRAM_SQL = _histogram_sql(
    THROWS_SQL + f"""
, v_ AS (SELECT {_OUTCOME_SQL} AS grp, d_ AS val FROM throws WHERE d_ IS NOT NULL)""",
    f"grp AS outcome, bin, {_LOWER_SQL} AS lower, {_LOWER_SQL} + any_value(w) AS upper, "
    "count(*) AS n")

ANGLE_HISTOGRAM_SQL = THROWS_SQL + """
, v_ AS (SELECT 'all' AS grp, ang_ AS val FROM throws WHERE ang_ IS NOT NULL)
, r_ AS (SELECT -pi() AS lo, (pi() - (-pi())) / 30 AS w)
, b_ AS (SELECT grp, CAST(least(floor((val - lo) / w), 29) AS INTEGER) AS sector, lo, w
         FROM v_ CROSS JOIN r_)
SELECT grp, sector, any_value(lo) + sector * any_value(w) AS lower,
       any_value(lo) + sector * any_value(w) + any_value(w) AS upper, count(*) AS n
FROM b_ GROUP BY grp, sector"""

BOX_SUMMARY_SQL = THROWS_SQL + f"""
, v_ AS (SELECT {_OUTCOME_SQL} AS outcome, d_ AS d FROM throws WHERE d_ IS NOT NULL)
, q_ AS (SELECT outcome, count(*) AS n, quantile_cont(d, 0.25) AS q1, median(d) AS median,
                quantile_cont(d, 0.75) AS q3 FROM v_ GROUP BY outcome)
SELECT outcome, n, q1, median, q3,
       min(d) FILTER (WHERE d >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(d) FILTER (WHERE d <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE d < q1 - 1.5 * (q3 - q1) OR d > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v_ JOIN q_ USING (outcome) GROUP BY outcome, n, q1, median, q3"""

TURNOVERS_PER_GAME_HISTOGRAM_SQL = _histogram_sql(
    THROWS_SQL + """
, v_ AS (SELECT 0 AS grp, CAST(sum(turnover) AS DOUBLE) AS val FROM league
         GROUP BY gameID, is_home_team)""",
    f"bin, {_LOWER_SQL} AS lower, count(*) AS n")

CROSS_Y_HISTOGRAM_SQL = _histogram_sql(
    THROWS_SQL + PHASES_SQL + """
, v_ AS (SELECT attack_outcome AS grp, thrower_y AS val FROM phased_throws
         WHERE mpath_ = 'cross_throw' AND (abs(thrower_x) >= 5 OR abs(receiver_x) >= 5)
           AND turnover = 0 AND thrower_y IS NOT NULL)""",
    f"grp AS attack_outcome, bin, {_LOWER_SQL} AS lower, count(*) AS n")
