"""Reports for readers outside the analysis: clubs by name, with labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discflow.operators.tables import center
from discflow.plans.teams import TEAM_STATS_EXTENDED_SQL, efficiency_quadrants

RATES = ["goal_rate", "turnover_rate", "conversion_rate", "perfect_conversion_rate"]


def percent_label(c: str) -> F.Column:
    """A rate as text with one decimal, such as 10.2%."""
    return F.concat((F.col(c) * 100).cast("decimal(6,1)").cast("string"), F.lit("%"))


def league_report(stats: DataFrame, teams: DataFrame) -> DataFrame:
    """Every club of the extended team table by name, with its record, rates,
    quadrant and distance from the league's mean rates.

    ``stats`` has one row per club. A club that ``teams`` doesn't know keeps its
    id as its name. One that never threw has no quadrant.
    """
    quadrants = efficiency_quadrants(stats.where("total_games > 0")).select("team", "quadrant", "pos")
    names = teams.select(F.col("teamID").alias("team"), "full_name", "city", "division")
    rows = center(stats, RATES).join(quadrants, "team", "left").join(names, "team", "left")
    labels = {"win_label": "win_pct", "goal_label": "goal_rate", "turnover_label": "turnover_rate"}
    return rows.select("team", F.coalesce("full_name", "team").alias("club"), "city", "division", "win_pct", "goal_rate",
                       "turnover_rate", "plus_minus", "quadrant", "pos", *[f"{c}_demean" for c in RATES],
                       *[percent_label(c).alias(name) for name, c in labels.items()])


# Reference SQL (DuckDB) of the report, over the raw tables.
LEAGUE_REPORT_SQL = "WITH all_ AS (" + TEAM_STATS_EXTENDED_SQL + """
), med_ AS (SELECT median(goal_rate) AS g, median(turnover_rate) AS t FROM all_ WHERE total_games > 0
), quadrants_ AS (
  SELECT team, CASE WHEN goal_rate >= g THEN CASE WHEN turnover_rate <= t THEN 1 ELSE 2 END
                    WHEN turnover_rate <= t THEN 3 ELSE 4 END AS q, win_pct
  FROM all_ CROSS JOIN med_ WHERE total_games > 0)
SELECT a.team, coalesce(n.full_name, a.team) AS club, n.city, n.division, a.win_pct, a.goal_rate, a.turnover_rate, a.plus_minus,
       CASE q.q WHEN 1 THEN 'Elite' WHEN 2 THEN 'Risk-Taking' WHEN 3 THEN 'Passive' WHEN 4 THEN 'Struggling' END AS quadrant,
       CASE WHEN q.team IS NOT NULL THEN CAST(count(q.team) OVER (ORDER BY q.q, q.win_pct DESC NULLS LAST, q.team
         ROWS UNBOUNDED PRECEDING) AS INTEGER) END AS pos,
       a.goal_rate - avg(a.goal_rate) OVER () AS goal_rate_demean,
       a.turnover_rate - avg(a.turnover_rate) OVER () AS turnover_rate_demean,
       a.conversion_rate - avg(a.conversion_rate) OVER () AS conversion_rate_demean,
       a.perfect_conversion_rate - avg(a.perfect_conversion_rate) OVER () AS perfect_conversion_rate_demean,
       printf('%.1f%%', 100 * a.win_pct) AS win_label, printf('%.1f%%', 100 * a.goal_rate) AS goal_label,
       printf('%.1f%%', 100 * a.turnover_rate) AS turnover_label
FROM all_ a LEFT JOIN quadrants_ q USING (team) LEFT JOIN teams n ON n.teamID = a.team"""
