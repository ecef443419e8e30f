"""Game flow, build-up, pressure, reports and CSV import on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from discflow import jobs
from discflow.functions.columns import game_date
from discflow.operators.regression import least_squares
from discflow.operators.tables import histogram
from discflow.plans import games as G
from discflow.plans import possessions as H
from discflow.plans import reports as RP


def made_game(spark, game, scores, home_won, last_goal):
    """Throws of the home side, one per quarter and score."""
    rows = [(game, i, min(i + 1, 5), "h", "a", home_won, True, h, a, last_goal if i == len(scores) - 1 else 0)
            for i, (h, a) in enumerate(scores)]
    return spark.createDataFrame(rows, "gameID string, event_id long, game_quarter int, home_teamID string, away_teamID string, "
                                       "home_team_win int, is_home_team boolean, home_team_score int, away_team_score int, goal int")


@pytest.mark.parametrize("scores,home_won,last_goal,want", [
    ([(0, 0), (0, 2), (2, 2), (3, 2)], 1, 1, ("h", 2, 2, 2, 1, 4, True)),     # a comeback over a tie
    ([(0, 0), (1, 0), (1, 1), (2, 1), (1, 2)], 0, 0, ("a", 1, 1, 1, 1, 5, True)),
    ([(0, 0), (1, 0), (1, 1)], 0, 0, ("a", 0, 0, 1, 0, None, True)),          # a draw counts for the away side
    ([(0, 0)], 1, 1, ("h", 1, 1, 0, 0, 1, True)),                             # decided by the last throw
    ([(0, 0), (5, 0), (9, 1)], 1, 0, ("h", 8, 8, 0, 0, 2, False)),
])
def test_game_flow(spark, scores, home_won, last_goal, want):
    row, = G.game_flow(made_game(spark, "g", scores, home_won, last_goal)).collect()
    assert (row.winner, row.margin, row.max_lead, row.max_deficit, row.lead_changes, row.decided_in, row.close) == want


def test_attack_buildup_skips_throws_from_the_middle(spark):
    def possession(number, points, turnover_last, goal_last):
        return [("g", 100 * number + i, "t", 1, True, number, 0, 0, float(x), float(y), float(points[i + 1][1]) if i + 1 < len(points)
                 else 105.0 if goal_last else 50.0, int(turnover_last and i + 1 == len(points)),
                 int(goal_last and i + 1 == len(points))) for i, (x, y) in enumerate(points)]

    rows = (possession(1, [(5, 20), (0, 30), (-5, 40), (-1, 55), (0, 58), (3, 70)], False, True)  # two switches
            + possession(2, [(0, 10), (5, 30)], True, False) + possession(3, [(-1, 80)], True, False))
    throws = spark.createDataFrame(rows, "gameID string, event_id long, team string, game_quarter int, is_home_team boolean, "
                                         "possession_num int, home_team_score int, away_team_score int, thrower_x double, "
                                         "thrower_y double, receiver_y double, turnover int, goal int")
    row, = H.attack_buildup(throws).collect()
    assert tuple(row) == ("t", 3, pytest.approx(110 / 3), pytest.approx(60.0), pytest.approx(2 / 3), 2, 1, 1, 0.5, 1.0)


def test_least_squares_match_a_direct_solution(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 2)) * [3, 0.01] + [1000, -5]
    y = np.stack([x @ [2, 30] + rng.normal(size=300), x @ [0, 1]], 1)
    rows = spark.createDataFrame([tuple(map(float, r)) for r in np.hstack([x, y])] + [(None, 1.0, 1.0, 1.0)],
                                 "a double, b double, u double, v double").repartition(5)
    found = {(r.target, r.term): r for r in least_squares(rows, ["u", "v"], ["a", "b"]).collect()}
    design = np.hstack([np.ones((300, 1)), x])
    for k, target in enumerate("uv"):
        fit, *_ = np.linalg.lstsq(design, y[:, k])
        left = ((y[:, k] - design @ fit) ** 2).sum() / 297
        errors = np.sqrt(left * np.diag(np.linalg.inv(design.T @ design)))
        for i, term in enumerate(["intercept", "a", "b"]):
            row = found[target, term]
            assert (row.estimate, row.std_error, row.n) == (pytest.approx(fit[i], rel=1e-6, abs=1e-6),
                                                            pytest.approx(errors[i], rel=1e-4, abs=1e-6), 300)
    twice = rows.withColumn("b", 2 * F.col("a") + 1)
    for bad in (twice, rows.withColumn("b", F.lit(1.0)), rows.limit(3), rows.limit(0)):
        assert least_squares(bad, ["u"], ["a", "b"]).count() == 0


def test_throw_pressure_uses_valid_regulation_throws(spark, odd):
    t = jobs.ingest_throw_feed(spark, odd).where("game_quarter < 5").select(
        "throw_distance", "y_diff", F.when(F.col("is_home_team"), F.col("score_diff")).otherwise(-F.col("score_diff")).alias("lead"),
        F.col("times") / 60).toPandas().dropna().to_numpy(float)
    design = np.hstack([np.ones((len(t), 1)), t[:, 2:]])
    found = {(r.target, r.term): r for r in jobs.throw_pressure(spark, odd).collect()}
    for k, target in enumerate(["distance", "gain"]):
        fit, *_ = np.linalg.lstsq(design, t[:, k])
        assert [found[target, term].estimate for term in ("intercept", "lead", "minutes_left")] == pytest.approx(fit)
        assert {found[target, term].n for term in ("intercept", "lead")} == {len(t)}


def test_league_report_keeps_an_unknown_club(spark, sf001):
    stats = jobs.team_stats_extended(spark, sf001)
    teams = spark.read.parquet(f"{sf001}/teams.parquet")
    club = stats.select("team").first()["team"]
    rows = {r.team: r for r in RP.league_report(stats, teams.where(F.col("teamID") != club)).collect()}
    assert len(rows) == stats.count() and (rows[club].club, rows[club].city) == (club, None)
    assert all(r.club != r.team for r in rows.values() if r.team != club)


def test_rates_as_text(spark):
    rows = spark.createDataFrame([(0.5,), (0.102,), (1.0,), (0.0,), (None,)], "r double")
    assert [r[0] for r in rows.select(RP.percent_label("r")).collect()] == ["50.0%", "10.2%", "100.0%", "0.0%", None]


def test_dates_of_game_ids(spark):
    ids = ["2024-06-28-RAV-IROG1", "2024-02-30-A-B", "2024-6-28-A-B", " 2024-6-2-A", "0000-01-01-A", "2024-06-2", "", None]
    days = spark.createDataFrame([(i,) for i in ids], "gameID string").select("gameID", game_date("gameID").cast("string").alias("day"),
        F.try_to_date(F.substring("gameID", 1, 10), "yyyy-MM-dd").cast("string").alias("parsed")).collect()
    assert [r.day for r in days] == [r.parsed for r in days] and days[0].day == "2024-06-28"


def test_histogram_reads_its_input_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows what is used again
    try:
        plan = jobs.throw_distance_histogram(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_histogram_of_odd_values(spark):
    rows = [("a", 0.0), ("a", 3.0), ("a", None), ("b", 10.0), ("b", 10.0), (None, 9.9), ("none", None)]
    df = spark.createDataFrame(rows, "grp string, v double")
    got = {(r.grp, r.bin): (r.n, r.lower) for r in histogram(df, "v", 10, by=["grp"]).collect()}
    assert got == {("a", 0): (1, 0.0), ("a", 3): (1, 3.0), ("b", 9): (2, 9.0), (None, 9): (1, 9.0)}
    assert histogram(df.where("v IS NULL"), "v", 10, by=["grp"]).count() == 0
    assert [r.n for r in histogram(df.where("grp = 'b'"), "v", 10).collect()] == [2]
