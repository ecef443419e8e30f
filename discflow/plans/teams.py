"""Team tables: record, scoring efficiency, venue splits, distances, bands,
quarters and wings, and the reports built on them.

The throws are aggregated once per game, club and location, on the game
partitioning of the clean throws, so this step adds no shuffle. Only these
per-game rows (two per game) are shuffled to the per-club aggregate. The
scoreboard totals are taken per game from the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discflow.functions import columns as C
from discflow.operators import phases as PH
from discflow.operators.phases import PHASES_SQL
from discflow.operators.tables import attach_row, median_over_all, ranked_position
from discflow.sources.feed import THROWS_SQL

BANDS = ("short", "medium", "long")
PATHS = ("cross_throw", "left_wing", "right_wing")
QUARTERS = (1, 2, 3, 4, 5)

TEAM_STATS_COLUMNS = [
    "team", "total_games", "total_wins", "total_losses", "win_pct", "total_throws",
    "throws_per_goal", "total_turnovers", "total_goals_scored", "total_goals_conceded",
    "plus_minus", "goal_rate", "turnover_rate",
    "home_games", "home_wins", "home_losses", "home_throws", "home_turnovers",
    "away_games", "away_wins", "away_losses", "away_throws", "away_turnovers",
    "avg_throw_distance", "avg_goal_distance", "avg_turnover_distance", "avg_throw_angle",
    "long_throw_rate", "long_goal_rate", "short_goal_rate", "medium_goal_rate",
    "short_throw_rate", "medium_throw_rate",
    "long_throw_turnover_rate", "medium_throw_turnover_rate", "short_throw_turnover_rate",
    "goals_q1", "goals_q2", "goals_q3", "goals_q4", "goals_q5",
    "turnovers_q1", "turnovers_q2", "turnovers_q3", "turnovers_q4", "turnovers_q5",
    "power_quarter", "turnovers_quarter",
]

EXTENDED_COLUMNS = TEAM_STATS_COLUMNS + [
    "total_goals", "dominant_wing", "cross_throw_rate", "left_wing_rate", "right_wing_rate",
    "cross_throw_completion", "left_wing_completion", "right_wing_completion",
    "conversion_rate", "perfect_conversion_rate",
]

BAND_RATE_COLUMNS = [
    "long_throw_rate", "long_goal_rate", "short_goal_rate", "medium_goal_rate",
    "short_throw_rate", "medium_throw_rate", "long_throw_turnover_rate",
    "medium_throw_turnover_rate", "short_throw_turnover_rate",
]

COUNT_COLUMNS = [
    "total_games", "total_wins", "total_losses", "total_throws", "total_turnovers",
    "total_goals_scored", "total_goals_conceded", "plus_minus", "total_goals",
    "home_games", "home_wins", "home_losses", "home_throws", "home_turnovers",
    "away_games", "away_wins", "away_losses", "away_throws", "away_turnovers",
] + [f"goals_q{q}" for q in QUARTERS] + [f"turnovers_q{q}" for q in QUARTERS]


def _with_throw_measures(throws: DataFrame) -> DataFrame:
    """Per-throw helper columns used by the side aggregate."""
    d = C.distance()
    return throws.select("*", d.alias("_d"), F.abs(C.angle()).alias("_abs_angle"),
                         C.wing_path().alias("_path"), C.won_flag().alias("_won"),
                         C.distance_band(d).alias("_band"))


def side_stats(throws: DataFrame) -> DataFrame:
    """One row per game, club and location with sums and counts of its throws."""
    t = _with_throw_measures(throws)
    d = F.col("_d")
    is_goal = F.col("goal") == 1
    is_to = F.col("turnover") == 1
    aggs = [
        F.min("event_id").alias("first_event"),
        F.max("_won").alias("won"),
        F.count(F.lit(1)).alias("n_rows"),
        C.count_when((F.col("turnover") == 0) & (F.col("goal") == 0)).alias("passes"),
        C.count_when(is_to).alias("turnovers"),
        C.count_when(is_goal).alias("goals"),
        F.max("home_team_score").alias("hmax"),
        F.max("away_team_score").alias("amax"),
        F.sum(d).alias("d_sum"), F.count(d).alias("d_n"),
        F.sum(F.when(is_goal, d)).alias("gd_sum"), F.count(F.when(is_goal, d)).alias("gd_n"),
        F.sum(F.when(is_to, d)).alias("td_sum"), F.count(F.when(is_to, d)).alias("td_n"),
        F.sum("_abs_angle").alias("ang_sum"), F.count("_abs_angle").alias("ang_n"),
    ]
    for b in BANDS:
        in_b = F.col("_band") == b
        aggs += [C.count_when(in_b).alias(f"n_{b}"),
                 C.count_when(in_b & is_goal).alias(f"g_{b}"),
                 C.count_when(in_b & is_to).alias(f"t_{b}")]
    for q in QUARTERS:
        in_q = F.col("game_quarter") == q
        aggs += [C.count_when(in_q & is_goal).alias(f"goals_q{q}"),
                 C.count_when(in_q & is_to).alias(f"turnovers_q{q}")]
    for p in PATHS:
        on_p = F.col("_path") == p
        aggs += [C.count_when(on_p).alias(f"p_{p}"),
                 C.count_when(on_p & is_to).alias(f"pt_{p}"),
                 C.count_when(on_p & (F.col("turnover") == 0)).alias(f"pc_{p}")]
    # The club ids are grouping keys rather than aggregated values: string
    # buffers would force a sort-based aggregate, and both ids are fixed
    # within a game, so the groups are the game's two sides.
    out = t.groupBy("gameID", "home_teamID", "away_teamID", "is_home_team").agg(*aggs)
    return out.select("gameID", C.throwing_team().alias("team"),
                      C.location().alias("location"), "home_teamID", "away_teamID",
                      *[c for c in out.columns if c not in
                        ("gameID", "home_teamID", "away_teamID", "is_home_team")])


STAT_COLUMNS = (["won", "n_rows", "passes", "turnovers", "goals", "d_sum", "d_n", "gd_sum",
                 "gd_n", "td_sum", "td_n", "ang_sum", "ang_n"]
                + [f"{p}_{b}" for b in BANDS for p in ("n", "g", "t")]
                + [f"goals_q{q}" for q in QUARTERS] + [f"turnovers_q{q}" for q in QUARTERS]
                + [f"{p}_{w}" for w in PATHS for p in ("p", "pt", "pc")])


def game_sides(throws: DataFrame) -> DataFrame:
    """Both sides of every game: the side aggregates of :func:`side_stats`
    plus the game's scoreboard as that side sees it (``scored``,
    ``conceded``). A side without throws gets a row with NULL throw
    statistics and ``has_throws`` false.

    The scoreboard maxima come from a window over the game on the side rows,
    which are still partitioned by game, so the throws are scanned and
    shuffled once for all team measures.
    """
    sides = side_stats(throws)
    w = Window.partitionBy("gameID")
    sides = sides.select(
        "*",
        F.min_by("home_teamID", "first_event").over(w).alias("_home_id"),
        F.min_by("away_teamID", "first_event").over(w).alias("_away_id"),
        F.max("hmax").over(w).alias("_hmax"),
        F.max("amax").over(w).alias("_amax"),
        F.count(F.lit(1)).over(w).alias("_n_sides"))
    home = F.col("location") == "home"
    own = F.struct(F.col("team").alias("team"), F.col("location").alias("location"),
                   F.lit(True).alias("has_throws"))
    other = F.struct(F.when(home, F.col("_away_id")).otherwise(F.col("_home_id")).alias("team"),
                     F.when(home, F.lit("away")).otherwise(F.lit("home")).alias("location"),
                     F.lit(False).alias("has_throws"))
    rows = F.when(F.col("_n_sides") == 1, F.array(own, other)).otherwise(F.array(own))
    out = sides.select("gameID", F.explode(rows).alias("_side"), *STAT_COLUMNS, "_hmax", "_amax")
    real = F.col("_side.has_throws")
    side_home = F.col("_side.location") == "home"
    return out.select(
        "gameID", "_side.*",
        *[F.when(real, F.col(c)).alias(c) for c in STAT_COLUMNS],
        F.when(side_home, F.col("_hmax")).otherwise(F.col("_amax")).alias("scored"),
        F.when(side_home, F.col("_amax")).otherwise(F.col("_hmax")).alias("conceded"))


def team_goals_from(sides: DataFrame) -> DataFrame:
    return (sides.groupBy("team")
            .agg(F.sum("scored").cast("long").alias("total_goals_scored"),
                 F.sum("conceded").cast("long").alias("total_goals_conceded")))


def team_rollup(sides: DataFrame) -> DataFrame:
    """Per-club counts, ratio parts and scoreboard totals from the rows of
    :func:`game_sides`. A club meets another club in a game, never itself,
    so its sides with throws are its distinct games."""
    real = F.col("has_throws")
    home = real & (F.col("location") == "home")
    away = real & (F.col("location") == "away")
    won = F.col("won") == 1
    aggs = [
        C.count_when(real).alias("total_games"),
        C.count_when(real & won).alias("total_wins"),
        C.count_when(home).alias("home_games"),
        C.count_when(home & won).alias("home_wins"),
        C.count_when(away).alias("away_games"),
        C.count_when(away & won).alias("away_wins"),
        F.sum(F.when(home, F.col("passes")).otherwise(0)).cast("long").alias("home_throws"),
        F.sum(F.when(home, F.col("turnovers")).otherwise(0)).cast("long").alias("home_turnovers"),
        F.sum(F.when(away, F.col("passes")).otherwise(0)).cast("long").alias("away_throws"),
        F.sum(F.when(away, F.col("turnovers")).otherwise(0)).cast("long").alias("away_turnovers"),
        F.coalesce(F.sum("scored"), F.lit(0)).cast("long").alias("total_goals_scored"),
        F.coalesce(F.sum("conceded"), F.lit(0)).cast("long").alias("total_goals_conceded"),
        F.sum("passes").cast("long").alias("total_throws"),
        F.sum("turnovers").cast("long").alias("total_turnovers"),
        F.sum("goals").cast("long").alias("total_goals"),
    ]
    aggs += [F.sum(c).alias(c) for c in STAT_COLUMNS if c != "won"]
    return sides.groupBy("team").agg(*aggs)


def _derived_columns() -> dict[str, F.Column]:
    """Rates, averages, peaks and wing shares over the columns of
    :func:`team_rollup`, as expressions for one projection."""
    c = F.col
    g = c("total_goals_scored")
    n = c("total_throws") + g + c("total_turnovers")
    out = {
        "total_losses": c("total_games") - c("total_wins"),
        "home_losses": c("home_games") - c("home_wins"),
        "away_losses": c("away_games") - c("away_wins"),
        "goal_rate": C.round_even(C.safe_div(g, n), 3),
        "turnover_rate": C.round_even(C.safe_div("total_turnovers", n), 3),
        "win_pct": C.round_even(C.safe_div("total_wins", "total_games"), 3),
        "throws_per_goal": C.round_even(C.safe_div("total_throws", g), 1),
        "plus_minus": F.when(c("n_rows").isNotNull(), g - c("total_goals_conceded")).cast("long"),
        "avg_throw_distance": C.round_even(C.safe_div("d_sum", "d_n"), 2),
        "avg_goal_distance": C.round_even(C.safe_div("gd_sum", "gd_n"), 2),
        "avg_turnover_distance": C.round_even(C.safe_div("td_sum", "td_n"), 2),
        "avg_throw_angle": C.round_even(C.safe_div("ang_sum", "ang_n"), 3),
    }
    for b in BANDS:
        out[f"{b}_throw_rate"] = C.round_even(C.safe_div(f"n_{b}", "n_rows"), 3)
        out[f"{b}_goal_rate"] = C.round_even(C.safe_div(f"g_{b}", f"n_{b}"), 3)
        out[f"{b}_throw_turnover_rate"] = C.round_even(C.safe_div(f"t_{b}", f"n_{b}"), 3)
    labels = [f"Q{q}" for q in (1, 2, 3, 4)]
    out["power_quarter"] = C.argmax_label([f"goals_q{q}" for q in (1, 2, 3, 4)], labels)
    out["turnovers_quarter"] = C.argmax_label([f"turnovers_q{q}" for q in (1, 2, 3, 4)], labels)
    completed = sum((c(f"pc_{p}") for p in PATHS), F.lit(0))
    rates = {p: C.safe_div(f"pc_{p}", completed) for p in PATHS}
    for p in PATHS:
        out[f"{p}_rate"] = rates[p]
        out[f"{p}_completion"] = F.lit(1.0) - C.safe_div(f"pt_{p}", f"p_{p}")
    out["dominant_wing"] = C.argmax_label([rates[p] for p in PATHS], list(PATHS))
    return out


def team_measures(throws: DataFrame) -> DataFrame:
    """All per-club measures of the clubs that threw, and the scoreboard
    totals of every club that appeared, in one row per club."""
    rolled = team_rollup(game_sides(throws))
    quarter_counts = [f"goals_q{q}" for q in QUARTERS] + [f"turnovers_q{q}" for q in QUARTERS]
    keep = [F.col(x) for x in rolled.columns if x not in quarter_counts]
    return rolled.select(*keep, *[F.col(q).cast("long").alias(q) for q in quarter_counts],
                         *[e.alias(name) for name, e in _derived_columns().items()])


def _zero_fill(df: DataFrame, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Selects ``order`` with NULL counts in ``cols`` replaced by 0."""
    fill = set(cols)
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in fill
                       else F.col(c) for c in order])


def _threw(df: DataFrame) -> DataFrame:
    return df.where(F.col("n_rows").isNotNull())


def team_stats(throws: DataFrame) -> DataFrame:
    """The 48-column team table of non-exhibition throws.

    One row per club that threw or appeared in a game; a club missing from a
    part gets 0 counts and NULL rates.
    """
    m = team_measures(throws)
    return _zero_fill(m, COUNT_COLUMNS, TEAM_STATS_COLUMNS)


def conversion_from_phases(phases: DataFrame) -> DataFrame:
    """Per club over all its phases, unfinished ones included."""
    scored = F.col("attack_outcome") == 1
    return (phases.groupBy("team")
            .agg(F.count(F.lit(1)).alias("phases"),
                 F.avg(F.when(scored, 1.0).otherwise(0.0)).alias("conversion_rate"),
                 F.avg(F.when(scored & (F.col("possession_num") == 1), 1.0).otherwise(0.0))
                 .alias("perfect_conversion_rate"))
            .withColumn("ratio", C.safe_div("perfect_conversion_rate", "conversion_rate")))


def team_stats_extended(throws: DataFrame) -> DataFrame:
    """The 58-column team table: :func:`team_stats` plus goal-throw count,
    wing shares and completion, and phase conversion rates."""
    m = team_measures(throws)
    phases = PH.phase_table(PH.assign_phases(throws))
    conv = conversion_from_phases(phases).select("team", "conversion_rate",
                                                 "perfect_conversion_rate")
    return _zero_fill(m.join(conv, "team", "left"), COUNT_COLUMNS, EXTENDED_COLUMNS)


def team_totals(throws: DataFrame) -> DataFrame:
    m = _threw(team_measures(throws))
    return m.select("team", "total_games", "total_wins", "total_losses", "total_throws",
                    "total_turnovers", "total_goals")


def team_goals(throws: DataFrame) -> DataFrame:
    return team_goals_from(game_sides(throws))


def venue_splits(throws: DataFrame) -> DataFrame:
    m = _threw(team_measures(throws))
    return m.select("team", "home_games", "home_wins", "home_losses", "home_throws",
                    "home_turnovers", "away_games", "away_wins", "away_losses",
                    "away_throws", "away_turnovers")


def team_efficiency(throws: DataFrame) -> DataFrame:
    m = _threw(team_measures(throws))
    return m.select("team", "win_pct", "goal_rate", "turnover_rate", "throws_per_goal",
                    "plus_minus")


def team_distance_profile(throws: DataFrame) -> DataFrame:
    m = _threw(team_measures(throws))
    return m.select("team", "avg_throw_distance", "avg_goal_distance",
                    "avg_turnover_distance", "avg_throw_angle")


def team_band_rates(throws: DataFrame) -> DataFrame:
    m = _threw(team_measures(throws))
    return m.select("team", *BAND_RATE_COLUMNS)


def team_quarter_profile(throws: DataFrame) -> DataFrame:
    m = _threw(team_measures(throws))
    return m.select("team", *[f"goals_q{q}" for q in QUARTERS],
                    *[f"turnovers_q{q}" for q in QUARTERS], "power_quarter",
                    "turnovers_quarter")


def team_wing_profile(throws: DataFrame) -> DataFrame:
    m = _threw(team_measures(throws))
    return m.select("team", "cross_throw_rate", "left_wing_rate", "right_wing_rate",
                    "dominant_wing")


def team_wing_completion(throws: DataFrame) -> DataFrame:
    m = _threw(team_measures(throws))
    return m.select("team", "cross_throw_completion", "left_wing_completion",
                    "right_wing_completion")


def goal_difference_ranking(efficiency: DataFrame) -> DataFrame:
    """Clubs by goal difference, best first, with a positive flag."""
    return (efficiency.select("team", "plus_minus",
                              (F.col("plus_minus") > 0).alias("positive"))
            .withColumn("pos", ranked_position([F.desc_nulls_last("plus_minus"),
                                                F.asc("team")])))


def efficiency_quadrants(efficiency: DataFrame) -> DataFrame:
    """Elite, Risk-Taking, Passive or Struggling against the league medians of
    the rounded rates."""
    medians = median_over_all(efficiency, {"goal_rate": "median_goal_rate",
                                           "turnover_rate": "median_turnover_rate"})
    df = attach_row(efficiency, medians)
    high = F.coalesce(F.col("goal_rate") >= F.col("median_goal_rate"), F.lit(False))
    safe = F.coalesce(F.col("turnover_rate") <= F.col("median_turnover_rate"), F.lit(False))
    quadrant = (F.when(high & safe, "Elite").when(high, "Risk-Taking")
                .when(safe, "Passive").otherwise("Struggling"))
    order = (F.when(high & safe, 0).when(high, 1).when(safe, 2).otherwise(3))
    df = df.withColumn("quadrant", quadrant).withColumn("_q", order)
    df = df.withColumn("pos", ranked_position([F.asc("_q"), F.desc_nulls_last("win_pct"),
                                               F.asc("team")]))
    return df.select("team", "goal_rate", "turnover_rate", "win_pct", "median_goal_rate",
                     "median_turnover_rate", "quadrant", "pos")


def _band_family(metric: str) -> tuple[str, str]:
    band = metric.split("_", 1)[0]
    if metric.endswith("_throw_rate"):
        return "usage", band
    if metric.endswith("_goal_rate"):
        return "goal", band
    return "turnover", band


def top_bottom_profiles(efficiency: DataFrame, bands: DataFrame, n: int = 3) -> DataFrame:
    """Band metrics of the best and worst ``n`` clubs by win share, in long
    form. Ties at the cut are kept, and a club may be in both groups."""
    ranked = efficiency.select("team", "win_pct").withColumns({
        "_top": F.rank().over(Window.orderBy(F.desc_nulls_last("win_pct"))),
        "_bottom": F.rank().over(Window.orderBy(F.asc_nulls_last("win_pct"))),
    })
    picked = (ranked.where(F.col("_top") <= n).select(F.lit("top").alias("grp"), "team", "win_pct")
              .unionByName(ranked.where(F.col("_bottom") <= n)
                           .select(F.lit("bottom").alias("grp"), "team", "win_pct")))
    long = bands.unpivot("team", BAND_RATE_COLUMNS, "metric", "value")
    fam = F.create_map(*[x for m in BAND_RATE_COLUMNS
                         for x in (F.lit(m), F.struct(F.lit(_band_family(m)[0]).alias("family"),
                                                      F.lit(_band_family(m)[1]).alias("band")))])
    long = long.withColumn("_fb", fam[F.col("metric")])
    return (picked.join(long, "team")
            .select("grp", "team", "metric", F.col("_fb.family").alias("family"),
                    F.col("_fb.band").alias("band"), F.col("value").cast("double"), "win_pct"))


def team_tiers(efficiency: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n``, bottom ``n`` and a middle ``n``: the lowest win shares among
    clubs at or above 0.5 that are not in the top tier."""
    w = Window.orderBy(F.desc_nulls_last("win_pct"), F.asc("team"))
    ranked = efficiency.select("team", "win_pct").withColumn("pos", F.row_number().over(w))
    ranked = ranked.withColumn("_total", F.count(F.lit(1)).over(Window.partitionBy()))
    top = ranked.where(F.col("pos") <= n)
    bottom = ranked.where(F.col("pos") > F.col("_total") - n)
    mid_pool = ranked.where((F.col("win_pct") >= 0.5) & (F.col("pos") > n))
    mid = (mid_pool.withColumn("_m", F.row_number().over(
        Window.orderBy(F.asc("win_pct"), F.asc("team")))).where(F.col("_m") <= n))
    cols = ["tier", "team", "win_pct", F.col("pos").cast("int").alias("pos")]
    return (top.withColumn("tier", F.lit("top")).select(*cols)
            .unionByName(mid.withColumn("tier", F.lit("middle")).select(*cols))
            .unionByName(bottom.withColumn("tier", F.lit("bottom")).select(*cols)))


COMPARE_METRICS = [
    "cross_throw_rate", "left_wing_rate", "right_wing_rate", "cross_throw_completion",
    "left_wing_completion", "right_wing_completion", "conversion_rate",
    "perfect_conversion_rate", "avg_throw_distance", "avg_goal_distance",
    "avg_turnover_distance",
] + BAND_RATE_COLUMNS


def compare_teams(extended: DataFrame, teams: DataFrame | Sequence[str]) -> DataFrame:
    """Chosen clubs side by side in long form. ``teams`` is a list of club ids
    or a one-column DataFrame of them."""
    if isinstance(teams, DataFrame):
        chosen = extended.join(teams.select(F.col(teams.columns[0]).alias("team")).distinct(),
                               "team", "left_semi")
    else:
        chosen = extended.where(F.col("team").isin(list(teams)))
    return (chosen.select("team", *[F.col(m).cast("double") for m in COMPARE_METRICS])
            .unpivot("team", COMPARE_METRICS, "metric", "value"))


def home_advantage(throws: DataFrame) -> DataFrame:
    """Scoreboard goals scored, conceded and net per game, at home and away."""
    board = game_sides(throws)
    per = (board.groupBy("team", "location")
           .agg(F.count(F.lit(1)).alias("games"),
                F.sum("scored").alias("s"), F.sum("conceded").alias("c"))
           .select("team", "location",
                   C.safe_div("s", "games").alias("scored"),
                   C.safe_div("c", "games").alias("conceded"),
                   C.safe_div(F.col("s") - F.col("c"), "games").alias("net")))
    return per.unpivot(["team", "location"], ["scored", "conceded", "net"], "measure", "value")


def peak_quarter_counts(quarters: DataFrame) -> DataFrame:
    """How many clubs peak in each of Q1..Q4, for goals and turnovers; zero-filled."""
    peaks = (quarters.select(F.lit("goals").alias("kind"), F.col("power_quarter").alias("quarter"))
             .unionByName(quarters.select(F.lit("turnovers").alias("kind"),
                                          F.col("turnovers_quarter").alias("quarter")))
             .groupBy("kind", "quarter").agg(F.count(F.lit(1)).alias("n_teams")))
    spark = quarters.sparkSession
    grid = spark.createDataFrame([(k, f"Q{q}") for k in ("goals", "turnovers") for q in (1, 2, 3, 4)],
                                 "kind string, quarter string")
    return (grid.join(peaks, ["kind", "quarter"], "left")
            .select("kind", "quarter", F.coalesce("n_teams", F.lit(0)).cast("long").alias("n_teams")))


def goal_reconciliation(throws: DataFrame) -> DataFrame:
    """Scoreboard goals beside counted goal throws for both sides of every game.

    A side's scoreboard is the maximum of its own score column over all the
    game's throws, so a side without throws still gets one.
    """
    sides = game_sides(throws)
    counted = F.coalesce("goals", F.lit(0))
    return sides.select("gameID", "team", "location",
                        F.col("scored").cast("long").alias("scoreboard"),
                        counted.cast("long").alias("counted"),
                        (F.col("scored") - counted).cast("long").alias("gap"))


# Reference SQL (DuckDB) over the raw tables, one statement per analysis.
# The per-part fragments below are common table expressions appended to
# THROWS_SQL; each query selects from them.

_TEAM_PARTS_SQL = THROWS_SQL + """
, totals_ AS (
  SELECT team, count(DISTINCT gameID) AS total_games,
         count(DISTINCT CASE WHEN won_ = 1 THEN gameID END) AS total_wins,
         count(DISTINCT gameID) - count(DISTINCT CASE WHEN won_ = 1 THEN gameID END) AS total_losses,
         count(*) FILTER (WHERE turnover = 0 AND goal = 0) AS total_throws,
         count(*) FILTER (WHERE turnover = 1) AS total_turnovers,
         count(*) FILTER (WHERE goal = 1) AS total_goals
  FROM league GROUP BY team
), games_ AS (
  SELECT gameID, arg_min(home_teamID, event_id) AS h, arg_min(away_teamID, event_id) AS a,
         max(home_team_score) AS hs, max(away_team_score) AS as_
  FROM league GROUP BY gameID
), board_ AS (
  SELECT gameID, h AS team, 'home' AS location, hs AS scored, as_ AS conceded FROM games_
  UNION ALL
  SELECT gameID, a AS team, 'away' AS location, as_ AS scored, hs AS conceded FROM games_
), goals_ AS (
  SELECT team, CAST(sum(scored) AS BIGINT) AS total_goals_scored,
         CAST(sum(conceded) AS BIGINT) AS total_goals_conceded
  FROM board_ GROUP BY team
), eff_ AS (
  SELECT t.team,
         round_even(t.total_wins / NULLIF(t.total_games, 0), 3) AS win_pct,
         round_even(g.total_goals_scored / NULLIF(t.total_throws + g.total_goals_scored + t.total_turnovers, 0), 3) AS goal_rate,
         round_even(t.total_turnovers / NULLIF(t.total_throws + g.total_goals_scored + t.total_turnovers, 0), 3) AS turnover_rate,
         round_even(t.total_throws / NULLIF(g.total_goals_scored, 0), 1) AS throws_per_goal,
         CAST(g.total_goals_scored - g.total_goals_conceded AS BIGINT) AS plus_minus
  FROM totals_ t LEFT JOIN goals_ g USING (team)
), venue_ AS (
  SELECT team,
         count(DISTINCT gameID) FILTER (WHERE loc_ = 'home') AS home_games,
         count(DISTINCT gameID) FILTER (WHERE loc_ = 'home' AND won_ = 1) AS home_wins,
         count(DISTINCT gameID) FILTER (WHERE loc_ = 'home')
           - count(DISTINCT gameID) FILTER (WHERE loc_ = 'home' AND won_ = 1) AS home_losses,
         count(*) FILTER (WHERE loc_ = 'home' AND turnover = 0 AND goal = 0) AS home_throws,
         count(*) FILTER (WHERE loc_ = 'home' AND turnover = 1) AS home_turnovers,
         count(DISTINCT gameID) FILTER (WHERE loc_ = 'away') AS away_games,
         count(DISTINCT gameID) FILTER (WHERE loc_ = 'away' AND won_ = 1) AS away_wins,
         count(DISTINCT gameID) FILTER (WHERE loc_ = 'away')
           - count(DISTINCT gameID) FILTER (WHERE loc_ = 'away' AND won_ = 1) AS away_losses,
         count(*) FILTER (WHERE loc_ = 'away' AND turnover = 0 AND goal = 0) AS away_throws,
         count(*) FILTER (WHERE loc_ = 'away' AND turnover = 1) AS away_turnovers
  FROM league GROUP BY team
), dist_ AS (
  SELECT team, round_even(avg(d_), 2) AS avg_throw_distance,
         round_even(avg(d_) FILTER (WHERE goal = 1), 2) AS avg_goal_distance,
         round_even(avg(d_) FILTER (WHERE turnover = 1), 2) AS avg_turnover_distance,
         round_even(avg(abs(ang_)), 3) AS avg_throw_angle
  FROM league GROUP BY team
), band_counts_ AS (
  SELECT team, count(*) AS n,
         count(*) FILTER (WHERE d_ <= 10) AS ns, count(*) FILTER (WHERE d_ > 10 AND d_ < 35) AS nm,
         count(*) FILTER (WHERE d_ >= 35) AS nl,
         count(*) FILTER (WHERE d_ <= 10 AND goal = 1) AS gs,
         count(*) FILTER (WHERE d_ > 10 AND d_ < 35 AND goal = 1) AS gm,
         count(*) FILTER (WHERE d_ >= 35 AND goal = 1) AS gl,
         count(*) FILTER (WHERE d_ <= 10 AND turnover = 1) AS ts,
         count(*) FILTER (WHERE d_ > 10 AND d_ < 35 AND turnover = 1) AS tm,
         count(*) FILTER (WHERE d_ >= 35 AND turnover = 1) AS tl
  FROM league GROUP BY team
), bands_ AS (
  SELECT team,
         round_even(nl / n, 3) AS long_throw_rate, round_even(gl / NULLIF(nl, 0), 3) AS long_goal_rate,
         round_even(gs / NULLIF(ns, 0), 3) AS short_goal_rate,
         round_even(gm / NULLIF(nm, 0), 3) AS medium_goal_rate,
         round_even(ns / n, 3) AS short_throw_rate, round_even(nm / n, 3) AS medium_throw_rate,
         round_even(tl / NULLIF(nl, 0), 3) AS long_throw_turnover_rate,
         round_even(tm / NULLIF(nm, 0), 3) AS medium_throw_turnover_rate,
         round_even(ts / NULLIF(ns, 0), 3) AS short_throw_turnover_rate
  FROM band_counts_
), quarters_ AS (
  SELECT *, CASE greatest(goals_q1, goals_q2, goals_q3, goals_q4)
              WHEN goals_q1 THEN 'Q1' WHEN goals_q2 THEN 'Q2' WHEN goals_q3 THEN 'Q3' ELSE 'Q4' END AS power_quarter,
            CASE greatest(turnovers_q1, turnovers_q2, turnovers_q3, turnovers_q4)
              WHEN turnovers_q1 THEN 'Q1' WHEN turnovers_q2 THEN 'Q2' WHEN turnovers_q3 THEN 'Q3'
              ELSE 'Q4' END AS turnovers_quarter
  FROM (SELECT team,
          count(*) FILTER (WHERE goal = 1 AND game_quarter = 1) AS goals_q1,
          count(*) FILTER (WHERE goal = 1 AND game_quarter = 2) AS goals_q2,
          count(*) FILTER (WHERE goal = 1 AND game_quarter = 3) AS goals_q3,
          count(*) FILTER (WHERE goal = 1 AND game_quarter = 4) AS goals_q4,
          count(*) FILTER (WHERE goal = 1 AND game_quarter = 5) AS goals_q5,
          count(*) FILTER (WHERE turnover = 1 AND game_quarter = 1) AS turnovers_q1,
          count(*) FILTER (WHERE turnover = 1 AND game_quarter = 2) AS turnovers_q2,
          count(*) FILTER (WHERE turnover = 1 AND game_quarter = 3) AS turnovers_q3,
          count(*) FILTER (WHERE turnover = 1 AND game_quarter = 4) AS turnovers_q4,
          count(*) FILTER (WHERE turnover = 1 AND game_quarter = 5) AS turnovers_q5
        FROM league GROUP BY team)
), paths_ AS (
  SELECT *, CASE WHEN receiver_x IS NULL THEN NULL
                 WHEN thrower_x >= 0 AND receiver_x >= 0 THEN 'right_wing'
                 WHEN thrower_x <= 0 AND receiver_x <= 0 THEN 'left_wing'
                 ELSE 'cross_throw' END AS path_
  FROM league
), wing_ AS (
  SELECT *, CASE greatest(cross_throw_rate, left_wing_rate, right_wing_rate)
              WHEN cross_throw_rate THEN 'cross_throw' WHEN left_wing_rate THEN 'left_wing'
              WHEN right_wing_rate THEN 'right_wing' END AS dominant_wing
  FROM (SELECT team,
          count(*) FILTER (WHERE turnover = 0 AND path_ = 'cross_throw')
            / NULLIF(count(*) FILTER (WHERE turnover = 0 AND path_ IS NOT NULL), 0) AS cross_throw_rate,
          count(*) FILTER (WHERE turnover = 0 AND path_ = 'left_wing')
            / NULLIF(count(*) FILTER (WHERE turnover = 0 AND path_ IS NOT NULL), 0) AS left_wing_rate,
          count(*) FILTER (WHERE turnover = 0 AND path_ = 'right_wing')
            / NULLIF(count(*) FILTER (WHERE turnover = 0 AND path_ IS NOT NULL), 0) AS right_wing_rate
        FROM paths_ GROUP BY team)
), completion_ AS (
  SELECT team,
         1 - count(*) FILTER (WHERE path_ = 'cross_throw' AND turnover = 1)
             / NULLIF(count(*) FILTER (WHERE path_ = 'cross_throw'), 0) AS cross_throw_completion,
         1 - count(*) FILTER (WHERE path_ = 'left_wing' AND turnover = 1)
             / NULLIF(count(*) FILTER (WHERE path_ = 'left_wing'), 0) AS left_wing_completion,
         1 - count(*) FILTER (WHERE path_ = 'right_wing' AND turnover = 1)
             / NULLIF(count(*) FILTER (WHERE path_ = 'right_wing'), 0) AS right_wing_completion
  FROM paths_ GROUP BY team
), clubs_ AS (
  SELECT team FROM totals_ UNION SELECT team FROM goals_
), stats_ AS (
  SELECT c.team,
         coalesce(t.total_games, 0) AS total_games, coalesce(t.total_wins, 0) AS total_wins,
         coalesce(t.total_losses, 0) AS total_losses, e.win_pct,
         coalesce(t.total_throws, 0) AS total_throws, e.throws_per_goal,
         coalesce(t.total_turnovers, 0) AS total_turnovers,
         coalesce(g.total_goals_scored, 0) AS total_goals_scored,
         coalesce(g.total_goals_conceded, 0) AS total_goals_conceded,
         coalesce(g.total_goals_scored, 0) - coalesce(g.total_goals_conceded, 0) AS plus_minus,
         e.goal_rate, e.turnover_rate,
         coalesce(v.home_games, 0) AS home_games, coalesce(v.home_wins, 0) AS home_wins,
         coalesce(v.home_losses, 0) AS home_losses, coalesce(v.home_throws, 0) AS home_throws,
         coalesce(v.home_turnovers, 0) AS home_turnovers,
         coalesce(v.away_games, 0) AS away_games, coalesce(v.away_wins, 0) AS away_wins,
         coalesce(v.away_losses, 0) AS away_losses, coalesce(v.away_throws, 0) AS away_throws,
         coalesce(v.away_turnovers, 0) AS away_turnovers,
         d.avg_throw_distance, d.avg_goal_distance, d.avg_turnover_distance, d.avg_throw_angle,
         b.long_throw_rate, b.long_goal_rate, b.short_goal_rate, b.medium_goal_rate,
         b.short_throw_rate, b.medium_throw_rate, b.long_throw_turnover_rate,
         b.medium_throw_turnover_rate, b.short_throw_turnover_rate,
         coalesce(q.goals_q1, 0) AS goals_q1, coalesce(q.goals_q2, 0) AS goals_q2,
         coalesce(q.goals_q3, 0) AS goals_q3, coalesce(q.goals_q4, 0) AS goals_q4,
         coalesce(q.goals_q5, 0) AS goals_q5,
         coalesce(q.turnovers_q1, 0) AS turnovers_q1, coalesce(q.turnovers_q2, 0) AS turnovers_q2,
         coalesce(q.turnovers_q3, 0) AS turnovers_q3, coalesce(q.turnovers_q4, 0) AS turnovers_q4,
         coalesce(q.turnovers_q5, 0) AS turnovers_q5,
         coalesce(q.power_quarter, 'Q1') AS power_quarter,
         coalesce(q.turnovers_quarter, 'Q1') AS turnovers_quarter,
         coalesce(t.total_goals, 0) AS total_goals_
  FROM clubs_ c LEFT JOIN totals_ t USING (team) LEFT JOIN goals_ g USING (team)
  LEFT JOIN eff_ e USING (team) LEFT JOIN venue_ v USING (team) LEFT JOIN dist_ d USING (team)
  LEFT JOIN bands_ b USING (team) LEFT JOIN quarters_ q USING (team)
)"""

TEAM_TOTALS_SQL = _TEAM_PARTS_SQL + "\nSELECT * FROM totals_"
TEAM_GOALS_SQL = _TEAM_PARTS_SQL + "\nSELECT * FROM goals_"
TEAM_EFFICIENCY_SQL = _TEAM_PARTS_SQL + "\nSELECT * FROM eff_"
VENUE_SPLITS_SQL = _TEAM_PARTS_SQL + "\nSELECT * FROM venue_"
TEAM_DISTANCE_PROFILE_SQL = _TEAM_PARTS_SQL + "\nSELECT * FROM dist_"
TEAM_BAND_RATES_SQL = _TEAM_PARTS_SQL + "\nSELECT * FROM bands_"
TEAM_QUARTER_PROFILE_SQL = _TEAM_PARTS_SQL + "\nSELECT * FROM quarters_"
TEAM_WING_PROFILE_SQL = _TEAM_PARTS_SQL + (
    "\nSELECT team, cross_throw_rate, left_wing_rate, right_wing_rate, dominant_wing FROM wing_")
TEAM_WING_COMPLETION_SQL = _TEAM_PARTS_SQL + "\nSELECT * FROM completion_"
TEAM_STATS_SQL = _TEAM_PARTS_SQL + "\nSELECT * EXCLUDE (total_goals_) FROM stats_"

_CONVERSION_SQL = PHASES_SQL + """
, conversion_ AS (
  SELECT team, count(*) AS phases,
         avg(CASE WHEN attack_outcome = 1 THEN 1.0 ELSE 0.0 END) AS conversion_rate,
         avg(CASE WHEN attack_outcome = 1 AND possession_num = 1 THEN 1.0 ELSE 0.0 END)
           AS perfect_conversion_rate
  FROM phase_rows WHERE league_ GROUP BY team
)"""

CONVERSION_RATES_SQL = THROWS_SQL + _CONVERSION_SQL + """
SELECT *, perfect_conversion_rate / NULLIF(conversion_rate, 0) AS ratio FROM conversion_"""

TEAM_STATS_EXTENDED_SQL = _TEAM_PARTS_SQL + _CONVERSION_SQL + """
SELECT s.* EXCLUDE (total_goals_), s.total_goals_ AS total_goals, w.dominant_wing,
       w.cross_throw_rate, w.left_wing_rate, w.right_wing_rate,
       c.cross_throw_completion, c.left_wing_completion, c.right_wing_completion,
       v.conversion_rate, v.perfect_conversion_rate
FROM stats_ s LEFT JOIN wing_ w USING (team) LEFT JOIN completion_ c USING (team)
LEFT JOIN conversion_ v USING (team)"""

GOAL_DIFFERENCE_RANKING_SQL = _TEAM_PARTS_SQL + """
SELECT team, plus_minus, plus_minus > 0 AS positive,
       CAST(row_number() OVER (ORDER BY plus_minus DESC NULLS LAST, team) AS INTEGER) AS pos
FROM eff_"""

EFFICIENCY_QUADRANTS_SQL = _TEAM_PARTS_SQL + """
, med_ AS (SELECT median(goal_rate) AS median_goal_rate, median(turnover_rate) AS median_turnover_rate FROM eff_)
, q_ AS (
  SELECT e.team, e.goal_rate, e.turnover_rate, e.win_pct, m.median_goal_rate, m.median_turnover_rate,
         coalesce(e.goal_rate >= m.median_goal_rate, false) AS high_,
         coalesce(e.turnover_rate <= m.median_turnover_rate, false) AS safe_
  FROM eff_ e CROSS JOIN med_ m)
SELECT team, goal_rate, turnover_rate, win_pct, median_goal_rate, median_turnover_rate,
       CASE WHEN high_ AND safe_ THEN 'Elite' WHEN high_ THEN 'Risk-Taking'
            WHEN safe_ THEN 'Passive' ELSE 'Struggling' END AS quadrant,
       CAST(row_number() OVER (ORDER BY CASE WHEN high_ AND safe_ THEN 0 WHEN high_ THEN 1
                                             WHEN safe_ THEN 2 ELSE 3 END,
                                        win_pct DESC NULLS LAST, team) AS INTEGER) AS pos
FROM q_"""

TEAM_TIERS_SQL = _TEAM_PARTS_SQL + """
, r_ AS (SELECT team, win_pct, row_number() OVER (ORDER BY win_pct DESC NULLS LAST, team) AS pos,
                count(*) OVER () AS total_ FROM eff_)
SELECT 'top' AS tier, team, win_pct, CAST(pos AS INTEGER) AS pos FROM r_ WHERE pos <= 3
UNION ALL
SELECT 'middle', team, win_pct, CAST(pos AS INTEGER) FROM (
  SELECT *, row_number() OVER (ORDER BY win_pct, team) AS m_ FROM r_ WHERE win_pct >= 0.5 AND pos > 3)
WHERE m_ <= 3
UNION ALL
SELECT 'bottom', team, win_pct, CAST(pos AS INTEGER) FROM r_ WHERE pos > total_ - 3"""

PEAK_QUARTER_COUNTS_SQL = _TEAM_PARTS_SQL + """
, k_ AS (SELECT * FROM (VALUES ('goals'), ('turnovers')) v(kind)
         CROSS JOIN (VALUES ('Q1'), ('Q2'), ('Q3'), ('Q4')) w(quarter))
, p_ AS (SELECT 'goals' AS kind, power_quarter AS quarter FROM quarters_
         UNION ALL SELECT 'turnovers', turnovers_quarter FROM quarters_)
SELECT k_.kind, k_.quarter, CAST(count(p_.kind) AS BIGINT) AS n_teams
FROM k_ LEFT JOIN p_ ON k_.kind = p_.kind AND k_.quarter = p_.quarter
GROUP BY k_.kind, k_.quarter"""

HOME_ADVANTAGE_SQL = _TEAM_PARTS_SQL + """
, per_ AS (SELECT team, location, sum(scored) / count(*) AS scored, sum(conceded) / count(*) AS conceded,
                  (sum(scored) - sum(conceded)) / count(*) AS net
           FROM board_ GROUP BY team, location)
SELECT team, location, 'scored' AS measure, scored AS value FROM per_
UNION ALL SELECT team, location, 'conceded', conceded FROM per_
UNION ALL SELECT team, location, 'net', net FROM per_"""

GOAL_RECONCILIATION_SQL = _TEAM_PARTS_SQL + """
, counted_ AS (SELECT gameID, team, loc_ AS location, count(*) FILTER (WHERE goal = 1) AS counted
               FROM league GROUP BY gameID, team, loc_)
SELECT b.gameID, b.team, b.location, CAST(b.scored AS BIGINT) AS scoreboard,
       CAST(coalesce(c.counted, 0) AS BIGINT) AS counted,
       CAST(b.scored - coalesce(c.counted, 0) AS BIGINT) AS gap
FROM board_ b LEFT JOIN counted_ c USING (gameID, team, location)"""

TOP_BOTTOM_PROFILES_SQL = _TEAM_PARTS_SQL + """
, ranked_ AS (SELECT team, win_pct, rank() OVER (ORDER BY win_pct DESC NULLS LAST) AS top_,
                     rank() OVER (ORDER BY win_pct ASC NULLS LAST) AS bottom_ FROM eff_)
, picked_ AS (SELECT 'top' AS grp, team, win_pct FROM ranked_ WHERE top_ <= 3
              UNION ALL SELECT 'bottom', team, win_pct FROM ranked_ WHERE bottom_ <= 3)
, long_ AS (SELECT * FROM bands_ UNPIVOT INCLUDE NULLS (value FOR metric IN (
    long_throw_rate, long_goal_rate, short_goal_rate, medium_goal_rate, short_throw_rate,
    medium_throw_rate, long_throw_turnover_rate, medium_throw_turnover_rate,
    short_throw_turnover_rate)))
SELECT p.grp, p.team, l.metric,
       CASE WHEN ends_with(l.metric, 'throw_turnover_rate') THEN 'turnover'
            WHEN ends_with(l.metric, 'goal_rate') THEN 'goal' ELSE 'usage' END AS family,
       split_part(l.metric, '_', 1) AS band, CAST(l.value AS DOUBLE) AS value, p.win_pct
FROM picked_ p JOIN long_ l USING (team)"""
