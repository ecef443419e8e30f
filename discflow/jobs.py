"""Named jobs: each takes a session and a folder holding the league's Parquet
tables (``throw_feed``, ``games``, ...) and returns its result DataFrame.

These are the entry points a scheduler or notebook calls; the analyses they
compose live in :mod:`discflow.plans`. Jobs that write tables put them below
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discflow.plans import clustering as CL
from discflow.plans import distributions as D
from discflow.plans import games as G
from discflow.plans import patterns as T
from discflow.plans import players as Y
from discflow.plans import possessions as H
from discflow.plans import reports as RP
from discflow.plans import spatial as SP
from discflow.plans import trends as TR
from discflow.plans import teams as TM
from discflow.operators.density import density_bands as bands
from discflow.operators.density import density_grid as grid
from discflow.operators.neighbours import nearest_neighbours
from discflow.operators.phases import assign_phases, with_phase_outcome
from discflow.operators.tables import table_profile as profile_table
from discflow.session import ensure_checkpoint_dir, job_dir
from discflow.sources import ingest as ING
from discflow.streaming import ingest as STR
from discflow.sources.feed import read_games, read_throw_feed, table_path, throws
from discflow.sources.csv_io import round_trip_team_stats
from discflow.sources.publish import announce, new_version, publish, published_once


def _league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean throws of non-exhibition games."""
    return throws(spark, data_dir, exhibitions=False)


def _all_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return throws(spark, data_dir, exhibitions=True)


def _deliveries(spark: SparkSession, data_dir: str, exhibitions: bool = False) -> DataFrame:
    """Throws with repeated deliveries left in: first and last values, maxima
    and distinct games stay the same, and only these are shuffled."""
    return throws(spark, data_dir, exhibitions, distinct=False)


def _place(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the job ``name`` publishes its table for this input folder."""
    return job_dir(spark, f"{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}/{name}")


# Ingest -------------------------------------------------------------------

def _ingest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean throws and the quarantine, then make both current."""
    places = [_place(spark, data_dir, name) for name in ("clean_throws", "throw_quarantine")]
    paths = [new_version(place) for place in places]
    tables = ING.ingest(spark, data_dir, *paths)
    for place, path in zip(places, [ING.clean_folder(paths[0]), paths[1]]):
        announce(spark, place, path)
    return tables


def ingest_throw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir)[0]


def throw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir)[1]


def streaming_throw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the event log, then refresh the clean throw table.

    Log and progress are kept per input folder, so running again only takes in
    what has arrived since.
    """
    log = _place(spark, data_dir, "stream/events")
    STR.start_ingest_stream(spark, table_path(data_dir, "throw_feed"), log,
                            _place(spark, data_dir, "stream/progress")).awaitTermination()
    clean, _ = STR.refresh_clean_throws(
        STR.logged_events(spark, log), read_games(spark, data_dir),
        *[_place(spark, data_dir, f"stream/{name}") for name in ("clean_throws", "throw_quarantine")])
    return clean


# Teams ---------------------------------------------------------------------

def team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship team table, written as CSV and checked on reload."""
    place = _place(spark, data_dir, "team_stats_csv")
    path = new_version(place)
    ts = round_trip_team_stats(TM.team_stats(_league(spark, data_dir)), path)
    announce(spark, place, path)
    return ts


def team_stats_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_stats_extended(_league(spark, data_dir))


def league_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clubs' efficiency report, published in place of the last one."""
    ensure_checkpoint_dir(spark)
    stats = team_stats_extended(spark, data_dir).checkpoint()  # one row per club, used several times
    teams = spark.read.parquet(table_path(data_dir, "teams"))
    return publish(RP.league_report(stats, teams), _place(spark, data_dir, "league_report"))


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_totals(_league(spark, data_dir))


def team_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_goals(_deliveries(spark, data_dir))


def venue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.venue_splits(_league(spark, data_dir))


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_efficiency(_league(spark, data_dir))


def team_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_distance_profile(_league(spark, data_dir))


def team_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_band_rates(_league(spark, data_dir))


def team_quarter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_quarter_profile(_league(spark, data_dir))


def team_wing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_wing_profile(_league(spark, data_dir))


def team_wing_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_wing_completion(_league(spark, data_dir))


def goal_difference_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.goal_difference_ranking(TM.team_efficiency(_league(spark, data_dir)))


def efficiency_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.efficiency_quadrants(TM.team_efficiency(_league(spark, data_dir)))


def top_bottom_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _league(spark, data_dir)
    return TM.top_bottom_profiles(TM.team_efficiency(t), TM.team_band_rates(t))


def team_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.team_tiers(TM.team_efficiency(_league(spark, data_dir)))


def compare_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top and bottom tier clubs side by side."""
    t = _league(spark, data_dir)
    tiers = TM.team_tiers(TM.team_efficiency(t)).where(F.col("tier").isin("top", "bottom"))
    return TM.compare_teams(TM.team_stats_extended(t), tiers.select("team"))


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.home_advantage(_deliveries(spark, data_dir))


def peak_quarter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.peak_quarter_counts(TM.team_quarter_profile(_league(spark, data_dir)))


def goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return TM.goal_reconciliation(_league(spark, data_dir))


# Games ---------------------------------------------------------------------

def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.team_list(_deliveries(spark, data_dir))


def season_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.season_schedule(_deliveries(spark, data_dir, exhibitions=True))


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.match_results(_deliveries(spark, data_dir, exhibitions=True))


def game_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.game_flow(_league(spark, data_dir))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.team_games(_deliveries(spark, data_dir))


def season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.season_records(G.team_games(_deliveries(spark, data_dir)))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.team_appearances(G.team_games(_deliveries(spark, data_dir)))


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.standings(G.team_games(_deliveries(spark, data_dir)))


def venue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.venue_records(_league(spark, data_dir))


def game_trace(spark: SparkSession, data_dir: str, game: str | None = None) -> DataFrame:
    """One game's trace; by default the game of the feed's lowest event_id."""
    t = _all_games(spark, data_dir)
    if game is None:
        first = read_throw_feed(spark, data_dir).agg(F.min_by("gameID", "event_id").alias("g"))
        return G.game_trace(t.join(first.withColumnRenamed("g", "gameID"), "gameID",
                                   "left_semi"), game=None)
    return G.game_trace(t, game)


# Possessions ---------------------------------------------------------------

def phase_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.phase_outcomes(_all_games(spark, data_dir))


def annotated_throws(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.annotated_throws(_all_games(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.conversion_rates(_league(spark, data_dir))


def attack_buildup(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.attack_buildup(_league(spark, data_dir))


def phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.phase_durations(_league(spark, data_dir))


def phase_durations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.phase_durations_approx(_league(spark, data_dir))


def hockey_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hockey_assists(_all_games(spark, data_dir))


def phase_end_throws(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.phase_end_throws(_all_games(spark, data_dir))


def throws_by_phase_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.throws_by_phase_result(_all_games(spark, data_dir))


def scoring_path_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.scoring_path_mix(_league(spark, data_dir))


def goals_after_turnovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.goals_after_turnovers(_all_games(spark, data_dir))


def scoring_phase_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.scoring_phase_distance(_league(spark, data_dir))


def huck_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.huck_outcomes(_all_games(spark, data_dir))


def throws_to_score_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.throws_to_score_ecdf(_all_games(spark, data_dir))


# Patterns ------------------------------------------------------------------

def zone_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.zone_shares(_all_games(spark, data_dir))


def throws_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.throws_by_lead(_all_games(spark, data_dir))


def path_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.path_distribution(_all_games(spark, data_dir))


def season_path_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.season_path_trends(_all_games(spark, data_dir))


def path_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.path_distance(_all_games(spark, data_dir))


def long_throw_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.long_throw_threshold(_league(spark, data_dir))


# Players -------------------------------------------------------------------

def player_season_turnovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.player_season_turnovers(_all_games(spark, data_dir))


def turnover_prone_throwers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.turnover_prone_throwers(_all_games(spark, data_dir))


def player_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.player_volume(_league(spark, data_dir))


def player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.player_features(_league(spark, data_dir))


def player_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.player_features_scaled(Y.player_features(_league(spark, data_dir)))


def player_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn what each stretch of the field is worth, publish that table, and
    credit the throwers by it."""
    phased = with_phase_outcome(assign_phases(_league(spark, data_dir)))
    valid = ING.valid_events(phased, read_games(spark, data_dir))
    values = publish(Y.zone_values(valid), _place(spark, data_dir, "zone_values"))
    return Y.player_value_added(valid, values)


def player_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.player_outliers(Y.player_features_scaled(Y.player_features(_league(spark, data_dir))))


def similar_players(spark: SparkSession, data_dir: str, k: int = 5,
                    max_distance: float | None = None) -> DataFrame:
    """The k players most like each player in the five scaled features, or
    those of them within ``max_distance``."""
    ensure_checkpoint_dir(spark)
    return nearest_neighbours(player_features_scaled(spark, data_dir), "player", Y.FEATURES, k, max_distance)


# Distributions -------------------------------------------------------------

def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_table(read_throw_feed(spark, data_dir))


def throw_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.throw_distance_histogram(_all_games(spark, data_dir))


def angle_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.angle_histogram(_all_games(spark, data_dir))


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.box_summary(_all_games(spark, data_dir))


def turnovers_per_game_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.turnovers_per_game_histogram(_league(spark, data_dir))


def cross_y_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.cross_y_histogram(_all_games(spark, data_dir))


# Field maps ------------------------------------------------------------------

def density_grid(spark: SparkSession, data_dir: str, preset: str = "goals", by: str = "quarter") -> DataFrame:
    """Density of one named field map, by default of goals by quarter."""
    points = SP.preset_points(_all_games(spark, data_dir), by).where(F.col("preset") == preset)
    return grid(points, SP.FULL_X, SP.PRESETS[preset], 100)


def density_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return bands(density_grid(spark, data_dir))


def field_heatmap(spark: SparkSession, data_dir: str, by: str = "quarter") -> DataFrame:
    """All ten named density maps, per quarter or club."""
    return SP.field_heatmap(_all_games(spark, data_dir), by)


def hex_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return SP.hex_bins(_all_games(spark, data_dir))


# Trends ----------------------------------------------------------------------

def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win share against possession conversion across clubs."""
    return TR.linear_trend(TM.team_stats_extended(_league(spark, data_dir)),
                           "conversion_rate", "win_pct")


def throw_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _ = ING.clean_and_quarantine(read_throw_feed(spark, data_dir), read_games(spark, data_dir))
    return TR.throw_pressure(clean)


def local_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throw distance against the throwing side's lead."""
    from discflow.functions.columns import distance, possession_lead
    t = _all_games(spark, data_dir).select(possession_lead().alias("lead"),
                                           distance().alias("distance"))
    return TR.local_trend(t, "lead", "distance")


# Clustering ------------------------------------------------------------------

def _scaled_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.player_features_scaled(Y.player_features(_league(spark, data_dir)))


def player_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.player_kmeans(_scaled_players(spark, data_dir))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.kmeans_elbow(_scaled_players(spark, data_dir), _league(spark, data_dir))


def throw_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.throw_kmeans(_league(spark, data_dir))


def _player_mixtures(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The player features and the mixtures fitted to them.

    The fit is stored under a checksum of the features, so jobs over the same
    players share it and changed ones are fitted anew.
    """
    ensure_checkpoint_dir(spark)
    features = player_features(spark, data_dir).checkpoint()
    columns = [F.round(c, 9) for c in CL.MIXTURE_FEATURES]
    checksum = features.agg(F.count(F.lit(1)), F.sum(F.xxhash64("player", *columns).cast("decimal(38,0)"))).first()
    place = job_dir(spark, "player_mixtures/" + hashlib.sha1(repr(tuple(checksum)).encode()).hexdigest())
    return features, published_once(spark, place, lambda: CL.fit_player_mixtures(features))


def mixture_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.mixture_selection(_player_mixtures(spark, data_dir)[1])


def mixture_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.mixture_components(*_player_mixtures(spark, data_dir))


def mixture_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return CL.mixture_assignments(*_player_mixtures(spark, data_dir))


def dot_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _league(spark, data_dir)
    clusters = CL.player_kmeans(Y.player_features_scaled(Y.player_features(t)))
    return CL.dot_bins(t, clusters)
