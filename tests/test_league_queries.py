"""Game, possession, pattern, player and distribution queries against their
reference SQL."""

from __future__ import annotations

import pytest

from discflow import jobs
from discflow.plans import distributions as D
from discflow.plans import games as G
from discflow.plans import patterns as T
from discflow.plans import players as Y
from discflow.plans import possessions as H
from discflow.plans import reports as RP
from tests.oracle import check

CASES = [
    ("team_list", G.TEAM_LIST_SQL, ["team"]),
    ("season_schedule", G.SEASON_SCHEDULE_SQL, ["season"]),
    ("match_results", G.MATCH_RESULTS_SQL, ["gameID"]),
    ("game_flow", G.GAME_FLOW_SQL, ["gameID"]),
    ("league_report", RP.LEAGUE_REPORT_SQL, ["team"]),
    ("attack_buildup", H.ATTACK_BUILDUP_SQL, ["team"]),
    ("player_value_added", Y.PLAYER_VALUE_ADDED_SQL, ["player"]),
    ("team_games", G.TEAM_GAMES_SQL, ["gameID", "team"]),
    ("season_records", G.SEASON_RECORDS_SQL, ["season", "team"]),
    ("team_appearances", G.TEAM_APPEARANCES_SQL, ["team"]),
    ("standings", G.STANDINGS_SQL, ["team"]),
    ("venue_records", G.VENUE_RECORDS_SQL, ["team", "location"]),
    ("game_trace", G.GAME_TRACE_SQL, ["event_id"]),
    ("phase_outcomes", H.PHASE_OUTCOMES_SQL, ["gameID", "phase_no"]),
    ("annotated_throws", H.ANNOTATED_THROWS_SQL, ["event_id"]),
    ("phase_durations", H.PHASE_DURATIONS_SQL, ["team"]),
    ("hockey_assists", H.HOCKEY_ASSISTS_SQL, ["event_id"]),
    ("phase_end_throws", H.PHASE_END_THROWS_SQL, ["event_id"]),
    ("throws_by_phase_result", H.THROWS_BY_PHASE_RESULT_SQL, ["event_id"]),
    ("scoring_path_mix", H.SCORING_PATH_MIX_SQL, ["team", "throw_path"]),
    ("goals_after_turnovers", H.GOALS_AFTER_TURNOVERS_SQL, ["possession_num"]),
    ("scoring_phase_distance", H.SCORING_PHASE_DISTANCE_SQL, ["team", "kind"]),
    ("huck_outcomes", H.HUCK_OUTCOMES_SQL, ["attack_outcome"]),
    ("throws_to_score_ecdf", H.THROWS_TO_SCORE_ECDF_SQL, ["throws"]),
    ("zone_shares", T.ZONE_SHARES_SQL, ["zone", "event"]),
    ("throws_by_lead", T.THROWS_BY_LEAD_SQL, ["lead"]),
    ("path_distribution", T.PATH_DISTRIBUTION_SQL, ["subset", "throw_path"]),
    ("season_path_trends", T.SEASON_PATH_TRENDS_SQL, ["season", "throw_path"]),
    ("path_distance", T.PATH_DISTANCE_SQL, ["season", "throw_path"]),
    ("long_throw_threshold", T.LONG_THROW_THRESHOLD_SQL, []),
    ("player_season_turnovers", Y.PLAYER_SEASON_TURNOVERS_SQL, ["season", "thrower"]),
    ("turnover_prone_throwers", Y.TURNOVER_PRONE_THROWERS_SQL, ["home_teamID", "season", "thrower"]),
    ("player_volume", Y.PLAYER_VOLUME_SQL, ["player"]),
    ("player_features", Y.PLAYER_FEATURES_SQL, ["player"]),
    ("player_features_scaled", Y.PLAYER_FEATURES_SCALED_SQL, ["player"]),
    ("player_outliers", Y.PLAYER_OUTLIERS_SQL, ["player"]),
    ("throw_distance_histogram", D.THROW_DISTANCE_HISTOGRAM_SQL, ["outcome", "bin"]),
    ("angle_histogram", D.ANGLE_HISTOGRAM_SQL, ["grp", "sector"]),
    ("box_summary", D.BOX_SUMMARY_SQL, ["outcome"]),
    ("turnovers_per_game_histogram", D.TURNOVERS_PER_GAME_HISTOGRAM_SQL, ["bin"]),
    ("cross_y_histogram", D.CROSS_Y_HISTOGRAM_SQL, ["attack_outcome", "bin"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check(getattr(jobs, name)(spark, data_dir), sql, data_dir, keys)
