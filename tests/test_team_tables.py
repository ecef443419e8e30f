"""Team tables against their reference SQL, on generated and on dirty data."""

from __future__ import annotations

import pytest

from discflow import jobs
from discflow.plans import teams as TM
from tests.oracle import check

CASES = [
    ("team_totals", TM.TEAM_TOTALS_SQL, ["team"]),
    ("team_goals", TM.TEAM_GOALS_SQL, ["team"]),
    ("team_efficiency", TM.TEAM_EFFICIENCY_SQL, ["team"]),
    ("venue_splits", TM.VENUE_SPLITS_SQL, ["team"]),
    ("team_distance_profile", TM.TEAM_DISTANCE_PROFILE_SQL, ["team"]),
    ("team_band_rates", TM.TEAM_BAND_RATES_SQL, ["team"]),
    ("team_quarter_profile", TM.TEAM_QUARTER_PROFILE_SQL, ["team"]),
    ("team_wing_profile", TM.TEAM_WING_PROFILE_SQL, ["team"]),
    ("team_wing_completion", TM.TEAM_WING_COMPLETION_SQL, ["team"]),
    ("team_stats", TM.TEAM_STATS_SQL, ["team"]),
    ("team_stats_extended", TM.TEAM_STATS_EXTENDED_SQL, ["team"]),
    ("conversion_rates", TM.CONVERSION_RATES_SQL, ["team"]),
    ("goal_difference_ranking", TM.GOAL_DIFFERENCE_RANKING_SQL, ["team"]),
    ("efficiency_quadrants", TM.EFFICIENCY_QUADRANTS_SQL, ["team"]),
    ("team_tiers", TM.TEAM_TIERS_SQL, ["tier", "team"]),
    ("peak_quarter_counts", TM.PEAK_QUARTER_COUNTS_SQL, ["kind", "quarter"]),
    ("home_advantage", TM.HOME_ADVANTAGE_SQL, ["team", "location", "measure"]),
    ("goal_reconciliation", TM.GOAL_RECONCILIATION_SQL, ["gameID", "team"]),
    ("top_bottom_profiles", TM.TOP_BOTTOM_PROFILES_SQL, ["grp", "team", "metric"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, sql, keys):
    data_dir = request.getfixturevalue(folder)
    check(getattr(jobs, name)(spark, data_dir), sql, data_dir, keys)
