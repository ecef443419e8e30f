"""Scalar column helpers."""

from discflow.functions.columns import (
    angle,
    argmax_label,
    count_when,
    distance,
    distance_band,
    field_zone,
    game_date,
    goal_flag,
    location,
    mirrored,
    not_exhibition,
    player_id,
    possession_lead,
    round_even,
    safe_div,
    season_of,
    throwing_team,
    wing_path,
    won_flag,
)

__all__ = [
    "angle", "argmax_label", "count_when", "distance", "distance_band", "field_zone",
    "game_date", "goal_flag", "location", "mirrored", "not_exhibition", "player_id",
    "possession_lead", "round_even", "safe_div", "season_of", "throwing_team",
    "wing_path", "won_flag",
]
