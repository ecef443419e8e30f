"""Constants of the game and of the analyses, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FieldConfig:
    # Field geometry in yards: x runs from the centre line, y from the
    # throwing side's own back line; the scoring end zone starts at y = 100.
    half_width: float = 80.0 / 3.0
    length: float = 120.0
    own_goal_line: float = 20.0
    midpoint: float = 60.0
    goal_line: float = 100.0
    # Clubs of the all-star exhibition game.
    exhibition_teams: tuple[str, ...] = ("allstars1", "allstars2")
    # Distance bands: short is <= 10 yards, long is >= 35 yards.
    short_max: float = 10.0
    long_min: float = 35.0
    # A huck gains at least 40 yards downfield.
    huck_gain: float = 40.0
    # Crosses count as wide when an end is at least 5 yards off centre.
    wide_margin: float = 5.0
    # Regulation clock in seconds.
    regulation_seconds: float = 2880.0


FIELD = FieldConfig()
