"""Column expressions shared by the analyses.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from discflow.config import FIELD


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: str | Column, digits: int) -> Column:
    """Round half to even on the decimal value, so 82 / 800 gives 0.102."""
    return F.bround(col(c), digits)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as a long that is 0 for none."""
    return F.count(F.when(cond, F.lit(1)))


def player_id(c: str | Column) -> Column:
    """Player ids arrive with stray blanks and capitals."""
    return F.lower(F.trim(col(c)))


def throwing_team() -> Column:
    return F.when(F.col("is_home_team"), F.col("home_teamID")).otherwise(F.col("away_teamID"))


def location() -> Column:
    return F.when(F.col("is_home_team"), F.lit("home")).otherwise(F.lit("away"))


def goal_flag(goal_line: float = FIELD.goal_line) -> Column:
    """1 for a throw caught strictly beyond the goal line with no turnover."""
    return F.when((F.col("turnover") == 0) & (F.col("receiver_y") > goal_line), 1).otherwise(0)


def won_flag() -> Column:
    """1 when the throwing side won the game."""
    return F.when(
        (F.col("is_home_team") & (F.col("home_team_win") == 1))
        | (~F.col("is_home_team") & (F.col("home_team_win") == 0)), 1).otherwise(0)


def not_exhibition(teams: Sequence[str] = FIELD.exhibition_teams) -> Column:
    """True when neither side is an exhibition club; NULL ids count as not listed."""
    listed = list(teams)
    return (~F.coalesce(F.col("home_teamID").isin(listed), F.lit(False))
            & ~F.coalesce(F.col("away_teamID").isin(listed), F.lit(False)))


def game_date(c: str | Column = "gameID") -> Column:
    """The date in the first ten characters of a game id, NULL if it does not parse."""
    day = F.substring(col(c), 1, 10)
    # A cast takes a third of the time of parsing by a pattern, but alone accepts more forms.
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def season_of(c: str | Column = "gameID") -> Column:
    return F.year(game_date(c)).cast("int")


def distance(x0: str = "thrower_x", y0: str = "thrower_y",
             x1: str = "receiver_x", y1: str = "receiver_y") -> Column:
    dx = F.col(x1) - F.col(x0)
    dy = F.col(y1) - F.col(y0)
    return F.sqrt(dx * dx + dy * dy)


def angle(x0: str = "thrower_x", y0: str = "thrower_y",
          x1: str = "receiver_x", y1: str = "receiver_y") -> Column:
    """Direction in radians from the +x axis; straight downfield is pi / 2."""
    return F.atan2(F.col(y1) - F.col(y0), F.col(x1) - F.col(x0))


def gain() -> Column:
    return F.col("receiver_y") - F.col("thrower_y")


def wing_path(x0: str | Column = "thrower_x", x1: str | Column = "receiver_x") -> Column:
    """First match wins: both ends x >= 0 is the right wing, both <= 0 the left."""
    a, b = col(x0), col(x1)
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when((a >= 0) & (b >= 0), F.lit("right_wing"))
            .when((a <= 0) & (b <= 0), F.lit("left_wing"))
            .otherwise(F.lit("cross_throw")))


def mirrored(c: str | Column) -> Column:
    """Negate x so that positive is right; ``0 - x`` never yields -0.0."""
    return F.lit(0.0) - col(c)


def distance_band(d: str | Column, short_max: float = FIELD.short_max,
                  long_min: float = FIELD.long_min) -> Column:
    d = col(d)
    return (F.when(d <= short_max, F.lit("short"))
            .when(d >= long_min, F.lit("long"))
            .when(d.isNotNull(), F.lit("medium")))


def field_zone(y: str | Column = "thrower_y") -> Column:
    y = col(y)
    return (F.when((y >= 0) & (y <= FIELD.own_goal_line), F.lit("own_end_zone"))
            .when((y > FIELD.own_goal_line) & (y <= FIELD.midpoint), F.lit("before_midpoint"))
            .when(y > FIELD.midpoint, F.lit("after_midpoint")))


def possession_lead() -> Column:
    """Score difference as the throwing side sees it."""
    diff = F.col("home_team_score") - F.col("away_team_score")
    return F.when(F.col("is_home_team"), diff).otherwise(-diff).cast("int")


def argmax_label(values: Sequence[str | Column], labels: Sequence[str]) -> Column:
    """Label of the largest value; the first listed wins a tie. NULL when all are NULL."""
    cols = [col(v) for v in values]
    top = F.greatest(*cols)
    out = F.lit(None).cast("string")
    for c, label in reversed(list(zip(cols, labels))):
        out = F.when(c == top, F.lit(label)).otherwise(out)
    return out


def outcome_label() -> Column:
    return (F.when(F.col("goal") == 1, F.lit("goal"))
            .when(F.col("turnover") == 1, F.lit("turnover"))
            .otherwise(F.lit("pass")))
