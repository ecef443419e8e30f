"""Field maps: named density presets and hexagon counts.

Each preset picks a set of field positions (the receiver's for ``receivers``,
else the thrower's), then runs the kernel density of
:mod:`discflow.operators.density` per quarter or club. All presets mirror x so
that positive is right.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discflow.config import FIELD
from discflow.functions import columns as C
from discflow.operators import density as KD
from discflow.operators import phases as PH
from discflow.session import ensure_checkpoint_dir
from discflow.sources.feed import THROWS_SQL

FULL_X = (-FIELD.half_width, FIELD.half_width)
FULL_Y = (0.0, FIELD.length)

# Preset: y limits.
PRESETS = {
    "goals": (60.0, 120.0),
    "turnovers": (0.0, 120.0),
    "completions": (0.0, 120.0),
    "scoring_phases": (0.0, 120.0),
    "receivers": (0.0, 120.0),
    "phase_ends": (0.0, 120.0),
    "crosses": (0.0, 120.0),
    "scoring_crosses": (60.0, 110.0),
    "hucks": (0.0, 120.0),
    "hockey_assists": (0.0, 120.0),
}


def _preset_rows() -> dict[str, F.Column]:
    """Which throws, with their phases, each preset shows."""
    wide = [F.abs(c) >= FIELD.wide_margin for c in ("thrower_x", "receiver_x")]
    cross = C.wing_path(C.mirrored("thrower_x"), C.mirrored("receiver_x")) == "cross_throw"
    scored, last = F.col("attack_outcome") == 1, F.col("phase_max_throw")
    return {
        "goals": F.col("goal") == 1,
        "turnovers": F.col("turnover") == 1,
        "completions": F.col("turnover") == 0,
        "scoring_phases": (F.col("turnover") == 0) & scored,
        "receivers": F.lit(True),
        "phase_ends": F.col("possession_throw") == last,
        "crosses": (F.col("turnover") == 0) & cross & (wide[0] | wide[1]),
        "scoring_crosses": (F.col("goal") == 1) & cross & wide[0] & wide[1],
        "hucks": (C.gain() >= FIELD.huck_gain) & F.col("receiver_x").isNotNull(),
        "hockey_assists": scored & (last > 1) & (F.col("possession_throw") == last - 1),
    }


def _group_col(by: str) -> F.Column:
    if by == "quarter":
        return F.col("game_quarter").cast("string")
    if by == "team":
        return F.col("team")
    raise ValueError("by must be 'quarter' or 'team'")


def preset_points(throws: DataFrame, by: str = "quarter") -> DataFrame:
    """The (preset, grp, x, y) points of all field maps, from one pass over the throws."""
    t = PH.with_phase_outcome(PH.assign_phases(throws))
    points = [F.when(rows, F.struct(
        F.lit(preset).alias("preset"),
        C.mirrored("receiver_x" if preset == "receivers" else "thrower_x").alias("x"),
        F.col("receiver_y" if preset == "receivers" else "thrower_y").alias("y")))
        for preset, rows in _preset_rows().items()]
    return (t.select(_group_col(by).alias("grp"), F.explode(F.array_compact(F.array(*points))).alias("p"))
            .select("p.preset", "grp", "p.x", "p.y").where("x IS NOT NULL AND y IS NOT NULL"))


def field_heatmap(throws: DataFrame, by: str = "quarter", n: int = 100) -> DataFrame:
    """All named density maps, per quarter or club: one row per preset, grp and
    grid cell (i, j, gx, gy, density)."""
    ensure_checkpoint_dir(throws.sparkSession)
    points = preset_points(throws, by).checkpoint()
    maps = []
    for ylim in sorted(set(PRESETS.values())):
        shown = points.where(F.col("preset").isin([p for p, limits in PRESETS.items() if limits == ylim]))
        named = shown.select(F.concat("preset", F.lit("/"), "grp").alias("grp"), "x", "y")
        maps.append(KD.density_grid(named, FULL_X, ylim, n))
    both = F.split("grp", "/", 2)
    return reduce(DataFrame.unionByName, maps).select(
        both[0].alias("preset"), both[1].alias("grp"), "i", "j", "gx", "gy", "density")


def hex_bins(throws: DataFrame, width: float = 5.0, height: float = 5.0) -> DataFrame:
    """Scoring crosses (both ends at least 5 yards off centre) counted per
    hexagon: the nearer centre of lattice A (width*i, height*j) and lattice B
    offset by half a cell, with distances scaled per axis; A wins a tie."""
    cross = C.wing_path(C.mirrored("thrower_x"), C.mirrored("receiver_x")) == "cross_throw"
    wide = (F.abs("thrower_x") >= FIELD.wide_margin) & (F.abs("receiver_x") >= FIELD.wide_margin)
    pts = throws.where((F.col("goal") == 1) & cross & wide).select(
        C.mirrored("thrower_x").alias("x"), F.col("thrower_y").alias("y"))
    u, v = F.col("x") / width, F.col("y") / height
    au, av = F.floor(u + 0.5), F.floor(v + 0.5)
    bu, bv = F.floor(u) + 0.5, F.floor(v) + 0.5
    da = (u - au) * (u - au) + (v - av) * (v - av)
    db = (u - bu) * (u - bu) + (v - bv) * (v - bv)
    cx = F.when(da <= db, au).otherwise(bu) * width
    cy = F.when(da <= db, av).otherwise(bv) * height
    return (pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .groupBy(cx.cast("double").alias("cx"), cy.cast("double").alias("cy"))
            .agg(F.count(F.lit(1)).alias("n")))


# Reference SQL (DuckDB) of the hexagon counts, over the raw tables.
HEX_BINS_SQL = THROWS_SQL + """
, p_ AS (SELECT (0 - thrower_x) / 5 AS u, thrower_y / 5 AS v FROM throws
         WHERE goal = 1 AND mpath_ = 'cross_throw' AND abs(thrower_x) >= 5 AND abs(receiver_x) >= 5
           AND thrower_y IS NOT NULL)
, c_ AS (SELECT u, v, floor(u + 0.5) AS au, floor(v + 0.5) AS av,
                floor(u) + 0.5 AS bu, floor(v) + 0.5 AS bv FROM p_)
SELECT CAST(CASE WHEN (u - au) ^ 2 + (v - av) ^ 2 <= (u - bu) ^ 2 + (v - bv) ^ 2 THEN au ELSE bu END * 5 AS DOUBLE) AS cx,
       CAST(CASE WHEN (u - au) ^ 2 + (v - av) ^ 2 <= (u - bu) ^ 2 + (v - bv) ^ 2 THEN av ELSE bv END * 5 AS DOUBLE) AS cy,
       count(*) AS n
FROM c_ GROUP BY 1, 2"""
