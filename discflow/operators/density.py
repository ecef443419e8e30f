"""Two-dimensional Gaussian kernel density on a regular grid, per group.

The kernel is a product of one-dimensional normals, so a batch of P points
contributes ``Kx.T @ Ky`` to the n x n grid, where ``Kx`` and ``Ky`` are the
P x n matrices of per-axis kernel values. Each task adds up one partial grid per
group over its Arrow batches; Spark then sums the partial grids cell by cell, so
no task ever holds more than one batch of points and a group's points never meet
in one place. Joining
every point to every grid cell would instead produce points x n^2 rows.

Bandwidths follow the normal reference rule per axis:
``1.06 * min(sd, IQR / 1.34) * N ** (-1/5)``, with the sample standard
deviation and interpolated quartiles per group.
Where the IQR is 0, the standard deviation alone counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from discflow.operators.quantiles import quantiles, value_counts
from discflow.operators.tables import attach_row
from discflow.session import ensure_checkpoint_dir

PARTIAL_SCHEMA = "grp string, i int, j int, part double"


def clip_to_window(df: DataFrame, x: str, y: str, xlim: Sequence[float] | None,
                   ylim: Sequence[float] | None) -> DataFrame:
    """Drops points outside the closed limits before any statistic."""
    cond = F.col(x).isNotNull() & F.col(y).isNotNull()
    if xlim is not None:
        cond = cond & F.col(x).between(float(xlim[0]), float(xlim[1]))
    if ylim is not None:
        cond = cond & F.col(y).between(float(ylim[0]), float(ylim[1]))
    return df.where(cond)


def bandwidths(positions: DataFrame) -> DataFrame:
    """Per group of counted positions: N and the two axis bandwidths; only
    usable groups (N >= 2 and both bandwidths positive) are kept. One row per
    group."""
    axes = positions.select("grp", "times", F.inline(F.array(*[
        F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("value")) for axis in ("x", "y")])))
    quartiles = quantiles(value_counts(axes, ["grp", "axis"], "value", "times"), {"q1": 0.25, "q3": 0.75})
    mean = axes.groupBy("grp", "axis").agg((F.sum(F.col("value") * F.col("times")) / F.sum("times")).alias("mean"))
    square = F.sum(F.col("times") * (F.col("value") - F.col("mean")) ** 2)
    spread = (axes.join(mean, ["grp", "axis"]).groupBy("grp", "axis")
              .agg(F.sqrt(F.try_divide(square, F.sum("times") - 1)).alias("sd")))
    iqr = F.col("q3") - F.col("q1")
    least = F.when(iqr == 0, F.col("sd")).otherwise(F.least("sd", iqr / 1.34))
    bw = (spread.join(quartiles.select("grp.*", "n", "q1", "q3"), ["grp", "axis"])
          .withColumn("s", 1.06 * least * F.pow("n", F.lit(-0.2)))
          .groupBy("grp").agg(F.max("n").alias("n_points"), *[
              F.max(F.when(F.col("axis") == axis, F.col("s"))).alias(f"s{axis}") for axis in ("x", "y")]))
    return bw.where((F.col("n_points") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0))


def _partial_grids(gx: np.ndarray, gy: np.ndarray):
    norm = 1.0 / np.sqrt(2.0 * np.pi)

    def kernel(values: np.ndarray, grid: np.ndarray, s: np.ndarray) -> np.ndarray:
        z = (grid[None, :] - values[:, None]) / s[:, None]
        return norm * np.exp(-0.5 * z * z) / s[:, None]

    n = len(gx)
    ii, jj = np.meshgrid(np.arange(n, dtype=np.int32), np.arange(len(gy), dtype=np.int32),
                         indexing="ij")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grids = {}
        for pdf in batches:
            for grp, part in pdf.groupby("grp", sort=False):
                kx = kernel(part["x"].to_numpy(float), gx, part["sx"].to_numpy(float))
                ky = kernel(part["y"].to_numpy(float), gy, part["sy"].to_numpy(float))
                w = part["times"].to_numpy(float) / part["n_points"].to_numpy(float)
                grids[grp] = grids.get(grp, 0.0) + (kx * w[:, None]).T @ ky
        for grp, grid in grids.items():
            yield pd.DataFrame({"grp": grp, "i": ii.ravel(), "j": jj.ravel(), "part": grid.ravel()})
    return run


def density_grid(points: DataFrame, xlim: Sequence[float], ylim: Sequence[float],
                 n: int = 100) -> DataFrame:
    """Kernel density of (grp, x, y) points on an n x n grid spanning the
    closed limits; one row per group and cell (grp, i, j, gx, gy, density).

    The per-group bandwidth table has one row per group; groups are facets
    such as quarters or clubs, so the table is broadcast to the points.
    """
    ensure_checkpoint_dir(points.sparkSession)
    pts = clip_to_window(points.select(F.col("grp").cast("string"), "x", "y"), "x", "y",
                         xlim, ylim)
    # Many throws share a position, which then needs its kernel only once.
    pts = pts.groupBy("grp", "x", "y").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    bw = bandwidths(pts)
    gx = np.linspace(float(xlim[0]), float(xlim[1]), n)
    gy = np.linspace(float(ylim[0]), float(ylim[1]), n)
    with_bw = pts.join(F.broadcast(bw), "grp")
    parts = with_bw.mapInPandas(_partial_grids(gx, gy), PARTIAL_SCHEMA)
    grid = parts.groupBy("grp", "i", "j").agg(F.sum("part").alias("density"))
    x0, y0 = float(xlim[0]), float(ylim[0])
    dx = (float(xlim[1]) - x0) / (n - 1)
    dy = (float(ylim[1]) - y0) / (n - 1)
    return grid.select("grp", "i", "j", (F.lit(x0) + F.col("i") * dx).alias("gx"),
                       (F.lit(y0) + F.col("j") * dy).alias("gy"), "density")


def density_bands(grid: DataFrame, breaks: Sequence[float] | None = None,
                  n_bands: int = 10) -> DataFrame:
    """Contour band of each grid cell, shared by all groups.

    Without ``breaks``: ``n_bands`` equal bands from 0 to the largest density
    of any group. With ascending ``breaks``: the index of the last break at or
    below the density; cells below the first break get no row.
    """
    if breaks is None:
        top = grid.agg(F.max("density").alias("_max"))
        step = F.col("_max") / n_bands
        out = attach_row(grid, top)
        band = F.when(step > 0, F.least(F.floor(F.col("density") / step), F.lit(n_bands - 1))) \
            .otherwise(0).cast("int")
        out = out.select("*", band.alias("band"))
        return out.select("grp", "i", "j", "density", "band",
                          (F.col("band") * step).alias("band_lower"),
                          ((F.col("band") + 1) * step).alias("band_upper"))
    edges = [float(b) for b in breaks]
    arr = F.array(*[F.lit(b) for b in edges])
    idx = F.size(F.filter(arr, lambda b: b <= F.col("density"))) - 1
    out = grid.select("*", idx.cast("int").alias("band")).where(F.col("band") >= 0)
    upper = F.when(F.col("band") + 1 < len(edges), F.element_at(arr, F.col("band") + 2))
    return out.select("grp", "i", "j", "density", "band",
                      F.element_at(arr, F.col("band") + 1).alias("band_lower"),
                      upper.alias("band_upper"))
