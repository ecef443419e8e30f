"""Exact quantiles and what is built on them, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from discflow import jobs
from discflow.operators.quantiles import quantiles, value_counts
from discflow.operators.tables import table_profile
from discflow.plans import spatial as SP


def test_quantiles_match_numpy_over_many_partitions(spark):
    rng = np.random.default_rng(5)
    groups = {("hot", 1): rng.normal(size=4000), ("hot", None): rng.integers(0, 4, 900).astype(float),
              (None, 2): np.array([7.5]), ("two", 1): np.array([1.0, 2.0])}
    rows = [(a, b, float(v)) for (a, b), values in groups.items() for v in values] + [("none", 1, None)]
    table = spark.createDataFrame(rows, "a string, b int, v double").repartition(9)
    wanted = {"low": 0.0, "q1": 0.25, "odd": 0.617, "top": 1.0}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small parts would be merged
    try:
        counted = value_counts(table, ["a", "b"], "v")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert counted.select("part").distinct().count() > 1
    found = {(r.grp.a, r.grp.b): r for r in quantiles(counted, wanted).collect()}
    assert found.keys() == groups.keys()
    for group, values in groups.items():
        assert found[group].n == len(values)
        assert [found[group][name] for name in wanted] == pytest.approx(np.quantile(values, list(wanted.values())))


def test_weights_stand_for_repeated_rows(spark):
    table = spark.createDataFrame([("g", 1.0, 3), ("g", 5.0, 1)], "g string, v double, w int")
    row, = quantiles(value_counts(table, ["g"], "v", "w"), {"median": 0.5, "q9": 0.9}).collect()
    assert (row.n, row["median"], row.q9) == (4, 1.0, pytest.approx(np.quantile([1, 1, 1, 5], 0.9)))


def test_table_profile(spark):
    rows = [(1, 2.0, "a"), (2, float("nan"), None), (3, 4.0, "b"), (None, None, "b")]
    found = {r["column"]: tuple(r)[1:] for r in table_profile(spark.createDataFrame(rows, "i int, d double, s string")).collect()}
    assert found == {"i": ("int", 4, 1, 1.0, 1.5, 2.0, 2.0, 2.5, 3.0), "d": ("double", 4, 1, 2.0, 2.5, 3.0, 3.0, 3.5, 4.0),
                     "s": ("string", 4, 1, *[None] * 6)}


def test_density_grid_maps_mirrored_goals(spark, odd):
    goals = jobs.annotated_throws(spark, odd).where("goal = 1 and thrower_y between 60 and 120").join(
        jobs._all_games(spark, odd).select("event_id", F.col("game_quarter").cast("string").alias("grp")), "event_id")
    goals = goals.where(F.abs("thrower_x") <= SP.FULL_X[1]).select("grp", "thrower_x", "thrower_y").toPandas()
    found = jobs.density_grid(spark, odd).toPandas()
    assert set(found.grp) == {g for g, part in goals.groupby("grp") if part.nunique()[["thrower_x", "thrower_y"]].min() > 1}
    part = goals[goals.grp == found.grp[0]]
    width = {}
    for c in ("thrower_x", "thrower_y"):
        sd, iqr = part[c].std(), part[c].quantile(0.75) - part[c].quantile(0.25)
        width[c] = 1.06 * (min(sd, iqr / 1.34) if iqr else sd) * len(part) ** -0.2
    cells = found[found.grp == found.grp[0]].iloc[::997]
    gaps = [(cells[g].to_numpy()[:, None] - part[c].to_numpy()) / s for g, (c, s) in zip(("gx", "gy"), width.items())]
    want = np.exp(-(gaps[0] ** 2 + gaps[1] ** 2) / 2).sum(1) / (2 * np.pi * len(part) * np.prod(list(width.values())))
    np.testing.assert_allclose(cells.density, want, rtol=1e-9, atol=1e-15)
