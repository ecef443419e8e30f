"""Nearest neighbours against all distances, on points made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from discflow import jobs
from discflow.operators.neighbours import Boxes, nearest_neighbours
from discflow.plans.players import FEATURES


def by_all_distances(rows, k, radius=None):
    out = set()
    for key, *at in rows:
        gaps = sorted((float(np.sqrt(((np.array(at) - np.array(b)) ** 2).sum())), other)
                      for other, *b in rows if other != key)
        out |= {(key, i + 1, other, gap) for i, (gap, other) in enumerate(gaps[:k]) if radius is None or gap <= radius}
    return out


@pytest.mark.parametrize("k,radius", [(5, None), (3, 0.8), (12, None)])
def test_neighbours_match_all_distances(spark, k, radius):
    rng = np.random.default_rng(1)
    rows = [(f"p{i}", *map(float, rng.normal(size=3))) for i in range(500)]
    rows += [(f"grid{i}", float(i % 5), float(i // 5), 9.0) for i in range(25)]  # many equal distances
    rows += [(f"same{i}", 1.0, 2.0, 3.0) for i in range(40)] + [("Élan", 50.0, 0.0, -0.0), ("far", 50.0, 0.0, 0.0)]
    odd = [("gap", None, 1.0, 1.0), ("nan", float("nan"), 1.0, 1.0), (None, 1.0, 1.0, 1.0)]
    points = spark.createDataFrame(rows + odd, "player string, x double, y double, z double")
    found = nearest_neighbours(points, "player", ["x", "y", "z"], k, radius, points_per_box=40).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == by_all_distances(rows, k, radius)
    assert nearest_neighbours(points.limit(0), "player", ["x"], k).count() == 0


def test_most_boxes_are_not_searched():
    points = np.random.default_rng(2).uniform(size=(20_000, 2))
    boxes = Boxes(points[:2048], 6)
    nodes = boxes.find(points)
    parts = [points[nodes == i] for i in range(64, 128)]
    boxes.measure(np.arange(64, 128), np.array([p.min(0) for p in parts]), np.array([p.max(0) for p in parts]))
    searched = sum(len(some) for _, some in boxes.within(points, boxes.reach(points, 6)))
    assert searched < 8 * len(points)


def test_similar_players(spark, sf001):
    scaled = jobs.player_features_scaled(spark, sf001).dropna(subset=FEATURES)
    rows = [(r.player, *[r[c] for c in FEATURES]) for r in scaled.collect()]
    found = jobs.similar_players(spark, sf001)
    assert found.columns == ["player", "pos", "other", "distance"]
    want = {(p, i): gap for p, i, _, gap in by_all_distances(rows, 5)}
    got = {(r.player, r.pos): r.distance for r in found.collect()}
    assert got.keys() == want.keys() and all(got[x] == pytest.approx(want[x], abs=1e-9) for x in want)
