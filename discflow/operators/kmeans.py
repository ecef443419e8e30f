"""k-means with many seeded restarts, all fitted in the same Spark passes.

Every pass over the points assigns each point to its nearest centre under
every model (a model is one k and one seed) inside the tasks, with NumPy on
Arrow batches, and emits per-model, per-cluster partial sums. Spark adds the
partials up; only the new centres, a few numbers per model, return to the
driver. Thirty restarts therefore cost one pass per iteration, not thirty.

The points are kept in small groups of neighbours. Where one centre is the
nearest for a group's whole bounding box, its sums are added at once; only
groups on the border between clusters are looked at point by point. The result
is the same, and most points cost next to nothing.

Seeding is k-means||: a few passes over all points draw candidates, each point
with a chance that grows with its squared distance to those drawn before. The
candidates, weighted by the points nearest to them, go to the driver, where
k-means++ picks each model's centres. A cluster that loses all its points keeps
its centre.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from discflow.session import ensure_checkpoint_dir


@dataclass
class KMeansFit:
    k: int
    seed: int
    centers: np.ndarray
    cost: float
    iterations: int


ROWS_PER_PASS = 20_000
GROUP = 64               # points that a pass may take as one
TOGETHER = 1 << 20       # points ordered at a time


def few_partitions(held: DataFrame, n: int) -> DataFrame:
    """Cached points for many short passes: no more tasks than the ``n`` rows are worth."""
    return held.coalesce(max(1, -(-n // ROWS_PER_PASS)))


def _groups(x: np.ndarray) -> pd.DataFrame:
    """The points in groups of neighbours: strips of equal size along the first
    axis, each cut along the next one, and so on."""
    n, d = x.shape
    per_axis, strip = max(1, round((n / GROUP) ** (1 / d))), np.zeros(n, np.int64)
    for axis in range(d):
        x = x[np.lexsort((x[:, axis], strip))]
        strip = np.arange(n) // (GROUP * per_axis ** (d - 1 - axis))
    first = np.arange(0, n, GROUP)
    counts = np.diff(first, append=n)
    mean = np.add.reduceat(x, first) / counts[:, None]
    spread = np.add.reduceat(((x - np.repeat(mean, counts, axis=0)) ** 2).sum(axis=1), first)
    box = np.column_stack([spread, mean, np.minimum.reduceat(x, first), np.maximum.reduceat(x, first)])
    return pd.DataFrame({"n": counts, "box": [row.tobytes() for row in box],
                         "points": [x[i:i + GROUP].tobytes() for i in first]})


def grouped(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """All points, up to ``GROUP`` neighbours a row, with their squared distances
    to their mean, the mean and the bounding box."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []
        for pdf in batches:
            waiting.append(pdf.to_numpy(float))
            if sum(map(len, waiting)) >= TOGETHER:
                yield _groups(np.concatenate(waiting))
                waiting = []
        if sum(map(len, waiting)):
            yield _groups(np.concatenate(waiting))
    return points.select(*[F.col(f).cast("double").alias(f) for f in features]).mapInPandas(
        run, "n long, box binary, points binary")


def _axes(values: pd.Series, width: int) -> np.ndarray:
    """Stored numbers as one array per axis."""
    return np.ascontiguousarray(np.frombuffer(b"".join(values)).reshape(-1, width).T)


def _squares(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each centre to each point."""
    return sum((x[i] - centers[:, i, None]) ** 2 for i in range(len(x)))


def _kmeanspp(candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centers = [candidates[rng.choice(len(candidates), p=weights / weights.sum())]]
    d2 = ((candidates - centers[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        share = d2 * weights if (d2 * weights).sum() > 0 else weights
        idx = rng.choice(len(candidates), p=share / share.sum())
        centers.append(candidates[idx])
        d2 = np.minimum(d2, ((candidates - candidates[idx]) ** 2).sum(axis=1))
    return np.array(centers, dtype=float)


def _nearest_of_many(x: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Index of each point's nearest candidate."""
    lengths = (candidates ** 2).sum(axis=1)
    return np.concatenate([(lengths - 2 * x[:, i:i + 2048].T @ candidates.T).argmin(axis=1)
                           for i in range(0, x.shape[1], 2048)])


def weighted_candidates(groups: DataFrame, dim: int, k: int, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Possible starting centres for up to ``k`` clusters, and how many points are nearest to each.

    Every round draws ``10 * k`` points out of all, the first one evenly, the
    others by squared distance to the nearest candidate so far.
    """
    axes = [f"s{i}" for i in range(dim)]
    found = np.empty((0, dim))
    for number in range(rounds):
        def keys(batches: Iterator[pd.DataFrame], found: np.ndarray = found) -> Iterator[pd.DataFrame]:
            # The smallest of exponential draws divided by the weights are a weighted sample.
            for pdf in batches:
                if pdf.empty:
                    continue
                x = _axes(pdf["points"], dim)
                d2 = ((x - found[_nearest_of_many(x, found)].T) ** 2).sum(axis=0) if len(found) else np.ones(x.shape[1])
                x, d2 = x[:, d2 > 0], d2[d2 > 0]
                key = np.random.default_rng(int(pdf["draw"].iloc[0] * 2 ** 53)).exponential(size=len(d2)) / d2
                first = np.argsort(key)[:10 * k]
                yield pd.DataFrame(x[:, first].T, columns=axes).assign(key=key[first])

        drawn = groups.select("points", F.rand(17 + number).alias("draw")).mapInPandas(
            keys, ", ".join(f"{c} double" for c in axes) + ", key double")
        new = drawn.orderBy("key").limit(10 * k).toPandas()[axes].to_numpy(float)
        found = np.unique(np.concatenate([found, new]), axis=0)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                n = np.bincount(_nearest_of_many(_axes(pdf["points"], dim), found), minlength=len(found))
                yield pd.DataFrame({"candidate": np.arange(len(found)), "n": n})

    near = groups.select("points").mapInPandas(nearest, "candidate int, n long").groupBy("candidate").agg(
        F.sum("n").alias("n")).toPandas()
    weights = np.zeros(len(found))
    weights[near["candidate"]] = near["n"]
    return found, weights


def _whole(mean: np.ndarray, low: np.ndarray, high: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The centre nearest to each group's mean, and whether it is so for every place in the group's box."""
    label = _squares(mean, centers).argmin(axis=0)
    lengths = (centers ** 2).sum(axis=1)
    # Of all places in the box, the corner towards another centre is the first to be nearer to that one.
    nearer = lengths[label] - lengths[:, None]
    for i in range(len(mean)):
        towards = centers[:, i, None] - centers[label, i]
        nearer += 2 * np.maximum(towards * low[i], towards * high[i])
    nearer[label, np.arange(len(label))] = -np.inf
    return label, (nearer < 0).all(axis=0)


def _partial_sums(dim: int, centers: list[np.ndarray], before: list[np.ndarray | None]):
    """Sums per model and cluster. ``moved`` counts points that are nearer to
    another cluster now than to the one they had under the centres ``before``.

    A group counts as a whole if one centre is the nearest for all its points;
    the others' points are compared one by one.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            counts, x, box = pdf["n"].to_numpy(), _axes(pdf["points"], dim), _axes(pdf["box"], 1 + 3 * dim)
            spread, (mean, low, high) = box[0], np.split(box[1:], 3)
            first, places, rows = np.cumsum(counts) - counts, np.arange(GROUP), []
            for m, c in enumerate(centers):
                label, whole = _whole(mean, low, high, c)
                old = label
                if before[m] is not None:
                    old, too = _whole(mean, low, high, before[m])
                    whole &= too
                cut = np.flatnonzero(~whole)
                part = x[:, (first[cut, None] + places)[places < counts[cut, None]]]
                d2 = _squares(part, c)
                near = d2.argmin(axis=0)
                best = d2[near, np.arange(len(near))]
                moved = counts * (whole & (label != old))
                moved_points = np.zeros(len(near))
                if before[m] is not None:
                    had = _squares(part, before[m]).argmin(axis=0)
                    moved_points = best < d2[had, np.arange(len(near))] * (1 - 1e-9)
                # Whole groups first, then single points.
                cluster, n = np.concatenate([label[whole], near]), np.concatenate([counts[whole], np.ones(len(near))])
                place = np.concatenate([mean[:, whole], part], axis=1)
                apart = np.concatenate([(spread + counts * ((mean - c[label].T) ** 2).sum(axis=0))[whole], best])
                sums = [np.bincount(cluster, v, len(c)) for v in (
                    n, apart, np.concatenate([moved[whole], moved_points]), *(n * place))]
                rows.append(np.column_stack([np.full(len(c), m), np.arange(len(c)), *sums]))
            yield pd.DataFrame(np.concatenate(rows), columns=["model", "cluster", "n", "sse", "moved",
                                                              *[f"s{i}" for i in range(dim)]])
    return run


def fit_many(points: DataFrame, features: Sequence[str], ks: Sequence[int],
             seeds: Sequence[int], max_iter: int = 30, refine_best: bool = False,
             refine_most: int = 1000) -> list[KMeansFit]:
    """Fit one model per (k, seed). ``points`` must hold the feature columns
    without NULLs. With ``refine_best``, the lowest-cost model of each k keeps
    iterating past ``max_iter`` until no point changes its cluster, so its
    partition is stable (every point nearest its own cluster's mean); if it
    isn't after ``refine_most`` more passes, an error is raised. Without points
    there are no models."""
    dim = len(features)
    ensure_checkpoint_dir(points.sparkSession)
    # Written down first, so that no pass has to plan again how the points came about.
    held = grouped(points, features).checkpoint().persist(StorageLevel.MEMORY_AND_DISK)
    schema = "model int, cluster int, n long, sse double, moved long, " + ", ".join(
        f"s{i} double" for i in range(dim))
    sums = ["n", "sse", "moved", *[f"s{i}" for i in range(dim)]]

    def step(now: list[np.ndarray], before: list[np.ndarray | None]) -> Iterator[tuple[float, int, np.ndarray]]:
        """Cost, moved points and cluster means of each model."""
        stats = (pts.mapInPandas(_partial_sums(dim, now, before), schema)
                 .groupBy("model", "cluster").agg(*[F.sum(c).alias(c) for c in sums]).toPandas())
        for pos, old in enumerate(now):
            part = stats[(stats["model"] == pos)]
            new, full = old.copy(), part[part["n"] > 0]
            new[full["cluster"]] = full[sums[3:]].to_numpy(float) / full[["n"]].to_numpy(float)
            yield float(part["sse"].sum()), int(part["moved"].sum()), new

    try:
        n = held.agg(F.sum("n")).first()[0]
        if not n:
            return []
        pts = few_partitions(held, n)
        candidates, weights = weighted_candidates(pts, dim, max(ks))
        models = [(k, s) for k in ks for s in seeds]
        centers = [_kmeanspp(candidates, weights, min(k, len(candidates)), np.random.default_rng(s))
                   for k, s in models]
        costs, iters = [np.inf] * len(models), [0] * len(models)
        active = list(range(len(models)))
        while active:
            still = []
            for m, (cost, _, new) in zip(active, step([centers[m] for m in active], [None] * len(active))):
                costs[m] = cost
                if iters[m] < max_iter and not np.array_equal(new, centers[m]):
                    centers[m] = new
                    iters[m] += 1
                    still.append(m)
            active = still
        before = {}
        if refine_best:
            before = {min((m for m, (kk, _) in enumerate(models) if kk == k), key=lambda m: costs[m]): None for k in ks}
        for _ in range(refine_most + 1):
            if not before:
                break
            left = list(before)
            for m, (cost, moved, new) in zip(left, step([centers[m] for m in left], [before[m] for m in left])):
                costs[m] = cost
                if before[m] is not None and not moved:
                    del before[m]
                    continue
                before[m], centers[m] = centers[m], new
                iters[m] += 1
        if before:
            raise RuntimeError(f"k-means is not stable after {refine_most} more passes for k = "
                               f"{sorted(models[m][0] for m in before)}")
        return [KMeansFit(k, s, centers[m], costs[m], iters[m]) for m, (k, s) in enumerate(models)]
    finally:
        held.unpersist()


def nearest_center(features: Sequence[str], centers: np.ndarray) -> Column:
    """Index of the nearest centre as a column expression (first on a tie)."""
    d2 = [sum(((F.col(f) - float(c[i])) ** 2 for i, f in enumerate(features)), F.lit(0.0))
          for c in centers]
    best = F.least(*d2) if len(d2) > 1 else d2[0]
    out = F.lit(len(d2) - 1)
    for j in range(len(d2) - 2, -1, -1):
        out = F.when(d2[j] == best, F.lit(j)).otherwise(out)
    return out.cast("int")


def best_fit(fits: Sequence[KMeansFit], k: int) -> KMeansFit:
    return min((f for f in fits if f.k == k), key=lambda f: f.cost)
