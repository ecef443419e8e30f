"""Gaussian mixtures by EM, many models in the same Spark passes.

A model is one number of components, one covariance form and one start.
Each pass computes, inside the tasks, every model's responsibilities for a
batch of points and emits the per-component sufficient statistics (weight,
first and second moments) and the batch's log-likelihood. Spark sums them;
the driver, holding only the parameters, does the M-step for each form:

- ``full``: one unconstrained covariance per component;
- ``diagonal``: one diagonal covariance per component;
- ``spherical``: one variance per component, the same on every axis;
- ``shared_full``: one unconstrained covariance shared by all components.

Starts are k-means++ draws from weighted candidates out of all points, with equal
weights and the data covariance. A small ridge keeps covariances positive definite.

EM alone may need thousands of passes. After every two EM steps the parameters
are therefore carried on along the path they took (the squared extrapolation of
Varadhan and Roland), which is taken back if the likelihood falls.

Most of that way needs no pass over the points. They are first added up in a
bounded number of cells, each with its number of points, mean and covariance, and
every model is brought to its end on the cells, one model a task. The passes over
all points start there and go on until a step on the points gains nothing either.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discflow.operators.kmeans import _kmeanspp, few_partitions, grouped, weighted_candidates

FORMS = ("full", "diagonal", "spherical", "shared_full")
CELLS = 1 << 14  # most cells that the points are added up in


def n_params(k: int, d: int, form: str) -> int:
    """Free parameters: weights, means and the covariance terms of the form."""
    base = (k - 1) + k * d
    if form == "full":
        return base + k * d * (d + 1) // 2
    if form == "diagonal":
        return base + k * d
    if form == "spherical":
        return base + k
    if form == "shared_full":
        return base + d * (d + 1) // 2
    raise ValueError(f"unknown covariance form {form!r}")


@dataclass
class Mixture:
    k: int
    form: str
    seed: int
    weights: np.ndarray
    means: np.ndarray
    covs: np.ndarray
    loglik: float = -np.inf
    iterations: int = 0


def _log_densities(x: np.ndarray, m: Mixture) -> np.ndarray:
    d = x.shape[1]
    out = np.empty((len(x), m.k))
    for j in range(m.k):
        cov = m.covs[j]
        sign, logdet = np.linalg.slogdet(cov)
        diff = x - m.means[j]
        sol = np.linalg.solve(cov, diff.T).T
        maha = (diff * sol).sum(axis=1)
        out[:, j] = np.log(m.weights[j]) - 0.5 * (d * np.log(2 * np.pi) + logdet + maha)
    return out


def posteriors(x: np.ndarray, m: Mixture) -> tuple[np.ndarray, np.ndarray]:
    """Responsibilities and per-point log-likelihood."""
    logp = _log_densities(x, m)
    top = logp.max(axis=1, keepdims=True)
    ll = top[:, 0] + np.log(np.exp(logp - top).sum(axis=1))
    return np.exp(logp - ll[:, None]), ll


def _whitening(m: Mixture) -> np.ndarray:
    """For each component the matrix that makes its covariance the unit matrix;
    not a number for a model that has left the possible covariances."""
    try:
        return np.linalg.inv(np.linalg.cholesky(m.covs))
    except np.linalg.LinAlgError:
        return np.full_like(m.covs, np.nan)


class _Components:
    """The components of several models side by side, for sums over points or cells."""

    def __init__(self, models: list[Mixture]):
        d, self.sizes = models[0].means.shape[1], np.array([m.k for m in models])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.roots = np.concatenate([_whitening(m) for m in models])
        self.centers = np.einsum("kij,kj->ki", self.roots, np.concatenate([m.means for m in models]))
        self.level = (np.log(np.concatenate([m.weights for m in models])) - 0.5 * d * np.log(2 * np.pi)
                      + np.log(np.diagonal(self.roots, axis1=1, axis2=2)).sum(axis=1))

    def add_up(self, x: np.ndarray, n: np.ndarray | None = None,
               within: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Weight, first and second moments of each component, and each model's log-likelihood.

        ``x`` are points, or the means of cells that have ``n`` points and the
        covariances ``within``. A cell's points share their responsibilities;
        the likelihood is then a lower bound, which EM raises all the same.
        """
        d = x.shape[1]
        logp = self.level[:, None] - 0.5 * sum(
            (self.roots[:, a] @ x.T - self.centers[:, a, None]) ** 2 for a in range(d))
        second = (x[:, :, None] * x[:, None]).reshape(len(x), d * d)
        if within is not None:
            inverse = self.roots.transpose(0, 2, 1) @ self.roots
            logp -= 0.5 * inverse.reshape(-1, d * d) @ within.T
            second += within
        top = np.maximum.reduceat(logp, self.first)
        r = np.exp(logp - np.repeat(top, self.sizes, axis=0))
        total = np.add.reduceat(r, self.first)
        r /= np.repeat(total, self.sizes, axis=0)
        each = top + np.log(total)
        if n is not None:
            r, each = r * n, each * n
        return r @ np.column_stack([np.ones(len(x)), x, second]), each.sum(axis=1)


def _estep(features: Sequence[str], models: list[Mixture]):
    """Sums per model and component, for the components of all models at once."""
    d, parts = len(features), _Components(models)
    keys = {"model": np.repeat(np.arange(len(models)), parts.sizes),
            "comp": np.arange(parts.sizes.sum()) - np.repeat(parts.first, parts.sizes)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, loglik = np.zeros((len(parts.level), 1 + d + d * d)), np.zeros(len(parts.level))
        for pdf in batches:
            points = pdf[list(features)].to_numpy(float)
            for i in range(0, len(points), 128):  # few enough to stay in the processor's cache
                more, each = parts.add_up(points[i:i + 128])
                sums += more
                loglik[parts.first] += each
        yield pd.DataFrame({**keys, "nj": sums[:, 0], "ll": loglik,
                            **{f"m{i}": sums[:, 1 + i] for i in range(d)},
                            **{f"q{i}": sums[:, 1 + d + i] for i in range(d * d)}})
    return run


def _mstep(m: Mixture, nj: np.ndarray, s1: np.ndarray, s2: np.ndarray, n: int,
           ridge: np.ndarray) -> None:
    d = s1.shape[1]
    safe = np.maximum(nj, 1e-12)
    m.weights = np.maximum(nj / n, 1e-12)
    m.weights = m.weights / m.weights.sum()
    m.means = s1 / safe[:, None]
    scatter = s2.reshape(m.k, d, d) - safe[:, None, None] * np.einsum("ki,kj->kij", m.means, m.means)
    if m.form == "full":
        covs = scatter / safe[:, None, None]
    elif m.form == "diagonal":
        covs = np.array([np.diag(np.diag(s)) for s in scatter]) / safe[:, None, None]
    elif m.form == "spherical":
        covs = np.array([np.eye(d) * np.trace(s) / d for s in scatter]) / safe[:, None, None]
    else:
        shared = scatter.sum(axis=0) / n
        covs = np.repeat(shared[None], m.k, axis=0)
    m.covs = covs + ridge[None]


def _to_vector(m: Mixture) -> np.ndarray:
    """The parameters without constraints: logarithms of the weights and of the
    diagonals of the covariances' Cholesky factors."""
    root = np.linalg.cholesky(m.covs)
    diagonal = np.arange(root.shape[1])
    root[:, diagonal, diagonal] = np.log(root[:, diagonal, diagonal])
    return np.concatenate([np.log(m.weights), m.means.ravel(), root.ravel()])


def _from_vector(m: Mixture, vector: np.ndarray) -> Mixture:
    weights, means, root = np.split(vector, [m.k, m.k + m.means.size])
    root, diagonal = root.reshape(m.covs.shape), np.arange(m.covs.shape[1])
    root[:, diagonal, diagonal] = np.exp(root[:, diagonal, diagonal])
    weights = np.exp(weights - weights.max())
    return replace(m, weights=weights / weights.sum(), means=means.reshape(m.means.shape),
                   covs=root @ root.transpose(0, 2, 1))


class _Path:
    """One model on its way: where it is, and its last two plain EM steps."""

    def __init__(self, start: Mixture):
        self.now, self.steps = start, []
        self.safe: Mixture | None = None  # where to return from an extrapolation
        self.reached = -np.inf

    def move(self, loglik: float, following: Mixture, tol: float) -> bool:
        """Go on from a point whose likelihood and EM step are known; False at the end."""
        if self.safe is not None:
            worse = not loglik >= self.reached
            self.now, self.safe, self.steps = self.safe if worse else following, None, []
            return True
        gain = loglik - (self.steps[-1].loglik if self.steps else -np.inf)
        self.now.loglik = loglik
        self.steps.append(self.now)
        if gain <= tol * max(1.0, abs(loglik)):
            return False
        self.now = following
        if len(self.steps) == 2:
            self.reached, self.safe = loglik, following
            first, second, third = map(_to_vector, (*self.steps, following))
            step, bend = second - first, third - 2 * second + first
            length = max(1.0, float(np.linalg.norm(step) / max(np.linalg.norm(bend), 1e-300)))
            ahead = first + 2 * length * step + length ** 2 * bend
            if np.isfinite(ahead).all() and np.abs(ahead).max() < 1e6:
                self.now = _from_vector(following, ahead)
        return True


def _cells(points: DataFrame, features: Sequence[str], total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All points added up in at most ``CELLS`` cells: the cells' means, numbers of points and covariances.

    Only equal points share a cell if there is room for all; otherwise the cells
    are those of a grid cut at quantiles of each axis.
    """
    d = len(features)
    if total <= CELLS:
        found = points.groupBy(*features).count().orderBy(*features).toPandas().to_numpy(float)
        return found[:, :d], found[:, d], np.zeros((len(found), d * d))
    per_axis = max(2, int(CELLS ** (1 / d)))
    shares = [i / per_axis for i in range(1, per_axis)]
    cuts = [np.array(c) for c in points.agg(*[F.percentile_approx(f, shares) for f in features]).first()]
    sums = ["n", *[f"m{i}" for i in range(d)], *[f"q{i}" for i in range(d * d)]]
    middle = np.array([c[len(c) // 2] for c in cuts])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x, cell = pdf[list(features)].to_numpy(float), np.zeros(len(pdf), np.int64)
            for i, c in enumerate(cuts):
                cell = cell * per_axis + np.searchsorted(c, x[:, i])
            x -= middle  # small numbers lose less in their squares
            values = np.column_stack([np.ones(len(x)), x, (x[:, :, None] * x[:, None]).reshape(len(x), d * d)])
            yield pd.DataFrame(values, columns=sums).groupby(cell).sum().rename_axis("cell").reset_index()

    found = (points.mapInPandas(run, "cell long, " + ", ".join(f"{c} double" for c in sums))
             .groupBy("cell").agg(*[F.sum(c).alias(c) for c in sums]).orderBy("cell").toPandas()[sums].to_numpy(float))
    n, mean = found[:, 0], found[:, 1:1 + d] / found[:, :1]
    within = found[:, 1 + d:] / found[:, :1] - (mean[:, :, None] * mean[:, None]).reshape(len(n), d * d)
    within[n == 1] = 0
    return mean + middle, n, within


def _fit_cells(spark: SparkSession, starts: list[Mixture], cells: tuple[np.ndarray, np.ndarray, np.ndarray],
               ridge: np.ndarray, most_steps: int, tol: float) -> list[Mixture]:
    """Each model after EM on the cells, the models spread over the tasks."""
    x, n, within = cells
    d = x.shape[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for i in pdf["id"]:
                path = _Path(starts[i])
                for _ in range(most_steps):
                    sums, loglik = _Components([path.now]).add_up(x, n, within)
                    following = replace(path.now)
                    _mstep(following, sums[:, 0], sums[:, 1:1 + d], sums[:, 1 + d:], n.sum(), ridge)
                    if not path.move(float(loglik[0]), following, tol):
                        break
                end = path.safe or path.now  # never an extrapolation that was not tried
                yield pd.DataFrame({"id": [i], "weights": [end.weights], "means": [end.means.ravel()],
                                    "covs": [end.covs.ravel()]})

    fitted = spark.range(0, len(starts), 1, len(starts)).mapInPandas(
        run, "id long, weights array<double>, means array<double>, covs array<double>").collect()
    return [replace(starts[row.id], weights=np.array(row.weights), means=np.reshape(row.means, (-1, d)),
                    covs=np.reshape(row.covs, (-1, d, d))) for row in sorted(fitted, key=lambda row: row.id)]


def fit_mixtures(points: DataFrame, features: Sequence[str], ks: Sequence[int],
                 forms: Sequence[str] = FORMS, starts: Sequence[int] = (0, 1, 2),
                 most_passes: int = 2000, tol: float = 1e-8) -> list[Mixture]:
    """Fit every (k, form, start) model by EM until a step gains less than
    ``tol`` of the log-likelihood. Raises if a model needs more than
    ``most_passes``; without points there are no models."""
    d = len(features)
    held = points.select(*[F.col(f).cast("double").alias(f) for f in features]).persist(StorageLevel.MEMORY_AND_DISK)
    sums = ["nj", "ll", *[f"m{i}" for i in range(d)], *[f"q{i}" for i in range(d * d)]]
    schema = "model int, comp int, " + ", ".join(f"{c} double" for c in sums)
    try:
        moments = held.agg(F.count(F.lit(1)).alias("n"), *[
            F.covar_samp(a, b).alias(f"c{i}_{j}") for i, a in enumerate(features) for j, b in enumerate(features)]).first()
        n = int(moments["n"])
        if not n:
            return []
        pts = few_partitions(held, n)
        cov0 = np.array([[moments[f"c{i}_{j}"] or 0.0 for j in range(d)] for i in range(d)], float)
        ridge = np.eye(d) * max(1e-6 * float(np.trace(cov0)) / d, 1e-12)
        base = cov0 + ridge
        shapes = {"diagonal": np.diag(np.diag(base)), "spherical": np.eye(d) * np.trace(base) / d}
        candidates, nearest = weighted_candidates(grouped(pts, features), d, max(ks))
        models = [Mixture(k, form, s, np.full(k, 1.0 / k),
                          _kmeanspp(candidates, nearest, k, np.random.default_rng(1000 * k + s)),
                          np.repeat(shapes.get(form, base)[None], k, axis=0))
                  for k in ks for form in forms for s in starts]
        models = _fit_cells(points.sparkSession, models, _cells(pts, features, n), ridge, most_passes, tol)
        active = paths = [_Path(m) for m in models]
        for _ in range(most_passes):
            stats = (pts.mapInPandas(_estep(features, [path.now for path in active]), schema)
                     .groupBy("model", "comp").agg(*[F.sum(c).alias(c) for c in sums])
                     .toPandas().sort_values(["model", "comp"]))
            rows = dict(iter(stats.groupby("model")))
            still = []
            for i, path in enumerate(active):
                values = rows[i][sums].to_numpy(float)
                following = replace(path.now, iterations=path.now.iterations + 1)
                _mstep(following, values[:, 0], values[:, 2:2 + d], values[:, 2 + d:], n, ridge)
                if path.move(float(values[:, 1].sum()), following, tol):
                    still.append(path)
            active = still
            if not active:
                return [path.now for path in paths]
        raise RuntimeError(f"{len(active)} mixtures did not converge in {most_passes} passes")
    finally:
        held.unpersist()


def assign(points: DataFrame, id_col: str, features: Sequence[str], model: Mixture,
           order: np.ndarray) -> DataFrame:
    """Most likely component (renumbered by ``order``) and uncertainty per point."""
    rank = {int(old): new for new, old in enumerate(order)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            r, _ = posteriors(pdf[list(features)].to_numpy(float), model)
            best = r.argmax(axis=1)
            yield pd.DataFrame({id_col: pdf[id_col],
                                "component": [rank[int(b)] for b in best],
                                "uncertainty": 1.0 - r.max(axis=1)})
    return points.select(id_col, *features).mapInPandas(
        run, f"{id_col} string, component int, uncertainty double")
