"""Player archetypes and throw clusters: k-means, elbow curves and Gaussian
mixtures."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discflow.functions import columns as C
from discflow.operators import kmeans as KM
from discflow.operators import mixture as MX
from discflow.operators.tables import histogram, standardize
from discflow.plans.players import FEATURES
from discflow.session import ensure_checkpoint_dir


def _complete(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(subset=cols)


def _label_by_member_mean(assigned: DataFrame, features: list[str], order_by: str,
                          key: str) -> DataFrame:
    """Renumber raw clusters 0.. by ascending member mean of ``order_by`` and
    add each row's distance to its cluster's member mean."""
    means = assigned.groupBy("_raw").agg(*[F.avg(f).alias(f"_m_{f}") for f in features])
    means = means.select("*", (F.row_number().over(Window.orderBy(f"_m_{order_by}", "_raw")) - 1)
                         .cast("int").alias("cluster"))
    out = assigned.join(F.broadcast(means), "_raw")
    dist = F.sqrt(sum(((F.col(f) - F.col(f"_m_{f}")) ** 2 for f in features), F.lit(0.0)))
    return out.select(key, "cluster", dist.alias("dist"))


def player_kmeans(scaled: DataFrame, k: int = 2, restarts: int = 30, max_iter: int = 30) -> DataFrame:
    """Archetypes from the five scaled features: the lowest-cost of
    ``restarts`` seeded k-means fits, iterated to a stable partition."""
    ensure_checkpoint_dir(scaled.sparkSession)
    # One row per player, read by the fit, the clusters' means and the result.
    pts = _complete(scaled, FEATURES).select("player", *FEATURES).checkpoint()
    fits = KM.fit_many(pts, FEATURES, [k], list(range(restarts)), max_iter, refine_best=True)
    if not fits:
        return pts.select("player", F.lit(0).alias("cluster"), F.lit(0.0).alias("dist"))
    best = KM.best_fit(fits, k)
    assigned = pts.withColumn("_raw", KM.nearest_center(FEATURES, best.centers))
    return _label_by_member_mean(assigned, FEATURES, "avg_n_throw", "player")


def throw_features(throws: DataFrame) -> DataFrame:
    """Throws on scaled (times, score_diff), NULLs dropped."""
    t = throws.select("event_id", F.col("times").cast("double").alias("times"),
                      (F.col("home_team_score") - F.col("away_team_score")).cast("double").alias("score_diff"))
    return standardize(_complete(t, ["times", "score_diff"]), ["times", "score_diff"]).dropna()


def kmeans_elbow(scaled: DataFrame, throws: DataFrame, ks=range(1, 7), restarts: int = 10) -> DataFrame:
    """Best total within-cluster sum of squares for each k, for players and throws."""
    spark = scaled.sparkSession
    rows = []
    for name, pts, feats in (("players", _complete(scaled, FEATURES), FEATURES),
                             ("throws", throw_features(throws), ["times", "score_diff"])):
        fits = KM.fit_many(pts, feats, list(ks), list(range(restarts)))
        rows += [(name, k, KM.best_fit(fits, k).cost) for k in ks if fits]
    return spark.createDataFrame(rows, "dataset string, k int, total_wss double")


def throw_kmeans(throws: DataFrame, year: int = 2024, month: int = 8, k: int = 3,
                 restarts: int = 10) -> DataFrame:
    """One month's throws clustered on scaled score difference and distance,
    clusters numbered by ascending mean distance. A month without throws gives
    an empty table."""
    day = C.game_date("gameID")
    t = throws.where((F.year(day) == year) & (F.month(day) == month)).select(
        "event_id", (F.col("home_team_score") - F.col("away_team_score")).cast("double").alias("score_diff"),
        C.distance().alias("distance"))
    feats = ["score_diff", "distance"]
    pts = standardize(_complete(t, feats), feats).dropna()
    fits = KM.fit_many(pts, feats, [k], list(range(restarts)), refine_best=True)
    if not fits:
        return pts.select("event_id", F.lit(0).alias("cluster"))
    best = KM.best_fit(fits, k)
    assigned = pts.select("event_id", *feats, KM.nearest_center(feats, best.centers).alias("_raw"))
    return _label_by_member_mean(assigned, feats, "distance", "event_id").select("event_id", "cluster")


MIXTURE_FEATURES = ["avg_n_throw", "avg_throw_distance"]


MODELS = ("k int, form string, weights array<double>, means array<array<double>>, covs array<array<array<double>>>, "
          "loglik double, n_params int, bic double, best boolean")


def fit_player_mixtures(features: DataFrame, ks=range(1, 10)) -> DataFrame:
    """The best fit of each number of components and covariance form, with its
    parameters, BIC = 2 logL - p ln n, and a mark on the highest BIC.

    The table is what the functions below read; store it to fit only once.
    """
    points = _complete(features, MIXTURE_FEATURES)
    fits = MX.fit_mixtures(points, MIXTURE_FEATURES, list(ks))
    n, best = points.count(), {}
    for m in sorted(fits, key=lambda m: m.loglik):
        p = MX.n_params(m.k, len(MIXTURE_FEATURES), m.form)
        best[m.k, m.form] = (m.k, m.form, m.weights.tolist(), m.means.tolist(), m.covs.tolist(), m.loglik, p,
                             2 * m.loglik - p * math.log(n))
    top = max(best.values(), key=lambda row: row[-1], default=None)
    return features.sparkSession.createDataFrame([(*row, row is top) for _, row in sorted(best.items())], MODELS)


def mixture_selection(models: DataFrame) -> DataFrame:
    """BIC of every fitted mixture."""
    return models.select("k", "form", "loglik", "n_params", "bic", "best")


def _chosen(models: DataFrame) -> MX.Mixture | None:
    """The mixture with the highest BIC, components by ascending mean avg_n_throw."""
    row = models.where("best").first()
    if row is None:
        return None
    order = np.argsort([mean[0] for mean in row.means], kind="stable")
    return MX.Mixture(row.k, row.form, 0, *[np.array(x)[order] for x in (row.weights, row.means, row.covs)])


def mixture_components(features: DataFrame, models: DataFrame) -> DataFrame:
    """Weight, size and means of each component of the chosen mixture."""
    m = _chosen(models)
    rows = [(j, float(m.weights[j]), *map(float, m.means[j])) for j in range(m.k)] if m else []
    components = features.sparkSession.createDataFrame(
        rows, "component int, weight double, mean_n_throw double, mean_throw_distance double")
    sizes = mixture_assignments(features, models).groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component", "left").select(
        "component", "weight", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        "mean_n_throw", "mean_throw_distance")


def mixture_assignments(features: DataFrame, models: DataFrame) -> DataFrame:
    """Most likely component of each player in the chosen mixture."""
    m = _chosen(models)
    points = _complete(features, MIXTURE_FEATURES)
    if m is None:
        return points.select("player", F.lit(0).alias("component"), F.lit(0.0).alias("uncertainty"))
    return MX.assign(points, "player", MIXTURE_FEATURES, m, np.arange(m.k))


def dot_bins(throws: DataFrame, clusters: DataFrame, bins: int = 30) -> DataFrame:
    """Distance bins shared by all groups, stacked by thrower cluster and
    turnover."""
    t = throws.select("thrower", "turnover", C.distance().alias("throw_distance")).join(
        clusters.select(F.col("player").alias("thrower"), "cluster"), "thrower")
    return histogram(t, "throw_distance", bins, by=["cluster", "turnover"]).select(
        "cluster", "turnover", "bin", "lower", "n")

