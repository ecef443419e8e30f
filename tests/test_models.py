"""Field maps, trend lines and clusters against direct computations on the
same rows: hexagon counts against SQL, the kernel density against a NumPy
brute force, the least-squares line against numpy.polyfit and the k-means
partition against its own cluster means."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from discflow import jobs
from discflow.operators import density as KD
from discflow.operators import kmeans as KM
from discflow.operators import mixture as MX
from discflow.operators.tables import student_t_quantile
from discflow.plans import clustering as CL
from discflow.plans import players as Y
from discflow.plans import spatial as SP
from discflow.plans import trends as TR
from tests.oracle import check


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hex_bins_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check(jobs.hex_bins(spark, data_dir), SP.HEX_BINS_SQL, data_dir, ["cx", "cy"])


def _brute_density(x, y, xlim, ylim, n):
    def bw(v):
        q1, q3 = np.percentile(v, [25, 75])
        return 1.06 * min(np.std(v, ddof=1), (q3 - q1) / 1.34) * len(v) ** -0.2
    sx, sy = bw(x), bw(y)
    gx = np.linspace(xlim[0], xlim[1], n)
    gy = np.linspace(ylim[0], ylim[1], n)
    phi = lambda z: np.exp(-0.5 * z * z) / np.sqrt(2 * np.pi)
    kx = phi((gx[None, :] - x[:, None]) / sx) / sx
    ky = phi((gy[None, :] - y[:, None]) / sy) / sy
    return (kx.T @ ky) / len(x), sx, sy


def test_density_grid_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for grp, (mx, my) in (("a", (-5.0, 80.0)), ("b", (8.0, 100.0))):
        rows += [(grp, float(x), float(y)) for x, y in
                 zip(rng.normal(mx, 6.0, 300), rng.normal(my, 10.0, 300))]
    rows += [("flat", -26.5, float(y)) for y in rng.uniform(60, 120, 50)]
    rows += [("single", 0.0, 90.0)]
    rows += [("a", 99.0, 90.0), ("b", 0.0, 140.0), ("a", None, 90.0)]
    pts = spark.createDataFrame(rows, "grp string, x double, y double")
    xlim, ylim, n = (-30.0, 30.0), (60.0, 120.0), 12
    got = KD.density_grid(pts, xlim, ylim, n).toPandas()
    assert set(got.grp) == {"a", "b"}
    for grp in ("a", "b"):
        part = [(x, y) for g, x, y in rows if g == grp and x is not None
                and xlim[0] <= x <= xlim[1] and ylim[0] <= y <= ylim[1]]
        arr = np.array(part)
        want, _, _ = _brute_density(arr[:, 0], arr[:, 1], xlim, ylim, n)
        mine = got[got.grp == grp]
        assert len(mine) == n * n
        grid = np.zeros((n, n))
        grid[mine.i.to_numpy(), mine.j.to_numpy()] = mine.density.to_numpy()
        np.testing.assert_allclose(grid, want, rtol=1e-9, atol=1e-15)
        np.testing.assert_allclose(np.sort(mine.gx.unique()), np.linspace(*xlim, n))


def test_field_heatmap_returns_every_map(spark, sf01):
    throws = jobs.annotated_throws(spark, sf01).join(
        jobs._all_games(spark, sf01).select("event_id", "game_quarter"), "event_id").toPandas()
    ends = {r.event_id for r in jobs.phase_end_throws(spark, sf01).select("event_id").collect()}
    assists = {r.event_id for r in jobs.hockey_assists(spark, sf01).select("event_id").collect()}
    t, done = throws, throws.turnover == 0
    wide = [t.thrower_x.abs() >= 5, t.receiver_x.abs() >= 5]
    cross = t.throw_path == "cross_throw"
    rows = {"goals": t.goal == 1, "turnovers": t.turnover == 1, "completions": done,
            "scoring_phases": done & (t.attack_outcome == 1), "receivers": done | True,
            "phase_ends": t.event_id.isin(ends), "crosses": done & cross & (wide[0] | wide[1]),
            "scoring_crosses": (t.goal == 1) & cross & wide[0] & wide[1], "hucks": t.y_diff >= 40,
            "hockey_assists": t.event_id.isin(assists)}
    points = SP.preset_points(jobs._all_games(spark, sf01)).groupBy("preset").count().collect()
    at = {p: ["receiver_x", "receiver_y"] if p == "receivers" else ["thrower_x", "thrower_y"] for p in rows}
    assert {r.preset: r["count"] for r in points} == {p: len(t[chosen].dropna(subset=at[p])) for p, chosen in rows.items()}
    maps = jobs.field_heatmap(spark, sf01)
    assert maps.columns == ["preset", "grp", "i", "j", "gx", "gy", "density"]
    found = maps.groupBy("preset", "grp").agg(F.count("*").alias("n"), F.min("gy").alias("lo"), F.max("gy").alias("hi")).collect()
    assert {r.preset for r in found} == set(rows) and {r.n for r in found} == {10_000}
    assert all((r.lo, r.hi) == pytest.approx(SP.PRESETS[r.preset]) for r in found)


def test_density_bands_cover_all_cells(spark, sf001):
    grid = jobs.density_grid(spark, sf001)
    bands = KD.density_bands(grid).toPandas()
    top = bands.density.max()
    assert len(bands) == grid.count()
    expect = np.minimum(np.floor(bands.density / (top / 10)), 9).astype(int)
    assert (bands.band.to_numpy() == expect.to_numpy()).all()


def test_linear_trend_matches_polyfit(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(size=40)
    ys = 2.0 * xs + 1.0 + rng.normal(scale=0.5, size=40)
    rows = [(float(a), float(b)) for a, b in zip(xs, ys)] + [(None, 1.0), (2.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    got = TR.linear_trend(df, "x", "y", points=5).orderBy("k").toPandas()
    slope, intercept = np.polyfit(xs, ys, 1)
    assert got.n.iloc[0] == 40
    np.testing.assert_allclose(got.slope, slope, rtol=1e-9)
    np.testing.assert_allclose(got.intercept, intercept, rtol=1e-9)
    x0 = np.linspace(xs.min(), xs.max(), 5)
    fit = intercept + slope * x0
    resid = ys - (intercept + slope * xs)
    s = np.sqrt((resid ** 2).sum() / 38)
    se = s * np.sqrt(1 / 40 + (x0 - xs.mean()) ** 2 / ((xs - xs.mean()) ** 2).sum())
    tq = student_t_quantile(0.975, 38)
    np.testing.assert_allclose(got.fit, fit, rtol=1e-9)
    np.testing.assert_allclose(got.upper, fit + tq * se, rtol=1e-7)


def test_student_t_quantile_known_values():
    # Tabulated 97.5% quantiles of Student's t.
    assert student_t_quantile(0.975, 1) == pytest.approx(12.7062, abs=1e-3)
    assert student_t_quantile(0.975, 10) == pytest.approx(2.2281, abs=1e-4)
    assert student_t_quantile(0.975, 30) == pytest.approx(2.0423, abs=1e-4)


def test_player_kmeans_partition_is_stable(spark, sf001):
    scaled = Y.player_features_scaled(Y.player_features(jobs._league(spark, sf001)))
    got = jobs.player_kmeans(spark, sf001)
    feats = scaled.dropna(subset=Y.FEATURES).toPandas().set_index("player")[Y.FEATURES]
    labels = got.toPandas().set_index("player")["cluster"]
    assert set(labels.index) == set(feats.index)
    x = feats.loc[labels.index].to_numpy()
    means = np.array([x[labels.to_numpy() == c].mean(axis=0) for c in sorted(labels.unique())])
    nearest = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels.to_numpy()).all()
    # Clusters are numbered by ascending mean throws per game.
    order = feats.loc[labels.index].groupby(labels.to_numpy())["avg_n_throw"].mean()
    assert list(order.index[np.argsort(order.to_numpy())]) == sorted(order.index)


def test_throw_kmeans_covers_the_month(spark, odd):
    out = jobs.throw_kmeans(spark, odd)
    assert out.select("event_id").distinct().count() == out.count()
    assert out.where(F.col("cluster").isNull()).count() == 0


def test_kmeans_starts_in_a_small_far_cluster_of_many_points(spark):
    near = spark.range(200_000).select(F.randn(1).alias("x"), F.randn(2).alias("y"))
    far = spark.range(5).select((F.randn(3) + 10_000).alias("x"), F.randn(4).alias("y"))
    fit, = KM.fit_many(near.union(far), ["x", "y"], [2], [0], refine_best=True)
    assert sorted(fit.centers[:, 0]) == pytest.approx([0, 10_000], abs=3)


def test_kmeans_raises_if_not_stable(spark):
    points = spark.range(5000).select(F.rand(1).alias("x"), F.rand(2).alias("y"))
    with pytest.raises(RuntimeError, match="not stable"):
        KM.fit_many(points, ["x", "y"], [5], [0], max_iter=1, refine_best=True, refine_most=1)


def test_kmeans_compares_few_points_one_by_one(monkeypatch):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(c, 1, (30_000, 2)) for c in ((0, 0), (4, 1), (1, 6))])
    now, before = x[[0, 30_000, 60_000]], x[[1, 2, 60_001]]
    compared, squares = [], KM._squares
    monkeypatch.setattr(KM, "_squares", lambda points, c: compared.append(points.shape[1]) or squares(points, c))
    found, = KM._partial_sums(2, [now], [before])(iter([KM._groups(x)]))
    assert sum(compared) < len(x) / 3
    near, old = [((x[:, None] - c) ** 2).sum(axis=2) for c in (now, before)]
    label, had = near.argmin(axis=1), old.argmin(axis=1)
    for c in range(3):
        mine = label == c
        want = [mine.sum(), near[mine, c].sum(), (mine & (had != label)).sum(), *x[mine].sum(axis=0)]
        assert found.iloc[c, 2:].tolist() == pytest.approx(want)


def test_mixture_pass_adds_up_all_batches_of_a_task():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 2)) * (2, 0.1) + (9, 4)
    models = [MX.Mixture(k, "full", 0, np.full(k, 1 / k), x[:k], np.repeat(np.cov(x.T)[None], k, 0)) for k in (1, 3, 2)]
    batches = [pd.DataFrame(x[i:i + 1000], columns=["a", "b"]) for i in range(0, 3000, 1000)]
    sums = pd.concat(MX._estep(["a", "b"], models)(iter(batches)))
    assert len(sums) == 6
    for i, m in enumerate(models):
        r, each = MX.posteriors(x, m)
        rows = sums[sums["model"] == i]
        assert rows["ll"].sum() == pytest.approx(each.sum())
        np.testing.assert_allclose(rows[["nj", "m0", "m1"]], np.column_stack([r.sum(0), r.T @ x]))
        np.testing.assert_allclose(rows[["q0", "q1", "q2", "q3"]], np.einsum("nk,ni,nj->kij", r, x, x).reshape(m.k, 4))


def test_mixtures_reach_the_best_of_many_plain_starts(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, s, (n, 2)) for c, s, n in (((0, 0), 1, 150), ((6, 1), 0.5, 90), ((2, 9), 2, 120))])
    points = spark.createDataFrame([(f"p{i}", *map(float, row)) for i, row in enumerate(x)],
                                   ["player", *CL.MIXTURE_FEATURES])
    models = CL.fit_player_mixtures(points, [2, 3])
    found = {(r.k, r.form): r for r in CL.mixture_selection(models).collect()}
    assert [key for key, r in found.items() if r.best] == [(3, "spherical")]
    cov = np.cov(x.T)
    for k, form in ((2, "full"), (2, "shared_full"), (3, "spherical"), (3, "diagonal")):
        best = -np.inf
        for start in range(20):
            m = MX.Mixture(k, form, 0, np.full(k, 1 / k), x[np.random.default_rng(start).choice(len(x), k, False)],
                           np.repeat(cov[None], k, 0))
            for _ in range(400):
                r, each = MX.posteriors(x, m)
                MX._mstep(m, r.sum(0), r.T @ x, np.einsum("nk,ni,nj->kij", r, x, x), len(x), np.eye(2) * 1e-6)
            best = max(best, each.sum())
        p = MX.n_params(k, 2, form)
        assert found[k, form].bic == pytest.approx(2 * found[k, form].loglik - p * np.log(len(x)))
        assert found[k, form].bic >= 1.005 * (2 * best - p * np.log(len(x)))
    parts = CL.mixture_components(points, models).orderBy("component").collect()
    assert [r.size for r in parts] == pytest.approx([150, 120, 90], abs=6) and sum(r.weight for r in parts) == pytest.approx(1)
    assert CL.mixture_assignments(points, models).where("uncertainty between 0 and 2 / 3").count() == len(x)


@pytest.mark.parametrize("cells, most", [(1 << 14, 2), (1 << 10, 60)])
def test_mixtures_need_few_passes_over_the_points(spark, monkeypatch, cells, most):
    rng = np.random.default_rng(8)
    x = np.concatenate([rng.normal(c, s, (1000, 2)) for c, s in (((0, 0), 1), ((2, 1), 2), ((3, 4), 1))])
    points = spark.createDataFrame(x.tolist(), "x double, y double")
    passes, estep = [], MX._estep
    monkeypatch.setattr(MX, "_estep", lambda features, models: passes.append(1) or estep(features, models))
    monkeypatch.setattr(MX, "CELLS", cells)
    fit, = MX.fit_mixtures(points, ["x", "y"], [3], ["full"], [0])
    assert len(passes) <= most
    reached = fit.loglik
    for _ in range(1000):  # plain EM from there gains next to nothing
        r, each = MX.posteriors(x, fit)
        MX._mstep(fit, r.sum(0), r.T @ x, np.einsum("nk,ni,nj->kij", r, x, x), len(x), np.eye(2) * 1e-6)
    assert reached == pytest.approx(each.sum(), rel=1e-5)


def test_mixture_raises_if_it_does_not_converge(spark):
    points = spark.range(500).select(F.rand(1).alias("x"), F.rand(2).alias("y"))
    with pytest.raises(RuntimeError, match="did not converge"):
        MX.fit_mixtures(points, ["x", "y"], [4], most_passes=3)


def test_clusters_of_no_players(spark):
    scaled = spark.createDataFrame([], "player string, " + ", ".join(f"{c} double" for c in Y.FEATURES))
    assert CL.player_kmeans(scaled).count() == 0
    models = CL.fit_player_mixtures(scaled)
    assert [CL.mixture_selection(models).count(), CL.mixture_components(scaled, models).count(),
            CL.mixture_assignments(scaled, models).count()] == [0, 0, 0]


def test_local_trend_is_exact_for_polynomials(spark):
    for n, value in ((1, lambda x: 4.0), (2, lambda x: 3 * x + 1), (9, lambda x: x * x - 2 * x + 5)):
        rows = spark.createDataFrame([(float(x), float(value(x))) for x in range(n) for _ in range(4)], "x double, y double")
        found = TR.local_trend(rows, "x", "y", points=11).collect()
        assert [r.fit for r in found] == pytest.approx([value(r.x) for r in found], abs=1e-8)


def test_player_clusters_read_the_throws_once(spark, sf001):
    found = jobs.player_kmeans(spark, sf001)
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == jobs.player_features_scaled(spark, sf001).dropna().count()
