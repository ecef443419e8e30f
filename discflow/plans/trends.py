"""Trend lines: least squares with a confidence band, and LOESS smoothing.

Both are computed from aggregated moments in Spark. The per-group moments
are a handful of numbers per group; the fitted curve is evaluated at a fixed
number of grid points generated next to each group's moments.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from discflow.operators.regression import least_squares
from discflow.operators.tables import attach_row, student_t_quantile


@F.pandas_udf(T.DoubleType())
def t_quantile_975(dof: pd.Series) -> pd.Series:
    """97.5% quantile of Student's t for each degrees-of-freedom value."""
    return dof.map(lambda d: student_t_quantile(0.975, float(d)) if d and d > 0 else float("nan"))


def linear_trend(df: DataFrame, x: str, y: str, group: str | None = None,
                 points: int = 80) -> DataFrame:
    """Least-squares line per group with a 95% confidence band for the mean,
    evaluated at ``points`` evenly spaced x from the group's min to max.
    Groups with fewer than three points or a constant x give no rows."""
    grp = F.col(group).cast("string") if group else F.lit("all")
    d = df.select(grp.alias("grp"), F.col(x).cast("double").alias("x"),
                  F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = (d.groupBy("grp")
             .agg(F.regr_count("y", "x").alias("n"), F.regr_slope("y", "x").alias("slope"),
                  F.regr_intercept("y", "x").alias("intercept"), F.regr_sxx("y", "x").alias("sxx"),
                  F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
                  F.avg("x").alias("xbar"), F.min("x").alias("lo"), F.max("x").alias("hi"))
             .where((F.col("n") >= 3) & (F.col("sxx") > 0)))
    stats = stats.select(
        "*", F.sqrt(F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
                    / (F.col("n") - 2)).alias("s"),
        t_quantile_975((F.col("n") - 2).cast("double")).alias("tq"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    x0 = F.col("lo") + F.col("k") * (F.col("hi") - F.col("lo")) / (points - 1)
    fit = F.col("intercept") + F.col("slope") * x0
    se = F.col("s") * F.sqrt(1.0 / F.col("n") + (x0 - F.col("xbar")) ** 2 / F.col("sxx"))
    return grid.select("grp", F.col("k").cast("int").alias("k"), x0.alias("x"), fit.alias("fit"),
                       (fit - F.col("tq") * se).alias("lower"), (fit + F.col("tq") * se).alias("upper"),
                       "slope", "intercept", F.col("n").cast("long").alias("n"))


def throw_pressure(throws: DataFrame) -> DataFrame:
    """Effect of the lead and of the minutes left on throw distance and
    downfield gain, over valid throws of regulation time."""
    rows = throws.where(F.col("game_quarter").between(1, 4)).select(
        F.col("throw_distance").alias("distance"), F.col("y_diff").alias("gain"),
        F.when(F.col("is_home_team"), F.col("score_diff")).otherwise(-F.col("score_diff")).alias("lead"),
        (F.col("times") / 60).alias("minutes_left"))
    return least_squares(rows, ["distance", "gain"], ["lead", "minutes_left"])


def local_trend(df: DataFrame, x: str, y: str, span: float = 0.75, points: int = 80) -> DataFrame:
    """LOESS: at each of ``points`` evenly spaced x, the tricube-weighted
    quadratic least-squares fit on the ceil(span * N) nearest points, with an
    approximate 95% band.

    The data are first reduced to one row of moments per distinct x (the
    score lead has few distinct values), then each distinct x contributes to
    every grid point, so the work is distinct values times grid points. The
    band uses the local fit's equivalent kernel for the variance factor and a
    residual variance from the fit interpolated between grid points, as
    LOESS implementations do by default. Where the nearest points have fewer
    than three distinct x, the fit is a line or a constant; if there are no more
    in all, it is the line or constant through all points.
    """
    d = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    per_x = d.groupBy("x").agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"),
                               F.sum(F.col("y") * F.col("y")).alias("syy"))
    tot = per_x.agg(F.sum("c").alias("N"), F.min("x").alias("lo"), F.max("x").alias("hi"),
                    F.count("x").alias("n_x"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    pairs = (attach_row(per_x, tot)
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k")))
    pairs = pairs.select("*", (F.col("lo") + F.col("k") * step).alias("x0"))
    pairs = pairs.select("*", F.abs(F.col("x") - F.col("x0")).alias("dist"),
                         F.ceil(F.lit(span) * F.col("N")).alias("q"))
    # Radius: the distance of the q-th nearest point (a window over the
    # distinct x values of one grid point).
    w = Window.partitionBy("k").orderBy("dist").rowsBetween(Window.unboundedPreceding, 0)
    pairs = pairs.select("*", F.sum("c").over(w).alias("cum"))
    radius = (pairs.where(F.col("cum") >= F.col("q")).groupBy("k")
              .agg(F.min("dist").alias("h")))
    pairs = pairs.join(radius, "k")
    r = F.when(F.col("h") > 0, F.col("dist") / F.col("h")).otherwise(
        F.when(F.col("dist") == 0, 0.0).otherwise(1.0))
    wt = F.when(F.col("n_x") < 3, 1.0).when(r < 1, F.pow(1 - F.pow(r, 3), 3)).otherwise(0.0)
    pairs = pairs.select("k", "x0", "c", "sy", (F.col("x") - F.col("x0")).alias("u"), wt.alias("w"))
    u, c, wv = F.col("u"), F.col("c"), F.col("w")
    sums = pairs.groupBy("k", "x0").agg(
        F.count_if(wv > 0).alias("kinds"),
        *[F.sum(wv * c * F.pow(u, p)).alias(f"a{p}") for p in range(5)],
        *[F.sum(wv * wv * c * F.pow(u, p)).alias(f"b{p}") for p in range(5)],
        *[F.sum(wv * F.col("sy") * F.pow(u, p)).alias(f"t{p}") for p in range(3)])
    a = [[F.col("a0"), F.col("a1"), F.col("a2")], [F.col("a1"), F.col("a2"), F.col("a3")],
         [F.col("a2"), F.col("a3"), F.col("a4")]]

    def det3(m):
        return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
                - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
                + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))
    det = det3(a)
    # First column of A^-1 (cofactors), and the fit = first row of A^-1 times t.
    # Two values of x near a grid point bear a line only, one a constant.
    curved = [a[1][1] * a[2][2] - a[1][2] * a[2][1], a[1][2] * a[2][0] - a[1][0] * a[2][2],
              a[1][0] * a[2][1] - a[1][1] * a[2][0]]
    straight, none = [a[1][1], -a[1][0], F.lit(0.0)], F.lit(0.0)
    line = a[0][0] * a[1][1] - a[0][1] * a[1][0]
    inv0 = [F.when(F.col("kinds") > 2, F.try_divide(curved[i], det)).when(
        F.col("kinds") == 2, F.try_divide(straight[i], line)).otherwise(
        F.try_divide(F.lit(1.0), a[0][0]) if i == 0 else none) for i in range(3)]
    t = [F.col("t0"), F.col("t1"), F.col("t2")]
    fit = inv0[0] * t[0] + inv0[1] * t[1] + inv0[2] * t[2]
    b = [[F.col(f"b{i + j}") for j in range(3)] for i in range(3)]
    var_factor = sum((inv0[i] * b[i][j] * inv0[j] for i in range(3) for j in range(3)), F.lit(0.0))
    curve = sums.select("k", "x0", fit.alias("fit"), var_factor.alias("vf"),
                        inv0[0].alias("lev"))
    # Residual variance from the fit interpolated at each distinct x.
    k_of = F.least(F.floor(F.try_divide(F.col("x") - F.col("lo"), step)), F.lit(points - 2)).cast("int")
    located = attach_row(per_x, tot).select(
        "*", F.when(step > 0, k_of).otherwise(0).alias("k"))
    left = curve.select(F.col("k"), F.col("x0").alias("x_l"), F.col("fit").alias("f_l"),
                        F.col("lev").alias("l_l"))
    right = curve.select((F.col("k") - 1).alias("k"), F.col("x0").alias("x_r"),
                         F.col("fit").alias("f_r"), F.col("lev").alias("l_r"))
    located = located.join(left, "k", "left").join(right, "k", "left")
    frac = F.when(F.col("x_r") > F.col("x_l"),
                  (F.col("x") - F.col("x_l")) / (F.col("x_r") - F.col("x_l"))).otherwise(0.0)
    yhat = F.col("f_l") + frac * (F.coalesce("f_r", "f_l") - F.col("f_l"))
    lev = F.col("l_l") + frac * (F.coalesce("l_r", "l_l") - F.col("l_l"))
    resid = located.agg(
        F.sum(F.col("syy") - 2 * yhat * F.col("sy") + F.col("c") * yhat * yhat).alias("rss"),
        F.sum(F.col("c") * lev).alias("nu"), F.first("N").alias("N"))
    resid = resid.select(
        F.try_divide(F.greatest("rss", F.lit(0.0)), F.col("N") - F.col("nu")).alias("s2"),
        t_quantile_975(F.col("N") - F.col("nu")).alias("tq"))
    out = attach_row(curve, resid)
    se = F.sqrt(F.col("s2") * F.col("vf"))
    return out.select(F.col("k").cast("int").alias("k"), F.col("x0").alias("x"), "fit",
                      (F.col("fit") - F.col("tq") * se).alias("lower"),
                      (F.col("fit") + F.col("tq") * se).alias("upper"))
