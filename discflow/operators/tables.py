"""Generic table operators: shares, scaling, ranking, medians, histograms,
box summaries, cumulative shares and table profiles.

Whole-table statistics are computed as a one-row aggregate and attached to
every row by a cross join with that single row, so nothing is collected to
the driver and the row is provably small enough to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from discflow.functions import columns as C
from discflow.operators.quantiles import quantiles, value_counts


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """The columns of ``row``, a global aggregate and so exactly one row, on
    every row of ``df``. The one row is broadcast, so nothing is shuffled and
    no pair grows with the data. When ``row`` aggregates the same plan as
    ``df``, AQE reuses that plan's shuffle for both sides; a scalar
    subquery instead runs the upstream plan a second time (measured about
    3.5x slower for the standardised player features)."""
    return df.join(F.broadcast(row), how="cross")


def attach_scalars(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """Whole-table aggregates on every row."""
    return attach_row(df, df.agg(*aggs))


def ranked_position(order: Sequence[Column], partition: Sequence[str] = ()) -> Column:
    """1.. in ``order``; used on tables bounded by the number of clubs or
    players, or inside a partition."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w).cast("int")


def share_of_total(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Each value divided by the total of its group (or of the whole table)."""
    if by:
        totals = df.groupBy(*by).agg(F.sum(value).alias("_total"))
        out = df.join(totals, list(by), "left")
    else:
        out = attach_scalars(df, [F.sum(value).alias("_total")])
    return out.withColumn(name, C.safe_div(value, "_total")).drop("_total")


def median_over_all(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """One row of exact interpolated medians, skipping NULLs."""
    return df.agg(*[F.median(c).alias(alias) for c, alias in cols.items()])


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """z-scores with the sample standard deviation over non-NULL values. A
    column with zero spread or fewer than two values becomes NULL."""
    stats = []
    for c in cols:
        stats += [F.avg(c).alias(f"_m_{c}"), F.stddev_samp(c).alias(f"_s_{c}")]
    out = attach_scalars(df, stats)
    scaled = {c: F.when(F.col(f"_s_{c}") > 0,
                        (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")) for c in cols}
    return out.withColumns(scaled).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def center(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Adds ``<col>_demean``, the value minus the column mean."""
    out = attach_scalars(df, [F.avg(c).alias(f"_m_{c}") for c in cols])
    return out.withColumns({f"{c}_demean": F.col(c) - F.col(f"_m_{c}") for c in cols}).drop(
        *[f"_m_{c}" for c in cols])


def histogram(df: DataFrame, value: str, bins: int = 30, by: Sequence[str] = (),
              lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width bin counts over [lo, hi] (the data range when not given),
    one range shared by all groups. The maximum lands in the last bin; all
    values go to bin 0 when the range is empty.

    The range is put together from those of the groups. It so needs the same
    columns as the counts, and Spark reads and shuffles ``df`` once for both.
    """
    vals = df.where(F.col(value).isNotNull())
    if lo is None or hi is None:
        ranges = vals.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
        rng = ranges.agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
        vals = attach_row(vals, rng)
        lo_c, hi_c = F.col("_lo"), F.col("_hi")
    else:
        lo_c, hi_c = F.lit(float(lo)), F.lit(float(hi))
    w = (hi_c - lo_c) / bins
    b = F.when(w > 0, F.least(F.floor((F.col(value) - lo_c) / w), F.lit(bins - 1))).otherwise(0)
    binned = vals.withColumns({"bin": b.cast("int"), "_w": w, "_lo0": lo_c})
    return (binned.groupBy(*by, "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.first("_w").alias("_w"),
                 F.first("_lo0").alias("_lo0"))
            .withColumn("lower", F.col("_lo0") + F.col("bin") * F.col("_w"))
            .withColumn("upper", F.col("lower") + F.col("_w"))
            .drop("_w", "_lo0"))


def box_summary(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, Tukey whiskers at the furthest values within 1.5 IQR, and
    the outlier count, per group."""
    counted = value_counts(df, by, value)
    box = quantiles(counted, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    inside = F.col("value").between(F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr)
    # Joined by group and part, so the values of a large group stay spread.
    boxes = counted.select("grp", "part").distinct().join(box, "grp")
    return (counted.join(boxes, ["grp", "part"]).groupBy("grp", "n", "q1", "median", "q3")
            .agg(F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
                 F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
                 F.sum(F.when(inside, 0).otherwise(F.col("times"))).alias("n_outliers"))
            .select("grp.*", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"))


def ecdf(df: DataFrame, value: str, name: str = "cum_share") -> DataFrame:
    """Count per distinct value and the cumulative share up to it. The
    running sum is over the distinct values only, which stay few."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    return counts.withColumn(name, F.sum("n").over(w) / F.sum("n").over(total))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: type name, row count, missing count, and for
    numeric columns min, quartiles, mean and max over non-NULL, non-NaN
    values."""
    fields = df.schema.fields
    numbers = {f.name: F.col(f"`{f.name}`").cast("double") for f in fields if isinstance(f.dataType, T.NumericType)}
    numbers = {name: F.when(~F.isnan(v), v) for name, v in numbers.items()}
    none = F.lit(None).cast("double")
    one = df.agg(F.count(F.lit(1)).alias("rows"), *[F.struct(
        F.count_if(F.col(f"`{f.name}`").isNull()).alias("n_null"),
        *[(how(numbers[f.name]) if f.name in numbers else none).alias(stat)
          for stat, how in (("min", F.min), ("mean", F.avg), ("max", F.max))]).alias(f"c{i}")
        for i, f in enumerate(fields)])
    profile = one.select(F.inline(F.array(*[F.struct(
        F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), F.col("rows").alias("n_rows"),
        F.col(f"c{i}").alias("s")) for i, f in enumerate(fields)])))
    # All numeric columns are counted in one pass, as values of groups named after them.
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("column"), v.alias("value"))
                                          for name, v in numbers.items()])).alias("c")).select("c.*") if numbers else None
    names = ["q1", "median", "q3"]
    if cells is None:
        profile = profile.withColumns(dict.fromkeys(names, none))
    else:
        found = quantiles(value_counts(cells, ["column"], "value"), dict(zip(names, (0.25, 0.5, 0.75))))
        profile = profile.join(found.select("grp.column", *names), "column", "left")
    return profile.select("column", "type", "n_rows", "s.n_null", "s.min", "q1", "median", "s.mean", "q3", "s.max")


def student_t_quantile(p: float, dof: float) -> float:
    """Quantile of Student's t distribution (Hill's 1970 approximation refined
    by Newton steps on the exact CDF through the incomplete beta function)."""
    if dof <= 0:
        return float("nan")
    x = _normal_quantile(p)
    for _ in range(50):
        cdf = _t_cdf(x, dof)
        pdf = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
            dof * math.pi) * (1 + x * x / dof) ** (-(dof + 1) / 2)
        step = (cdf - p) / pdf
        x -= step
        if abs(step) < 1e-12:
            break
    return x


def _normal_quantile(p: float) -> float:
    # Acklam's rational approximation of the standard normal quantile.
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00]
    if p < 0.02425:
        q = math.sqrt(-2 * math.log(p))
        return (((((c[0] * q + c[1]) * q + c[2]) * q + c[3]) * q + c[4]) * q + c[5]) / (
            (((d[0] * q + d[1]) * q + d[2]) * q + d[3]) * q + 1)
    if p > 1 - 0.02425:
        return -_normal_quantile(1 - p)
    q = p - 0.5
    r = q * q
    return (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * q / (
        ((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)


def _t_cdf(x: float, dof: float) -> float:
    ib = _reg_inc_beta(dof / 2, 0.5, dof / (dof + x * x))
    return 1 - 0.5 * ib if x >= 0 else 0.5 * ib


def _reg_inc_beta(a: float, b: float, x: float) -> float:
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(math.log(x) * a + math.log(1 - x) * b + lbeta)
    if x < (a + 1) / (a + b + 2):
        return front * _beta_cf(a, b, x) / a
    return 1 - front * _beta_cf(b, a, 1 - x) / b


def _beta_cf(a: float, b: float, x: float) -> float:
    # Continued fraction of the incomplete beta function (modified Lentz).
    tiny = 1e-300
    c, d = 1.0, 1 - (a + b) * x / (a + 1)
    d = 1 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((a + m2 - 1) * (a + m2))
        d = 1 + aa * d
        d = 1 / (d if abs(d) > tiny else tiny)
        c = 1 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))
        d = 1 + aa * d
        d = 1 / (d if abs(d) > tiny else tiny)
        c = 1 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1) < 1e-15:
            break
    return h
