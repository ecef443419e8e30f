"""Exact quantiles of groups of any size.

Equal values are counted first. The counts are then range-partitioned, so each
partition holds a stretch of a group's sorted values, and totals per stretch tell
every partition at which rank it begins. The wanted ranks are read off where
they fall. No task gathers the values of a group, as ``percentile`` does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from discflow.session import ensure_checkpoint_dir


def value_counts(df: DataFrame, by: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Columns grp (a struct of ``by``), value, times and part, the number of
    its range partition. Null values don't count; with ``weight`` a row counts
    that many times."""
    ensure_checkpoint_dir(df.sparkSession)
    times = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(F.struct(*by).alias("grp"), F.col(value).cast("double").alias("value"))
               .agg(times.alias("times")))
    return counted.repartitionByRange("grp", "value").withColumn("part", F.spark_partition_id()).checkpoint()


def quantiles(counted: DataFrame, wanted: Mapping[str, float]) -> DataFrame:
    """Per group of ``value_counts``: grp, n and the wanted quantiles by name,
    interpolated linearly between the two nearest ranks."""
    stretches = counted.groupBy("grp", "part").agg(F.sum("times").alias("_held"))
    group = Window.partitionBy("grp")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("grp", "part", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"),
                                 F.sum("_held").over(group).alias("n"))
    ranked = counted.join(stretches, ["grp", "part"]).withColumn(
        "_upto", F.col("_before") + F.sum("times").over(Window.partitionBy("grp", "part").orderBy("value")))

    def at(rank: F.Column) -> F.Column:
        return F.max(F.when((rank < F.col("_upto")) & (rank >= F.col("_upto") - F.col("times")), F.col("value")))

    found = []
    for name, p in wanted.items():
        place = (F.col("n") - 1) * F.lit(float(p))
        found += [at(F.floor(place)).alias(f"{name}_low"), at(F.ceil(place)).alias(f"{name}_high")]
    ends = ranked.groupBy("grp", "n").agg(*found)
    between = []
    for name, p in wanted.items():
        place = (F.col("n") - 1) * F.lit(float(p))
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        between.append((low + (high - low) * (place - F.floor(place))).alias(name))
    return ends.select("grp", "n", *between)
