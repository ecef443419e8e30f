"""Exact nearest neighbours of all points of a table.

Space is cut into boxes with about as many points each, by medians of a
bounded sample. The sample's points around a point bound how far its k-th
neighbour can be, and only boxes that begin within that distance are searched.
So the work grows with the number of points, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS_PER_BOX = 2000
MOST_LEVELS = 16
QUERIES_AT_ONCE = 256


class Boxes:
    """A balanced tree of boxes. Node i has the halves 2i and 2i + 1."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels, self.first = levels, 1 << levels
        self.axis, self.cut = np.zeros(self.first, int), np.zeros(self.first)
        self.samples = {1: sample}
        for node in range(1, self.first):
            rows = self.samples.pop(node)
            if len(rows):
                self.axis[node] = np.ptp(rows, 0).argmax()
                self.cut[node] = np.median(rows[:, self.axis[node]])
            upper = rows[:, self.axis[node]] > self.cut[node]
            self.samples[2 * node], self.samples[2 * node + 1] = rows[~upper], rows[upper]

    def find(self, points: np.ndarray) -> np.ndarray:
        """The lowest node of each point."""
        node = np.ones(len(points), int)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node

    def measure(self, nodes: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the true extent of the lowest nodes, and so of all."""
        self.low = np.full((2 * self.first, low.shape[1]), np.inf)
        self.high = -self.low
        self.low[nodes], self.high[nodes] = low, high
        for node in range(self.first - 1, 0, -1):
            self.low[node] = self.low[2 * node:2 * node + 2].min(0)
            self.high[node] = self.high[2 * node:2 * node + 2].max(0)

    def reach(self, points: np.ndarray, n: int) -> np.ndarray:
        """A distance within which each point has n points, itself included."""
        found, nodes = np.full(len(points), np.inf), self.find(points)
        for node in np.unique(nodes):
            here, sample = np.flatnonzero(nodes == node), self.samples[node]
            if len(sample) >= n:
                found[here] = np.partition(distances(points[here], sample), n - 1, 1)[:, n - 1]
        return found

    def within(self, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The lowest nodes that begin within reach, each with its points' places."""
        todo = [(1, np.arange(len(points)))]
        while todo:
            node, some = todo.pop()
            gap = np.maximum(np.maximum(self.low[node] - points[some], points[some] - self.high[node]), 0)
            some = some[np.sqrt((gap ** 2).sum(1)) <= reach[some]]
            if len(some) and node < self.first:
                todo += [(2 * node, some), (2 * node + 1, some)]
            elif len(some):
                yield node, some


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b) ** 2).sum(2))


def nearest_neighbours(points: DataFrame, key: str, columns: Sequence[str], k: int,
                       max_distance: float | None = None, points_per_box: int = POINTS_PER_BOX) -> DataFrame:
    """The k other points nearest to each point: ``key``, pos from 1, other and
    distance (Euclidean), all of them where there are fewer.

    With ``max_distance`` only points at most that far away are listed. Equal
    distances are ordered by ``other``. Points with a null or non-finite
    coordinate or a null key take no part; keys must be unique. Equal points
    are searched once and stand for one place with its first k + 1 keys, so any
    number of them may coincide.
    """
    spark = points.sparkSession
    usable = F.col(key).isNotNull()
    for c in columns:
        usable &= F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c)
    members = points.where(usable).select(
        F.col(key).alias("key"), F.array(*[F.col(c).cast("double") + 0.0 for c in columns]).alias("at")).checkpoint()
    first = F.row_number().over(Window.partitionBy("at").orderBy("key"))
    places = (members.withColumn("n", first).where(F.col("n") <= k + 1)
              .groupBy("at").agg(F.array_sort(F.collect_list("key")).alias("keys")).checkpoint())
    n_places = places.count()
    key_type = members.schema["key"].dataType.simpleString()
    if not n_places:
        return spark.createDataFrame([], f"{key} {key_type}, pos int, other {key_type}, distance double")
    levels = min(MOST_LEVELS, max(0, int(np.ceil(np.log2(n_places / points_per_box)))))
    sample = places.select("at").orderBy(F.xxhash64("at")).limit(max(32, 4 * (k + 1)) << levels).toPandas()
    boxes = Boxes(np.stack(sample["at"].to_numpy()), levels)

    @F.pandas_udf("int")
    def box_of(at: pd.Series) -> pd.Series:
        return pd.Series(boxes.find(np.stack(at.to_numpy())) if len(at) else [], dtype="int32")

    boxed = places.withColumn("box", box_of("at"))
    ends = [end(F.get("at", F.lit(i))) for end in (F.min, F.max) for i in range(len(columns))]
    extent = np.array(boxed.groupBy("box").agg(*ends).collect(), float)
    boxes.measure(extent[:, 0].astype(int), *np.split(extent[:, 1:], 2, axis=1))
    furthest = np.inf if max_distance is None else float(max_distance)

    def aim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.stack(batch["at"].to_numpy())
            reach = np.minimum(boxes.reach(at, k + 1), furthest)
            for box, some in boxes.within(at, reach):
                yield pd.DataFrame({"at": batch["at"].iloc[some], "reach": reach[some], "box": box})

    def look(box: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        hits = [pd.DataFrame({"at": [], "other": [], "distance": []})]
        there = np.stack(box["at"].to_numpy()) if len(box) else None
        for start in range(0, len(asked) if len(box) else 0, QUERIES_AT_ONCE):
            some = asked.iloc[start:start + QUERIES_AT_ONCE]
            gap = distances(np.stack(some["at"].to_numpy()), there)
            limit = some["reach"].to_numpy()
            if len(there) > k + 1:
                limit = np.minimum(limit, np.partition(gap, k, 1)[:, k])
            row, place = np.nonzero(gap <= limit[:, None])
            found = pd.DataFrame({"row": row, "distance": gap[row, place], "other": box["keys"].to_numpy()[place]})
            found = found.explode("other").sort_values(["row", "distance", "other"]).groupby("row").head(k + 1)
            hits.append(pd.DataFrame({"at": some["at"].to_numpy()[found["row"]], "other": found["other"].to_numpy(),
                                      "distance": found["distance"].to_numpy()}))
        return pd.concat(hits)

    aimed = places.select("at").mapInPandas(aim, "at array<double>, reach double, box int")
    hits = boxed.groupBy("box").cogroup(aimed.groupBy("box")).applyInPandas(
        look, f"at array<double>, other {key_type}, distance double")
    nearest = F.row_number().over(Window.partitionBy("at").orderBy("distance", "other"))
    found = (hits.withColumn("n", nearest).where(F.col("n") <= k + 1)
             .groupBy("at").agg(F.array_sort(F.collect_list(F.struct("distance", "other"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["other"] != F.col("key")), 1, k)
    return (members.join(found, "at").select("key", F.posexplode(others).alias("pos", "found"))
            .select(F.col("key").alias(key), (F.col("pos") + 1).alias("pos"), "found.other", "found.distance"))
