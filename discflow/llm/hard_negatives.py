"""Hard negatives for anchor vectors, found in multiway hyperplane trees.

A node of the tree has a few split points, and each row goes to the nearest one.
The node keeps, for each split point, the range of its distances to the rows of
every sibling. A search wants inner products within a window. All rows are put
on one sphere by an extra coordinate, so a window is an annulus around the
query, and a subtree is skipped if a stored range does not meet the annulus.
In the leaves all inner products are computed, exactly.

The first node is fitted to a bounded sample and splits the table into cells;
each task then grows the tree of one piece of a cell and searches it for the
anchors that may find something there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SCALE = 256
SAMPLE_ROWS = 4096
CELLS = 32
ROWS_PER_PIECE = 1 << 14
ANCHORS_PER_STRIPE = 1 << 14
FAN_OUT = 8
ROWS_PER_LEAF = 512
#: A row's place takes the low bits of a key, its inner product the others.
PLACE_BITS = 20
MAX_PRODUCT = 1 << 62 - PLACE_BITS
NOTHING = np.iinfo(np.int64).min


def distances(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Euclidean distance of every point to every row."""
    square = (points ** 2).sum(1)[:, None] + (rows ** 2).sum(1) - 2 * points @ rows.T
    return np.sqrt(np.maximum(square, 0))


def spread_points(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to n different rows, each as far as possible from those before it."""
    chosen, gap = [0], distances(rows[:1], rows)[0]
    while len(chosen) < n and (rows[gap.argmax()] != rows[chosen]).any(1).all():
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(rows[chosen[-1:]], rows)[0])
    return rows[chosen]


class Node(NamedTuple):
    points: np.ndarray
    near: np.ndarray  # [split point, sibling], the ends of the ranges
    far: np.ndarray
    children: list

    def open_to(self, queries: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """[sibling, query]: whether the sibling may hold a row at a distance
        from ``inner`` to ``outer`` of the query."""
        gap = distances(self.points, queries)
        nearest, furthest = np.maximum(gap - outer, inner - gap), gap + outer
        return ((self.near[:, :, None] <= furthest[:, None]) & (self.far[:, :, None] >= nearest[:, None])).all(0)


def grow(rows: np.ndarray, places: np.ndarray) -> Node | np.ndarray:
    """The tree of some rows; a leaf is the array of their places."""
    if len(places) <= ROWS_PER_LEAF:
        return places
    points = spread_points(rows[places[:SAMPLE_ROWS]], FAN_OUT)
    gaps = distances(points, rows[places])
    nearest = gaps.argmin(0)
    members = [np.flatnonzero(nearest == i) for i in range(len(points))]
    members = [m for m in members if len(m)]
    if 10 * max(map(len, members)) > 9 * len(places):  # copies, or hardly anything to split
        return places
    near = np.stack([gaps[:, m].min(1) for m in members], 1)
    far = np.stack([gaps[:, m].max(1) for m in members], 1)
    return Node(points, near, far, [grow(rows, places[m]) for m in members])


class Piece:
    """Some rows of the table, ready to be searched."""

    def __init__(self, rows: pd.DataFrame, radius: int):
        rows = rows.sort_values("vec_id").drop_duplicates("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.rows, self.radius = on_sphere(rows["parts"], radius), radius
        self.tree = grow(self.rows, np.arange(len(self.ids)))

    def search(self, anchors: pd.DataFrame, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every window of the anchors the k best ids and products of rows
        with the anchor's label, or with another one, and how many there are.

        A window's lower end rises to the k-th best product found so far.
        """
        n_windows = anchors["low"].map(len).to_numpy()
        vectors = np.repeat(flat(anchors["parts"]), n_windows, 0)
        queries = np.hstack([vectors, np.zeros((len(vectors), 1))])
        own, label = (np.repeat(anchors[c].to_numpy(np.int64), n_windows) for c in ("vec_id", "label"))
        low, high = (np.concatenate(anchors[c].to_numpy()).astype(np.int64) for c in ("low", "high"))
        best = np.full((len(low), k), NOTHING)
        todo = [(self.tree, np.arange(len(low)))]
        while todo:
            node, asked = todo.pop()
            if isinstance(node, Node):
                may = node.open_to(queries[asked], *annulus(queries[asked], low[asked], high[asked], self.radius))
                todo += [(child, asked[some]) for child, some in zip(node.children, may, strict=True) if some.any()]
                continue
            product = (queries[asked] @ self.rows[node].T).astype(np.int64)
            fits = ((self.labels[node] == label[asked, None]) == same_label) & (self.ids[node] != own[asked, None])
            fits &= (product >= low[asked, None]) & (product <= high[asked, None])
            # One number orders by product, then by the smaller id.
            keys = np.where(fits, (product << PLACE_BITS) + (len(self.ids) - 1 - node), NOTHING)
            keys = np.hstack([best[asked], keys])
            best[asked] = np.partition(keys, keys.shape[1] - k, 1)[:, -k:]
            worst = best[asked].min(1)
            low[asked] = np.where(worst > NOTHING, worst >> PLACE_BITS, low[asked])
        place = len(self.ids) - 1 - (best & (1 << PLACE_BITS) - 1)
        found = best > NOTHING
        return np.where(found, self.ids[np.where(found, place, 0)], 0), best >> PLACE_BITS, found


def flat(parts: pd.Series) -> np.ndarray:
    return np.stack(parts.to_numpy()).astype(float)


def on_sphere(parts: pd.Series, radius: int) -> np.ndarray:
    """The vectors with one more coordinate that gives all the same length."""
    rows = flat(parts)
    return np.hstack([rows, np.sqrt(radius - (rows ** 2).sum(1))[:, None]])


def annulus(queries: np.ndarray, low: np.ndarray, high: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances from a query at which rows have a product from low to high,
    with room for rounding."""
    size, room = (queries ** 2).sum(1) + radius, 1e-6 * np.sqrt(radius)
    return (np.sqrt(np.maximum(size - 2.0 * high, 0)) - room, np.sqrt(np.maximum(size - 2.0 * low, 0)) + room)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """vec_id, label and floor(256 * x) of each component; incomplete rows go."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
    return vectors.where(known & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("parts"))


class Forest:
    """The table in cells and pieces, with the node that leads to the cells."""

    def __init__(self, vectors: DataFrame):
        rows = whole_numbers(vectors)
        size = F.aggregate("parts", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
        widest, self.radius, n = rows.agg(F.max(F.size("parts")), F.max(size), F.count("*")).first()
        self.empty = not n
        if self.empty:
            return
        if self.radius >= MAX_PRODUCT:
            raise ValueError("the vectors are too long for exact inner products")
        rows = rows.withColumn("parts", F.concat("parts", F.array_repeat(F.lit(0), widest - F.size("parts"))))
        # The rows with the smallest hashes are a sample that any rerun repeats.
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
        self.sample = Piece(sample, self.radius)
        radius, points = self.radius, spread_points(self.sample.rows, CELLS)

        @F.pandas_udf("array<float>")
        def gaps(parts: pd.Series) -> pd.Series:
            return pd.Series(list(distances(points, on_sphere(parts, radius)).T.astype(np.float32)))

        placed = rows.withColumn("gaps", gaps("parts")).withColumn(
            "cell", F.array_position("gaps", F.array_min("gaps")).cast("int") - 1).checkpoint()
        ends = [end(F.get("gaps", F.lit(i))) for end in (F.min, F.max) for i in range(len(points))]
        cells = placed.groupBy("cell").agg(F.count("*"), *ends).collect()
        ranges = np.array([row[2:] for row in cells], float).reshape(len(cells), 2, len(points))
        self.node = Node(points, ranges[:, 0].T, ranges[:, 1].T, [row[0] for row in cells])
        pieces = {row[0]: -(-row[1] // ROWS_PER_PIECE) for row in cells}
        self.pieces = F.array(*[F.lit(pieces.get(i, 1)) for i in range(len(points))])
        self.rows = placed.select("vec_id", "label", "parts", "cell", F.pmod(
            F.xxhash64("vec_id"), F.get(self.pieces, "cell")).cast("int").alias("piece"))

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """The k best rows of each window: anchor_id, window, rank, vec_id, product.

        ``anchors`` has vec_id, label, parts and the arrays low and high, the
        ends of its windows. Each piece meets the anchors in stripes.
        """
        node, sample, radius = self.node, self.sample, self.radius

        def aim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    some = batch[start:start + 256].reset_index(drop=True)
                    _, products, found = sample.search(some, same_label, k)
                    n_windows = some["low"].map(len).to_numpy()
                    low, high = (np.concatenate(some[c].to_numpy()).astype(np.int64) for c in ("low", "high"))
                    # k rows of the sample fit, so nothing below the worst of them can be among the k best.
                    low = np.where(found.all(1), products.min(1), low)
                    queries = np.hstack([flat(some["parts"]), np.zeros((len(some), 1))]).repeat(n_windows, 0)
                    may = node.open_to(queries, *annulus(queries, low, high, radius))
                    starts = np.cumsum(n_windows) - n_windows
                    some["low"] = np.split(low, starts[1:])
                    for cell, windows in zip(node.children, may, strict=True):
                        yield some[np.logical_or.reduceat(windows, starts)].assign(cell=cell)

        n_stripes = max(1, -(-anchors.count() // ANCHORS_PER_STRIPE))
        columns = "vec_id long, label long, parts array<int>, low array<long>, high array<long>"
        aimed = (anchors.select("vec_id", "label", "parts", "low", "high").where(F.size("low") > 0)
                 .mapInPandas(aim, f"{columns}, cell int")
                 .withColumn("piece", F.explode(F.sequence(F.lit(0), F.get(self.pieces, "cell") - 1)))
                 .withColumn("stripe", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_stripes))))
        rows = self.rows.withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(n_stripes - 1)).cast("array<long>")))

        def look(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            hits = [pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "product": []}, dtype="int64")]
            piece = Piece(rows, radius) if len(rows) and len(anchors) else None
            for start in range(0, len(anchors) if piece else 0, 256):
                some = anchors[start:start + 256]
                ids, products, found = piece.search(some, same_label, k)
                n_windows = some["low"].map(len).to_numpy()
                window, place = np.nonzero(found)
                number = np.concatenate([np.arange(n) for n in n_windows])
                hits.append(pd.DataFrame({
                    "anchor_id": np.repeat(some["vec_id"].to_numpy(), n_windows)[window], "window": number[window],
                    "vec_id": ids[window, place], "product": products[window, place]}))
            return pd.concat(hits)

        keys = ["cell", "piece", "stripe"]
        hits = rows.groupBy(*keys).cogroup(aimed.groupBy(*keys)).applyInPandas(
            look, "anchor_id long, window int, vec_id long, product long")
        place = F.row_number().over(W.partitionBy("anchor_id", "window").orderBy(F.desc("product"), "vec_id"))
        return hits.withColumn("rank", place).where(F.col("rank") <= k)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best partners of the same label, the best
    rows of other labels that score from ``low`` to ``high`` percent of it.

    Both tables have vec_id, embedding and label. Scores are inner products of
    floor(256 * x); ties go to the smaller vec_id. Rows with a null or without a
    finite value in vec_id, label or vector take no part; shorter vectors count
    as filled up with zeros; repeated rows count once. An anchor without a
    partner or without a fitting negative gives no rows.
    """
    forest = Forest(vectors)
    if forest.empty:
        return vectors.sparkSession.createDataFrame([], RESULT)
    asked = anchors.select("vec_id").distinct().join(forest.rows.dropDuplicates(["vec_id"]), "vec_id").select(
        "vec_id", "label", "parts").checkpoint()
    ends = [F.array(F.lit(end).cast("long")) for end in (-MAX_PRODUCT, MAX_PRODUCT)]
    positives = forest.search(asked.withColumns(dict(zip(("low", "high"), ends, strict=True))), True, n_positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("product").alias("positive_score"), "rank").checkpoint()
    score = F.col("positive_score")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.ceil(score * low / 100).alias("low"), F.floor(score * high / 100).alias("high")))).alias("w"))
    negatives = forest.search(asked.join(windows, "vec_id").select(
        "vec_id", "label", "parts", F.col("w.low").alias("low"), F.col("w.high").alias("high")), False, n_negatives)
    return negatives.select("anchor_id", (F.col("window") + 1).alias("nth"), "rank", F.col("vec_id").alias("negative_id"),
                            F.col("product").alias("negative_score")).join(
        positives.withColumnRenamed("rank", "nth"), ["anchor_id", "nth"]).select(*[c.split()[0] for c in RESULT.split(", ")])
