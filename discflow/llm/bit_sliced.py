"""Exact top-k inner products on a bit-sliced index.

Rows are packed into blocks. A block keeps, for every component and every bit
of its quantised value, one bitmap over its rows. For a query the bitmaps are
added up, weighted by the query's own bits, into the bitmaps of the score. The
best rows are then read off from the highest bitmap down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BLOCK = 16_384
QUERIES_PER_PACK = 64
SCALE = 256
INDEX = "width int, block long, ids binary, low long, slices binary"


def quantised(vectors: DataFrame) -> DataFrame:
    """vec_id and floor(256 * x) of each component; incomplete vectors go."""
    whole = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & whole & (F.size("embedding") > 0)).select(
        "vec_id", F.size("embedding").alias("width"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("parts"))


def to_bitmaps(values: np.ndarray) -> np.ndarray:
    """Bits over the last axis as 64-bit words, filled up with zeros."""
    packed = np.packbits(values, axis=-1, bitorder="little")
    missing = -packed.shape[-1] % 8
    filled = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, missing)])
    return np.ascontiguousarray(filled).view(np.uint64)


def build_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Index one block: slices[bit, component, word]."""
    rows = rows.sort_values("vec_id").drop_duplicates("vec_id")
    parts = np.stack(rows["parts"].to_numpy()).astype(np.int64).T
    low = int(parts.min())
    parts = parts - low
    bits = max(1, int(parts.max()).bit_length())
    slices = np.stack([to_bitmaps((parts >> b) & 1 > 0) for b in range(bits)])
    return pd.DataFrame({"width": [key[0]], "block": [key[1]], "low": [low], "slices": [slices.tobytes()],
                         "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()]})


def add_slices(places: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps, each worth 2 to the power of its place, column by column.

    Three bitmaps of a place become their sum bit there and a carry at the
    next place, many at a time, until one is left.
    """
    total = []
    place = 0
    while place < len(places):
        if not places[place]:
            total.append(None)
            place += 1
            continue
        rows = np.concatenate(places[place])
        carries = []
        while len(rows) > 1:
            if len(rows) == 2:
                a, b = rows
                rows, carry = (a ^ b)[None], (a & b)[None]
            else:
                n = len(rows) // 3
                a, b, c = rows[:n], rows[n:2 * n], rows[2 * n:3 * n]
                either = a ^ b
                carry = (a & b) | (either & c)
                rows = np.concatenate([either ^ c, rows[3 * n:]])
            carries.append(carry)
        if carries:
            if place + 1 == len(places):
                places.append([])
            places[place + 1].extend(carries)
        total.append(rows[0])
        place += 1
    return total


def best_rows(score: list[np.ndarray], candidates: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the k rows with the highest scores, ties to the first rows.

    From the highest bitmap down, ``sure`` rows are in, and ``tied`` rows equal
    the k-th best in all bits seen so far; at the end the ties fill the rest.
    """
    sure, tied = np.zeros_like(candidates), candidates
    for bitmap in reversed(score):
        if bitmap is None:
            continue
        ahead = tied & bitmap
        if np.bitwise_count(sure | ahead).sum() > k:
            tied = ahead
        else:
            sure, tied = sure | ahead, tied & ~bitmap
    sure_rows = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
    tied_rows = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))
    return np.concatenate([sure_rows, tied_rows[:max(0, k - len(sure_rows))]])


def search_block(ids: np.ndarray, low: int, slices: np.ndarray, query: int, weights: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows of a block, without the query's own row.

    Weights are written with as few binary digits as possible, which may be 1
    or -1. A negative digit counts the complement of its component, and a
    constant puts that right.
    """
    size = np.abs(weights)
    more, less = (3 * size & ~size) >> 1, (size & ~(3 * size)) >> 1
    plus, minus = np.where(weights < 0, less, more), np.where(weights < 0, more, less)
    bits, digits = len(slices), int(max(plus.max(), minus.max())).bit_length()
    places: list[list[np.ndarray]] = [[] for _ in range(bits + digits)]
    for a in range(digits):
        added, taken = np.flatnonzero((plus >> a) & 1), np.flatnonzero((minus >> a) & 1)
        for b in range(bits if len(added) + len(taken) else 0):
            places[a + b] += [slices[b, added], ~slices[b, taken]]
    score = add_slices(places)
    rows = best_rows(score, to_bitmaps(ids != query), k)
    values = np.full(len(rows), low * int(weights.sum()) - (2 ** bits - 1) * int(minus.sum()))
    for place, bitmap in enumerate(score):
        if bitmap is not None:
            values += ((bitmap[rows >> 6] >> (rows & 63).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << place
    return ids[rows], values


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best other vectors.

    Both tables have vec_id and embedding; scores are inner products of the
    quantised components, ties go to the smaller vec_id. Vectors that are null
    or hold null or non-finite components take no part; a query meets vectors
    of its own length only; of rows with one id, one counts. Every block meets
    the queries in packs, joined on the block's number, so a task holds one
    block and one pack at a time.
    """
    n_blocks = max(1, -(-vectors.count() // ROWS_PER_BLOCK))
    n_packs = max(1, -(-queries.count() // QUERIES_PER_PACK))
    index = (quantised(vectors).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
             .groupBy("width", "block").applyInPandas(build_block, INDEX))
    packs = (quantised(queries).withColumn("pack", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_packs)))
             .groupBy("width", "pack").agg(F.collect_list(F.struct("vec_id", "parts")).alias("queries"))
             .select("width", "queries", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                slices = np.frombuffer(row.slices, np.uint64).reshape(-1, row.width, -(-len(ids) // 64))
                for query, weights in {q["vec_id"]: q["parts"] for q in row.queries}.items():
                    found, scores = search_block(ids, row.low, slices, query, np.array(weights, np.int64), k)
                    yield pd.DataFrame({"query_id": query, "vec_id": found, "score": scores})

    found = index.join(packs, ["width", "block"]).mapInPandas(search, T.StructType([
        T.StructField(name, T.LongType()) for name in ("query_id", "vec_id", "score")]))
    return best_per_query(found, k)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The k best of the blocks' finds, at most k from each block."""
    place = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best partners of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
