"""Near-duplicate documents by fast similarity sketching and exact checks.

A document's set holds its distinct five-word runs. A sketch has one value per
bin. Rounds of hashing throw every element of the set into some bin, with
smaller values in earlier rounds, and a second series of rounds aims at one
bin after the other, so every bin is filled even for tiny sets, and the share
of equal bins estimates the similarity with tight bounds. Runs of bins form
bands; sets that agree in a band are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from discflow.llm.components import components, in_few_parts
from discflow.llm.text import free_name, mix, row_key, shingles
from discflow.session import ensure_checkpoint_dir

BANDS, ROWS = 32, 5     # a pair at 0.75 shares no band with a chance of 2 in 10,000
BINS = BANDS * ROWS
SIMILARITY = 75         # per cent of the union
EMPTY = np.uint64(2 ** 64 - 1)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` values for each set; an empty set keeps ``EMPTY``."""
    n = len(sets)
    values = np.full(n * BINS, EMPTY)
    elements = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    for turn in range(2 * BINS):
        if not len(elements):
            break
        hashed = mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64))
        at = (hashed % np.uint64(BINS)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(values, owner * BINS + at, (np.uint64(turn) << np.uint64(48)) | (hashed >> np.uint64(16)))
        open_sets = (values.reshape(n, BINS) == EMPTY).any(1)[owner]
        elements, owner = elements[open_sets], owner[open_sets]
    return values.reshape(n, BINS)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band from the sketch rows; bands never share keys."""
    rows = values.reshape(len(values), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        keys = mix(keys + rows[:, :, i])
    return keys.view(np.int64)


@F.pandas_udf(T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType()),
                            T.StructField("bands", T.ArrayType(T.LongType()))]))
def describe_set(texts: pd.Series) -> pd.DataFrame:
    """Size, identity and band keys of each text's set."""
    parts = []
    for i in range(0, len(texts), 200):
        sets = [shingles(x) for x in texts.iloc[i:i + 200]]
        parts.append(pd.DataFrame({
            "n_shingles": [len(s) for s in sets],
            "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "bands": list(band_keys(sketches(sets)))}))
    return pd.concat(parts) if parts else pd.DataFrame({"n_shingles": [], "set_key": [], "bands": []})


@F.pandas_udf(T.BinaryType())
def packed_set(texts: pd.Series) -> pd.Series:
    """The whole sorted set of each text as 8-byte hashes."""
    return pd.Series([shingles(x).tobytes() for x in texts])


@F.pandas_udf(T.BooleanType())
def similar(first: pd.Series, second: pd.Series) -> pd.Series:
    """Whether both full sets share enough of their union."""
    verdicts = []
    for a, b in zip(first, second, strict=True):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        common = len(np.intersect1d(a, b, assume_unique=True))
        verdicts.append(100 * common >= SIMILARITY * (len(a) + len(b) - common))
    return pd.Series(verdicts, dtype=bool)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    a, b = sets.select(F.col("rep").alias("a"), F.col("packed").alias("pa")), sets.select(
        F.col("rep").alias("b"), F.col("packed").alias("pb"))
    return pairs.join(a, "a").join(b, "b").where(similar("pa", "pb")).select("a", "b")


@F.pandas_udf(T.ArrayType(T.LongType()))
def unpacked_set(packed: pd.Series) -> pd.Series:
    """The hashes of a packed set."""
    return pd.Series([np.frombuffer(x, np.int64) for x in packed], dtype=object)


def _still_apart(members: DataFrame, grouped: DataFrame) -> DataFrame:
    """bucket, rep, n, component and main, the most frequent component there,
    of the members of all buckets with several components."""
    placed = members.join(grouped, members["rep"] == grouped["node"], "left").select(
        "bucket", "rep", "n", F.coalesce("component", "rep").alias("component"))
    main = placed.groupBy("bucket").agg(
        F.mode("component", True).alias("main"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("low != high").select("bucket", "main")
    return placed.join(main, "bucket")


def _one_partner_each(apart: DataFrame) -> DataFrame:
    """Pairs of each member outside a bucket's main component with one inside,
    another one in each bucket."""
    inside = apart.where("component = main").groupBy("bucket").agg(
        F.min_by("rep", F.xxhash64("rep", "bucket")).alias("b"))
    return apart.where("component != main").select("bucket", F.col("rep").alias("a")).join(
        inside, "bucket").select("a", "b").distinct()


def _all_partners(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair of different components whose sets can be similar.

    With the elements of each set in one common order, rarest first, two
    similar sets have a first common element after which both still hold enough
    for the whole overlap. So sets meet only over rare elements they have in
    common, never over a passage that many share.
    """
    nodes = apart.select("rep", "n", "component").distinct()
    elements = sets.join(nodes, "rep", "left_semi").select("rep", F.explode(unpacked_set("packed")).alias("e"))
    found = elements.groupBy("e").agg(F.count("*").alias("times")).where("times > 1")
    # Elements of one set only come first and meet nothing; their number is n less the others'.
    rarest = W.partitionBy("rep").orderBy("times", "e")
    met = elements.join(found, "e").withColumn("place", F.row_number().over(rarest)).withColumn(
        "others", F.count("*").over(W.partitionBy("rep")))
    left = F.col("others") - F.col("place") + 1  # elements from this one on
    first = met.join(nodes, "rep").withColumn("left", left).where(100 * F.col("left") >= SIMILARITY * F.col("n"))
    a, b = (first.select("e", F.col("rep").alias(x), F.col("n").alias(f"n{x}"), F.col("left").alias(f"left{x}"),
                         F.col("component").alias(f"c{x}")) for x in "ab")
    # From their first common element on, both sets must hold the whole overlap.
    fits = (100 + SIMILARITY) * F.least("lefta", "leftb") >= SIMILARITY * (F.col("na") + F.col("nb"))
    return a.join(b, "e").where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & fits).select("a", "b").distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable) and kept.

    Equal sets are one node from the start. In every band bucket all sets are
    first compared with one centre, then those left over with one member of the
    bucket's main component, which settles groups of copies with few
    comparisons each. What is still apart after that meets over its rarest
    elements, which misses no similar pair. Null, empty
    and wordless texts have an empty set and stay alone. Repeated rows are
    copies of each other. doc_id must not be null.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    described = documents.select("doc_id", describe_set(F.coalesce("text", F.lit(""))).alias("d")).select(
        "doc_id", "d.*").checkpoint()
    # bands are equal for equal sets, so any copy's will do.
    nodes = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    entries = nodes.select("rep", "n", F.explode("bands").alias("bucket"))
    order = F.struct(F.xxhash64("rep"), F.col("rep"))
    shared = entries.groupBy("bucket").agg(F.min_by("rep", order).alias("centre"), F.count("*").alias("m")).where("m > 1")
    members = in_few_parts(entries.join(shared, "bucket").select("bucket", "rep", "n", "centre").checkpoint())
    needed = members.select("rep").distinct()
    sets = (documents.select(F.col("doc_id").alias("rep"), "text").join(needed, "rep", "left_semi")
            .dropDuplicates(["rep"]).select("rep", packed_set("text").alias("packed")).checkpoint())
    votes = members.where("rep != centre").groupBy("rep", "centre").count()
    stars = votes.groupBy("rep").agg(F.max_by("centre", F.struct("count", "centre")).alias("b")).withColumnRenamed("rep", "a")
    links = in_few_parts(_linked(stars, sets).checkpoint())
    links = in_few_parts(links.union(_linked(_one_partner_each(_still_apart(members, components(links))), sets)).checkpoint())
    links = in_few_parts(links.union(_linked(_all_partners(_still_apart(members, components(links)), sets), sets)).checkpoint())
    final = components(links)
    labelled = nodes.select("set_key", "rep").join(final, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    return described.join(labelled, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies among all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, columns unchanged.

    Repeated rows are copies too, so one of them stays. Rows without a doc_id
    take part; those with equal texts count as repeated.
    """
    key = free_name(documents, "key")
    keyed = documents.withColumn(key, row_key())
    kept = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(key))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*documents.columns)
