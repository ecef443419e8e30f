"""Mixing sources to target weights by exact word budgets.

Documents get a random but repeatable key, the hash of their id. A source's
budget is cut along that order with distributed prefix sums: sums per key
range first, then within each range, so no source is sorted by one task.
A budget above the source's size repeats whole passes over the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from discflow.llm.text import WORD, free_name, row_key

ROWS_PER_RANGE = 20_000
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words of the whole text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, by code point and null last, the weights in turn.

    ``sources`` has one row per source.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(listed, place % len(weights)))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words each source shall give, in total all there are.

    ``sources`` has source, source_size and weight. Shares follow the weights,
    but no target exceeds ``max_repeats`` times its source's size; what is cut
    off goes to the others by weight. Ordered by how soon a source fills up,
    the first ones stop at their limit and the rest share what is left, so two
    running sums find the split. One small row per source is sorted.
    """
    limit = max_repeats * F.col("source_size")
    by_limit = W.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(W.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(0, W.unboundedFollowing)
    whole = W.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    # A level holds from the first source that stays below its limit under it.
    fill = F.col("_limit") / F.col("weight")
    return (sources.withColumn("_limit", limit.cast("double")).withColumn("_level", level)
            .withColumn("_open", F.min(F.when(F.col("_level") <= fill, F.struct(
                fill.alias("fill"), F.col("_level").alias("level")))).over(whole)["level"])
            .withColumn("target", F.least("_limit", F.col("_open") * F.col("weight")))
            .drop("_limit", "_level", "_open"))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None,
                max_repeats: int = MAX_REPEATS, n_ranges: int | None = None) -> DataFrame:
    """Per document row: doc_id, source, size, source_size, target and taken.

    ``size`` counts words, ``taken`` the words the mix takes from the row over
    all passes. The row at the end of a budget gives only its first words, so
    each source gives its target rounded down. Null text has size 0 and gives
    nothing; null is a source of its own; equal rows share their order freely;
    an empty table gives an empty result. ``weights`` has source and weight.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        weighted = cycled_weights(totals)
    else:
        weighted = totals.join(weights, totals["source"].eqNullSafe(weights["source"])).select(
            totals["source"], "source_size", "weight")
    targets = source_targets(weighted, max_repeats)
    n_ranges = n_ranges or max(1, documents.count() // ROWS_PER_RANGE)
    key = F.xxhash64("doc_id")
    placed = sized.withColumn("key", key).withColumn(
        "range", F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * n_ranges))
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    offsets = ranges.select("source", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    plan = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        "o.source", "o.range", "offset", "source_size", "target")
    within = W.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    running = placed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = running.alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")))
    budget = F.floor("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - passes * F.col("source_size") - F.col("offset") - F.col("ahead")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return joined.select("doc_id", "d.source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n), "")


def mixed_documents(documents: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The rows of the mix, with the columns of ``documents``.

    A document is there once for each pass that takes it. At the end of a
    budget one document is cut after the last word taken. Repeated rows count
    as often as they occur; rows without a doc_id are told apart by their text.
    """
    key, words, cut = (free_name(documents, name) for name in ("key", "words_taken", "is_cut"))
    keyed = documents.withColumn(key, row_key())
    mix = mix_sources(keyed.select(F.col(key).alias("doc_id"), "source", "text"), weights).where("taken > 0")
    left = F.col("taken") - F.col("pass") * F.col("size")
    copies = mix.select("doc_id", "size", "taken", F.explode(F.sequence(
        F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)).alias("pass")).select(
        F.col("doc_id").alias(key), F.least("size", left).cast("int").alias(words), (left < F.col("size")).alias(cut))
    text = F.when(F.col(cut), first_words(F.col("text"), F.col(words))).otherwise(F.col("text"))
    kept = keyed.dropDuplicates([key]).join(copies, key).withColumn("text", text)
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.when(F.col(cut), F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(*documents.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents, with weights 5, 2, 1 in turn over the sources."""
    mixed = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")
