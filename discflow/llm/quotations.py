"""Conversations from quoted mail: who answers whom, told by what is quoted.

A line's quote level is the number of ``>`` before its text. Runs of lines of
one level are passages. A quoted passage is looked up, by the hash of its
normalised text, among what messages say themselves, and the nearest level
found names the message that is answered. Everything runs as DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from discflow.session import ensure_checkpoint_dir

QUOTE = r"^(?:[ \t]*>)*"


def normalised(text: Column) -> Column:
    """Lower case, white space runs as one blank, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def passages(messages: DataFrame) -> DataFrame:
    """message_id, run, level, said and key of all passages, in reading order.

    ``key`` is the hash of the normalised passage. Blank lines belong to the
    passage before them, and passages without text are left out.
    """
    lines = messages.select("message_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line", "raw"))
    quote = F.regexp_extract("raw", QUOTE, 0)
    lines = lines.select("message_id", "line", F.length(F.regexp_replace(quote, "[^>]", "")).alias("level"),
                         F.regexp_replace("raw", QUOTE + " ?", "").alias("said"))
    reading = W.partitionBy("message_id").orderBy("line")
    starts = F.when(F.trim("said") == "", 0).when(
        F.col("level") != F.last(F.when(F.trim("said") != "", F.col("level")), True).over(
            reading.rowsBetween(W.unboundedPreceding, -1)), 1).otherwise(0)
    runs = lines.withColumn("starts", starts).withColumn("run", F.sum("starts").over(reading))
    ordered = F.array_sort(F.collect_list(F.struct("line", "said")))
    whole = runs.groupBy("message_id", "run").agg(
        F.max(F.when(F.trim("said") != "", F.col("level"))).alias("level"),
        F.array_join(F.transform(ordered, lambda x: x["said"]), "\n").alias("said"))
    return whole.where("level IS NOT NULL").withColumn("key", F.xxhash64(normalised(F.col("said"))))


def chains(found: DataFrame) -> DataFrame:
    """message_id, level and keys of all chains: passages that each quote one level more than the one before."""
    reading = W.partitionBy("message_id").orderBy("run")
    breaks = F.when(F.col("level") == F.lag("level").over(reading) + 1, 0).otherwise(1)
    parts = found.withColumn("breaks", breaks).withColumn("chain", F.sum("breaks").over(reading))
    return parts.groupBy("message_id", "chain").agg(
        F.min("level").alias("level"), F.array_sort(F.collect_list(F.struct("level", "key"))).alias("parts")).select(
        "message_id", "level", F.transform("parts", lambda x: x["key"]).alias("keys"))


def answered(found: DataFrame) -> DataFrame:
    """message_id and parent_id for messages whose quotes have a known source.

    The nearest quote level that was said before counts. Equal passages are told
    apart by all that is quoted below them: best is a message that quoted just
    that, then one that quoted more, then one with the same passage next below,
    then any that said the passage. Of several, the latest before the reply
    counts. It is looked up in the reply's range of message ids first, then among
    the maxima of the ranges before, so a common passage is not one task's work.
    """
    ranges = max(64, found.count() // 200_000)
    ranged = chains(found).repartitionByRange(ranges, "message_id").withColumn("range", F.spark_partition_id()).checkpoint()

    def part(start: Column | int, length: Column | int) -> Column:
        return F.xxhash64(F.slice("keys", start, length), F.lit(0))

    size = F.size("keys")
    said = ranged.where("level = 0").select("message_id", "range", F.explode(F.array_append(
        F.transform(F.sequence(F.lit(1), size), lambda n: part(1, n)), F.xxhash64("keys", F.lit(1)))).alias("key"))
    quoted = ranged.select("message_id", "range", "level", "keys", F.explode(F.sequence(F.lit(1), size)).alias("at")).where(
        "level + at > 1")
    left = size - F.col("at") + 1
    quoted = quoted.select("message_id", "range", (F.col("level") + F.col("at") - 1).alias("level"), F.posexplode(F.array(
        part(F.col("at"), 1), F.when(left > 2, part(F.col("at"), 2)), F.when(left > 1, part(F.col("at"), left)),
        F.xxhash64(F.slice("keys", F.col("at"), left), F.lit(1)))).alias("likeness", "key")).where("key IS NOT NULL")
    both = said.withColumn("source", F.col("message_id")).unionByName(quoted, allowMissingColumns=True)
    before = W.partitionBy("key", "range").orderBy("message_id", F.col("source").isNotNull())
    near = both.withColumn("near", F.max("source").over(before.rowsBetween(W.unboundedPreceding, W.currentRow)))
    earlier = W.partitionBy("key").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    far = both.groupBy("key", "range").agg(F.max("source").alias("last")).select(
        "key", "range", F.max("last").over(earlier).alias("far"))
    sources = near.where("source IS NULL").join(far, ["key", "range"]).withColumn(
        "parent_id", F.coalesce("near", "far")).where("parent_id IS NOT NULL")
    return sources.groupBy("message_id").agg(
        F.max(F.struct(-F.col("level"), "likeness", "parent_id"))["parent_id"].alias("parent_id"))


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """The messages without their quotes, each with its place in a conversation.

    ``messages`` has message_id, rising in the order of sending, and text.
    Returns conversation_id (its first message), depth (answers between), then
    parent_id, message_id and text; sorted by the first two and message_id,
    every answer follows what it answers. A message that quotes nothing known
    begins a conversation. Null or quote-only messages have an empty text.
    message_id must be unique and not null.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    found = passages(messages).checkpoint()
    parents = answered(found)
    # Each step doubles how far up a message sees, until all see the first one.
    seen = messages.select("message_id").join(parents, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth")).checkpoint()
    while True:
        above = seen.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        further = seen.join(above, "top").select(
            "message_id", "parent_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("next") != F.col("top")).alias("moved")).checkpoint()
        seen = further.drop("moved")
        if not further.where("moved").take(1):
            break
    own = found.where("level = 0").groupBy("message_id").agg(
        F.array_sort(F.collect_list(F.struct("run", "said"))).alias("said"))
    text = F.trim(F.array_join(F.transform("said", lambda x: x["said"]), "\n"))
    return seen.join(own, "message_id", "left").select(
        F.col("top").alias("conversation_id"), "depth", "parent_id", "message_id",
        F.coalesce(text, F.lit("")).alias("text"))
