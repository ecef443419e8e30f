"""Exact copies of texts, found by merging sorted runs of digests in a tree.

Every task sorts the digests of its documents into a run that holds each digest
once, with the best document and the number of copies. Runs then meet in
rounds: a round takes some more bits of a run's address from the digests, so
every partition swaps parts with a few partners and merges what it gets. After
the last round each digest lies in one place. A text copied a million times
sends one entry per run, never a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discflow.llm.text import WORD_SPACE

ROWS_PER_RUN = 1 << 16
BITS_PER_ROUND = 4
RUN = "digest binary, length int, doc_id long, row long, copies long, run int"


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sorted run of all that a partition holds.

    Of entries with the same whole digest, the one with the longest text stays,
    then the smallest doc_id (null last), then the first row.
    """
    parts = list(batches)
    if not sum(len(part) for part in parts):
        return
    entries = pa.Table.from_batches(parts).combine_chunks().sort_by([
        ("digest", "ascending"), ("length", "descending"), ("doc_id", "ascending"), ("row", "ascending")])
    digests = entries["digest"]
    new = np.ones(len(entries), bool)
    new[1:] = pc.not_equal(digests.slice(1), digests.slice(0, len(digests) - 1)).to_numpy()
    first = np.flatnonzero(new)
    copies = np.add.reduceat(entries["copies"].to_numpy(), first)
    best = entries.take(first)
    yield from best.set_column(best.schema.get_field_index("copies"), "copies", pa.array(copies)).to_batches()


def merge_tree(runs: DataFrame, rounds: int, bits: int = BITS_PER_ROUND) -> DataFrame:
    """Merge runs until every digest is in one run, ``2 ** bits`` partners at a time."""
    size = 1 << bits * rounds
    home = F.pmod(F.xxhash64("digest"), F.lit(size)).cast("int")
    for i in range(rounds):
        part = (size - 1) & (((1 << bits) - 1) << bits * i)
        meeting = (F.pmod("run", F.lit(size)).bitwiseAND(F.lit(size - 1 - part))
                   .bitwiseOR(home.bitwiseAND(F.lit(part))))
        runs = (runs.withColumn("run", meeting).repartitionById(size, "run")
                .mapInArrow(merge_runs, RUN))
    return runs


def exact_copies(documents: DataFrame, rows_per_run: int = ROWS_PER_RUN) -> DataFrame:
    """Say for every row which document stands for all with its text.

    Texts are equal if nothing differs but blanks and the ASCII controls 9 to
    13. The longest original stays, then the smallest doc_id, null last; of
    repeated rows one stays. Null counts as the empty text, and all texts
    without a word are equal. Returns doc_id, keep_id, group_size, kept and
    text_sha256 for every row; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.unhex(F.sha2(F.translate(text, WORD_SPACE, "").cast("binary"), 256)).alias("digest"),
        F.char_length(text).alias("length"), F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"), F.lit(1).cast("long").alias("copies"),
        F.spark_partition_id().alias("run")).checkpoint()
    runs = rows.mapInArrow(merge_runs, RUN)
    n_rows, rounds = rows.count(), 1
    while rows_per_run << BITS_PER_ROUND * rounds < n_rows:
        rounds += 1
    merged = merge_tree(runs, rounds).select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("copies").alias("group_size"))
    # Back down: each run learns of its digests once, then its rows learn it from
    # the run, so the rows of a text with many copies stay spread over the runs.
    known = runs.select("run", "digest").join(merged, "digest")
    return rows.join(known, ["run", "digest"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
