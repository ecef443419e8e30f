"""Token counts of a byte-level BPE tokenizer without encoding every text.

A text's count is the sum of the counts of its pre-tokens. The lengths of the
most frequent pre-tokens are broadcast as a table of bounded size. Others are
encoded where they occur and remembered by the worker, so the pre-tokens of
the texts are never shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from discflow.llm.shared import share, shared

# The split of byte-level BPE vocabularies into pre-tokens, for common characters.
PRE_TOKEN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Elsewhere Python's classes of letters, digits and white space differ from the
# tokenizer's. Texts with such characters go to the tokenizer as a whole.
UNCOMMON = re.compile(
    r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u0344\u0370-\u0377\u037a-\u037f\u0384-\u0481"
    r"\u048a-\u052f\u2010-\u2027\u2030-\u205e\u20a0-\u20bf]")
TABLE_SIZE = 1 << 16
CACHE_SIZE = 1 << 20


def _frequent(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The task's most frequent pre-tokens; rare ones are let go on the way."""
    counts: Counter = Counter()
    for rows in batches:
        for text in rows["text"]:
            counts.update(PRE_TOKEN.findall(text or ""))
        if len(counts) > CACHE_SIZE:
            counts = Counter(dict(counts.most_common(TABLE_SIZE)))
    top = counts.most_common(TABLE_SIZE // 8)
    if top:
        yield pd.DataFrame({"piece": [x for x, _ in top], "n": [n for _, n in top]})


def frequent_pre_tokens(documents: DataFrame, size: int = TABLE_SIZE) -> list[str]:
    """The pre-tokens worth a place in the table, over all texts.

    Each task sends only a bounded summary. The choice affects speed alone.
    """
    rows = (documents.select("text").mapInPandas(_frequent, "piece string, n long")
            .groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size))
    return [row["piece"] for row in rows.select("piece").collect()]


class PieceCounter:
    """Counts tokens of texts by a fixed table, then a cache, then the tokenizer."""

    def __init__(self, definition: str, table: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.table = table
        self.known = dict(table)  # the table and the pieces met so far

    def encode(self, pieces: list[str]) -> list[int]:
        """Token counts of pre-tokens from the tokenizer.

        Those that begin with a blank can't merge with each other, so they are
        encoded as one text, whose tokens are then counted by pre-token.
        """
        spaced = [p for p in pieces if p[0] == " " and not p.isspace()]
        others = [p for p in pieces if p[0] != " " or p.isspace()]
        lengths = dict(zip(others, map(self.whole, others), strict=True))
        for i in range(0, len(spaced), 10_000):
            part = spaced[i:i + 10_000]
            words = self.tokenizer.encode("".join(part), add_special_tokens=False).word_ids
            lengths.update(zip(part, np.bincount(words, minlength=len(part)).tolist(), strict=True))
        return [lengths[p] for p in pieces]

    def whole(self, text: str) -> int:
        """Number of tokens of one text, straight from the tokenizer."""
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, texts: list[str]) -> list[int]:
        """Token counts of a batch of texts."""
        if len(self.known) > len(self.table) + CACHE_SIZE:
            self.known = dict(self.table)
        pieces = [None if UNCOMMON.search(x) or any(s in x for s in self.special)
                  else PRE_TOKEN.findall(x) for x in texts]
        missing = list(set().union(*filter(None, pieces)).difference(self.known))
        self.known.update(zip(missing, self.encode(missing), strict=True))
        return [self.whole(text) if found is None else sum(map(self.known.__getitem__, found))
                for text, found in zip(texts, pieces, strict=True)]


def read_small_file(path: str) -> bytes:
    """A tokenizer file, read once by the driver and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def token_counter(spark: SparkSession, documents: DataFrame, tokenizer_file: str,
                  table_size: int = TABLE_SIZE):
    """A UDF from a text column to its number of tokens; null counts as empty."""
    definition = read_small_file(tokenizer_file).decode()
    frequent = frequent_pre_tokens(documents, table_size)
    lengths = PieceCounter(definition, {}).encode(frequent)
    # A worker keeps the counter, and so its cache, from one task to the next.
    sent = share(spark, PieceCounter(definition, dict(zip(frequent, lengths, strict=True))))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        values = [x or "" for x in texts]
        counts: list[int] = []
        for i in range(0, len(values), 500):
            counts += shared(sent).count(values[i:i + 500])
        return pd.Series(counts, dtype="int64")

    return count


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    count = token_counter(spark, documents, path)
    text = F.coalesce("text", F.lit(""))
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                               count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
