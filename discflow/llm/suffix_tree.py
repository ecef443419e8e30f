"""Language-model scores from a probabilistic suffix tree.

Symbols are the bytes of a text's lower-case words, set apart by blanks and
closed by an end mark. The tree keeps contexts of different lengths: a longer
one only if its next-symbol distribution diverges, over all its occurrences,
from the one of the shorter context. A text is scored by the longest kept context before
each symbol.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from discflow.llm.text import encode, hash_words
from discflow.session import ensure_checkpoint_dir

DEPTH = 6                  # longest context, in symbols
END = 10                   # a line feed, which no word holds
FREQUENT_WORDS = 1 << 17   # word counts sent to every task; others are joined
FREQUENT_GRAMS = 1 << 20   # likewise for scores of grams
NUMBERS_AT_ONCE = 1 << 21  # grams or words counted together
KEYS_HELD = 1 << 22        # different ones that a task holds before it hands them over
ROWS_AT_ONCE = 1 << 18     # counts handed over together
TEXTS_AT_ONCE = 128        # texts scored together, at most as many as seven bits can number
GRAM, WORD = 0, 1


def symbols(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' symbols in one array, the places to score, and each text's first.

    Before each text stand ``DEPTH`` end marks, so its first symbols have a context.
    """
    before = bytes([END]) * DEPTH
    parts = [before + b" ".join(words) + bytes([END]) for words in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) - DEPTH
    data = np.frombuffer(b"".join(parts), np.uint8)
    first = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(parts) + 1) * DEPTH, lengths)
    return data, places, first


def grams(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Context and symbol at each place as one number, the symbol in the low byte."""
    # Any eight bytes in a row are read as one number; those before the context are cut off.
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    packed = np.ndarray(len(data), ">i8", padded, strides=(1,))[places].astype(np.int64)
    return packed & ((1 << 8 * (DEPTH + 1)) - 1)


def word_keys(words: list[bytes]) -> np.ndarray:
    """Hash of each word in 63 bits, so that one is left free."""
    return hash_words(words).view(np.int64) >> 1


def starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    return np.flatnonzero(np.concatenate([np.ones(len(ordered[:1]), bool), ordered[1:] != ordered[:-1]]))


class Tally:
    """How often numbers occur.

    New ones wait in one block. When it is full it is sorted in place, and what
    it adds goes between the numbers known so far, so memory is bounded by the
    block and the different numbers, not by the text read.
    """

    def __init__(self) -> None:
        self.keys = self.times = np.zeros(0, np.int64)
        self.block, self.waiting = np.empty(NUMBERS_AT_ONCE, np.int64), 0

    def add(self, numbers: np.ndarray) -> None:
        while len(numbers):
            part = numbers[:len(self.block) - self.waiting]
            self.block[self.waiting:self.waiting + len(part)] = part
            self.waiting += len(part)
            numbers = numbers[len(part):]
            if self.waiting == len(self.block):
                self.merge()

    def merge(self) -> None:
        block, self.waiting = self.block[:self.waiting], 0
        block.sort()
        first = starts(block)
        keys, times = block[first], np.diff(first, append=len(block))
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        self.times[at[known]] += times[known]
        self.keys = np.insert(self.keys, at[~known], keys[~known])
        self.times = np.insert(self.times, at[~known], times[~known])

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All numbers in order and their times; the tally is empty again."""
        self.merge()
        keys, times = self.keys, self.times
        self.keys = self.times = np.zeros(0, np.int64)
        return keys, times


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The task's counts of grams and of hashed words, in parts of bounded size.

    ``n`` counts the texts to learn from, ``m`` all; words are only learned.
    While they are counted, the low bit tells whether to learn from the text.
    """
    tallies = {GRAM: Tally(), WORD: Tally()}

    def counts(least: int) -> Iterator[pd.DataFrame]:
        for kind, tally in tallies.items():
            if len(tally.keys) < least:
                continue
            marked, times = tally.take()
            first = starts(marked >> 1)
            for i in range(0, len(first), ROWS_AT_ONCE):
                at = first[i:i + ROWS_AT_ONCE]
                part = slice(at[0], first[i + ROWS_AT_ONCE] if i + ROWS_AT_ONCE < len(first) else None)
                n, m = (np.add.reduceat(x, at - at[0]) for x in (times[part] * (marked[part] & 1), times[part]))
                yield pd.DataFrame({"kind": kind, "key": marked[at] >> 1, "n": n, "m": m})

    for rows in batches:
        for i in range(0, len(rows), TEXTS_AT_ONCE):
            part = rows.iloc[i:i + TEXTS_AT_ONCE]
            learn = part["learn"].to_numpy(bool)
            texts = [encode(x).lower().split() for x in part["text"]]
            data, places, first = symbols(texts)
            tallies[GRAM].add(grams(data, places) << 1 | np.repeat(learn, np.diff(first, append=len(places))))
            tallies[WORD].add(word_keys([word for text in compress(texts, learn) for word in (*text, b"")]) << 1 | 1)
            yield from counts(KEYS_HELD)
    yield from counts(0)


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted number, 0 if it is not among the sorted keys, and whether it is.

    Both are quickest in order, when the searches stay in the processor's cache.
    """
    if not len(keys):
        return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    hit = keys[at] == wanted
    return np.where(hit, values[at], 0.0), hit


def add_up_grams(keys: np.ndarray, values: np.ndarray, found: np.ndarray,
                 lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum of each text's gram values, and its grams that are not among the keys.

    ``found`` has the grams of up to ``TEXTS_AT_ONCE`` texts one after another.
    A gram leaves seven bits free for its text's number, so sorting plain
    numbers brings equal grams together, and each is looked up once.
    """
    n = len(lengths)
    both = np.sort(found << 7 | np.repeat(np.arange(n), lengths))
    grams, text = both >> 7, both & 127
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    value, hit = find(keys, values, grams[first])
    times = np.diff(first, append=len(grams))
    missing = np.flatnonzero(np.repeat(~hit, times))
    owner = text[missing].astype(np.uint8)
    ends = np.cumsum(np.bincount(owner, minlength=n))
    return (np.bincount(text, np.repeat(value, times), n),
            np.split(grams[missing[np.argsort(owner, kind="stable")]], ends[:-1]))


def gram_scores(counted: DataFrame, least_bits: float = 20.0) -> DataFrame:
    """log10 probability of each gram's symbol after the longest kept context.

    ``counted`` has key, n (times in the training texts, 0 for grams that are
    only to be scored) and any further columns, which stay. A context is kept
    if coding its next symbols by its own distribution saves ``least_bits``
    over the shorter context's. Distributions are smoothed towards the shorter
    context's, by as many observations as there are different next symbols;
    the empty context's, which is always kept, towards an equal share for all
    256 bytes.

    The tree is one table per context length, each found from the one before.
    No join or window meets more than 256 rows of a key, one per next symbol.
    The tables grow with the corpus, so joins merge them and send none whole.
    """
    def shorter(symbols: int) -> Column:
        return F.col("key").bitwiseAND(F.lit((1 << 8 * symbols) - 1))

    levels = [counted]
    for depth in range(DEPTH, 0, -1):
        levels.insert(0, levels[0].groupBy(shorter(depth).alias("key")).agg(F.sum("n").alias("n")).checkpoint())
    same = W.partitionBy("context")
    even = F.lit(1 / 256)
    for depth, level in enumerate(levels):
        if depth:
            level = level.join(above.hint("merge"), shorter(depth) == F.col("up")).drop("up")
        else:
            level = level.withColumns({"parent": even, "inherited": even})
        level = level.withColumn("context", F.shiftright("key", 8)).withColumns(
            {"total": F.sum("n").over(same), "kinds": F.count_if(F.col("n") > 0).over(same)})
        level = level.withColumn("own", F.when(F.col("kinds") == 0, F.col("parent")).otherwise(
            (F.col("n") + F.col("kinds") * F.col("parent")) / (F.col("total") + F.col("kinds"))))
        saved = F.sum(F.col("n") * F.log2(F.col("own") / F.col("parent"))).over(same)
        kept = saved >= least_bits if depth else F.lit(True)
        level = level.withColumn("best", F.when(kept, F.col("own")).otherwise(F.col("inherited")))
        if depth < DEPTH:
            above = level.select(F.col("key").alias("up"), F.col("own").alias("parent"),
                                 F.col("best").alias("inherited")).checkpoint()
    return level.select(*counted.columns, F.log10("best").alias("score"))


def most_frequent(scored: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and scores of the grams that occur most often, at most ``most``, by key."""
    times = scored.groupBy(F.least("m", F.lit(1 << 16)).alias("m")).count().toPandas().sort_values("m", ascending=False)
    least = times["m"][times["count"].cumsum() <= most].min()
    top = scored.where(F.col("m") >= (int(least) if least == least else 1 << 62)).select(
        "key", F.col("score").cast("float")).toArrow()  # columns, never a million row objects
    keys, scores = top["key"].to_numpy(), top["score"].to_numpy()
    order = np.argsort(keys)
    return keys[order], scores[order]


def language_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score all documents by the suffix tree and by single-word counts.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 with one added to each count)
    and score (the tree's log10 probability). Null counts as an empty text,
    which has the end alone; repeated rows are scored one by one; without
    training texts every symbol has the same chance. Counts of the most
    frequent words and scores of the most frequent grams are at hand in every
    task, the others are joined.
    """
    texts = documents.select("text", F.lit(False).alias("learn")).union(training.select("text", F.lit(True)))
    return _scores(documents, texts)


def _scores(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """``language_scores`` from ``texts``: all texts to score or to learn from, the latter marked by ``learn``."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    # A task's counts hardly repeat a key. Dealt out by key first, they are added up after the
    # exchange only, and no task has to hold them in a second table before it.
    counted = (texts.select("text", "learn").mapInPandas(_count, "kind int, key long, n long, m long")
               .repartition("kind", "key").groupBy("kind", "key")
               .agg(F.sum("n").alias("n"), F.sum("m").alias("m")).checkpoint())
    gram_table = gram_scores(counted.where(F.col("kind") == GRAM).select("key", "n", "m")).checkpoint()
    grams_at_hand = spark.sparkContext.broadcast(most_frequent(gram_table, FREQUENT_GRAMS))
    words = counted.where(F.col("kind") == WORD).select("key", "n")
    n_train, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow().sort_by("key")
    frequent = spark.sparkContext.broadcast((top["key"].to_numpy(), top["n"].to_numpy()))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = frequent.value
        gram_keys, gram_values = grams_at_hand.value
        for rows in batches:
            for i in range(0, len(rows), TEXTS_AT_ONCE):
                part = rows.iloc[i:i + TEXTS_AT_ONCE]
                texts = [encode(x).lower().split() for x in part["text"]]
                n_tokens = np.array([len(text) + 1 for text in texts])
                start = np.cumsum(n_tokens) - n_tokens
                hashes, which = np.unique(word_keys([word for text in texts for word in (*text, b"")]),
                                          return_inverse=True)
                times, hit = find(keys, counts, hashes)
                logs, missing = np.log10(times + 1.0)[which], np.flatnonzero(~hit[which])
                data, places, first = symbols(texts)
                sums, rare_grams = add_up_grams(gram_keys, gram_values, grams(data, places),
                                                np.diff(first, append=len(places)))
                yield pd.DataFrame({
                    "row": part["row"], "doc_id": part["doc_id"], "n_tokens": n_tokens,
                    "known": np.add.reduceat(hit[which].astype(np.int64), start), "sum": np.add.reduceat(logs, start),
                    "rare": np.split(hashes[which[missing]], np.searchsorted(missing, start[1:])), "score": sums,
                    "rare_grams": rare_grams})

    scored = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        score, "row long, doc_id long, n_tokens long, known long, sum double, rare array<long>, score double, "
               "rare_grams array<long>").checkpoint()
    found = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
             .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra")))
    rest = (scored.select("row", F.explode("rare_grams").alias("key"))
            .join(gram_table.select("key", F.col("score").alias("value")), "key")
            .groupBy("row").agg(F.sum("value").alias("rest")))
    base = F.col("sum") + F.coalesce("extra", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(n_train + n_kinds + 1))
    return scored.drop("rare", "rare_grams").join(found, "row", "left").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them.

    Documents whose crc32 of the id leaves 2 when divided by 7 are held out.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = _scores(documents, documents.select("text", (~held_out).alias("learn")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
