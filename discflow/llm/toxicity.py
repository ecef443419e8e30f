"""Toxicity by a weighted lexicon, matched in one pass per text.

Texts and lexicon entries are folded alike: lower case, look-alike letters of
other scripts to Latin ones, and digits or signs inside words to the letters
they stand for. An Aho-Corasick automaton finds every entry and every
exception phrase. The score is the weight found per word of text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from discflow.llm.text import encode, shingles

# Letters of other scripts that look like the Latin letter after the colon.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e",
    "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
# Digits and signs written in place of a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
# Harmless phrases that hold a word often used as an insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "pond scum",
              "soap scum", "stupid mistake", "sore loser")

_FOLD = str.maketrans(LOOK_ALIKES)
_SWAP = str.maketrans(SUBSTITUTES)
# A word that holds both a letter and a substitute: plain numbers stay.
_DISGUISED = re.compile(r"(?<![\w@$])(?:[^\W\d_]+[0134578@$]|[0134578@$]+[^\W\d_])[\w@$]*")
_WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 13)


def fold(text: str | None) -> str:
    """The text as it is matched; null is empty."""
    folded = (text or "").lower().translate(_FOLD)
    return _DISGUISED.sub(lambda m: m[0].translate(_SWAP), folded)


def stems(text: str | None) -> set[str]:
    """Beginnings of the words of a folded text, whole words with a final blank."""
    found = set()
    for word in set(_WORD.findall(fold(text))):
        found.update(word[:k] for k in STEM_LENGTHS if k <= len(word))
        found.add(f"{word} ")
    return found


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each label that hold a stem; the empty stem is in all."""
    toxic, other = Counter(), Counter()
    for rows in batches:
        for text, label in zip(rows["text"], rows["label"], strict=True):
            (toxic if label == 1 else other).update(stems(text) | {""})
    names = list(toxic.keys() | other.keys())
    if names:
        yield pd.DataFrame({"stem": names, "toxic": [toxic[x] for x in names],
                            "other": [other[x] for x in names]})


@F.pandas_udf(T.LongType())
def smallest_shingle(texts: pd.Series) -> pd.Series:
    """Smallest hash of the text's five-word runs, mostly equal for near copies."""
    return pd.Series([int(found[0].astype("int64")) if len(found := shingles(x)) else 0 for x in texts])


def learn_lexicon(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                  max_entries: int = 5_000, least_documents: int = 5, least_share: float = 0.005,
                  least_weight: float = 2.5) -> dict[str, float]:
    """Word beginnings that mark toxic documents, with weights from 0 to 1.

    ``documents`` has doc_id and text, ``labels`` doc_id and label (0 or 1). At
    most ``max_rows`` labelled documents are read, those with the smallest hash
    of their id. Near copies count once, or all words of a copied toxic text
    would seem toxic. An entry is in ``least_documents`` toxic texts and in
    ``least_share`` of them at least, and its weight follows the log-odds
    between both labels. Without labels of both kinds the lexicon is empty.
    """
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "label")
    texts = documents.select("doc_id", "text").join(sample, "doc_id").select("text", "label")
    single = texts.withColumn("copy", smallest_shingle("text")).dropDuplicates(["label", "copy"])
    counted = (single.select("text", "label")
               .mapInPandas(_count_stems, "stem string, toxic long, other long")
               .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where(F.col("toxic") >= least_documents))
    # The empty stem, in every document, sorts first.
    rows = counted.orderBy(F.desc(F.col("stem") == ""), F.desc(
        (F.col("toxic") + 0.5) / (F.col("other") + 0.5)), "stem").limit(max_entries).collect()
    if not rows or not rows[0]["other"]:
        return {}
    n_toxic, n_other = rows[0]["toxic"], rows[0]["other"]
    odds = {row["stem"]: (row["toxic"], math.log(
        (row["toxic"] + 0.5) * (n_other + 1) / ((row["other"] + 0.5) * (n_toxic + 1)))) for row in rows[1:]}
    return general_stems({stem: (n, weight) for stem, (n, weight) in odds.items()
                          if weight >= least_weight and n >= least_share * n_toxic}, least_weight)


def general_stems(found: dict[str, tuple[int, float]], least_weight: float) -> dict[str, float]:
    """Keep a stem if no longer one covers the same documents, and drop longer
    stems that a kept one already finds."""
    closed = {stem: value for stem, value in found.items()
              if not any(other.startswith(stem) and other != stem and n >= 0.98 * value[0]
                         for other, (n, _) in found.items())}
    kept: dict[str, float] = {}
    for stem in sorted(closed, key=lambda s: (len(s), s)):
        if not any(stem.startswith(short) for short in kept):
            kept[stem] = min(1.0, closed[stem][1] / (2 * least_weight))
    return kept


class Matcher:
    """Aho-Corasick automaton over lexicon entries and exception phrases."""

    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS):
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            self.automaton.add_word(f" {entry}", (len(entry), weight))
        for phrase in exceptions:
            self.automaton.add_word(f" {fold(phrase)} ", (len(phrase) + 1, 0.0))
        self.automaton.make_automaton()

    def found(self, text: str | None) -> float:
        """Weight of all entries in the text outside exception phrases."""
        if not text:
            return 0.0
        spaced = f" {' '.join(_WORD.findall(fold(text)))} "
        hits = [(end - length + 1, end, weight) for end, (length, weight) in self.automaton.iter(spaced)]
        harmless = [(start, end) for start, end, weight in hits if not weight]
        return sum(weight for start, end, weight in hits
                   if weight and not any(a <= start and end <= b for a, b in harmless))


def toxicity(lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS,
             half: float = 0.004, short: int = 10):
    """A UDF from a text column to a score from 0 (no entry found) to 1.

    ``half`` is the weight per word that scores 0.5, and ``short`` words are
    added to every text, so one entry in a very short text isn't all of it.
    Null and empty texts score 0.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(lexicon, exceptions)
        for texts in batches:
            weight = np.array([matcher.found(x) for x in texts], float)
            words = np.array([len(encode(x).split()) for x in texts], float)
            density = weight / (words + short)
            yield pd.Series(density / (density + half))

    return score


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels to learn from: ids whose crc32 doesn't leave 2 when divided by 4."""
    return (labels.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
            .select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning the lexicon from three quarters of the ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = training_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    score = toxicity(learn_lexicon(documents, labels))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below the threshold, columns unchanged."""
    score = toxicity(learn_lexicon(documents, training_labels(labels)))
    return documents.where(score(F.col("text")) < threshold)
