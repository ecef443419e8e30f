"""Quality classifier: histogram gradient-boosted trees over text counts.

Features are binned once, trees are grown level by level from gradient
histograms, and the fitted trees are flattened into arrays, so a batch of
documents walks all trees with a few numpy steps per level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from discflow.llm.statistics import COUNTS, counts_of
from discflow.session import ensure_checkpoint_dir

TRAINING_ROWS = 50_000


def features(counts: pd.DataFrame) -> np.ndarray:
    """Length-free shares of a text's counts, and its length in log scale."""
    c = {name: counts[name].to_numpy(float) for name in COUNTS}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    lines = np.maximum(c["n_lines"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words,
        c["n_upper"] / chars, c["n_lower"] / chars, c["n_digits"] / chars, c["n_marks"] / chars,
        c["n_stops"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        c["n_distinct_words"] / words, c["n_capital_words"] / words, c["n_echo_words"] / words,
        np.log1p(c["n_words"] / lines), np.log1p(c["longest_word"]), np.log1p(c["longest_line"]),
    ])


@dataclass
class FlatTrees:
    """Complete binary trees of one depth: node i has children 2i+1 and 2i+2."""

    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes): larger values go right
    leaf: np.ndarray       # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        margin = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            margin += leaf[node - inner]
        return 1 / (1 + np.exp(-margin))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
              rate: float = 0.2, ridge: float = 1.0, least: float = 5.0) -> FlatTrees:
    """Boost logistic loss. ``least`` is the smallest curvature of a child.

    With no rows, or one label only, the trees are flat and every row gets the
    smoothed share of label 1.
    """
    n, width = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    out = FlatTrees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf),
                    np.zeros((trees, inner + 1)), start)
    if n == 0 or y.min() == y.max():
        return out
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)])
    cells = binned + bins * np.arange(width)
    margin = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(n, int)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            shape = (count, width, bins)
            size = count * width * bins
            g = np.bincount(at, np.repeat(gradient, width), size).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(curvature, width), size).reshape(shape).cumsum(2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge)
            gain[(h < least) | (h_all - h < least)] = -np.inf
            gain -= g_all ** 2 / (h_all + ridge)
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-9):
                column, cut = divmod(int(best[k]), bins)
                out.feature[t, first + k] = column
                out.threshold[t, first + k] = cuts[column][cut]
            node = 2 * node + 1 + (x[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        g = np.bincount(leaf, gradient, inner + 1)
        h = np.bincount(leaf, curvature, inner + 1)
        out.leaf[t] = rate * g / (h + ridge)
        margin += out.leaf[t][leaf]
    return out


def fit_classifier(counts: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> FlatTrees:
    """Fit on labelled documents: counts (doc_id, counts...), labels (doc_id, label).

    At most ``max_rows`` labelled documents are used, those with the smallest
    hash of their id, so a rerun sees the same rows. Null labels are skipped.
    """
    known = labels.where("doc_id IS NOT NULL AND label IN (0, 1)").dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = counts.join(sample, "doc_id").select("label", *COUNTS).toPandas()
    return fit_trees(features(rows), rows["label"].to_numpy(float))


def score_with(model: FlatTrees):
    """A vectorised UDF from the columns of ``COUNTS`` to the score."""
    @F.pandas_udf("double")
    def score(counts: pd.DataFrame) -> pd.Series:
        return pd.Series(model.score(features(counts)))

    return score(F.struct(*COUNTS))


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document for quality, learning from three quarters of the ids.

    Documents whose crc32 of the id leaves 2 when divided by 4 are held out.
    The texts are read once: their counts are checkpointed, then used for both
    the fit and the scores. Null and empty texts have all counts 0.
    """
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = (documents.select("doc_id", counts_of(F.col("text")).alias("c"))
              .select("doc_id", "c.*").checkpoint())
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
              .select("doc_id", F.col("quality").alias("label")))
    model = fit_classifier(counts, labels)
    scored = counts.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                           score_with(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
