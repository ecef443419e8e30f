"""How the sources of a language differ in their use of words.

Each source of a language is compared with every other source over all terms
(part ``pair``), and its most telling terms against the whole language are
ranked (part ``term``). The divergence of shares p and q is (p - q)^2 / q in
integers.

Ranking terms needs no sort of all terms. A term that occurs more often in the
source, less often in the language and comes earlier in byte order is always
ranked before. So each partition retains its skyband, the terms that fewer than
k others dominate in these three ways; the skybands are merged into one, and
only its terms are ranked by value.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
#: A task sends its counts off after so many bytes of text, and prunes so many rows at once.
BYTES_PER_COUNT = 1 << 25
ROWS_PER_SKYBAND = 1 << 19
LEVELS = 1024
#: Terms are runs of ASCII letters and non-ASCII characters, A-Z in lower case; the rest parts them.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source."""
    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = pa.array(list(found), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), terms,
                 pa.array(list(found.values()), pa.int64()),
                 pa.array([documents[lang, source][t] for t in found], pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        counts.clear()
        documents.clear()

    counts: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)
    size = 0
    for batch in batches:
        for group, text in zip(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True),
                               batch["text"], strict=True):
            terms = text.as_py().translate(FOLD).split()
            if terms:
                counts[group].update(terms)
                documents[group].update(set(terms))
                size += sum(map(len, terms))
            if size > BYTES_PER_COUNT:
                yield from flush()
                size = 0
    yield from flush()


def undominated(n: np.ndarray, lang_n: np.ndarray, k: int) -> np.ndarray:
    """Which rows, given in byte order, fewer than k earlier rows dominate by
    an ``n`` as high and a ``lang_n`` as low.

    A grid over the values counts the dominating rows of each cell. Beyond 1,024
    different values it rounds so that dominance is missed, never invented.
    """
    def grid(values: np.ndarray) -> tuple[int, list[int], list[int]]:
        levels = np.unique(values)
        levels = levels[np.unique(np.linspace(0, len(levels) - 1, LEVELS).astype(int))]
        return (len(levels), np.searchsorted(levels, values).tolist(),
                (np.searchsorted(levels, values, "right") - 1).tolist())

    rows, n_up, n_down = grid(n)
    columns, lang_up, lang_down = grid(lang_n)
    ahead = np.zeros((rows, columns), np.int32)
    stays = np.zeros(len(n), bool)
    for i in range(len(n)):
        if ahead[n_up[i], lang_down[i]] < k:
            stays[i] = True
            ahead[:n_down[i] + 1, lang_up[i]:] += 1
    return stays


def skyband(terms: DataFrame, k: int) -> DataFrame:
    """The rows of each partition that may be among the k first of their source."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > ROWS_PER_SKYBAND:
                yield from pruned(held)
                held = []
        yield from pruned(held)

    def pruned(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in ("lang", "source", "term")])
        table = table.combine_chunks()
        groups = table.select(["lang", "source"]).to_pandas()
        starts = np.flatnonzero((groups != groups.shift()).any(axis=1))
        n, lang_n = table["n"].to_numpy(), table["lang_n"].to_numpy()
        stays = [undominated(n[a:b], lang_n[a:b], k) for a, b in zip(starts, [*starts[1:], len(table)], strict=True)]
        yield from table.filter(pa.array(np.concatenate(stays))).to_batches()

    return terms.mapInArrow(prune, terms.schema)


def share(n: str, total: str) -> str:
    """SQL for 1 + floor(SCALE * (n + 1) / (total + terms)), exact for counts of any size."""
    return f"1 + (cast({SCALE} as decimal(10,0)) * ({n} + 1)) div nullif({total} + terms, 0)"


def divergence(p: str, q: str) -> str:
    """SQL for floor((p - q)^2 / q) in whole numbers."""
    return f"((({p}) - ({q})) * (({p}) - ({q}))) div ({q})"


def joint_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that two sources share add to the divergence of the pair,
    beyond what each source's terms add where the other source lacks them."""
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for batch in batches:
        lists = batch["sources"]
        term = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        sources, p, zero = lists.flatten().flatten()
        groups = pd.MultiIndex.from_arrays([batch["lang"].to_pandas().to_numpy()[term], sources.to_pandas()])
        code, names = groups.factorize()
        p, zero = p.to_numpy(), zero.to_numpy()
        pairs, values = [], []
        for step in range(1, int(np.bincount(term).max(initial=1))):
            a = np.flatnonzero(term[step:] == term[:-step])
            for i, j in ((a, a + step), (a + step, a)):
                added = apart(p[i], p[j]) - apart(p[i], zero[j]) - apart(zero[i], p[j]) + apart(zero[i], zero[j])
                found, place = np.unique(code[i] * len(names) + code[j], return_inverse=True)
                total = np.zeros(len(found), np.int64)
                np.add.at(total, place, added)
                pairs.append(found)
                values.append(total)
        if pairs:
            pair, names = np.concatenate(pairs), names.to_frame(index=False).to_numpy()
            one, other = names[pair // len(names)], names[pair % len(names)]
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "lang": one[:, 0], "source": one[:, 1], "other": other[:, 1], "value": np.concatenate(values)}),
                preserve_index=False)


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Rank, for each source of each language, the other sources by divergence
    and its ``top`` most telling terms.

    Terms count if at least ``min_documents`` documents of the language hold
    them. Null text, lang and source are read as empty. Each group of a language
    and a source is compared, with or without terms; without any term in the
    language all divergences are 0. Repeated rows count as often as they occur;
    an empty table gives an empty result. Returns lang, source, part, item,
    value and rank.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count_terms, "lang string, source string, term string, n long, documents long")
    by_term = W.partitionBy("lang", "term")
    # One exchange by term serves the sums per source, per language and the arrays below.
    terms = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
             .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
             .withColumns({"lang_n": F.sum("n").over(by_term), "lang_documents": F.sum("documents").over(by_term),
                           "first": F.col("source") == F.min("source").over(by_term)})
             .where(F.col("lang_documents") >= min_documents).drop("documents", "lang_documents").checkpoint())
    langs = terms.where("first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (texts.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left")
              .fillna(0, ["terms", "lang_total", "total"]).withColumn("zero", F.expr(share("0", "total"))).checkpoint())
    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_n", "zero", F.expr(share("n", "total")).alias("p"),
        F.expr(share("lang_n", "lang_total")).alias("q"))

    others = groups.select("lang", F.col("source").alias("other"), F.col("zero").alias("other_zero"))
    neither = groups.join(others, "lang").select(
        "lang", "source", "other", F.coalesce(F.expr(f"terms * ({divergence('zero', 'other_zero')})"), F.lit(0)).alias("value"))
    # Terms of one source with equal counts differ alike from a source that lacks them.
    alike = shares.groupBy("lang", "source", "zero", "p").agg(F.count("*").alias("m")).join(others, "lang")
    one_has = alike.select("lang", F.inline(F.array(
        F.struct("source", "other", F.expr(
            f"m * ({divergence('p', 'other_zero')} - {divergence('zero', 'other_zero')})").alias("value")),
        F.struct(F.col("other").alias("source"), F.col("source").alias("other"), F.expr(
            f"m * ({divergence('other_zero', 'p')} - {divergence('other_zero', 'zero')})").alias("value")))))
    both_have = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "zero")).alias("sources"))
                 .where(F.size("sources") > 1).mapInArrow(joint_terms, "lang string, source string, other string, value long"))
    pairs = (neither.union(one_has).union(both_have).where("source != other").groupBy("lang", "source", "other")
             .agg(F.sum("value").alias("value")).withColumnRenamed("other", "item"))

    telling = shares.where("p > q").select("lang", "source", "term", "n", "lang_n", "p", "q")
    slices = telling.transform(skyband, top).repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(8)))
    best = slices.transform(skyband, top).select(
        "lang", "source", F.col("term").alias("item"), F.expr(divergence("p", "q")).alias("value"))
    place = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(part: str, found: DataFrame) -> DataFrame:
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))

    return ranked("pair", pairs).union(ranked("term", best).where(F.col("rank") <= top))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
