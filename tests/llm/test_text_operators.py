"""Text operators against plain computations on small made-up tables."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from discflow.llm import mixing, near_duplicates, pieces, quotations, rules, suffix_tree, token_counts, toxicity
from discflow.llm.bit_sliced import top_inner_products
from discflow.llm.boosting import fit_trees

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, c string, size long"


def words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


# Made up for the tests: nulls, empty and odd texts, copies, near copies, repeats.
TEXTS = [None, "", " \n\t ", "one", words(0, 40), words(0, 40), words(0, 40) + " end", words(2, 40),
         "It's  a\n\n long\ttext, 123 <|endoftext|> é 你好 ²", "Same line\nSame line\nother", "a b c d e f a b c d e f",
         "### *** $$$ x y z", words(500, 3000), "x" * 20_000, "▁ mark", "YOU ARE LOUD " * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0, "extra", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = (text or "").encode().lower().split()
    k = min(5, len(found))
    return {tuple(found[i:i + k]) for i in range(len(found) - k + 1)} if found else set()


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == group[r.doc_id]) for r in got)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.keep_one_of_each(docs).columns == docs.columns


def test_rarest_elements_find_pairs_in_a_group_of_edits(spark):
    base = [f"v{i}" for i in range(200)]
    texts = [" ".join(w if (j + 7 * i) % (40 + i) else f"e{i}x{j}" for j, w in enumerate(base)) for i in range(60)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sets = [shingles(t) for t in texts]
    group = list(range(60))
    for _ in range(10):
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))


def test_token_counts_equal_the_tokenizer(spark, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = docs.select("doc_id", token_counts.token_counter(spark, docs, path, 8)("text").alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {
        i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert empty.select(token_counts.token_counter(spark, empty, path)("text")).count() == 0


def test_pieces_equal_the_library_and_decode(spark, docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in pieces.encoded_documents(docs).collect()}
    assert {i: list(r.piece_ids) for i, r in got.items()} == {i: library.encode(t or "") for i, t in enumerate(TEXTS)}
    assert [i for i, r in got.items() if not r.round_trip] == [TEXTS.index("▁ mark")]
    decode = pieces.piece_decoder(pieces.load_pieces(spark, path))
    ids = spark.createDataFrame([(library.encode(TEXTS[8]),), (None,)], "ids array<int>")
    assert [r[0] for r in ids.select(decode("ids")).collect()] == [TEXTS[8], ""]
    assert pieces.encoded_documents(empty).count() == 0


def test_rule_ledger_and_ablations(docs, empty):
    rows = rules.ledger(docs)
    got = {r.doc_id: r for r in rows.collect()}
    assert (got[10].n_words, got[10].n_repeat_words, got[9].n_dup_lines, got[11].n_symbols) == (12, 12, 1, 9)
    assert got[0].failed_bits == rules.BITS["few_words"] and got[4].failed_bits == 0
    alone = {r.rule: (r.n_failed, r.n_failed_alone) for r in rules.ablations(rows, rules.WEB_POLICY).collect()}
    for rule, bit in rules.BITS.items():
        bits = [r.failed_bits for r in got.values()]
        assert alone[rule] == (sum(b & bit > 0 for b in bits), sum(b == bit for b in bits))
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.failed_bits}
    assert rules.ledger(empty).count() == 0


def test_toxic_words_are_learned_and_disguises_seen_through(spark, empty):
    # Made up for the test: "grobble" marks the toxic texts.
    rows = [(i, f"{words(i * 50, 30)} {'grobble' if i % 2 else 'fine'} {words(i * 70, 5)}", i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    lexicon = toxicity.learn_lexicon(table.select("doc_id", "text"), table.select("doc_id", "label"))
    assert len(lexicon) == 1 and "grobble".startswith(next(iter(lexicon)).strip())
    matcher = toxicity.Matcher({"grobble": 1.0}, exceptions=("grobble fish",))
    found = [matcher.found(x) for x in ("gr0bbl3!", "grоbble", "a grobble fish", "ungrobble", "400 557", None, "")]
    assert found == [1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert toxicity.learn_lexicon(empty, table.select("doc_id", "label")) == {}


def test_mix_meets_every_target(docs, empty):
    got = mixing.mix_sources(docs, n_ranges=4).collect()
    sizes = {i: len((t or "").split()) for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r["size"] for r in got} == sizes
    per_source = Counter()
    for r in got:
        assert r.taken <= 3 * r["size"]
        per_source[r.source] += r.taken
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert per_source == {s: math.floor(t) for s, t in targets.items()}
    again = mixing.mix_sources(docs.repartition(3), n_ranges=4)
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in got)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    total = mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert abs(total - sum(sizes.values())) <= len(targets)
    assert mixing.mix_sources(empty).count() == 0


def test_language_scores(docs, empty):
    got = {r.doc_id: r for r in suffix_tree.language_scores(docs, docs).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(TEXTS)}
    counts = Counter(w for found in tokens.values() for w in found)
    total = sum(counts.values())
    for i, found in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == len(found) == got[i].n_tokens
        assert got[i].train_tokens == total and got[i].score < 0
    assert suffix_tree.language_scores(empty, empty).count() == 0
    untrained = suffix_tree.language_scores(docs.where("doc_id = 3"), empty).first()
    assert untrained.score == pytest.approx(4 * math.log10(1 / 256), rel=1e-5) and untrained.n_known == 0


def plain_tree_scores(training: list[str], asked: list[str | None], least_bits: float = 20.0) -> list[float]:
    """Scores by the longest kept context, from plain dictionaries of next symbols."""
    depth = suffix_tree.DEPTH

    def padded(text: str | None) -> bytes:
        return b"\n" * depth + b" ".join((text or "").encode().lower().split()) + b"\n"

    following: dict[bytes, Counter] = {}
    for text, times in Counter(map(padded, training)).items():
        for i in range(depth, len(text)):
            for back in range(depth + 1):
                following.setdefault(text[i - back:i], Counter())[text[i]] += times

    @cache
    def own(context: bytes | None, symbol: int) -> float:
        if context is None:
            return 1 / 256
        seen = following.get(context, {})
        parent = own(context[1:] if context else None, symbol)
        return (seen.get(symbol, 0) + len(seen) * parent) / (sum(seen.values()) + len(seen)) if seen else parent

    @cache
    def kept(context: bytes) -> bool:
        return not context or sum(n * math.log2(own(context, s) / own(context[1:], s))
                                  for s, n in following.get(context, {}).items()) >= least_bits

    def score(text: bytes) -> float:
        return sum(math.log10(own(next(text[i - b:i] for b in range(depth, -1, -1) if kept(text[i - b:i])), text[i]))
                   for i in range(depth, len(text)))

    return [score(padded(text)) for text in asked]


def test_counts_are_handed_over_in_small_parts(monkeypatch):
    rows = pd.DataFrame({"text": ["the disc flies far", "a disc falls", None], "learn": [True, False, True]})
    whole = pd.concat(suffix_tree._count(iter([rows])))
    monkeypatch.setattr(suffix_tree, "ROWS_AT_ONCE", 5)
    parts = list(suffix_tree._count(iter([rows])))
    assert max(map(len, parts)) == 5
    assert pd.concat(parts).to_numpy().tolist() == whole.to_numpy().tolist()


def test_counts_are_right_however_often_they_are_merged(monkeypatch):
    rng = np.random.default_rng(8)
    texts = [" ".join("abé"[i] * (i + 1) for i in rng.integers(0, 3, rng.integers(0, 30))) for _ in range(300)]
    learn = rng.random(300) < 0.7
    want = Counter()
    for text, learned in zip(texts, learn.tolist(), strict=True):
        found, before = text.encode().split(), b"\n" * suffix_tree.DEPTH
        data = before + b" ".join(found) + b"\n"
        for i in range(len(before), len(data)):
            key = suffix_tree.GRAM, int.from_bytes(data[i - len(before):i + 1])
            want.update({(*key, "m"): 1, (*key, "n"): int(learned)})
        for key in suffix_tree.word_keys([*found, b""]).tolist() if learned else ():
            want.update({(suffix_tree.WORD, key, "m"): 1, (suffix_tree.WORD, key, "n"): 1})
    rows = pd.DataFrame({"text": texts, "learn": learn})
    for at_once, held in ((1 << 16, 1 << 16), (100, 1 << 16), (100, 50)):
        monkeypatch.setattr(suffix_tree, "NUMBERS_AT_ONCE", at_once)
        monkeypatch.setattr(suffix_tree, "KEYS_HELD", held)
        got = Counter()
        for part in suffix_tree._count(iter([rows[:140], rows[140:140], rows[140:]])):
            for row in part.itertuples():
                got.update({(row.kind, row.key, "n"): row.n, (row.kind, row.key, "m"): row.m})
        assert got == want


def test_counting_takes_little_memory():
    # Made up for the test: different words, so that nearly every gram is new.
    rng = np.random.default_rng(9)
    texts = [" ".join(map(str, rng.integers(0, 1 << 40, 300))) for _ in range(2000)]
    rows = pd.DataFrame({"text": texts, "learn": True})
    tracemalloc.start()
    try:
        total = sum(int(part["m"].sum()) for part in suffix_tree._count(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
    assert total == sum(len(text) + 1 for text in texts) + 301 * len(texts)
    assert peak < 350


def test_grams_of_many_texts_are_looked_up_once(monkeypatch):
    rng = np.random.default_rng(4)
    texts = [[bytes(rng.choice([97, 98, 200, 255], rng.integers(1, 5)).tolist()) for _ in range(rng.integers(0, 9))]
             for _ in range(suffix_tree.TEXTS_AT_ONCE)]
    data, places, first = suffix_tree.symbols(texts)
    found = suffix_tree.grams(data, places)
    assert found.tolist() == [int.from_bytes(data[i - suffix_tree.DEPTH:i + 1].tobytes()) for i in places]
    keys = np.unique(found)[::2]
    values = rng.normal(size=len(keys)).astype(np.float32)
    known, asked, find = dict(zip(keys.tolist(), values.tolist(), strict=True)), [], suffix_tree.find
    monkeypatch.setattr(suffix_tree, "find", lambda k, v, wanted: asked.extend(wanted.tolist()) or find(k, v, wanted))
    sums, missing = suffix_tree.add_up_grams(keys, values, found, np.diff(first, append=len(places)))
    assert asked == sorted(set(found.tolist()))
    for mine, total, rest in zip(np.split(found, first[1:]), sums, missing, strict=True):
        assert total == pytest.approx(sum(known.get(g, 0.0) for g in mine.tolist()))
        assert rest.tolist() == sorted(g for g in mine.tolist() if g not in known)


def test_next_symbols_sum_to_one(spark):
    data, places, _ = suffix_tree.symbols([b"the cat sat on the mat".split()] * 9)
    keys, n = np.unique(suffix_tree.grams(data, places), return_counts=True)
    seen = dict(zip(keys.tolist(), n.tolist(), strict=True))
    rows = [(c << 8 | s, seen.get(c << 8 | s, 0)) for c in {k >> 8 for k in seen} for s in range(256)]
    scored = suffix_tree.gram_scores(spark.createDataFrame(rows, "key long, n long"))
    sums = scored.groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(F.lit(10.0), "score")).alias("s")).collect()
    assert len(sums) > 1 and [r.s for r in sums] == pytest.approx([1.0] * len(sums))


def test_rare_contexts_count_however_large_the_corpus(spark, monkeypatch):
    # Made up for the test: "qzjx" is a tiny share of the text, and always followed by "k".
    common = " ".join(["the cat sat on the mat"] * 2000)
    texts = [common] * 120 + ["qzjxk " * 40]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = ["qzjxk", "the cat qzjxk", "new ~ text", None]
    documents = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    want = plain_tree_scores(texts, asked)
    for at_hand in (1 << 21, 5):
        monkeypatch.setattr(suffix_tree, "FREQUENT_GRAMS", at_hand)
        got = {r.doc_id: r.score for r in suffix_tree.language_scores(documents, training).collect()}
        assert [got[i] for i in range(len(asked))] == pytest.approx(list(want), rel=1e-4)


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in rng.normal(size=6)] for _ in range(150)]
    vectors[7] = vectors[8] = vectors[9] = vectors[0]
    rows = [*enumerate(vectors), (200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6),
            (203, [float("inf")] * 6), (204, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_inner_products(table, table.where("vec_id % 50 = 0"), 5).collect()
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    for query in (0, 50, 100):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(150), -scores)) if i != query][:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == [
            (i, scores[i]) for i in best]
    assert {r.query_id for r in got} == {0, 50, 100}


def test_boosted_trees_learn_and_take_one_label():
    rng = np.random.default_rng(3)
    x = rng.uniform(size=(2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:1500], y[:1500])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.97
    assert fit_trees(x, np.ones(2000)).score(x).min() > 0.99
    assert len(fit_trees(x[:0], y[:0]).score(x[:0])) == 0


def test_conversations_from_quotes(spark):
    # Mail made up for the test.
    rows = [(1, "Shall we meet?"), (2, "Yes, at noon.\n> Shall we meet?"), (3, "Fine\n> yes,  at noon.\n>> Shall we meet?"),
            (4, "No.\n> Shall we meet?"), (5, "Unrelated\n> never said"), (6, None), (7, "> Shall we meet?")]
    got = {r.message_id: r for r in quotations.conversations_from_quotes(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [(got[i].conversation_id, got[i].depth, got[i].parent_id) for i in range(1, 8)] == [
        (1, 0, None), (1, 1, 1), (1, 2, 2), (1, 1, 1), (5, 0, None), (6, 0, None), (1, 1, 1)]
    assert [got[i].text for i in (2, 3, 5, 6, 7)] == ["Yes, at noon.", "Fine", "Unrelated", "", ""]


def test_conversations_with_the_same_opening_stay_apart(spark):
    # Mail made up for the test: 300 conversations open alike, and every third goes on alike.
    rows, want = [], {}
    for c in range(0, 3000, 10):
        answer = "Hello" if c % 30 == 0 else f"Hello {c}"
        rows += [(c, "Hi"), (c + 1, f"{answer}\n> Hi"), (c + 2, f"Bye\n> {answer}\n>> Hi"),
                 (c + 3, f"Hi\n> Bye\n>> {answer}\n>>> Hi"), (c + 4, f"End\n> Hi\n>> Bye\n>>> {answer}")]
        want |= {c + i: (c, i) for i in range(5)}
    got = quotations.conversations_from_quotes(spark.createDataFrame(rows, "message_id long, text string"))
    assert {r.message_id: (r.conversation_id, r.depth) for r in got.collect()} == want


def test_stages_keep_rows_without_id_and_one_of_repeated_rows(spark):
    rows = [(1, words(0, 40), "s"), (1, words(0, 40), "s"), (None, words(100, 40), "s"), (None, words(200, 40), "s"),
            (2, words(2, 40), "t")]
    docs = spark.createDataFrame([(i, t, s, 7) for i, t, s in rows], "doc_id long, text string, source string, key int")
    kept = near_duplicates.keep_one_of_each(docs)
    assert sorted(r.text for r in kept.collect())[1:] == [words(100, 40), words(200, 40)] and kept.columns == docs.columns
    mixed = mixing.mixed_documents(docs.where("source = 's'"))
    assert sorted(r.text for r in mixed.collect()) == sorted(t for _, t, s in rows if s == "s")
