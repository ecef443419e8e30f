"""Exact copies, source divergence and hard negatives against plain loops.

All rows are made up for the tests: nulls, empty and odd texts, copies, ties,
repeated rows and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from discflow.llm import exact_copies, source_terms
from discflow.llm.hard_negatives import ROWS_PER_LEAF, Piece, hard_negatives

DOCS = "doc_id long, text string, lang string, source string, digest string, n long, kept boolean"


def documents(spark, texts):
    rows = [(i, t, lang, source, "x", 1, True) for i, t, lang, source in texts]
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies_match_a_sort(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a b", "ab", "a  b ", "A b", "a b", "x" * 50_000, *["hot text"] * 200]
    rows = [(i, rng.choice(texts) if i >= len(texts) else texts[i], "en", "s") for i in range(600)]
    rows.append((None, "ab", "en", "s"))
    found = exact_copies.exact_copies(documents(spark, rows).repartition(7), rows_per_run=4).collect()
    assert len(found) == len(rows)
    groups: dict[str, list] = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    want = {hashlib.sha256(t.encode()).hexdigest(): (min(g)[2], len(g)) for t, g in groups.items()}
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in found} == {(h, *kept) for h, kept in want.items()}
    assert sorted(r.doc_id for r in found if r.kept) == sorted(kept for kept, _ in want.values())
    assert {(r.doc_id, r.text_sha256) for r in found} == {
        (i, hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for *_, i in g}


def test_one_of_repeated_rows_stays(spark):
    rows = [(5, "same", "en", "s")] * 3 + [(5, "other", "en", "s")]
    found = exact_copies.exact_copies(documents(spark, rows)).collect()
    assert sorted((r.group_size, r.kept) for r in found) == [(1, True), (3, False), (3, False), (3, True)]
    assert exact_copies.exact_copies(documents(spark, [])).count() == 0


def compared(rows, top):
    """All divergences by the formula, over dense counts."""
    counts, seen, groups = Counter(), Counter(), set()
    lower = {i: i + 32 for i in range(65, 91)}
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts.update((lang, source, t) for t in terms)
        seen.update((lang, t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        terms = sorted((t for (g, t), n in seen.items() if g == lang and n >= 3), key=str.encode)
        sources = [s for g, s in groups if g == lang]

        def shares(n, terms=terms):
            return [1 + 10 ** 9 * (x + 1) // (sum(n) + len(terms)) for x in n]

        n = {s: [counts[lang, s, t] for t in terms] for s in sources}
        p, q = {s: shares(n[s]) for s in sources}, shares([sum(x) for x in zip(*n.values(), strict=True)])
        for s in sources:
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p[s], p[o], strict=True)), o.encode()) for o in sources if o != s]
            best = [(-((a - b) ** 2 // b), t.encode()) for a, b, c, t in zip(p[s], q, n[s], terms, strict=True) if c and a > b]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("top", [3, 200])
def test_source_divergence_matches_the_formula(spark, top):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abcdefghijkl" for b in "éxyzÄ你"] + ["Word", "word", "it's", "x1y"]
    rows = [(i, " ".join(rng.choices(vocabulary, [1 / (j + 1) for j in range(len(vocabulary))], k=30)),
             rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "", None, "é"])) for i in range(150)]
    rows += [(900, None, "fr", "s1"), (901, "", "fr", "s2"), (902, "once only", "es", None), *[(903, "word word", "en", "s9")] * 3]
    found = source_terms.source_divergence(documents(spark, rows), top=top).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == compared(rows, top)
    assert source_terms.source_divergence(documents(spark, [])).count() == 0


def test_skyband_keeps_the_first_rows_of_every_value(monkeypatch):
    monkeypatch.setattr(source_terms, "LEVELS", 8)
    rng = np.random.default_rng(1)
    n = rng.integers(1, 60, 3000)
    total = n + rng.integers(0, 90, 3000)
    ahead = np.array([((n[:i] >= n[i]) & (total[:i] <= total[i])).sum() for i in range(len(n))])
    stays = source_terms.undominated(n, total, 5)
    assert stays[ahead < 5].all() and not stays.all()
    monkeypatch.setattr(source_terms, "LEVELS", 1024)
    assert (source_terms.undominated(n, total, 5) == (ahead < 5)).all()


def mined(rows, is_anchor, n_positives, n_negatives):
    whole = sorted({(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
                    if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)})
    out = set()
    for i, label, v in filter(is_anchor, whole):
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, other, w in whole if j != i)
        for best, p, _ in [r for r in scored if r[2] == label][:n_positives]:
            fits = [r for r in scored if r[2] != label and 30 * -best <= 100 * -r[0] <= 90 * -best]
            out |= {(i, p, rank + 1, j, -best, -s) for rank, (s, j, _) in enumerate(fits[:n_negatives])}
    return out


def test_hard_negatives_match_all_products(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    rows = [(i, i % 3, [round(float(x), 1) for x in centres[i % 12] + rng.normal(size=6) * 0.3]) for i in range(1500)]
    rows += [(2000 + i, i % 2, [1.0, 1.0, 0.0, 0.0, 0.0, 0.0]) for i in range(700)]  # one vector many times
    rows += [rows[0], rows[0], (3000, None, rows[0][2]), (3001, 1, None), (3002, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]),
             (3003, 1, [float("nan")] * 6), (3004, 1, [float("inf")] * 6), (3005, 1, []), (3006, 9, [1.0, 1.0])]
    table = spark.createDataFrame([(i, v, label, 1) for i, label, v in rows],
                                  "vec_id long, embedding array<double>, label int, cell int")
    found = hard_negatives(table, table.where("vec_id % 50 = 0 or vec_id = 3006")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == mined(rows, lambda r: r[0] % 50 == 0 or r[0] == 3006, 5, 10)
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_tree_skips_subtrees_and_keeps_ranges_true():
    rng = np.random.default_rng(4)
    parts = (rng.integers(0, 8, (5000, 1)) * 900 + rng.integers(-30, 30, (5000, 4)))
    rows = pd.DataFrame({"vec_id": range(5000), "label": 0, "parts": list(parts)})
    piece = Piece(rows, int((parts ** 2).sum(1).max()))
    assert len(piece.tree.children) > 1 and len(piece.rows) > ROWS_PER_LEAF
    query, gap = piece.rows[:1], np.linalg.norm(piece.rows - piece.rows[0], axis=1)
    may = piece.tree.open_to(query, np.array([0.0]), np.array([100.0]))[:, 0]
    assert 0 < may.sum() < len(may)

    def leaves(node):
        return node if isinstance(node, np.ndarray) else np.concatenate([leaves(c) for c in node.children])

    closed = [leaves(c) for c, some in zip(piece.tree.children, may, strict=True) if not some]
    assert (gap[np.concatenate(closed)] > 100).all()
