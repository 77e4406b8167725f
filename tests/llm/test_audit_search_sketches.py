"""Filter audit, ranked search and sketch-based near duplicates against plain-Python versions, on made-up rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from math import floor, log

import numpy as np
import pytest
from podium.llm import filter_audit, ranked_search, sketch_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def prose(seed: int, n: int, words: int = 400) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{'W' if rng.random() < 0.05 else 'w'}{rng.integers(0, words)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [None, "", " \n\t ", "one", "ONE two  three", prose(1, 300), prose(1, 300), prose(1, 299), "x y " * 150, "$ & |", prose(2, 20_000)]
    texts += [prose(s, 30 + 20 * s, 50 * s) for s in range(3, 25)] + ["Été ÉTÉ été-12345 \x00 don't \U0001f600", "", prose(7, 170, 350)]
    return [(i, t, (None, "a", "b")[i % 3]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def plain_audit(rows: list[tuple], good: set[int], toxic: set[int]) -> Counter:
    failed = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        failed[doc_id] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and d < doc_id for d, t, _ in rows),
        }
    out = []
    for part in {r[2] or "" for r in rows}:
        own = [r[0] for r in rows if (r[2] or "") == part]
        shapley, found = Counter(), []
        for order in permutations("ABCDE"):
            left = set(own)
            for step, f in enumerate(order, 1):
                fails = {d for d in own if failed[d][f]}
                gone = fails & left
                left -= gone
                shapley[f] += len(gone)
                alone = sum(sum(failed[d].values()) == 1 for d in fails)
                found.append((f, part, "".join(order), step, len(left), len(gone), len(fails - gone), alone, len(gone & good), len(gone & toxic)))
        out += [(*row[1:], shapley[row[0]]) for row in found]
    return Counter(out)


def test_audit_matches_applying_every_order(spark, docs, rows):
    marks = [(i, int(i % 2 == 0), int(i % 5 == 0)) for i in range(0, 30)] + [(4, None, None), (4, 1, 0), (999, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.cells(docs, labels)).collect()
    want = plain_audit(rows, {i for i in range(0, 30, 2)}, {i for i in range(0, 30, 5)})
    assert Counter(map(tuple, found)) == want and len(found) == 3 * 600


def test_audit_of_repeated_unnamed_and_no_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    text = prose(1, 300)
    found = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text, "a"), (None, text, "b"), (None, "alone", "b")], "doc_id long, text string, source string")
    repeated = filter_audit.cells(found, labels).where(f"failed >= {filter_audit.REPEATED}").collect()
    assert {(r.part, r.documents) for r in repeated} == {("a", 1), ("b", 1)}
    assert filter_audit.audit(filter_audit.cells(docs.limit(0), labels)).count() == 0


def plain_search(rows: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counts = {d: Counter(TERM.findall(lower(t or ""))) for d, t, _ in rows}
    n_docs, length = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    out = set()
    for item_id, text in items:
        scores = []
        for d, own in counts.items():
            m, score = 75 + 25 * own.total() * n_docs // length, 0
            for term in TERM.findall(lower(text or "")):
                df = sum(term in c for c in counts.values())
                if own[term]:
                    score += floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * own[term] // (1000 * own[term] + 12 * m))
            if score:
                scores.append((-score, d))
        out |= {(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_matches_scoring_every_document(spark, docs, rows):
    items = [(1, prose(5, 25)), (2, prose(5, 90)), (3, "été 12345"), (4, None), (5, " - "), (6, "nowhere"), (7, "W1 w1 w2"), (8, prose(9, 400))]
    frame = spark.createDataFrame(items, "item_id long, text string")
    want = plain_search(rows, items, 5)
    assert {tuple(r) for r in ranked_search.search(docs, frame, 5).collect()} == want
    assert {tuple(r) for r in ranked_search.search(docs, frame.union(frame), 5, block_terms=50).collect()} == want
    assert ranked_search.search(docs.limit(0), frame).count() == ranked_search.search(docs, frame.limit(0)).count() == 0


def test_groups_by_presence_are_the_distinct_columns():
    present = np.random.default_rng(0).random((150, 300)) < 0.01
    present[:, 200:] = present[:, :100]
    masks, group = ranked_search.by_presence(present)
    assert (masks[:, group] == present).all() and masks.shape[1] == len(np.unique(present, axis=1).T)


def plain_families(texts: dict[int, str], percent: int) -> dict[int, tuple]:
    sets = {}
    for d, text in texts.items():
        words = WORD.findall(lower(text or ""))
        sets[d] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    least = {d: d for d in sets}

    def root(d: int) -> int:
        while least[d] != d:
            d = least[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    return {d: (len(sets[d]), root(d), root(d) == d) for d in sets}


def test_sketch_families_match_all_pairs(spark, rows):
    texts = {r[0]: r[1] for r in rows}
    rng = np.random.default_rng(3)
    # Copies with random changes, around the limit: some link only by way of others.
    for family in range(12):
        base = prose(100 + family, 200, 5000).split()
        for i in range(25):
            texts[1000 + 100 * family + i] = " ".join(f"c{rng.integers(1e9)}" if rng.random() < 0.002 * family else w for w in base)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in sketch_duplicates.sketch_families(frame).collect()}
    assert found == plain_families(texts, 85)


def test_sketch_families_of_repeated_unnamed_and_no_rows(spark):
    a, b = prose(90, 60), prose(91, 60)
    rows = [(2, a), (2, a), (1, a + " tail"), (None, b), (None, b + " tail"), (5, None), (None, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id, r.kept) for r in sketch_duplicates.sketch_families(frame).collect())
    assert found == Counter([(2, 1, False), (2, 1, False), (1, 1, True), (None, None, True), (None, None, True), (5, 5, True), (None, None, True)])
    assert sketch_duplicates.sketch_families(frame.limit(0)).count() == 0


def test_registers_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(5)
    agreed, likely = [], []
    for _ in range(200):
        tokens = rng.integers(1, 1 << 63, 1100, dtype=np.uint64)
        a, b = sketch_duplicates.registers(np.append(tokens[:1000], tokens[100:]), np.array([0, 1000]))
        agreed.append((a == b).mean())
        sizes = np.array([1000]), np.array([1000])
        likely.append([sketch_duplicates.slope(a[None], b[None], *sizes, s)[0] >= 0 for s in (0.6, 0.95)])
    assert np.mean(agreed) == pytest.approx(9 / 11, abs=0.01)
    assert np.std(agreed) == pytest.approx((9 / 11 * 2 / 11 / 128) ** 0.5, rel=0.2)
    assert np.mean(likely, axis=0).tolist() == [1, 0]
