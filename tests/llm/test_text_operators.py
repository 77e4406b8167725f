"""Operators on texts against plain-Python versions, on rows made up for these tests."""

from __future__ import annotations

import os
import re
import textwrap
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from podium.llm import bpe, html, jaccard, licenses, likelihood, lines, mixing, quality, token_files
from podium.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, kept string, row string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    out = [("w%d" % rng.integers(0, 400)) + (". " if rng.random() < 0.1 else " ") for _ in range(n)]
    return "".join(out).strip()


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Odd and ordinary documents: null, empty, blank, repeated, very long, near and exact copies."""
    base = prose(1, 300)
    near = " ".join(w if i % 97 else "changed%d" % i for i, w in enumerate(base.split()))
    texts = [None, "", " \n\t ", "one", "one two  three", base, base, near, base + " tail", prose(2, 20_000), "x y " * 60]
    texts += [prose(s, 80) for s in range(10, 30)] + ["Été ÉTÉ été   <b>|#</b> don't 12345 \U0001f600"]
    found = [(i, t, "en" if i % 3 else None, "a" if i % 2 else "b", "yes", "r") for i, t in enumerate(texts)]
    return [*found, found[5], (None, prose(50, 60), "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def test_measures_match_a_plain_count(docs, rows):
    def plain(text):
        words = WORD.findall(text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(runs), set()
        for i, run in enumerate(runs):
            if often[run] > 1:
                covered.update(range(i, i + 8))
        kept = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(kept) - len(set(kept)), len(covered)

    judged = quality.judge(docs).collect()
    assert len(judged) == len(rows)
    for row in judged:
        m = row["judged"]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain(row["text"])
        assert m.base_failed == (m.n_words < 20 or 100 * m.n_repeat_words > 30 * m.n_words)
        assert not (m.kept and m.base_failed)


def test_a_failing_host_takes_its_documents_along(spark):
    good = [(i, prose(i, 50), "fine") for i in range(60)]
    bad = [(100 + i, "too short", "poor") for i in range(60)] + [(200, prose(200, 50), "poor")]
    # One failure alone doesn't condemn a host.
    new = [(300, "too short", "new"), (301, prose(301, 50), "new"), (302, prose(302, 50), "new")]
    kept = quality.keep_good(spark.createDataFrame(good + bad + new, "doc_id long, text string, source string"))
    assert {r.doc_id for r in kept.collect()} == {*range(60), 301, 302}


def test_documents_full_of_symbols_go_and_clean_ones_stay(spark):
    def marked(seed: int, every: int) -> str:
        return " ".join(w + "###" * (i % every == 0) for i, w in enumerate(prose(seed, 60).split()))

    menu = "\n".join(["a b"] * 25 + [f"only {i}" for i in range(12)])
    found = [(i, prose(i, 60), "fine") for i in range(60)] + [(100, marked(100, 1), "fine"), (101, marked(101, 2), "fine"), (102, menu, "fine")]
    # A third of this host's documents are full of symbols, so fewer are let pass.
    found += [(200 + i, marked(i, 1) if i % 3 == 0 else prose(i, 60), "mixed") for i in range(60)] + [(300, marked(101, 2), "mixed")]
    kept = quality.keep_good(spark.createDataFrame(found, "doc_id long, text string, source string"))
    assert {r.doc_id for r in kept.collect()} == {*range(60), 101, *(200 + i for i in range(60) if i % 3)}


def test_repeated_passages_go_but_for_the_first(spark):
    passage = "This sentence stands in several texts. So does the one that follows it here. And this is the third of them."
    found = [(1, f"First text. {passage} Its own end."), (2, f"Second text.\n{passage}\nAnother end."), (3, "Alone. Yes. No."), (4, passage), (5, None), (6, "")]
    out = {r.doc_id: r for r in lines.remove_repeats(spark.createDataFrame(found, "doc_id long, text string")).collect()}
    assert out[1].text == found[0][1] and out[3].text == found[2][1] and out[5].text is None and out[6].text == ""
    assert "third of them" not in out[2].text and out[2].text.startswith("Second text.") and out[2].text.endswith("Another end.")
    assert out[4].text == "" and out[4].removed_lines == 3
    kept = lines.drop_repeats(spark.createDataFrame(found, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 5, 6}


def test_repeated_passages_go_wherever_they_start(spark):
    rng = np.random.default_rng(8)

    def some(n: int, ends: float) -> str:
        return " ".join(f"w{rng.integers(1e6)}" + "." * (rng.random() < ends) for _ in range(n))

    found, passages = [], {}
    for i in range(200):
        # From one long sentence to many short ones.
        passage = some(50, i % 5 / 20)
        passages[1000 + i] = passage.split()
        found += [(i, f"{some(i % 31, 0)} {passage} {some(i % 17, 0)}"), (1000 + i, f"{some(i % 13, 0)} {passage} {some(i % 29, 0)}")]
    texts = dict(found)
    for r in lines.remove_repeats(spark.createDataFrame(found, "doc_id long, text string")).collect():
        if r.doc_id < 1000:
            assert r.text == texts[r.doc_id]
        else:
            left = set(r.text.split())
            assert sum(w in left for w in passages[r.doc_id]) < 2 * lines.LONG
            assert left >= set(texts[r.doc_id].split()) - set(passages[r.doc_id])


def test_repeated_passages_of_short_lines_go(spark):
    menu = "".join(f"Dish {i}\n" for i in range(30))
    found = [(1, f"Monday\n{menu}Closed at ten"), (2, f"Tuesday\n{menu}Open all night"), (3, "Yes. No. Yes. Alone."), (4, "Yes. No. Yes. Together.")]
    out = {r.doc_id: r.text for r in lines.remove_repeats(spark.createDataFrame(found, "doc_id long, text string")).collect()}
    assert out == dict(found) | {2: "Tuesday\nOpen all night"}


def test_line_removal_gives_every_row(docs, rows):
    assert lines.remove_repeats(docs).count() == len(rows)


def shingle_set(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(texts: dict[int, str]) -> dict[int, int]:
    sets = {d: shingle_set(t) for d, t in texts.items()}
    least = {d: d for d in sets}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= (least[a], least[b]) != (low, low)
            least[a] = least[b] = low
    return least


def test_near_duplicates_match_all_pairs(spark, rows):
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    # A family of copies with random changes: some pairs are similar enough only by way of others.
    base = prose(70, 200).split()
    rng = np.random.default_rng(3)
    for i in range(60):
        changed = [f"c{rng.integers(1e9)}" if rng.random() < 0.02 else w for w in base]
        texts[1000 + i] = " ".join(changed)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(frame).collect()}
    want = components(texts)
    assert found == {d: (len(shingle_set(t)), want[d]) for d, t in texts.items()}
    assert {r.doc_id for r in jaccard.one_of_each(frame).collect()} == {d for d in want if want[d] == d}


def test_one_of_each_leaves_one_of_repeated_and_unnamed_rows(spark):
    a, b, c = (prose(s, 60) for s in (90, 91, 92))
    found = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (3, c), (3, prose(93, 60)), (4, ""), (4, ""), (None, None)]
    kept = jaccard.one_of_each(spark.createDataFrame(found, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (3, c), found[7], (4, ""), (4, ""), (None, None)])


def test_near_duplicates_give_every_odd_row(docs, rows):
    assert jaccard.near_duplicates(docs).count() == len(rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_mixture_follows_targets(spark):
    found = [(i, "a b c d", "en" if i % 4 else "de", f"s{i % 3}", "t%d" % (i % 5 > 1)) for i in range(3000)]
    frame = spark.createDataFrame(found, "doc_id long, text string, lang string, source string, topic string")
    shares = {"source": {"s0": 0.5, "s1": 0.25, "s2": 0.25}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"t0": 0.5, "t1": 0.5}}
    targets = {c: spark.createDataFrame(list(x.items()), "value string, share double") for c, x in shares.items()}
    drawn = mixing.mix(frame, 0.3, targets).collect()
    whole = sum(r.mixed.n_tokens * r.mixed.probability for r in drawn)
    assert whole == pytest.approx(0.3 * 12_000, rel=1e-6)
    for c in ("source", "lang"):
        got = defaultdict(float)
        for r in drawn:
            got[r[c]] += r.mixed.n_tokens * r.mixed.probability / whole
        assert dict(got) == pytest.approx(shares[c], abs=0.01)
    assert sum(r.mixed.kept for r in drawn) == pytest.approx(900, rel=0.15)


def test_mixture_takes_odd_and_no_rows(docs, rows):
    assert mixing.mix(docs).count() == len(rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_licences_are_found_and_prose_is_not(spark):
    mit = next(t for name, t in licenses.TEMPLATES if name == "MIT" and len(t) > 500)
    found = [(1, f"Some text.\nLicensed under the Apache License, version 2.0\n{prose(5, 50)}"), (2, mit.replace("Software", "Program")), (3, prose(6, 90)), (4, None), (5, "")]
    got = licenses.scan(spark.createDataFrame(found, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "Apache-2.0"), (2, "MIT")}


def test_licences_are_found_among_other_words(spark):
    bsd = next(t for name, t in licenses.TEMPLATES if name == "BSD-3-Clause" and len(t) > 500)
    wrapped = "\n".join(textwrap.wrap(bsd, 70))
    found = [(1, "Copyright 2024 Example Inc. Released under the MIT License. All else is prose."), (2, f"{prose(7, 40)}\n{wrapped}\n{prose(8, 300)}")]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(found, "doc_id long, text string")).collect()}
    assert (got[1].license, got[1].passage, got[1].similarity) == ("MIT", "Released under the MIT License", 1)
    assert got[2].license == "BSD-3-Clause" and got[2].passage.startswith("Redistribution and use") and len(got) == 2


def test_html_keeps_the_layout():
    page = "<title>no</title><p>One<p>two <b>bold</b><ul><li>a<li>b</ul><table><tr><td>long cell<td>x<tr><td>y<td>z</table><div style='display:none'>no</div>end<script>no</script>"
    assert html.render(page) == "One\n\ntwo bold\n\n- a\n- b\n\nlong cell  x\ny          z\n\nend"
    assert html.render(None) is None and html.render("") == "" and html.render("</p></td><li>x<td") is not None
    assert html.render("<div>" * 3000 + "deep") == "deep"


def test_html_shows_pages_without_body_tag_and_drawn_text():
    assert html.render("<html><head><title>T</title><meta charset=utf-8><p>Hello") == "Hello"
    assert html.render("<head><style>p {}</style>\n Hello <b>you</b></head>") == "Hello you"
    assert html.render("<head><template><p>no</p></template><script>no</script></head><body>yes") == "yes"
    drawing = "<svg><title>no</title><desc>no</desc><text>Sales</text><path d='M0'/><text>2020</text></svg>"
    assert html.render(f"<p>See {drawing}<p><math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>") == "See\nSales\n2020\n\nx=1"


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, bpe.rank_file())


def test_bpe_equals_tiktoken_and_round_trips(docs, rows, ranks):
    import tiktoken

    from podium.llm.word_codes import SPLIT

    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.tokenize(docs, ranks).collect()
    assert Counter(tuple(r.tokens) for r in coded) == Counter(tuple(library.encode_ordinary(r[1] or "")) for r in rows)
    pieces = bpe.piece_list(ranks)
    texts = Counter(bpe.decode(np.array(r.tokens, dtype="<u4").tobytes(), pieces).decode() for r in coded)
    assert texts == Counter(r[1] or "" for r in rows)


def test_token_files_are_ordered_and_indexed(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_tokens(docs.dropDuplicates(["doc_id"]), token_files.read_model(spark, f"file://{path}"), f"file://{tmp_path}/ids")
    written = token_files.read_tokens(spark, f"file://{tmp_path}/ids")
    index = {r.doc_id: r for r in token_files.token_index(written).collect()}
    start = 0
    for doc_id, text in sorted({(r[0] if r[0] is not None else -1): r[1] for r in rows}.items()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_files.END], dtype="<u4")
        row = index[None if doc_id == -1 else doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert written.where("doc_id = 9").count() == 1


def test_token_index_follows_the_files_for_repeated_ids_and_no_rows(spark, tmp_path):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        model = f.read()
    rows = [(1, "word " * n) for n in range(12)] + [(2, None), (None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_files.write_tokens(docs, model, str(tmp_path / "ids"))
    written = token_files.read_tokens(spark, str(tmp_path / "ids"))
    lists = [r.tokens for r in sorted(written.collect(), key=lambda r: r.place)]
    stream = [i for ids in lists for i in ids]
    found = token_files.token_index(written).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = np.array(stream[r.start : r.start + r.n_tokens], dtype="<u4")
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32
    token_files.write_tokens(docs.limit(0), model, str(tmp_path / "none"))
    assert token_files.token_index(token_files.read_tokens(spark, str(tmp_path / "none"))).count() == 0


def test_likelihood_matches_plain_counts(docs, rows):
    def tokens(text):
        return (text or "").encode().lower().split() + [b"\n"]

    def out(doc_id):
        return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 10 == 0

    counts = Counter(t for r in rows if not out(r[0]) for t in tokens(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    texts = {r[0]: r[1] for r in rows}
    scored = likelihood.log_likelihood(docs).collect()
    assert len(scored) == len(rows)
    for r in scored:
        found = tokens(texts[r.doc_id])
        base = sum(log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in found)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out(r.doc_id), len(found), sum(counts[t] > 0 for t in found), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert quality.judge(none).count() == lines.remove_repeats(none).count() == jaccard.near_duplicates(none).count() == 0
    assert likelihood.log_likelihood(none).count() == licenses.scan(none).count() == 0
