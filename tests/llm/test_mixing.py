"""Raking with bounds against a plain version, on made-up documents."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from podium.llm import mixing

SHARES = {
    "source": {"s0": 0.5, "s1": 0.3, "s2": 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"t0": 0.7, "t1": 0.25, "rare": 0.05},
}


def plain_rake(tokens: dict[tuple, float], keep_share: float) -> dict[tuple, float]:
    """Cyclic projection onto one margin at a time: the factor that fits is found by bisection."""
    budget = keep_share * sum(tokens.values())
    most = {c: t / budget for c, t in tokens.items()}
    weight = {c: m * keep_share for c, m in most.items()}
    for _ in range(500):
        for i, shares in enumerate(SHARES.values()):
            reach = {v: sum(m for c, m in most.items() if c[i] == v) for v in shares}
            low, high = 0.0, 1e6
            for _ in range(100):
                scale = (low + high) / 2
                low, high = (scale, high) if sum(min(reach[v], scale * s) for v, s in shares.items()) < 1 else (low, scale)
            for v, share in shares.items():
                goal, own = min(reach[v], high * share), [c for c in weight if c[i] == v]
                low_f, high_f = 0.0, 1e6
                for _ in range(100):
                    f = (low_f + high_f) / 2
                    low_f, high_f = (f, high_f) if sum(min(most[c], f * weight[c]) for c in own) < goal else (low_f, f)
                weight |= {c: min(most[c], high_f * weight[c]) for c in own}
    return weight


def test_bounded_cells_leave_the_other_margins_on_target(spark):
    rng = np.random.default_rng(3)
    cells = list(product(*SHARES.values()))
    rows = []
    for cell in cells:
        # Far fewer documents than wanted have the rare topic.
        n = int(rng.integers(4, 8)) if cell[2] == "rare" else int(rng.integers(60, 400))
        rows += [(len(rows) + i, "a b c d e", *cell) for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, topic string")
    targets = {c: spark.createDataFrame(list(s.items()), "value string, share double") for c, s in SHARES.items()}
    drawn = mixing.mix(frame, 0.5, targets).collect()
    tokens, kept = defaultdict(float), defaultdict(float)
    for r in drawn:
        tokens[r.source, r.lang, r.topic] += 5
        kept[r.source, r.lang, r.topic] += 5 * r.mixed.probability
    whole = 0.5 * sum(tokens.values())
    assert sum(kept.values()) == pytest.approx(whole, rel=0.005)
    want = plain_rake(tokens, 0.5)
    for i, c in enumerate(SHARES):
        for value in SHARES[c]:
            got = sum(n for cell, n in kept.items() if cell[i] == value) / whole
            assert got == pytest.approx(sum(w for cell, w in want.items() if cell[i] == value), abs=0.003)
            one = next(r for r in drawn if r[c] == value).mixed
            assert (one[f"{c}_target"], one[f"{c}_reached"]) == (pytest.approx(SHARES[c][value]), pytest.approx(got, abs=1e-6))
    rare = sum(t for cell, t in tokens.items() if cell[2] == "rare") / whole
    assert rare < 0.05 and next(r for r in drawn if r.topic == "rare").mixed.topic_reached == pytest.approx(rare, abs=0.002)
    for i, c in enumerate(("source", "lang")):
        for value, share in SHARES[c].items():
            assert sum(n for cell, n in kept.items() if cell[i] == value) / whole == pytest.approx(share, abs=0.003)
