"""The recurrent model's gradients and gains, and neighbour search against all distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from podium.llm import gru, likelihood, neighbours
from pyspark.sql import functions as F


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = gru.Model.start(rng.integers(1, 9, 12).astype(float), 3, 4)
    model.w = {k: v.astype(float) for k, v in model.w.items()}
    inputs, targets, weight, state = rng.integers(0, 12, (5, 3)), rng.integers(0, 12, (5, 3)), rng.random((5, 3)), np.zeros((3, 4))
    grads, _ = model.gradients(inputs, targets, weight, state)

    def value() -> float:
        return (model.log_probability(model.run(inputs, state)[0], targets) * weight).sum()

    for name, w in model.w.items():
        at = (inputs[1, 0], 2) if name == "input" else tuple(0 for _ in w.shape)
        was = w[at]
        w[at] = was + 1e-2
        up = value()
        w[at] = was - 1e-2
        down = value()
        w[at] = was
        np.testing.assert_allclose((up - down) / 2e-2, grads[name][at], atol=2e-4)


def test_stretches_predict_every_token_once():
    docs = [np.append(np.arange(2, 2 + n), gru.END).astype(np.int32) for n in (0, 3, 4, 5, 23)]
    parts, continued = gru.stretches(docs, 5)
    streams = gru.Streams(parts, 3, continued)
    predicted = streams.doc >= 0
    assert sorted(streams.targets[predicted]) == sorted(np.concatenate(docs))
    # Each is predicted from the token before it, the first of a document from an end.
    first, end = streams.targets == 2, streams.targets == gru.END
    inner = predicted & ~first & ~end
    assert (streams.inputs[inner] == streams.targets[inner] - 1).all()
    assert (streams.inputs[predicted & first] == gru.END).all()


def test_model_learns_and_scores_whole_documents():
    """Tokens that follow each other in a fixed order are predicted far better than by their frequency."""
    rng = np.random.default_rng(2)
    docs = [np.append((np.arange(n) + rng.integers(0, 6)) % 6 + 2, gru.END).astype(np.int32) for n in rng.integers(5, 200, 400)]
    counts = np.bincount(np.concatenate(docs), minlength=8).astype(float)
    model, moments = gru.Model.start(counts, 4), {}
    before = model.score(docs[:50]).sum()
    for _ in range(30):
        model.train(docs[50:], moments, 0.02, rows=32)
    assert model.score(docs[:50]).sum() > 0.5 * before
    alone = np.array([model.score([d])[0] for d in docs[:5]])
    np.testing.assert_allclose(model.score(docs[:50])[:5], alone, rtol=1e-4)


def test_hilbert_neighbours_are_adjacent():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    ordered = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert np.abs(np.diff(ordered, axis=0)).sum(1).tolist() == [1] * 511


def test_nearest_equals_all_distances(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.normal(size=(400, 8))]
    vectors[20:40] = [vectors[0]] * 20  # ties
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0]]
    frame = spark.createDataFrame([*enumerate(vectors), *((1000 + i * 10, v) for i, v in enumerate(odd))], "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame.repartition(4), F.col("vec_id") % 10 == 0, k=5).collect()
    all_rows = np.array(vectors)
    for query in range(0, 400, 10):
        distance = np.linalg.norm(all_rows - all_rows[query], axis=1)
        distance[query] = np.inf
        want = np.lexsort((np.arange(400), distance))[:5].tolist()
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)] == want
    assert len(found) == 200
    twice = neighbours.nearest(frame.union(frame).repartition(4), F.col("vec_id") % 10 == 0, k=5).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in twice} == {(r.query_id, r["rank"], r.vec_id) for r in found} and len(twice) == 200
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_equal_distances_in_different_blocks_rank_by_id(spark, monkeypatch):
    """Neighbours at the same distance on all sides of a query, in data with structure and very different scales."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 6)) * 10.0 ** np.arange(6)[:, None]
    sides = np.concatenate((np.eye(6), -np.eye(6), rng.normal(size=(48, 6)) + 3))
    vectors = np.concatenate([c + np.concatenate((np.zeros((1, 6)), sides)) for c in np.round(centres)])
    order = rng.permutation(len(vectors))
    ids = np.where(order % 61 == 0, order // 61 * 1000, order + 1_000_001 - (order % 1000 == 999))
    frame = spark.createDataFrame([(int(i), vectors[o].tolist()) for i, o in zip(ids, order)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame.repartition(3), F.col("vec_id") < 6000, k=8, orders=1, window=2).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    by_id = dict(zip(ids.tolist(), vectors[order]))
    for query in range(0, 6000, 1000):
        near = sorted((float(np.sqrt(((v - by_id[query]) ** 2).sum())), i) for i, v in by_id.items() if i != query)[:8]
        assert [got[query, rank] for rank in range(1, 9)] == [(i, d) for d, i in near]


def test_distances_of_extreme_vectors():
    a = np.array([[3e200, 0.0], [3e-200, 0.0], [1.0, 2.0], [5.0, 5.0]])
    b = np.array([[0.0, 4e200], [0.0, 4e-200], [4.0, 6.0], [5.0, 5.0]])
    np.testing.assert_allclose(neighbours.distances(a, b), [5e200, 5e-200, 5, 0])


def test_words_of_a_whole_batch_are_those_of_each_text():
    texts = ["A b\t\nÄ b ", None, "", " \x0b ", "\x1cx\xa0y Z", "b"]
    split = [(t or "").encode().lower().split() for t in texts]
    words, sizes = likelihood.split_words(pa.array(texts))
    assert [w.encode() for w in words.to_pylist()] == sum(split, [])
    assert sizes.tolist() == list(map(len, split))
    ids = likelihood.tokens(np.array([0, 1, -1, 1, 2, -1, 1]), sizes)
    assert [x.tolist() for x in ids] == [[2, 3, 0, 3, 1], [1], [1], [1], [4, 0, 1], [3, 1]]
