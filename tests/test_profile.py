"""Profiling operators on small tables built here, against worked answers and NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import types as T

from podium.functions.missing import normalize_missing
from podium.operators import profile as P
from podium.operators.quantiles import exact_quantiles
from podium.operators.value_counts import quantiles, value_counts


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], T.StructType([T.StructField(name, T.DoubleType())]))


def _box(spark, values):
    row = P.box_stats(_one_column(spark, values), ["v"]).collect()[0]
    return row.q1, row.median, row.q3, row.whisker_low, row.whisker_high, row.outlier_count


def test_box_stats_worked_examples(spark):
    assert _box(spark, [1, 2, 3, 4, 5, 100]) == (2.25, 3.5, 4.75, 1.0, 5.0, 1)
    # The upper whisker never falls inside the box.
    assert _box(spark, [0, 0, 0, 100]) == (0.0, 0.0, 25.0, 0.0, 25.0, 1)


def test_box_stats_of_empty_column_is_all_null(spark):
    df = _one_column(spark, [None, float("nan")])
    row = P.box_stats(df, ["v"]).collect()[0]
    assert row.column_name == "v"
    assert all(row[c] is None for c in ("q1", "median", "q3", "whisker_low", "whisker_high", "outlier_count"))


def test_box_outliers_count_repeats(spark):
    df = _one_column(spark, [1, 2, 3, 4, 5, 100, 100, -50])
    got = sorted((r.value, r.occurrences) for r in P.box_outliers(df, ["v"]).collect())
    assert got == [(-50.0, 1), (100.0, 2)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_numpy_on_skewed_data(spark, seed):
    rng = random.Random(seed)
    # One hot value holds a third of the rows; the rest spread widely.
    n = 30_000
    values = [7.0] * (n // 3) + [float(rng.randint(-10**6, 10**6)) for _ in range(n - n // 3)]
    rng.shuffle(values)
    df = spark.createDataFrame([("k", v) for v in values], "key string, value double").repartition(8)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    row = exact_quantiles(df, "key", "value", probs, accuracy=200).collect()[0]
    want = np.quantile(np.array(values), probs)
    assert row.n == n
    for i, w in enumerate(want):
        assert row[f"q{i}"] == pytest.approx(w, abs=1e-9)


def test_exact_quantiles_refine_sketch_when_windows_would_grow(spark):
    # Distinct values and a small window bound: the first sketch's windows
    # would hold about 8 * n / 200 rows, so the sketch is refined first.
    rng = random.Random(5)
    values = [float(rng.randint(-10**7, 10**7)) for _ in range(20_000)] + [3.0] * 5_000
    df = spark.createDataFrame(
        [("a" if i % 4 else "b", v) for i, v in enumerate(values)], "key string, value double"
    ).repartition(8)
    probs = [0.25, 0.5, 0.75]
    got = {
        r.key: r
        for r in exact_quantiles(df, "key", "value", probs, accuracy=200, few_keys=True, max_window_rows=100).collect()
    }
    for key in ("a", "b"):
        part = np.array([v for i, v in enumerate(values) if ("a" if i % 4 else "b") == key])
        want = np.quantile(part, probs)
        assert got[key].n == len(part)
        for i, w in enumerate(want):
            assert got[key][f"q{i}"] == pytest.approx(w, abs=1e-9)


def test_exact_quantiles_small_groups(spark):
    df = spark.createDataFrame([("a", 5.0), ("b", 1.0), ("b", 2.0)], "key string, value double")
    got = {r.key: (r.n, r.q0, r.q1) for r in exact_quantiles(df, "key", "value", [0.5, 0.75]).collect()}
    assert got == {"a": (1, 5.0, 5.0), "b": (2, 1.5, 1.75)}


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 4.0, 7.0), (3.0, 6.0, 7.0), (4.0, None, 7.0)], "a double, b double, k double"
    )
    got = {(r.column_x, r.column_y): r.correlation for r in P.corr_matrix(df).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == pytest.approx(1.0) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0 and got[("b", "b")] == 1.0
    assert all(got[p] is None for p in got if "k" in p)


def test_correlation_agrees_with_numpy(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(2000):
        x = rng.gauss(0, 1)
        y = 0.6 * x + rng.gauss(0, 1) if rng.random() > 0.1 else None
        rows.append((x, y))
    df = spark.createDataFrame(rows, "x double, y double")
    got = {(r.column_x, r.column_y): r.correlation for r in P.corr_matrix(df).collect()}
    pairs = np.array([(x, y) for x, y in rows if y is not None])
    want = np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1]
    assert got[("x", "y")] == pytest.approx(want, rel=1e-9)


def test_null_counts_and_schema_profile_count_tokens_and_nan(spark):
    df = spark.createDataFrame(
        [(1, "NA", float("nan")), (2, "x", 1.0), (None, "", None)], "id bigint, s string, d double"
    )
    nulls = {r.column_name: r.null_count for r in P.null_counts(df).collect()}
    assert nulls == {"id": 1, "s": 2, "d": 2}
    prof = [tuple(r) for r in P.schema_profile(df).collect()]
    assert prof == [(1, "id", "bigint", 2, 3), (2, "s", "string", 1, 3), (3, "d", "double", 1, 3)]


def test_normalize_keeps_padded_tokens(spark):
    df = spark.createDataFrame([(" NA", "NA", float("nan"))], "a string, b string, c double")
    row = normalize_missing(df).collect()[0]
    assert row.a == " NA" and row.b is None and row.c is None


def test_preview_orders_nulls_first_and_nan_last(spark):
    df = spark.createDataFrame([(2.0,), (None,), (float("nan"),), (1.0,)], "v double")
    got = [r.v for r in P.preview(df, 3).collect()]
    assert got[0] is None and got[1:] == [1.0, 2.0]
    last = P.preview(df, 4).collect()[-1].v
    assert math.isnan(last)


def test_value_counts_run_over_sorted_ranges(spark):
    rng = random.Random(7)
    rows = [(float(rng.choice([rng.randint(0, 300), 5, 5])), rng.randint(0, 10**9), None) for _ in range(5000)]
    df = spark.createDataFrame(rows, "a double, b bigint, c double").repartition(7)
    counts = value_counts(df, ["a", "b", "c"])
    got = {(r.column_name, r.value): (r.occurrences, r.before) for r in counts.collect()}
    want = {}
    for i, name in enumerate("ab"):
        values = sorted(float(r[i]) for r in rows)
        want |= {(name, v): (values.count(v), values.index(v)) for v in set(values)}
    assert got == want
    probs = [0, 0.1, 0.25, 0.5, 0.999, 1]
    found = quantiles(counts, probs)
    assert found.keys() == {"a", "b"}
    for i, name in enumerate("ab"):
        assert found[name] == pytest.approx(np.quantile([r[i] for r in rows], probs).tolist())


def test_box_stats_scan_their_table_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for r in rows:
            seen.add(1)
            yield r

    df = spark.createDataFrame(spark.sparkContext.parallelize([(float(i),) for i in range(100)], 4).mapPartitions(count), "v double")
    before = seen.value
    assert P.box_stats(df).collect()[0].median == 49.5
    assert seen.value - before == 100
