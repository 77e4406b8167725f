"""Near-duplicate documents by SetSketch registers.

Every five-word shingle of a document gets an exponentially distributed value for
each register; a register keeps the smallest, as a whole number on a logarithmic
scale that ends at both sides. Registers of a union are the larger ones of its
parts, and two documents share a register about as often as their shingles
overlap. Four registers make a band, and documents that share a band are
candidates. How many registers of two documents are equal, larger or smaller
says how similar they are most likely to be; pairs that are likely enough are
confirmed on their full sets of shingles.

Documents with equal sets are one node throughout. Among those that share a band
every node is first compared with one pivot; other pairs are formed only between
nodes that the links found so far leave apart, and that can be similar enough with
the shingles that no other node has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.components import connected_components
from podium.llm.lines import FACTOR, Hasher, mixed, parts
from podium.llm.text import ASCII_UPPER, stage

WIDTH = 5
PERCENT = 85
# A pair with 85 % in common shares none of the bands once in 10**10 times.
BANDS = 32
IN_BAND = 4
REGISTERS = BANDS * IN_BAND
# The scale of the registers: a step is a factor of BASE, and 16 bits reach far beyond any number of shingles.
BASE = 1.001
RATE = 20.0
HIGHEST = 2**16 - 1
# Pairs whose most likely similarity is lower than required by this much are given up: over five standard deviations.
SLACK = 0.2

LOWER = np.arange(256, dtype=np.uint8)
LOWER[[ord(c) for c in ASCII_UPPER]] += 32
WORD = np.ones(256, dtype=bool)
WORD[list(b" \t\n\x0b\f\r")] = False
FACTORS = np.random.default_rng(13).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of several texts, sorted within each, and where each text's begin and end.

    data holds the UTF-8 bytes of all texts, text i from offsets[i] to
    offsets[i + 1]. Fewer than `width` words are one shingle; no words are none.
    """
    data = LOWER[data]
    word = np.concatenate(([False], WORD[data], [False]))
    bound = np.zeros(len(data) + 1, dtype=bool)
    bound[offsets] = True
    start = np.flatnonzero(word[1:-1] & ~(word[:-2] & ~bound[:-1]))
    end = np.flatnonzero(word[1:-1] & ~(word[2:] & ~bound[1:])) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    hashes, n = Hasher(data).of(start, end), len(start)
    total, whole = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
    for k in range(min(width, n)):
        there = np.zeros(n, dtype=bool)
        there[: n - k] = text[k:] == text[: n - k]
        member = np.zeros(n, dtype=np.uint64)
        member[: n - k] = hashes[k:]
        total = mixed(total * np.uint64(FACTOR) + np.where(there, member, np.uint64(0)))
        whole &= there
    if n < width:
        whole[:] = False
    kept = whole | (np.diff(text, prepend=-1) != 0)
    text, total = text[kept], total[kept]
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    return total[new], np.searchsorted(text[new], np.arange(len(offsets)))


def registers(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each set; sets follow each other in tokens, none is empty."""
    least = np.stack([np.minimum.reduceat(tokens * factor, starts) for factor in FACTORS], axis=1)
    waited = -np.log1p(-np.minimum((least + 0.5) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(waited) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def sketch(width: int, with_tokens: bool = False):
    """Replaces texts by their number of shingles, a digest of the set, and its bands or its tokens."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in parts(batch["text"]):
                tokens, bounds = shingle_sets(data, offsets, width)
                n = np.diff(bounds)
                digests = [hashlib.blake2b(tokens[a:b], digest_size=16).digest() for a, b in zip(bounds, bounds[1:])]
                out = {name: batch[name].slice(at, len(n)) for name in batch.schema.names if name != "text"}
                out |= {"n": pa.array(n.astype(np.int32)), "set": pa.array(digests, pa.binary())}
                if with_tokens:
                    out["tokens"] = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens.view(np.int64)))
                else:
                    bands = registers(tokens, bounds[:-1][n > 0]).view(np.int64) if len(tokens) else np.zeros((0, BANDS), np.int64)
                    ends = np.concatenate(([0], np.cumsum(n > 0) * BANDS)).astype(np.int32)
                    out["bands"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_pydict(out)

    return run


def slope(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray, similarity: float) -> np.ndarray:
    """How the log-likelihood of two sketches changes as their assumed Jaccard similarity grows.

    a and b have a row of registers for each pair, n and m the sizes of the
    sets. The likelihood has one peak, so the most likely similarity is at
    least the given one where the slope isn't negative.
    """
    u, v = n / (n + m), m / (n + m)
    factor = (BASE - 1) / BASE

    def chance(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """That a register of the first set is larger, and the change of that chance."""
        rest = 1 - factor * np.maximum(own - other * similarity, 1e-12)
        return -np.log(rest) / np.log(BASE), -factor * other / (rest * np.log(BASE))

    (larger, d_larger), (smaller, d_smaller) = chance(u, v), chance(v, u)
    n_larger, n_smaller = (a > b).sum(1), (a < b).sum(1)
    equal = np.maximum(1 - larger - smaller, 1e-12)
    n_equal = a.shape[1] - n_larger - n_smaller
    return n_larger * d_larger / larger + n_smaller * d_smaller / smaller - n_equal * (d_larger + d_smaller) / equal


def keep_likely(similarity: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch[c].flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for c in ("a_bands", "b_bands"))
            likely = slope(a, b, batch["n"].to_numpy(), batch["m"].to_numpy(), similarity) >= 0
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    return run


def similar_sizes(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches make the required similarity likely enough."""
    a = nodes.select(F.col("node").alias("a"), F.col("n"), F.col("bands").alias("a_bands"))
    b = nodes.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("bands").alias("b_bands"))
    return pairs.join(a, "a").join(b, "b").mapInArrow(keep_likely(percent / 100 - SLACK), "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. sets has node and tokens."""
    both = pairs.join(sets.toDF("a", "a_tokens"), "a").join(sets.toDF("b", "b_tokens"), "b")
    common, n, m = F.size(F.array_intersect("a_tokens", "b_tokens")), F.size("a_tokens"), F.size("b_tokens")
    return both.where(100 * common >= percent * (n + m - common)).select("a", "b")


def token_sets(docs: DataFrame, wanted: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, tokens) for the nodes in wanted, read again from one document of each."""
    wanted = nodes.join(wanted.distinct(), "node").select("node", F.col("least").alias("id"), F.col("set").alias("of_set"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    near = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))).select("node", "of_set", "text")
    found = near.mapInArrow(sketch(width, True), "node long, of_set binary, n int, set binary, tokens array<long>")
    # Other texts under the same doc_id are left out, and repeated rows.
    return found.where("set = of_set").select("node", "tokens").dropDuplicates(["node"])


def own_tokens(sets: DataFrame) -> DataFrame:
    """(node, own): how many tokens of a node no other node of sets has; nodes without any are left out."""
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    single = tokens.groupBy("token").agg(F.min("node").alias("node"), F.count("*").alias("nodes")).where("nodes = 1")
    return single.groupBy("node").agg(F.count("*").cast("int").alias("own"))


def still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of bands that hold several components, with their root and the main, commonest one of the band."""
    placed = members.select("band", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stage(placed, "placed")
    sizes = placed.groupBy("band", "root").agg(F.count("*").alias("size"), F.min("n").alias("smallest"))
    main = sizes.groupBy("band").agg(
        F.max(F.struct("size", "root"))["root"].alias("main"), F.count("*").alias("roots"), F.min("smallest").alias("smallest")
    )
    return placed.join(main.where("roots > 1").drop("roots"), "band")


def pairs_between(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that can be similar enough, and are likely to be.

    apart also has own, a node's sketch, and all bands of it that are apart. What no other node has can't
    be in common, and makes the union larger; so many nodes are ruled out by
    themselves, as no node of their band is small enough to match the rest. A
    pair is formed in the lowest of the bands that both are in.
    """
    rest = F.col("n") - F.col("own")
    outside = apart.where("root != main").where(100 * rest >= percent * (F.greatest("smallest", rest) + F.col("own")))
    outside = outside.select(F.col("band").alias("of_band"), *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "own", "root", "bands", "sketch")))
    common = F.least(rest, F.col("other_n") - F.col("other_own"))
    may = 100 * common >= percent * (F.col("n") + F.col("other_n") - common)
    once = (F.col("root") == F.col("main")) | (F.col("node") < F.col("other_node"))
    lowest = F.array_min(F.array_intersect("bands", "other_bands")) == F.col("band")
    pairs = apart.join(outside, (F.col("band") == F.col("of_band")) & (F.col("root") != F.col("other_root")) & may & once & lowest)
    pairs = pairs.select(
        F.greatest("node", "other_node").alias("a"),
        F.least("node", "other_node").alias("b"),
        *("n", F.col("other_n").alias("m"), F.col("sketch").alias("a_bands"), F.col("other_sketch").alias("b_bands")),
    )
    return pairs.mapInArrow(keep_likely(percent / 100 - SLACK), "a long, b long")


def links(docs: DataFrame, nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """(node, root) for every node that is linked with another. nodes has node, n, least, set and bands."""
    bands = nodes.select("node", "n", F.posexplode("bands").alias("at", "value"))
    bands = bands.select("node", "n", F.xxhash64("at", "value").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stage(bands.join(shared, "band"), "bands")

    # What others were copied from shares more of their bands than they do with each other.
    central = members.groupBy("node").agg(F.sum("members").alias("central"))
    pivots = members.join(central, "node").groupBy("band").agg(F.max(F.struct("central", "node", "n")).alias("pivot"))
    first = members.join(pivots, "band").where(F.col("node") != F.col("pivot.node"))
    first = first.where(similar_sizes(F.col("n"), F.col("pivot.n"), percent))
    first = first.select(F.greatest("node", "pivot.node").alias("a"), F.least("node", "pivot.node").alias("b")).distinct()
    first = stage(likely(first, nodes, percent), "pairs")
    ends = first.select(F.explode(F.array("a", "b")).alias("node"))
    known = stage(confirmed(first, stage(token_sets(docs, ends, nodes, width), "sets"), percent), "links")

    roots = connected_components(known)
    apart = stage(still_apart(members, roots), "apart")
    if apart.isEmpty():
        return roots
    sets = stage(token_sets(docs, apart.select("node"), nodes, width), "sets")
    bands = apart.groupBy("node").agg(F.collect_list("band").alias("bands"))
    about = bands.join(own_tokens(sets), "node", "left").join(nodes.select("node", F.col("bands").alias("sketch")), "node")
    apart = stage(apart.join(about, "node").withColumn("own", F.coalesce("own", F.lit(0))), "apart")
    rest = pairs_between(apart, percent).join(first, ["a", "b"], "left_anti")
    return connected_components(known.union(confirmed(rest, sets, percent)))


def sketch_families(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of docs.

    component_id is the smallest doc_id that can be reached over links, where
    two documents link if their shingle sets have a Jaccard similarity of at
    least percent; kept marks the document that stands for its component. Null
    and blank texts have no shingles and are linked with nothing. Repeated rows
    are linked with each other and all kept or not; a null doc_id takes part,
    and names its component only while no other does.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = texts.select("doc_id").schema.add("n", "integer").add("set", "binary").add("bands", T.ArrayType(T.LongType()))
    found = stage(texts.mapInArrow(sketch(width), schema), "sketches")
    classes = found.where("n > 0").groupBy("set").agg(
        F.min("doc_id").alias("least"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands")
    )
    nodes = stage(classes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    roots = links(docs, nodes, percent, width)
    placed = nodes.select("node", "set", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    placed = stage(placed, "classes")
    components = placed.groupBy("root").agg(F.min("least").alias("component"))
    by_set = placed.join(components, "root").select("set", "component")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return found.drop("bands").join(by_set, "set", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def document_sketch_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set, the smallest document of its family, and whether it stands for it."""
    return sketch_families(spark.read.parquet(f"{tables_dir}/documents.parquet"))
