"""Nearest neighbours of a set of query vectors, found along space-filling curves.

Vectors are projected to a few dimensions and put in the order of a Hilbert
curve, which keeps near points near. One order cuts some neighbours apart, so
there are several, each with another projection and shift. In every order the
rows around a query are compared with it, and the best of all orders give a
distance within which its true neighbours must lie. Blocks of the first order
that may hold a nearer vector, by the triangle inequality over their centre and
radius, are then searched as well; queries are sent to no other block. On data with structure few blocks are left; on data without any, where no
index can tell near from far, the search covers most of them and stays exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.text import stage

ORDERS = 4
PROJECTED = 6
BITS = 10
WINDOW = 64
BLOCK_ROWS = 50_000
# Every task that sends queries gets the centres of all blocks; beyond this number blocks grow instead.
MAX_BLOCKS = 20_000
QUERY_ROWS = 20_000
RESULT = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer points with coordinates below 2**bits.

    Gray-code rotations turn coordinates into the transposed index, whose bits
    are then interleaved (Skilling, 2004).
    """
    x = points.astype(np.uint64).T.copy()
    dims = len(x)
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):
        high, low = one << np.uint64(b), (one << np.uint64(b)) - one
        for i in range(dims):
            flip = (x[i] & high) != 0
            swap = np.where(flip, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> np.uint64(b)) & one, (one << np.uint64(b)) - one, np.uint64(0))
    x ^= turned
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << one) | ((x[i] >> np.uint64(b)) & one)
    return key.astype(np.int64)


def curve_keys(orders: int, seed: int = 0) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds the keys of every order. Directions are projected, so that a vector's length doesn't matter."""

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            v = np.stack(batch["vector"].to_list())
            unit = v / np.abs(v).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = []
            for order in range(orders):
                rng = np.random.default_rng([seed, order, v.shape[1]])
                axes = np.linalg.qr(rng.normal(size=(v.shape[1], v.shape[1])))[0][:, :PROJECTED]
                shift = rng.uniform(0, 0.5, axes.shape[1])
                scaled = (unit @ axes * np.sqrt(v.shape[1]) / 8 + 0.5 + shift) / 1.5
                keys.append(hilbert_keys(np.clip(scaled * (1 << BITS), 0, (1 << BITS) - 1)))
            batch["keys"] = list(np.stack(keys, 1))
            yield batch

    return add


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances row by row. Each depends on its two vectors alone, so equal distances stay equal."""
    apart = a - b
    with np.errstate(over="ignore", under="ignore"):
        out = np.sqrt((apart * apart).sum(1))
    # Squares of very large or small differences leave the range of doubles.
    odd = np.flatnonzero(~np.isfinite(out) | ((out < 1e-140) & apart.any(1)))
    largest = np.abs(apart[odd]).max(1, initial=0, keepdims=True)
    out[odd] = np.sqrt(((apart[odd] / largest) ** 2).sum(1)) * largest[:, 0]
    return out


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest ids of every query, itself left out; ties go to the smaller id.

    Rows that repeat an id, also a query's, count once, at the smallest distance.

    A matrix product finds those that may be among them, with room for its
    rounding; their distances are then computed from the differences.
    """
    if not len(ids) or not len(query_ids):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    scale = max(np.abs(vectors).max(), np.abs(queries).max())
    a, b = queries / scale, vectors / scale
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T)
    squares[query_ids[:, None] == ids[None]] = np.inf
    order = np.argsort(ids, kind="stable")
    starts = np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))
    by_id = squares if len(starts) == len(ids) else np.minimum.reduceat(squares[:, order], starts, axis=1)
    last = min(k, len(starts)) - 1
    bound = np.partition(by_id, last, axis=1)[:, last]
    slack = 1e-12 * ((a * a).sum(1) + (b * b).sum(1).max())
    q, row = np.nonzero((squares <= (bound + slack)[:, None]) & np.isfinite(squares))
    score = distances(queries[q], vectors[row])
    found = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[row], "score": score})
    found = found.sort_values(["query_id", "score", "vec_id"]).drop_duplicates(["query_id", "vec_id"])
    return found[found.groupby("query_id").cumcount() < k]


def near_on_curve(k: int, window: int):
    """Compares the queries of each partition, which is in curve order, with the rows around them."""

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = batch if before is None else pd.concat([before, batch], ignore_index=True)
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list()) if len(rows) else None
            for at in np.flatnonzero(rows["is_query"].to_numpy()):
                around = slice(max(0, at - window), at + window + 1)
                yield best(ids[at : at + 1], vectors[at : at + 1], ids[around], vectors[around], k)
            before = rows.tail(window)

    return search


def centre(rows: pd.DataFrame) -> pd.DataFrame:
    """(block, centre, radius) of one block."""
    vectors = np.stack(rows["vector"].to_list())
    middle = vectors.mean(0)
    radius = np.linalg.norm(vectors - middle, axis=1).max()
    return pd.DataFrame({"block": rows["block"].iloc[:1], "centre": [middle.tolist()], "radius": [radius]})


def blocks_in_reach(blocks: np.ndarray, centres: np.ndarray, radii: np.ndarray):
    """Repeats each query for the blocks that may hold a vector nearer than the ones it knows."""

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                wanted = np.stack(part["vector"].to_list())
                away = np.stack([np.linalg.norm(centres - v, axis=1) for v in wanted]) - radii
                reach = part["within"].fillna(np.inf).to_numpy() * (1 + 1e-9)
                query, block = np.nonzero(~(away > reach[:, None]))
                yield part[["query_id", "vector"]].iloc[query].assign(block=blocks[block])

    return send


def search_block(k: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_list())
        query_ids, wanted = queries["query_id"].to_numpy(), np.stack(queries["vector"].to_list())
        step = max(1, 20_000_000 // len(ids))
        return pd.concat([best(query_ids[i : i + step], wanted[i : i + step], ids, vectors, k) for i in range(0, len(wanted), step)])

    return search


def top(found: DataFrame, k: int) -> DataFrame:
    """(query_id, near): the k best distinct (score, vec_id) of each query in order."""
    pairs = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    near = F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k)
    return pairs.groupBy("query_id").agg(near.alias("near"))


def in_ranks(found: DataFrame) -> DataFrame:
    """A row for each neighbour of (query_id, near)."""
    placed = found.select("query_id", F.posexplode("near").alias("at", "n"))
    return placed.select("query_id", (F.col("at") + 1).alias("rank"), "n.vec_id", "n.score")


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): finite vectors other than zero, in double precision, of the commonest length."""
    v = F.col("embedding").cast("array<double>")
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & good & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, orders: int = ORDERS, window: int = WINDOW) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors of each query by Euclidean distance.

    vectors has vec_id and embedding; is_query is a condition on vec_id. Null
    and zero vectors, those with null or non-finite components, those of
    another length than most and rows without vec_id take no part. Rows that
    repeat a vec_id count as one candidate, at its smallest distance. An empty
    table gives no rows.
    """
    keyed = stage(usable(vectors).mapInPandas(curve_keys(orders), "vec_id long, vector array<double>, keys array<long>"), "keyed")
    rows = keyed.withColumn("is_query", is_query)
    found = None
    for order in range(orders):
        along = rows.select("vec_id", "vector", "is_query", F.get("keys", F.lit(order)).alias("key"))
        along = along.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key")
        near = along.mapInPandas(near_on_curve(k, window), RESULT)
        found = near if found is None else found.union(near)
    first = stage(top(found, k), "near")

    blocks = min(rows.count() // BLOCK_ROWS + 1, MAX_BLOCKS)
    ordered = rows.select("vec_id", "vector", F.get("keys", F.lit(0)).alias("key"))
    ordered = ordered.repartitionByRange(blocks, "key", "vec_id").withColumn("block", F.spark_partition_id())
    ordered = stage(ordered.drop("key"), "blocks")
    found = ordered.groupBy("block").applyInPandas(centre, "block int, centre array<double>, radius double").collect()
    if not found:
        return in_ranks(first)
    reach = blocks_in_reach(*(np.array([row[c] for row in found]) for c in ("block", "centre", "radius")))
    within = F.when(F.size("near") == k, F.element_at("near", -1)["score"]).alias("within")
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").join(first, "query_id", "left")
    queries = stage(queries.select("query_id", "vector", within).mapInPandas(reach, "query_id long, vector array<double>, block int"), "sent")
    # A block is repeated for every QUERY_ROWS queries that are sent to it.
    groups = queries.groupBy("block").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("groups"))
    ordered = ordered.join(groups, "block").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    parts = groups.select("block", F.col("groups").alias("parts"))
    queries = queries.join(parts, "block").withColumn("group", F.pmod(F.xxhash64("query_id"), "parts").cast("int"))
    searched = ordered.groupBy("block", "group").cogroup(queries.groupBy("block", "group")).applyInPandas(search_block(k), RESULT)
    known = first.select("query_id", F.explode("near").alias("n")).select("query_id", "n.vec_id", "n.score")
    return in_ranks(top(known.union(searched), k))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 100 == 0)
