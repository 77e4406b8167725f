"""Ranked lexical search of a whole collection for a set of query texts.

Only terms of the queries are looked for, so a document shrinks to their counts.
Documents are then scored a few thousand at a time. For each query, bitmaps of
its terms say which of them every document holds; documents with the same terms
form a group, and no document of a group can score more than its terms could at
best. Groups are evaluated from the highest of these bounds down, until the next
one is below the worst score that is still wanted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from podium.llm.text import stage

# A term is a run of ASCII digits, ASCII letters and all other than ASCII characters; only A-Z are lower-cased.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else ord(" ") for b in range(256))
TOP = 20
# Queries are searched for in blocks with about so many different terms, which bounds what every task is sent.
BLOCK_TERMS = 16_384
# Documents scored at a time.
SLICE = 2048
# Documents of the best groups evaluated at a time.
STEP = 64
# Partial results of a query are ranked in so many groups first.
GROUPS = 64
FOUND = "query int, item_id long, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Query:
    item_id: int | None
    terms: Counter


def query_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[list[Query]]:
    """The queries in order, in blocks of bounded size. Rows equal in item_id and text are one query."""
    rows = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
    block, known = [], set()
    for row in rows.orderBy("item_id", "text").toLocalIterator():
        query = Query(row.item_id, Counter(terms(row.text)))
        if block and len(known | query.terms.keys()) > block_terms:
            yield block
            block, known = [], set()
        block.append(query)
        known |= query.terms.keys()
    if block:
        yield block


def count_terms(vocabulary: dict[bytes, int]):
    """(doc_id, n, terms, counts): a document's length and how often it holds each term of the vocabulary."""

    def lists(values: list, offsets: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, ids, counts = [], [0], [], []
            for text in batch["text"].to_pylist():
                found = terms(text)
                own = Counter(map(vocabulary.get, found))
                own.pop(None, None)
                lengths.append(len(found))
                ids += own.keys()
                counts += own.values()
                ends.append(len(ids))
            offsets = np.array(ends, dtype=np.int32)
            columns = [batch["doc_id"], pa.array(lengths, pa.int64()), lists(ids, offsets), lists(counts, offsets)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    return count


@dataclass
class Statistics:
    """Documents with a term, all their terms, and each known term's weight."""

    documents: int
    length: int
    weights: np.ndarray

    @classmethod
    def of(cls, counted: DataFrame, n_terms: int) -> Statistics:
        whole = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("length")).first()
        held = np.zeros(n_terms, dtype=np.int64)
        # One row for each term of the vocabulary at most.
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[row["term"]] = row["count"]
        n = whole["documents"]
        return cls(n, whole["length"] or 0, np.array([floor(1000 * log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64))


class Best:
    """The highest scores so far of one query, ties to the smaller doc_id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.scores = self.ids = np.zeros(0, dtype=np.int64)

    def least(self) -> int:
        """What a document has to reach to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.k]
        order = order[scores[order] > 0]
        self.scores, self.ids = scores[order], ids[order]


def by_presence(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """present[term, document] as distinct columns, and each document's place among them."""
    packed = np.packbits(present, axis=0, bitorder="little")
    wide = np.zeros((present.shape[1], -(-len(packed) // 8) * 8), dtype=np.uint8)
    wide[:, : len(packed)] = packed.T
    masks = wide.view(np.uint64)
    first = group = None
    for column in masks.T:
        key = column if group is None else np.unique(column, return_inverse=True)[1] + group * len(column)
        _, first, group = np.unique(key, return_index=True, return_inverse=True)
    return present[:, first], group


def search_slice(best: Best, weights: np.ndarray, impacts: np.ndarray, present: np.ndarray, highest: np.ndarray, ids: np.ndarray) -> None:
    """Add a slice's documents to the best of one query. All but ids have a row for each of its terms."""
    masks, group = by_presence(present)
    # Whole numbers far below 2**53, so doubles are exact.
    bounds = ((weights * highest).astype(float) @ masks.astype(float))[group]
    order = np.argsort(-bounds, kind="stable")
    for at in range(0, len(order), STEP):
        if bounds[order[at]] < best.least():
            break
        some = order[at : at + STEP]
        best.add(weights @ impacts[:, some], ids[some])


def score(queries: list[Query], vocabulary: dict[bytes, int], known: Statistics, k: int):
    """The best documents of every query in each partition of counted documents."""
    places = [np.array([vocabulary[t] for t in q.terms], dtype=np.int64) for q in queries]
    weights = [known.weights[p] * np.array(list(q.terms.values()), dtype=np.int64) for p, q in zip(places, queries)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                ids, n = part["doc_id"].to_numpy(), part["n"].to_numpy()
                held, counts = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(len(ids)), pc.list_value_length(part["terms"]).to_numpy())
                measure = 75 + (25 * n * known.documents) // max(known.length, 1)
                impacts = np.zeros((len(vocabulary), len(ids)), dtype=np.int32)
                impacts[held, doc] = (10**9 * counts) // (1000 * counts + 12 * measure[doc])
                present, highest = impacts > 0, impacts.max(1, initial=0).astype(np.int64)
                for own, place, weight in zip(best, places, weights):
                    if len(place):
                        search_slice(own, weight, impacts[place], present[place], highest[place], ids)
        rows = [(i, q.item_id, int(d), int(s)) for i, (q, b) in enumerate(zip(queries, best)) for d, s in zip(b.ids, b.scores)]
        columns = list(zip(*rows)) or [()] * 4
        types = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["query", "item_id", "doc_id", "score"])

    return run


def ranked(found: DataFrame, k: int, *keys: str | Column) -> DataFrame:
    order = W.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that match each item best, highest score first.

    docs has doc_id and text, items has item_id and text. Null texts have no
    terms; items without terms and documents without one of an item's terms
    give no rows. Rows of docs without doc_id count in the statistics but are
    never found. Rows that share a doc_id are found one by one; items that share
    an id but not their text are ranked one by one.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for queries in query_blocks(items, block_terms):
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(q.terms for q in queries))))}
        counted = texts.mapInArrow(count_terms(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>")
        counted = stage(counted, "term-counts")
        known = Statistics.of(counted, len(vocabulary))
        found = counted.where("doc_id IS NOT NULL").mapInArrow(score(queries, vocabulary, known, k), FOUND)
        found = found.withColumn("group", F.pmod(F.spark_partition_id(), F.lit(GROUPS)))
        best = ranked(ranked(found, k, "query", "group").drop("rank"), k, "query")
        out = out.union(stage(best.select("item_id", "rank", "doc_id", "score"), "found"))
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents nearest in wording to every benchmark item."""
    read = spark.read.parquet
    return search(read(f"{tables_dir}/documents.parquet"), read(f"{tables_dir}/benchmark.parquet"))
