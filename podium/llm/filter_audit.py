"""What each quality filter removes, in every order the filters can be applied in.

Five filters judge a document by its text. Documents that fail the same filters
are one cell, so the collection shrinks to 32 counts for each part of it. A walk
through all subsets of filters in Gray-code order then switches one filter at a
time: every cell counts how many of its failed filters are on, and a cell's
documents leave or come back when that count leaves or reaches zero. The 32
survivor counts are kept, and what a filter removes at a step of an order is the
difference of two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.text import stage

# The filters by letter: A too few words, B too few different words, C too many capitals, D marks that prose doesn't
# use, E the text of a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# UTF-8 bytes that continue a character.
CONTINUED = bytes(range(0x80, 0xC0))
REPEATED = 1 << FILTERS.index("E")
MEASURES = ("documents", "good", "toxic")
# Parts that are audited at a time; each gives 600 rows.
PARTS = 100

ORDERS = np.array(list(permutations(range(len(FILTERS)))))
AFTER = np.cumsum(1 << ORDERS, axis=1)
BEFORE = AFTER - (1 << ORDERS)
NAMES = ["".join(FILTERS[f] for f in order) for order in ORDERS]
RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: bytes) -> int:
    """Which of the filters A to D a text fails, as a bit each."""
    words = text.split()
    letters = len(text) - len(text.translate(None, CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * letters > MAX_CAPITALS_PERCENT * len(text.translate(None, CONTINUED)),
        len(text.translate(None, MARKS)) < len(text),
    )
    return sum(f << i for i, f in enumerate(failed))


def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces texts by their failures and a digest that equal texts share."""
    for batch in batches:
        texts = [text or b"" for text in batch["text"].to_pylist()]
        failed = pa.array([failed_filters(text) for text in texts], pa.int32())
        digests = pa.array([hashlib.blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], failed, digests], names=["doc_id", "part", "failed", "digest"])


def cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, failed, documents, good, toxic): how many documents of a part fail exactly these filters.

    docs has doc_id, text and the column part, labels has doc_id, quality and
    toxic. A null text counts as empty, a null part as an empty string and a
    null doc_id as larger than all others. Rows that share the smallest doc_id
    of a text don't repeat each other. Labels that are listed twice count if
    one row says so.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    judged = texts.mapInArrow(judge, texts.select("doc_id", "part").schema.add("failed", "integer").add("digest", "binary"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = stage(judged.join(marks, "doc_id", "left"), "judged")

    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "of")
    # A text and its smallest id belong to one row, so no key of this join is common.
    placed = rows.join(first, (F.col("digest") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first")), "left")
    failed = F.col("failed") + F.when(F.col("of").isNull(), REPEATED).otherwise(0)
    return placed.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )


def survivors(counts: np.ndarray) -> np.ndarray:
    """counts[..., failed] documents fail these filters; [..., applied] of them are left by a subset of the filters."""
    cell = np.arange(counts.shape[-1])
    on, left, applied = np.zeros_like(cell), counts.sum(-1), 0
    states = np.empty_like(counts)
    states[..., 0] = left
    for n in range(1, len(cell)):
        switched = n & -n
        applied ^= switched
        concerned = cell & switched != 0
        if applied & switched:
            left = left - counts[..., concerned & (on == 0)].sum(-1)
            on += concerned
        else:
            on -= concerned
            left = left + counts[..., concerned & (on == 0)].sum(-1)
        states[..., applied] = left
    return states


def steps(states: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of every order and step, from states[part, measure, applied]."""
    every = states.shape[-1] - 1
    one = 1 << np.arange(len(FILTERS))
    documents = states[:, 0]
    lost = states[:, :, BEFORE] - states[:, :, AFTER]
    removed = lost[:, 0]
    fails = documents[:, :1] - documents[:, one]
    alone = documents[:, every - one] - documents[:, [every]]
    shapley = np.stack([removed[:, ORDERS == f].sum(1) for f in range(len(FILTERS))], axis=1)
    return {
        "kept": documents[:, AFTER],
        "removed": removed,
        "redundant": fails[:, ORDERS] - removed,
        "unique_fails": alone[:, ORDERS],
        "good_lost": lost[:, 1],
        "toxic_lost": lost[:, 2],
        "shapley": shapley[:, ORDERS],
    }


def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PARTS):
            rows = batch.slice(at, PARTS).to_pylist()
            counts = np.zeros((len(rows), len(MEASURES), 1 << len(FILTERS)), dtype=np.int64)
            for i, row in enumerate(rows):
                for cell in row["cells"]:
                    counts[i, :, cell["failed"]] = [cell[m] for m in MEASURES]
            found = steps(survivors(counts))
            n = len(FILTERS)
            columns = {
                "part": pa.array(np.repeat([row["part"] for row in rows], ORDERS.size), pa.string()),
                "filter_order": pa.array(np.tile(np.repeat(NAMES, n), len(rows)), pa.string()),
                "step": pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(rows) * len(ORDERS))),
            }
            yield pa.RecordBatch.from_pydict(columns | {name: pa.array(values.ravel()) for name, values in found.items()})


def audit(cells: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: what the step keeps and removes.

    removed is what the step's filter takes away, redundant what it fails that
    an earlier step took, unique_fails what no other filter fails, good_lost and
    toxic_lost the labelled documents among those removed, and shapley the
    filter's removals summed over all orders. Without cells there are no rows.
    """
    by_part = cells.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))
    return by_part.mapInArrow(walk, RESULT)


def source_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the documents of every source."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return audit(cells(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
