"""Byte-level BPE encoding and decoding.

A rank file lists the known byte strings, each with its rank, which is also its
token id. A word starts as single bytes; the two neighbours whose union has the
lowest rank are merged, again and again, until no union is known. Each task
merges a distinct word once and looks it up from then on. Decoding joins the
byte strings of the ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from podium.llm.word_codes import TextCodes


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: a base64 byte string and its rank on each line. Its size is that of a vocabulary."""
    lines = (row.value.split() for row in spark.read.text(path).collect())
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one word.

    Unions wait in order of their rank, then of their place, so the time for a
    word grows hardly faster than its length.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    # The piece that begins at i ends at end[i]; before[i] is where the one ahead of it begins.
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(waiting)
    while waiting:
        _, i, to = heappop(waiting)
        middle = end[i]
        if middle in (0, n) or end[middle] != to:
            continue  # one of the two pieces has changed since
        end[i], end[middle] = to, 0
        if to < n:
            before[to] = i
            if (rank := ranks.get(word[i : end[to]])) is not None:
                heappush(waiting, (rank, i, end[to]))
        if i and (rank := ranks.get(word[before[i] : to])) is not None:
            heappush(waiting, (rank, before[i], to))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : end[i]]])
        i = end[i]
    return ids


def encoder(ranks: dict[bytes, int]) -> TextCodes:
    return TextCodes(lambda words: [np.array(merge(w.encode(), ranks), dtype="<u4").tobytes() for w in words])


def decode(ids: bytes, pieces: list[bytes]) -> bytes:
    """The bytes that ids, as little-endian 32-bit integers, stand for."""
    return b"".join([pieces[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])


def piece_list(ranks: dict[bytes, int]) -> list[bytes]:
    pieces = [b""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return pieces


def each_text(ranks: dict[bytes, int], columns: Callable[[list[bytes]], list[pa.Array]], names: list[str]):
    """Replaces the column text of each batch by columns made from the texts' ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = encoder(ranks)
        for batch in batches:
            ids, starts = codes.encode_texts(batch["text"])
            found = columns([ids[a:b].tobytes() for a, b in zip(starts, starts[1:])])
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in kept), *found], names=[*kept, *names])

    return run


def tokenize(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """docs with a column tokens (ids) in place of text.

    Every row gives one row; a null text counts as empty and has no tokens. An
    input column named tokens is replaced.
    """

    def tokens(codes: list[bytes]) -> list[pa.Array]:
        offsets = np.concatenate(([0], np.cumsum([len(c) // 4 for c in codes]))).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(codes), dtype="<i4")))]

    rows = docs.drop("tokens")
    schema = rows.drop("text").schema.add("tokens", T.ArrayType(T.IntegerType()))
    return rows.mapInArrow(each_text(ranks, tokens, ["tokens"]), schema)


def digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of the ids and of the bytes decoded from them.

    Every row gives one row, also repeated ones; a null text counts as empty.
    """

    def digest(codes: list[bytes]) -> list[pa.Array]:
        pieces = piece_list(ranks)
        return [
            pa.array([len(c) // 4 for c in codes], pa.int64()),
            pa.array([hashlib.sha256(c).hexdigest() for c in codes], pa.string()),
            pa.array([hashlib.sha256(decode(c, pieces)).hexdigest() for c in codes], pa.string()),
        ]

    names = ["n_tokens", "ids_sha256", "decoded_sha256"]
    schema = docs.select("doc_id").schema.add("n_tokens", "long").add(names[1], "string").add(names[2], "string")
    return docs.select("doc_id", "text").mapInArrow(each_text(ranks, digest, names), schema)


def rank_file() -> str:
    return f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return digests(docs, read_ranks(spark, rank_file()))
