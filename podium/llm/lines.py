"""Removal of passages that repeat an earlier one anywhere in the collection.

A text is cut into lines, at line breaks and after sentence ends, and long
sentences further at places set by their words, so that a passage of 50 words
holds three whole lines wherever it starts. Every run of three lines is hashed; a run that occurs again, in the same or another document,
is removed everywhere but at its first place. Overlapping runs merge, so a longer
repeated passage goes as a whole; whether it is long enough to matter is judged
after that, so passages made of short lines go as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.text import stage

WINDOW = 3
# Shorter passages ("Yes. No. Yes.") recur by chance.
MIN_CHARS = 80
# No line has more words than this. A passage of n words shares all cuts with its copy but for those in its first and
# last LONG words, so 4 * LONG words hold three whole lines.
LONG = 12
# As many words don't recur by chance, however short they are.
MANY_WORDS = 24
# Texts are cut in parts of about so many bytes, which bounds memory.
PART_BYTES = 1 << 20

WHITE, STOP = 1, 2
KIND = np.zeros(256, dtype=np.uint8)
KIND[list(b" \t\x0b\f\r\n")] |= WHITE
KIND[list(b".!?\n")] |= STOP
# Each byte's number in hashes, and an odd factor with its inverse modulo 2**64.
CODES = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with every bit depending on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of any stretches of some bytes, from sums over all bytes before each place."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(CODES[data] * powers(FACTOR, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def extreme(x: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` neighbours."""
    size = 1
    while 2 * size <= width:
        x, size = of(x[:-size], x[size:]), 2 * size
    return of(x[: size - width], x[width - size :]) if size < width else x


def cuts(hashes: np.ndarray, line: np.ndarray, width: int = LONG) -> np.ndarray:
    """Whether to cut after each word: it has the least hash of some `width` neighbouring words of its line.

    So there is a cut among any `width` words, and only words that near decide on it.
    """
    if len(hashes) < width:
        return np.zeros(len(hashes), dtype=bool)
    least = extreme(hashes, width, np.minimum)
    least[line[width - 1 :] != line[: len(line) - width + 1]] = 0
    around = np.zeros(width - 1, dtype=np.uint64)
    return extreme(np.concatenate((around, least, around)), width, np.maximum) == hashes


@dataclass
class Lines:
    """The lines with a word of several texts, in order.

    text is the place of a line's text, at the line's number in it. A line's
    words reach from start to end; with the white space and separators that go
    with it, it reaches from left to right.
    """

    text: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    words: np.ndarray
    hash: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Lines:
        """data holds the UTF-8 bytes of all texts; text i reaches from offsets[i] to offsets[i + 1]."""
        kind = KIND[data]
        stop, word = kind & STOP != 0, kind & WHITE == 0
        new = np.zeros(len(data) + 1, dtype=bool)
        new[1:-1] = stop[:-1] & ~stop[1:]
        new[offsets] = True
        inside = word[1:] & word[:-1] & ~new[1:-1]
        start = np.flatnonzero(word & ~np.append(False, inside)[: len(word)])
        end = np.flatnonzero(word & ~np.append(inside, False)[: len(word)]) + 1
        line = np.cumsum(new, dtype=np.int32)[start]
        hasher = Hasher(data)
        last = np.flatnonzero((np.diff(line, append=-1) != 0) | cuts(hasher.of(start, end) | np.uint64(1), line))
        first = np.append(0, last[:-1] + 1)[: len(last)]
        start, end, line = start[first], end[last], line[first]
        bounds = np.flatnonzero(new)
        inner = np.diff(line) == 0
        left, right = bounds[line - 1], bounds[line]
        left[1:][inner] = right[:-1][inner] = end[:-1][inner]
        text = np.searchsorted(offsets, start, "right") - 1
        at = np.arange(len(text)) - np.searchsorted(text, text)
        return cls(text, at, start, end, left, right, last - first + 1, hasher.of(start, end))

    def runs(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """The first line of every run of `window` lines, and the run's hash. A text of fewer lines is one run."""
        n, total = len(self.text), np.zeros(len(self.text), dtype=np.uint64)
        whole = np.ones(n, dtype=bool)
        for k in range(window):
            there = np.zeros(n, dtype=bool)
            there[: max(n - k, 0)] = self.text[k:] == self.text[: max(n - k, 0)]
            member = np.where(there, np.append(self.hash[k:], np.zeros(min(k, n), dtype=np.uint64)), np.uint64(0))
            total = mixed(total * np.uint64(FACTOR) + member)
            whole &= there
        first = np.flatnonzero(whole | (self.at == 0))
        return first, total[first]


def parts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of the first text, bytes, offsets) of successive parts of a binary column; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART_BYTES, "right")) - 1)
        to = min(to, len(texts))
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def hashed_runs(window: int, places: bool):
    """(hash) of every run, with places also (id, text_hash, first): its document and first line."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in parts(batch.column("text")):
                lines = Lines.of(data, offsets)
                first, hashes = lines.runs(window)
                out = {"hash": pa.array(hashes.view(np.int64))}
                if places:
                    rows = pa.array(lines.text[first] + at)
                    out |= {c: batch.column(c).take(rows) for c in ("id", "text_hash")}
                    out["first"] = pa.array(lines.at[first].astype(np.int32))
                yield pa.RecordBatch.from_pydict(out)

    return find


def without(data: np.ndarray, offsets: np.ndarray, runs: list[np.ndarray], window: int, min_chars: int) -> Iterator[tuple[bytes, int]]:
    """Each text without the lines of the given runs, and how many lines that were."""
    lines = Lines.of(data, offsets)
    bounds = np.searchsorted(lines.text, np.arange(len(offsets)))
    chars = np.append(0, np.cumsum(data & 0xC0 != 0x80))
    chars = np.append(0, np.cumsum(chars[lines.end] - chars[lines.start]))
    words = np.append(0, np.cumsum(lines.words))
    for i, firsts in enumerate(runs):
        covered = np.zeros(bounds[i + 1] - bounds[i] + 2, dtype=np.int8)
        for k in range(window):
            covered[np.minimum(firsts + k, len(covered) - 2) + 1] = 1
        covered[-1] = 0
        edges = np.flatnonzero(np.diff(covered)) + bounds[i]
        kept, at, removed = [], offsets[i], 0
        for a, b in zip(edges[::2], edges[1::2]):
            if chars[b] - chars[a] >= min_chars or words[b] - words[a] >= MANY_WORDS:
                kept.append(data[at : lines.left[a]].tobytes())
                at, removed = lines.right[b - 1], removed + int(b - a)
        kept.append(data[at : offsets[i + 1]].tobytes())
        yield b"".join(kept), removed


def cut(window: int, min_chars: int):
    def rest(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        found: list[tuple[bytes | None, int]] = [(None, 0)] * len(texts)
        rows = np.flatnonzero(texts.notna().to_numpy())
        for at, data, offsets in parts(pa.array(texts.iloc[rows], type=pa.large_binary())):
            own = rows[at : at + len(offsets) - 1]
            for row, result in zip(own, without(data, offsets, [runs.iloc[r] for r in own], window, min_chars)):
                found[row] = result
        return pd.DataFrame(found, columns=["text", "removed"])

    return F.pandas_udf(rest, "text binary, removed int")


def remove_repeats(docs: DataFrame, window: int = WINDOW, min_chars: int = MIN_CHARS) -> DataFrame:
    """docs with repeated runs of lines cut from text, and a column removed_lines.

    The first place of a run is that with the smallest doc_id (null first),
    then the earliest in the text. Rows equal in doc_id and text are one
    document here and keep or lose the same lines. White space around lines and
    blank lines don't count. Repeated passages of fewer than min_chars
    characters and MANY_WORDS words stay. Texts without repeats, null and empty ones stay as they
    are; a text that repeats others throughout becomes empty. An input column
    named removed_lines is replaced.

    Runs are first counted by their hash alone; only those that occur again are
    staged with their places. A run common to many documents is counted before
    the shuffle and split by adaptive execution in the join.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.hash("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    placed = T.StructType([T.StructField("hash", T.LongType()), *texts.schema.fields[:2], T.StructField("first", T.IntegerType())])
    hashes = texts.select("text").mapInArrow(hashed_runs(window, places=False), "hash long")
    repeated = hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = stage(texts.mapInArrow(hashed_runs(window, places=True), placed).join(repeated, "hash"), "repeated-runs")

    place = F.struct("id", "text_hash", "first")
    kept_place = found.groupBy("hash").agg(F.min(place).alias("kept_place"))
    later = found.join(kept_place, "hash").where(place != F.col("kept_place"))
    covered = later.groupBy("id", "text_hash").agg(F.collect_set("first").alias("runs"))

    kept = [c for c in docs.columns if c != "removed_lines"]
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.hash("row.text") == F.col("text_hash"))
    repeats = F.col("runs").isNotNull()
    rest = cut(window, min_chars)(F.when(repeats, F.col("row.text").cast("binary")), "runs")
    text = F.when(repeats, F.col("rest.text").cast("string")).otherwise(F.col("row.text"))
    return (
        docs.select(F.struct(*kept).alias("row"))
        .join(covered, same, "left")
        .select("row", "runs", rest.alias("rest"))
        .select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept), F.col("rest.removed").alias("removed_lines"))
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """docs without repeated lines; documents of which nothing is left are dropped."""
    cut = remove_repeats(docs)
    return cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its text without repeated passages, and how many lines were removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(docs.select("doc_id", "text"))
