"""Token ids of a collection in ORC files, ordered by document.

Documents are range-partitioned by doc_id before they are encoded, so every file
holds one range of ids in order. ORC run-length-encodes the integers, keeps row
indexes and a Bloom filter on doc_id for every stripe, and readers take stripes
in parallel and skip those that can't hold the documents asked for.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from podium.llm.word_codes import TextCodes
from podium.runtime import new_work_dir

END = 2
# Libraries differ in the letters and digits that Unicode added lately. This matches all but blocks that are complete.
UNSETTLED = (
    r"[^\x{0}-\x{52F}\x{2000}-\x{206F}\x{20A0}-\x{2BFF}\x{3000}-\x{303F}\x{3041}-\x{3096}\x{30A1}-\x{30FA}"
    r"\x{4E00}-\x{9FA5}\x{AC00}-\x{D7A3}\x{FE00}-\x{FE0F}\x{FF01}-\x{FF5E}\x{1F300}-\x{1FAFF}]"
)
FILE_COLUMNS = "doc_id long, part int, place long, n_tokens long, tokens array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def byte_letters() -> np.ndarray:
    """The letters, as UTF-16, that byte-level vocabularies write the 256 bytes with: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = np.zeros(256, dtype="<u2")
    letters[own] = own
    letters[letters == 0] = np.arange(256, 512 - len(own))
    return letters


def word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """The codes of words, which the tokenizer's model merges without splitting them again."""
    letters = byte_letters()
    vocabulary = tokenizer.get_vocab()
    size = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, i in vocabulary.items():
        size[i] = len(token)
    merges = Tokenizer(tokenizer.model)
    merges.pre_tokenizer = WhitespaceSplit()

    def encode(words: list[str]) -> list[bytes]:
        if not words:
            return []
        _, offsets, data = pa.array(words, pa.string()).buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[1 : len(words) + 1]
        spelled = np.insert(letters[np.frombuffer(data, dtype=np.uint8)[: ends[-1]]], ends[:-1], ord(" "))
        (found,) = merges.encode_batch_fast([spelled.tobytes().decode("utf-16-le")], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        # Tokens spell out their words, so their lengths tell where each word ends.
        cuts = (4 * (np.searchsorted(np.cumsum(size[ids]), ends) + 1)).tolist()
        codes = ids.tobytes()
        return [codes[a:b] for a, b in zip([0, *cuts], cuts)]

    return encode


def text_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    def encode(texts: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    return encode


@cache
def encoder(model: str) -> TextCodes:
    """One encoder for all tasks of a worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(model)
    # Texts may hold the strings of special tokens; they are ordinary text.
    tokenizer.encode_special_tokens = True
    parts = json.loads(model)
    before = parts["pre_tokenizer"] or {}
    # Other tokenizers get every text whole.
    splits_words = (
        (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) == ("ByteLevel", False, True)
        and parts["normalizer"] is None
        and all(token["special"] for token in parts["added_tokens"])
    )
    return TextCodes(word_encoder(tokenizer), text_encoder(tokenizer), UNSETTLED if splits_words else "")


def encode_batches(model: str, end: int):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = encoder(model).encode_texts(batch["text"])
            offsets = starts + np.arange(len(starts))
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.insert(ids, starts[1:], end)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], batch["place"], pa.array(np.diff(offsets)), tokens],
                names=["doc_id", "part", "place", "n_tokens", "tokens"],
            )

    return encode


def read_model(spark: SparkSession, path: str) -> str:
    """A tokenizer file as text; its size is that of a vocabulary."""
    return spark.read.text(path, wholetext=True).first().value


def write_tokens(docs: DataFrame, model: str, path: str, end: int = END) -> None:
    """Write the ids of every text, each document's followed by the end id, in ascending doc_id order.

    A null text counts as empty. Rows without doc_id come first; rows that
    share a doc_id stand in order of their texts' hashes.
    """
    key = ("doc_id", "text_hash")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    ordered = rows.repartitionByRange(*key).sortWithinPartitions(*key)
    parts = ordered.select("doc_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), "text")
    encoded = parts.mapInArrow(encode_batches(model, end), FILE_COLUMNS)
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, place, n_tokens, tokens); place grows in the order of the files. A filter on doc_id reads only the stripes that may hold it."""
    return spark.read.schema(FILE_COLUMNS).orc(path)


def checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["tokens"]
        offsets = lists.offsets.to_numpy()
        flat = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
        sums = [zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], batch["place"], batch["n_tokens"], pa.array(sums, pa.int64())],
            names=["doc_id", "part", "place", "n_tokens", "ids_crc32"],
        )


def token_index(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of written ids; start counts the ids of all documents before.

    Running sums are taken within each written part and over the parts' totals,
    of which there are as many as files.
    """
    rows = tokens.mapInArrow(checksums, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    offsets = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    within = W.partitionBy("part").orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(offsets, "part").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' token ids to ORC and return the index read back from the files."""
    model = read_model(spark, tokenizer or f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    path = new_work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model, path)
    return token_index(read_tokens(spark, path))
