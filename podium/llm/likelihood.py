"""Log-likelihood of whole documents under language models trained on the collection.

Two models are compared. The base counts every word of the training documents.
The recurrent model (see gru) reads the commonest words as tokens and all others
as one token, whose probability it shares out among them by the base counts; so
both give a probability to every text. The recurrent model is trained where the
data is: in each round every partition passes once over its part of the
training documents, and Spark averages the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.gru import Model
from podium.llm.text import stage

# Stands for the end of a document; no word holds a line break.
END = "\n"
SMOOTHING = 0.1
CLASSES = 32
TOKENS = 1024
# Every task gets the counts of words that make up at least this share of all tokens; there can't be more than a
# million of them, and texts have some ten thousands. The counts of all others are joined.
COMMON_SHARE = 1e-6
ROUNDS = 4
RATE = 0.01


def held_out(doc_id: Column) -> Column:
    """A tenth of the documents, by their id; a null id counts as an empty string."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, A-Z in lower case, and how many each text has; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    found = lists.flatten()
    # White space at either end of a text leaves an empty string there.
    full = pc.greater(pc.binary_length(found), 0)
    before = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
    return found.filter(full), np.diff(before[ends])


def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = split_words(batch["text"])[0].value_counts()
        words = pa.concat_arrays([counts.field("values"), pa.array([END])])
        n = pa.concat_arrays([counts.field("counts"), pa.array([len(batch["text"])], pa.int64())])
        yield pa.RecordBatch.from_arrays([words, n], names=["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over the texts, the end of each included."""
    return docs.select("text").mapInArrow(count_batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The commonest words, most frequent first, and what is known of all words.

    Token ids of the recurrent model: 0 any other word, 1 the end, then the
    words by frequency.
    """

    words: pa.Array
    counts: np.ndarray
    ends: int
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        whole = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == END, F.col("n")))).first()
        common = counts.where((F.col("word") != END) & (F.col("n") >= COMMON_SHARE * (whole[0] or 0))).collect()
        common.sort(key=lambda row: (-row["n"], row["word"]))
        words = pa.array([row["word"] for row in common], pa.string())
        return cls(words, np.array([row["n"] for row in common], dtype=float), whole[2] or 0, whole[0] or 0, whole[1])

    def token_counts(self) -> np.ndarray:
        head = self.counts[: TOKENS - 2]
        counts = np.zeros(TOKENS)
        counts[: len(head) + 2] = [self.total - self.ends - head.sum(), self.ends, *head]
        return counts

    def others(self) -> float:
        """Smoothed count of all words without a token of their own, unseen ones included."""
        own = min(len(self.counts), TOKENS - 2) + (self.ends > 0)
        return self.token_counts()[0] + SMOOTHING * (self.distinct - own + 1)

    def places(self, words: pa.Array) -> np.ndarray:
        """The places of words in the vocabulary, -1 if they have none."""
        return pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()


def tokens(places: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The token ids of each text, of which sizes tells the number of words, with its end."""
    ids = np.where((places >= 0) & (places < TOKENS - 2), places + 2, 0).astype(np.int32)
    ends = np.cumsum(sizes)
    return np.split(np.insert(ids, ends, 1), ends + np.arange(1, len(ends) + 1))[:-1]


def train_partition(model: Model, vocabulary: Vocabulary, rate: float):
    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, moments, seen = model.with_flat(model.flat()), {}, 0
        for batch in batches:
            words, sizes = split_words(batch["text"])
            if len(sizes):
                own.train(tokens(vocabulary.places(words), sizes), moments, rate)
                seen += len(words) + len(sizes)
        if seen:
            values = own.flat().astype(float)
            columns = [np.arange(len(values), dtype=np.int32), values, np.full(len(values), seen)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["at", "value", "seen"])

    return train


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Model:
    """A model that has read every document once, in rounds of equal parts.

    Only averaged weights, a fixed number, reach the driver.
    """
    model = Model.start(vocabulary.token_counts(), CLASSES)
    for r in range(rounds):
        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == r).select("text")
        weights = part.mapInArrow(train_partition(model, vocabulary, RATE / (1 + r)), "at int, value double, seen long")
        mean = (F.sum(F.col("value") * F.col("seen")) / F.sum("seen")).alias("value")
        averaged = weights.groupBy("at").agg(mean).orderBy("at").select("value").collect()
        if averaged:
            model = model.with_flat(np.array([row["value"] for row in averaged]))
    return model


PARTS = (
    "doc_id long, key long, held_out boolean, n_tokens long, n_common long, common double, "
    "n_others long, others double, model double, rare array<string>"
)


def score_partition(model: Model, vocabulary: Vocabulary):
    """For each document what can be summed without the counts of rare words, and those words."""
    logs = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)
    end = log10(vocabulary.ends + SMOOTHING)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes = split_words(batch["text"])
            places, text = vocabulary.places(words), np.repeat(np.arange(len(sizes)), sizes)
            rare, other = places < 0, places >= TOKENS - 2

            def count(chosen: np.ndarray) -> np.ndarray:
                return np.bincount(text[chosen], minlength=len(sizes))

            def log_sum(chosen: np.ndarray) -> np.ndarray:
                # Without any chosen word bincount gives integers.
                return np.bincount(text[chosen], weights=logs[places[chosen]], minlength=len(sizes)).astype(float)

            n_rare = count(rare)
            offsets = np.concatenate(([0], np.cumsum(n_rare))).astype(np.int32)
            columns = {
                "n_tokens": sizes + 1,
                "n_common": sizes - n_rare + (vocabulary.ends > 0),
                "common": log_sum(~rare) + end,
                "n_others": count(other) + n_rare,
                "others": log_sum(other),
                "model": model.score(tokens(places, sizes)) if len(sizes) else np.empty(0),
            }
            out = {c: batch[c] for c in ("doc_id", "key", "held_out")} | {c: pa.array(v) for c, v in columns.items()}
            out["rare"] = pa.ListArray.from_arrays(pa.array(offsets), words.filter(pa.array(rare)))
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    return score


def log_likelihood(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of docs.

    Scores are log10 probabilities of the whole text and its end. A null text
    counts as empty and has its end only. Without training documents all words
    are unseen. Equal rows get equal scores.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = stage(word_counts(training), "counts")
    vocabulary = Vocabulary.of(counts)
    model = train(training, vocabulary)

    keyed = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    parts = stage(keyed.mapInArrow(score_partition(model, vocabulary), PARTS), "parts")
    rare = parts.select("key", F.posexplode("rare").alias("at", "word"))
    n = F.coalesce("n", F.lit(0))
    # Equal rows share a key: the sums are divided by their number.
    copies = F.count_if(F.col("at") == 0)
    summed = rare.join(counts, "word", "left").groupBy("key").agg(
        (F.sum(F.log10(n + SMOOTHING)) / copies).alias("rare_log"), (F.count_if(n > 0) / copies).cast("long").alias("rare_known")
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    everything = log10(vocabulary.total + SMOOTHING * (vocabulary.distinct + 1))
    return parts.drop("rare").join(summed, "key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("common") + rare_log - F.col("n_tokens") * everything).alias("base_score"),
        (F.col("model") + F.col("others") + rare_log - F.col("n_others") * log10(vocabulary.others())).alias("score"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its log-likelihood under the word counts and under the recurrent model."""
    return log_likelihood(spark.read.parquet(f"{tables_dir}/documents.parquet"))
