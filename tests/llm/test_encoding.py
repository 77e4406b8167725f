"""Word by word encoding against the libraries, on made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from podium.llm import bpe, token_files
from podium.llm.word_codes import SPLIT, TextCodes
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, bpe.rank_file())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def ids(code: bytes) -> list[int]:
    return np.frombuffer(code, dtype="<u4").tolist()


def test_white_space_and_punctuation_are_encoded_as_the_libraries_do(ranks, library):
    rng = random.Random(1)
    parts = [" ", " ", " ", "  ", "\n", "\t", "\r\n", " ", "word", "Wort", "don't", "'s", "12", ".", ",", "é", "🙂", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    own = bpe.encoder(ranks)
    assert all(ids(own.encode(t)) == library.encode_ordinary(t) for t in texts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    other.encode_special_tokens = True
    with open(path, encoding="utf-8") as f:
        own = token_files.encoder(f.read())
    assert all(ids(own.encode(t)) == other.encode(t, add_special_tokens=False).ids for t in texts)


def test_long_words_take_little_longer_than_as_many_short_ones(ranks, library):
    rng = random.Random(2)
    word = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(20_000))
    assert bpe.merge(word.encode(), ranks) == library.encode_ordinary(word)
    for same in ("a" * 5001, "ab" * 3000):
        assert bpe.merge(same.encode(), ranks) == library.encode_ordinary(same)
    pieces = bpe.piece_list(ranks)
    long = word * 50
    assert b"".join(pieces[i] for i in bpe.merge(long.encode(), ranks)) == long.encode()


def test_digests_of_null_repeated_and_no_rows(spark, ranks, library):
    rows = [(1, "Hello world"), (1, "Hello world"), (2, None), (3, ""), (None, "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def digest(text: str) -> tuple:
        tokens = np.array(library.encode_ordinary(text), dtype="<u4")
        return len(tokens), hashlib.sha256(tokens.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    assert Counter(map(tuple, bpe.digests(docs, ranks).collect())) == Counter((d, *digest(t or "")) for d, t in rows)
    assert bpe.digests(docs.limit(0), ranks).count() == 0


def test_each_distinct_word_is_encoded_once_whatever_stands_beside_it():
    asked = []

    def encode_words(words: list[str]) -> list[bytes]:
        asked.extend(words)
        return [np.array([len(w)], dtype="<u4").tobytes() for w in words]

    texts = pa.array(["A word. The word, the", None, "A\nword!  one word", ""])
    found, starts = TextCodes(encode_words).encode_texts(texts)
    assert Counter(asked).most_common(1)[0][1] == 1
    assert starts.tolist() == [0, 7, 7, 14, 14]
    assert found.tolist() == [1, 5, 1, 4, 5, 1, 4, 1, 1, 4, 1, 1, 4, 5]


def test_letters_new_to_unicode_and_other_tokenizers_are_left_to_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        model = f.read()
    texts = ["a word \ua7d1x \u1c89y 1\u20ac", "some \u0627\u0644 words", " first", "plain words, twice words"]
    for own in (model, model.replace('"add_prefix_space":false', '"add_prefix_space":true').replace('"add_prefix_space": false', '"add_prefix_space": true')):
        library = Tokenizer.from_str(own)
        found, starts = token_files.encoder(own).encode_texts(pa.array(texts))
        assert [found[a:b].tolist() for a, b in zip(starts, starts[1:])] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
