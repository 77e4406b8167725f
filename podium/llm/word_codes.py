"""Token ids of texts from the token ids of the words they repeat.

Codes are ids as little-endian 32-bit integers, so a text's code is that of its
words joined.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The split that byte-level BPE vocabularies are made with: merges never cross it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The split always begins a word at a space before anything but white space.
BEFORE_WORD = re.compile(r" (?=\S)")
# A space that doesn't begin a word, for Arrow.
OTHER_SPACE = r" (?:[\x09-\x0D\x1C-\x1F\x{85}\p{Z}]|\z)"
# Some 130 MB.
KNOWN_WORDS = 600_000
# Texts are looked up together up to about this many bytes.
TOGETHER = 8 << 20


def strings(array: pa.Array) -> list[str]:
    """What to_pylist() gives, several times faster."""
    return array.to_numpy(zero_copy_only=False).tolist()


def ends(sizes: pa.Array) -> np.ndarray:
    return np.cumsum(sizes.to_numpy(), dtype=np.int64)


class TextCodes:
    """Encodes texts with a function from distinct words, cut by SPLIT, to their codes.

    Texts are cut at the spaces that begin a word. What stands between, mostly a
    word with its punctuation, is cut into words once for all texts looked up
    together. Some KNOWN_WORDS, and those of one call, are remembered at a time.

    What stands before the first such space is given to encode_whole, and so are
    all texts that match the pattern whole.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[bytes]],
        encode_whole: Callable[[list[str]], list[bytes]] | None = None,
        whole: str | None = None,
    ) -> None:
        self.encode_words = encode_words
        self.encode_whole = encode_whole or self.encode_each
        self.whole = whole
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def words(self, words: list[str]) -> list[bytes]:
        """The codes of distinct words."""
        codes = list(map(self.known.get, words))
        places = [i for i, code in enumerate(codes) if code is None]
        if places:
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            new = [words[i] for i in places]
            found = self.encode_words(new)
            self.known.update(zip(new, found))
            for i, code in zip(places, found):
                codes[i] = code
        return codes

    def encode_each(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        distinct = list({word for words in split for word in words})
        codes = dict(zip(distinct, self.words(distinct)))
        return [b"".join([codes[word] for word in words]) for words in split]

    def encode(self, text: str) -> bytes:
        return self.encode_texts(pa.array([text], pa.string()))[0].tobytes()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end of the last; a null text has none."""
        texts = texts.fill_null("")
        step = max(1, len(texts) * TOGETHER // max(texts.nbytes, 1))
        ids, starts, total = [np.empty(0, "<i4")], [np.zeros(1, np.int64)], 0
        for at in range(0, len(texts), step):
            found, text_ends = self.encode_together(texts.slice(at, step))
            ids.append(found)
            starts.append(total + text_ends)
            total += len(found)
        return np.concatenate(ids), np.concatenate(starts)

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """What stands between the spaces that begin a word; one item at least for each text."""
        apart = pc.match_substring_regex(texts, OTHER_SPACE).to_numpy(zero_copy_only=False)
        whole = np.zeros(len(texts), dtype=bool)
        if self.whole is not None:
            whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
            apart = apart | whole
        if not apart.any():
            return pc.split_pattern(texts, " ")
        found = [[t] if w else BEFORE_WORD.split(t) for t, w in zip(strings(texts.filter(pa.array(apart))), whole[apart])]
        plain = pc.split_pattern(texts.filter(pa.array(~apart)), " ")
        order = np.concatenate((np.flatnonzero(~apart), np.flatnonzero(apart)))
        return pa.concat_arrays([plain, pa.array(found, pa.list_(pa.string()))]).take(pa.array(np.argsort(order)))

    def encode_together(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lists = self.cut(texts)
        pieces, last = lists.flatten(), ends(pc.list_value_length(lists))
        first = np.zeros(len(pieces), dtype=bool)
        first[np.concatenate(([0], last[:-1]))] = True
        others = pieces.filter(pa.array(~first)).dictionary_encode()
        distinct = others.dictionary
        # Words never cross the space that begins a piece, so all pieces are cut as one text.
        words = pa.array(self.split("".join([" " + p for p in strings(distinct)])), pa.string())
        word_count = np.searchsorted(ends(pc.utf8_length(words)), ends(pc.add(pc.utf8_length(distinct), 1)), side="right")
        words = words.dictionary_encode()
        codes = self.words(strings(words.dictionary))
        place = np.concatenate((words.indices.to_numpy(), len(codes) + np.arange(len(texts), dtype=np.int32)))
        codes += self.encode_whole(strings(pieces.filter(pa.array(first))))

        # The codes of all distinct pieces, then of each text's first.
        joined = pa.array(codes, pa.binary()).take(pa.array(place))
        bounds = np.concatenate(([0], word_count, len(words) + 1 + np.arange(len(texts))))
        offsets = np.frombuffer(joined.buffers()[1], dtype=np.int32)[bounds]
        coded = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), joined.buffers()[2]])
        place = np.empty(len(pieces), dtype=np.int32)
        place[~first] = others.indices.to_numpy()
        place[first] = len(distinct) + np.arange(len(texts))
        found = coded.take(pa.array(place))
        text_ends = np.frombuffer(found.buffers()[1], dtype=np.int32)[last].astype(np.int64) // 4
        return np.frombuffer(found.buffers()[2] or b"", dtype="<i4", count=text_ends[-1]), text_ends
