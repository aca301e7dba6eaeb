"""Encoding texts to token ids and back with a byte-level BPE vocabulary.

The tokenizer's pattern splits a text into words, and each word is encoded by
dynamic programming over its prefixes. An automaton over the vocabulary finds
the tokens that end at each position; exactly one of them is compatible with the
last token of the prefix before it, and is the last token of this prefix.
Following these last tokens back from the word's end gives its ids, the same
that merging pairs by rank gives, in time linear in its length. Except in very
long words, only prefixes that a longer one asks for are worked out.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession, functions as F

from baristat.llm.merges import Memo, Merges, byte_symbols, tokenizer_text

#: The split pattern of byte-level BPE: letters (first, as most words are), contractions, digits, other signs, white space.
WORDS = regex.compile(
    r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)
#: Bytes from which on a word's prefixes are all worked out in order, which takes less memory for each.
LONG_WORD = 1000


class ByteBpe:
    """A byte-level BPE codec for one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.merges = Merges(tokenizer_json)
        to_byte = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        self.bytes = {i: bytes(to_byte[c] for c in token) for token, i in self.merges.ids.items()}
        tokens = {token.decode("latin-1"): i for i, token in self.bytes.items()}
        self.automaton = ahocorasick.Automaton()
        # In the order of their merges, as a node tries its branches in the order they came.
        for token, i in sorted(tokens.items(), key=lambda item: item[1]):
            if len(token) > 1:
                self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.single = {token: i for token, i in tokens.items() if len(token) == 1}
        self.lengths = {i: len(token) for token, i in tokens.items()}
        #: For each token the next shorter one that it ends with.
        self.shorter = {i: next((tokens[token[n:]] for n in range(1, len(token)) if token[n:] in tokens), None) for token, i in tokens.items()}
        self.added = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.bytes |= {i: content.encode() for content, i in self.added.items()}
        self.known = Memo(lambda word: array("i", self.word_ids(word)).tobytes())

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word of the split pattern."""
        text = word.encode().decode("latin-1")
        last = self._needed_prefixes(text) if len(text) < LONG_WORD else self._all_prefixes(text)
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end -= self.lengths[last[end]]
        return ids[::-1]

    def _needed_prefixes(self, text: str) -> dict[int, int]:
        """By position, the last token of the prefix that ends there, for the prefixes that the whole word needs."""
        # Of the tokens that end at one position the automaton gives the longest first; it leaves out single bytes.
        longest = dict(list(self.automaton.iter(text))[::-1])
        single, lengths, shorter, compatible = self.single, self.lengths, self.shorter, self.merges.compatible
        last: dict[int, int] = {}
        waiting: list[tuple[int, int]] = []
        end = position = len(text) - 1
        token = longest.get(end) or single[text[end]]
        while end not in last:
            start = position - lengths[token]
            if start >= 0:
                before = last.get(start)
                if before is None:
                    waiting.append((position, token))
                    position, token = start, longest.get(start) or single[text[start]]
                    continue
                if not compatible[before, token]:
                    token = shorter[token]
                    continue
            last[position] = token
            if waiting:
                position, token = waiting.pop()
        return last

    def _all_prefixes(self, text: str) -> list[int]:
        """The last token of every prefix, in one list that first holds the longest token at each position."""
        last, seen = [self.single[byte] for byte in text], -1
        for end, token in self.automaton.iter(text):
            if end > seen:
                last[end], seen = token, end
        for end, token in enumerate(last):
            while (start := end - self.lengths[token]) >= 0 and not self.merges.compatible[last[start], token]:
                token = self.shorter[token]
            last[end] = token
        return last

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; the strings of added tokens are those tokens."""
        out = []
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.added:
                out.append(np.int32(self.added[part]).tobytes())
            else:
                out.extend(map(self.known.__getitem__, WORDS.findall(part)))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, with U+FFFD for bytes that are no UTF-8."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> ByteBpe:
    """One codec for each Python worker, kept from task to task."""
    return ByteBpe(tokenizer_json)


class _Column:
    """An Arrow column of ids or texts that grows by one row's bytes at a time, so that a batch is held once."""

    def __init__(self):
        self.ends, self.data = [0], bytearray()

    def add(self, row: bytes) -> None:
        self.data += row
        self.ends.append(len(self.data))

    def ids(self) -> pa.ListArray:
        values = pa.Array.from_buffers(pa.int32(), len(self.data) // 4, [None, pa.py_buffer(self.data)])
        return pa.ListArray.from_arrays(pa.array([end // 4 for end in self.ends], pa.int32()), values)

    def texts(self) -> pa.StringArray:
        offsets = pa.array(self.ends, pa.int32()).buffers()[1]
        return pa.StringArray.from_buffers(len(self.ends) - 1, offsets, pa.py_buffer(self.data))


def bpe_ids(spark: SparkSession, text: Column, file_name: str, folder: str | None = None) -> Column:
    """The token ids of each whole text as ``array<int>``; none for a null or empty text.

    The tokenizer file is read once and broadcast; its size does not depend on
    the documents.
    """
    tokenizer = spark.sparkContext.broadcast(tokenizer_text(file_name, folder))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(tokenizer.value)
        ids = _Column()
        for text in texts:
            ids.add(codec.encode(text.as_py() or "").tobytes())
        return ids.ids()

    return encode(text.cast("string"))


def bpe_text(spark: SparkSession, ids: Column, file_name: str, folder: str | None = None) -> Column:
    """The text that token ids stand for; null for null."""
    tokenizer = spark.sparkContext.broadcast(tokenizer_text(file_name, folder))

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(tokenizer.value)
        return pa.array([codec.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in lists], pa.string())

    return decode(ids)


def bpe_round_trip(spark: SparkSession, text: Column, file_name: str, folder: str | None = None) -> Column:
    """The token ids of each whole text and the text they decode to, as ``struct<ids, decoded>``.

    Gives what ``bpe_ids`` and ``bpe_text`` give one after the other, but in one
    pass, so that a task needs one Python worker with one vocabulary. A null
    text counts as an empty one.
    """
    tokenizer = spark.sparkContext.broadcast(tokenizer_text(file_name, folder))

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(tokenizer.value)
        ids, decoded = _Column(), _Column()
        for text in texts:
            found = codec.encode(text.as_py() or "")
            ids.add(found.tobytes())
            decoded.add(codec.decode(found).encode())
        return pa.StructArray.from_arrays([ids.ids(), decoded.texts()], ["ids", "decoded"])

    return both(text.cast("string"))
