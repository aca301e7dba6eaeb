"""Token counts of texts by a finite-state transducer compiled from a BPE vocabulary.

The transducer reads a word symbol by symbol. After any prefix, all that later
tokens depend on is the end of the prefix that a vocabulary token could still
continue, with the last token and the number of tokens up to each position in
it. That is its state; there are finitely many, and each is compiled when a text
first reaches it. A transition carries the number of tokens that its symbol adds
to (or, where tokens merge, takes from) the prefix's encoding, so counting is
adding up.

White space ends every word and puts the transducer back to its start. A long
text is therefore cut into chunks anywhere: a chunk's state map is the count
between its first and last white space with the open words at its two ends, and
neighbouring maps compose to the map of both. Composition is associative, so
maps are combined pairwise in a tree.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession, functions as F

from baristat.llm.merges import LAST, MEMO_LIMIT, Merges, byte_symbols, tokenizer_text

#: Transitions that one Python worker keeps before it compiles afresh.
MOST_TRANSITIONS = 500_000
#: Characters of a chunk.
CHUNK_CHARS = 1 << 16
#: The tokenizer's words: contractions, runs of letters, single digits, runs of other signs.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+""")
_SPACE = regex.compile(r"\p{White_Space}")
_LAST_SPACE = regex.compile(r"(?r)\p{White_Space}")


class ChunkMap(NamedTuple):
    """What a chunk does: open words at its ends and the tokens between them.

    A chunk without white space is all ``head``, and its ``tail`` is None.
    """

    head: str
    tokens: int
    tail: str | None


class TokenCounter:
    """The transducer of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.merges = Merges(tokenizer_json)
        self.openings = {token[:n] for token in self.merges.ids for n in range(1, len(token))}
        self.table = dict(enumerate(byte_symbols()))
        added = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.specials = regex.compile("|".join(map(regex.escape, added))) if added else None
        self._start_afresh()

    def _start_afresh(self) -> None:
        start = ("", ((None, 0),))
        self.states, self.numbers, self.moves, self.compiled = [start], {start: 0}, [{}], 0
        self.words: dict[str, int] = {}

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The transition from a state: the next state and the tokens it adds."""
        ending, ends = self.states[state]
        ending += symbol
        for start, (last, count) in enumerate(ends):
            token = self.merges.ids.get(ending[start:])
            if token is not None and (last is None or self.merges.compatible[last, token]):
                added = count + 1
                break
        ends += ((token, added),)
        open_from = next((i for i in range(len(ending)) if ending[i:] in self.openings), len(ending))
        reached = ending[open_from:], tuple((last, count - added) for last, count in ends[open_from:])
        if reached not in self.numbers:
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
            self.moves.append({})
        self.compiled += 1
        move = self.moves[state][symbol] = self.numbers[reached], added
        return move

    def _count(self, text: str) -> int:
        """Tokens of a text that holds no added token."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if self.compiled > MOST_TRANSITIONS:
            self._start_afresh()
        known, total = self.words, 0
        for word in WORDS.findall(text):
            count = known.get(word)
            if count is None:
                count = self._word_count(word)
                if len(word) < 64 and len(known) < MEMO_LIMIT:
                    known[word] = count
            total += count
        return total

    def _word_count(self, word: str) -> int:
        """The sum of the counts on a word's way through the transducer."""
        symbols = word.encode().decode("latin-1").translate(self.table)
        state = total = 0
        for symbol in symbols[:-1] + chr(ord(symbols[-1]) + LAST):
            state, added = self.moves[state].get(symbol) or self._compile(state, symbol)
            total += added
        return total

    def tokens(self, text: str) -> int:
        """Tokens of a text by the transducer in one go; an added token's string is one token."""
        if not self.specials or "<|" not in text:
            return self._count(text)
        parts = self.specials.split(text)
        return len(parts) - 1 + sum(map(self._count, parts))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = _SPACE.search(chunk)
        if not first:
            return ChunkMap(chunk, 0, None)
        last = _LAST_SPACE.search(chunk)
        return ChunkMap(chunk[: first.start()], self.tokens(chunk[first.end() : last.start()]), chunk[last.end() :])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks: the word between them closes if both hold white space."""
        if left.tail is None:
            return right._replace(head=left.head + right.head)
        if right.tail is None:
            return left._replace(tail=left.tail + right.head)
        return ChunkMap(left.head, left.tokens + self.tokens(left.tail + right.head) + right.tokens, right.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a text of any length, through the maps of its chunks."""
        if len(text) <= chunk_chars:
            return self.tokens(text)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.tokens(maps[0].head) + maps[0].tokens + self.tokens(maps[0].tail or "")


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> TokenCounter:
    """One transducer for each Python worker, kept from task to task."""
    return TokenCounter(tokenizer_json)


def token_count(spark: SparkSession, text: Column, file_name: str, folder: str | None = None) -> Column:
    """The number of tokens of each whole text; 0 for a null or empty text.

    The tokenizer file is read once and broadcast; its size does not depend on
    the documents.
    """
    tokenizer = spark.sparkContext.broadcast(tokenizer_text(file_name, folder))

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(tokenizer.value)
        return pd.Series([counter.count(t) for t in texts.fillna("")], dtype="int64")

    return count(text.cast("string"))
