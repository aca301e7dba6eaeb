"""Merge rules of a byte-pair tokenizer, read from a tokenizer's JSON file.

A text's encoding is the only token sequence in which every two neighbours are
compatible: encoding the bytes of the two together gives the same two tokens.
``compatible`` tells that from the rules, without encoding anything.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable
from typing import Any

#: Words or pairs of tokens, those it meets first, whose results one Python worker remembers for good.
MEMO_LIMIT = 100_000
WORD_END = "</w>"
#: Added to the code of a word's last symbol where the tokenizer marks word ends.
LAST = 0x4000
#: The parts and the merge of a token that no merge made.
SINGLE = (-1, -1, -1)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes in
    ascending order for the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def tokenizer_text(file_name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file, from ``folder`` or else from TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as file:
        return file.read()


def symbols(token: str) -> str:
    """A token with its end-of-word mark folded into its last character."""
    return token[: -len(WORD_END) - 1] + chr(ord(token[-len(WORD_END) - 1]) + LAST) if token.endswith(WORD_END) and len(token) > len(WORD_END) else token


class Memo(dict):
    """A function's results for words or pairs of tokens, each found when it is first looked up.

    The first ``MEMO_LIMIT`` are kept for good. As many later ones are kept until
    they fill their room, which is then cleared, so that words common only in
    later texts are remembered too. Words of 64 characters or more are not kept.
    """

    def __init__(self, function: Callable[[Any], Any]):
        super().__init__()
        self.function = function

    def __missing__(self, key: Any) -> Any:
        result = self.function(key)
        if len(key) < 64:
            if len(self) >= 2 * MEMO_LIMIT:
                for _ in range(MEMO_LIMIT):
                    self.popitem()
            self[key] = result
        return result


class Merges:
    """The vocabulary as strings of symbols, and which tokens may follow each other."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        rules = [tuple(rule.split(" ")) if isinstance(rule, str) else tuple(rule) for rule in model["merges"]]
        if model.get("end_of_word_suffix"):
            self.ids = {symbols(token): i for token, i in model["vocab"].items()}
            rules = [(symbols(a), symbols(b)) for a, b in rules]
        else:
            self.ids = dict(model["vocab"])
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(rules)}
        self.parts = {self.ids[a + b]: (self.ids[a], self.ids[b], rank) for rank, (a, b) in enumerate(rules)}
        #: By pair of tokens, whether no merge joins parts of both before each is whole.
        self.compatible = Memo(self._never_merged)

    def _never_merged(self, pair: tuple[int, int]) -> bool:
        """Undoes the merges of both tokens, the latest first, and looks for an earlier one between the parts that meet."""
        first, second = pair
        limit = math.inf
        while self.ranks.get((first, second), math.inf) >= limit:
            (_, right, rank), (left, _, other_rank) = self.parts.get(first, SINGLE), self.parts.get(second, SINGLE)
            if rank > other_rank:
                first, limit = right, rank
            elif other_rank >= 0:
                # Of equal merges the one further left comes first.
                second, limit = left, other_rank + 1
            else:
                return True
        return False
