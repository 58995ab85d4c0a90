"""Counting greedy word pieces in linear time, without building them.

The vocabulary becomes a trie with failure links.  Where a word leaves the
trie, the longest pieces read so far are cut off at once: each node knows how
many pieces that removes and where reading goes on.  So every character is
read once, and only counts are kept.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORD_START = "\u2581"
CACHE_WORDS = 1_000_000


def read_pieces(name: str, folder: str | None = None) -> list[str]:
    """The written pieces of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names.

    A piece that opens a word starts with ``WORD_START``.
    """
    vocabulary = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    written = (
        i
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))
    )
    return [vocabulary.id_to_piece(i) for i in written]


class PieceCounter:
    """Counts the pieces that greedy longest-match splitting gives a word.

    Splitting takes the longest piece that the rest of the word starts with, or
    one character where no piece fits.
    """

    def __init__(self, pieces: list[str]):
        self.next: list[dict[str, int]] = [{}]
        ends = set()
        # A character without a piece of its own is cut off alone, as if it had one.
        for piece in {*pieces, *"".join(pieces)}:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                node = self.next[node][c]
            ends.add(node)
        self.link = [0] * len(self.next)
        self.cut = [0] * len(self.next)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for c, node in self.next[parent].items():
                waiting.append(node)
                if node in ends:
                    self.cut[node] = 1
                else:
                    at, cut = self.link[parent], self.cut[parent]
                    while c not in self.next[at]:
                        at, cut = self.link[at], cut + self.cut[at]
                    self.link[node], self.cut[node] = self.next[at][c], cut

    def count(self, word: str) -> int:
        """The number of pieces of ``word``."""
        pieces = node = 0
        for c in word:
            while node and c not in self.next[node]:
                pieces += self.cut[node]
                node = self.link[node]
            if c in self.next[node]:
                node = self.next[node][c]
            else:
                pieces += 1
        while node:
            pieces += self.cut[node]
            node = self.link[node]
        return pieces


class TextCounter:
    """Word and piece counts of whole texts; each distinct word runs through the automaton once."""

    def __init__(self, pieces: list[str]):
        self._automaton = PieceCounter(pieces)
        self._seen: dict[str, int] = {}

    def count(self, text: str | None) -> tuple[int, int]:
        words = WORD.findall(text or "")
        if len(self._seen) > CACHE_WORDS:
            self._seen = {}
        seen = self._seen
        for word in words:
            if word not in seen:
                seen[word] = self._automaton.count(WORD_START + word)
        return len(words), sum([seen[word] for word in words])


@lru_cache(maxsize=2)
def _counter(pieces: str) -> TextCounter:
    """One counter for each Python worker and vocabulary, kept across tasks."""
    return TextCounter(pieces.split("\n"))


def count_pieces(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_pieces`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space.  A null or
    empty text has none.  Other columns are ignored.
    """
    vocabulary = "\n".join(pieces)

    @F.pandas_udf("n_words long, n_pieces long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = _counter(vocabulary).count
        for texts in batches:
            yield pd.DataFrame([count(t) for t in texts], columns=["n_words", "n_pieces"])

    counts: Column = counted(F.col(text_col))
    return docs.select(id_col, counts.alias("counts")).select(id_col, "counts.*")
