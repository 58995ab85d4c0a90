"""Encoding whole texts with a public tokenizer, each distinct piece of text once."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# A non-space character followed by white space always ends a pre-token in the
# supported vocabularies, so a text may be encoded piece by piece.
PIECE = re.compile(r"\s*\S+|\s+")
# Texts with characters on which regex engines disagree about white space, or
# with the brackets of special tokens, are encoded in one go.
UNSAFE = ("\x1c", "\x1d", "\x1e", "\x1f", "\x85", "<|")
# Letters that are normalised one by one, whatever stands beside them.
LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x180), *range(0x400, 0x460)]))
LETTERS = re.sub("[×÷İŉſ]", "", LETTERS)
# Letters always end a pre-token before any other ASCII character, and start one after a line feed.
WORD = re.compile(rf"(\n?)( ?[{LETTERS}]+)((?:[!-@\[-`{{-~]\S*)?)")
# Only a space after another white-space character does not start a piece.
GAP = re.compile(r"\s ")
CACHE_PIECES = 200_000
# Texts encoded together have about this many characters; longer ones are encoded alone.
GROUP_CHARACTERS = 10_000_000


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class Encoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    The mapping holds the ids of pieces of text and encodes those it does not know yet.
    Most of a tokenizer's time goes into splitting text; words need none and go straight to its model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        normalizer, to_bytes = self._tokenizer.normalizer, ByteLevel(add_prefix_space=False, use_regex=False)
        normal = {c: normalizer.normalize_str(c) if normalizer else c for c in LETTERS}
        self._symbols = str.maketrans({c: to_bytes.pre_tokenize_str(n)[0][0] for c, n in normal.items()})
        # A pre-token holds a mark for the space before its word, or nothing.
        self._symbols[ord(" ")] = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]

    def _plain(self, text: str) -> bytes:
        [encoded] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoded.ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        parts = WORD.fullmatch(piece)
        if parts and parts[2] == piece:
            ids = array("I", [t.id for t in self._model.tokenize(piece.translate(self._symbols))]).tobytes()
        else:
            smaller = [p for p in parts.groups() if p] if parts else PIECE.findall(piece)
            ids = b"".join([self[p] for p in smaller]) if len(smaller) > 1 else self._plain(piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in UNSAFE):
            return self._plain(text)
        if len(self) > CACHE_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` for many texts, which looks up each word once for a group of them."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[bytes]:
        if len(self) > CACHE_PIECES:
            self.clear()
        firsts, rests = [], []
        for text in texts:
            if len(text) > GROUP_CHARACTERS or GAP.search(text) or any(mark in text for mark in UNSAFE):
                first, rest = self.encode(text), None
            else:
                first, space, rest = text.partition(" ")
                first, rest = self[first], rest if space else None
            firsts.append(first)
            rests.append(rest)
        lists = pc.split_pattern(pa.array(rests, pa.string()), " ")
        words = lists.flatten().dictionary_encode()
        ids = pa.array([self[f" {word}"] for word in words.dictionary.to_pylist()], pa.binary())
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids.take(words.indices)), b"")
        return [first + rest for first, rest in zip(firsts, joined.to_pylist())]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder for each Python worker and tokenizer, kept across tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(tokenizer_json)
