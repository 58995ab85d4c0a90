"""URL rules with wildcards, all matched at once by a bit-parallel automaton.

Every rule is a pattern over ``.host/path``; each of its characters is one bit
of a mask that spans as many 64-bit words as the rules need.  Reading a
character shifts the masks of all rules and URLs of a batch by one and keeps
the bits whose pattern allows that character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a host that a leading wildcard may skip end before the path.
PATH = "/"
ANY = "*"
BLOCK_URLS = 4096


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, for paths that start with ``path``.

    ``*`` in a host stands for any characters of it, in a path for any at all.
    """

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class Automaton:
    """Shift-And masks of many patterns, each matched from the first character on.

    A bit stands for one character of one pattern.  ``here[c]`` holds the bits
    that character c may set and ``stay[c]`` those that it may leave set, which
    is how wildcards run on.
    """

    def __init__(self, rules: list[Rule]):
        steps: list[tuple[str, str]] = []  # of each bit: its character, and the wildcard that follows it
        firsts, lasts = [], []
        for rule in rules:
            firsts.append(len(steps))
            # The URL is read as ".host/path": a rule's host follows a dot, after any subdomains.
            steps.append(("", "host"))
            for part, reach in (("." + rule.host, "host"), (rule.path, "all")):
                for c in part:
                    if c == ANY:
                        steps[-1] = (steps[-1][0], reach)
                    else:
                        steps.append((c, ""))
            lasts.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.starts = self._mask(firsts)
        self.ends = lasts
        codes = {ord(c) for c, _ in steps if c} | {ord(PATH)}
        # Characters that no pattern names share the last row.
        self.codes = np.array(sorted(codes), np.uint32)
        rows = [*map(chr, self.codes), None]
        self.here = np.stack([self._mask([i for i, (s, _) in enumerate(steps) if s and s == c]) for c in rows])
        self.stay = np.stack(
            [self._mask([i for i, (_, w) in enumerate(steps) if w == "all" or w and c != PATH]) for c in rows]
        )

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for b in bits:
            mask[b // 64] |= np.uint64(1 << (b % 64))
        return mask

    def matches(self, texts: list[str]) -> np.ndarray:
        """For each text the patterns that match its start, as rows of booleans."""
        found = np.zeros((len(texts), len(self.ends)), bool)
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for at in range(0, len(order), BLOCK_URLS):
            part = order[at : at + BLOCK_URLS]
            found[part] = self._block([texts[i] for i in part])
        return found

    def _block(self, texts: list[str]) -> np.ndarray:
        """``matches`` for texts in order of falling length, so that those that end leave from the back."""
        sizes = np.array([len(t) for t in texts])
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        rows = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        rows = np.where(self.codes[rows] == codes, rows, len(self.codes))
        begins = np.cumsum(sizes) - sizes
        state = np.tile(self.starts, (len(texts), 1))
        seen = np.zeros_like(state)
        for place in range(sizes.max(initial=0)):
            live = int(np.searchsorted(-sizes, -place, "left"))
            row = rows[begins[:live] + place]
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.here[row]) | (now & self.stay[row])
            seen[:live] |= state[:live]
        bits = np.array(self.ends, int)
        return (seen[:, bits // 64] >> (bits % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of each URL; both are empty without ``://``."""
    known = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(known, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(known, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def filter_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", patterns: list[Rule] | None = None
) -> DataFrame:
    """The rule or pattern that decides each URL, and its verdict.

    Returns ``id_col, host, path, rule, verdict, pattern``, one row per row of
    ``pages``.  Of all fitting rules the longest wins, of equally long ones the
    first given.  Where no rule fits, ``rule`` is null and the general
    ``patterns`` decide in the same way.  A URL that nothing fits, an empty or
    null one included, is allowed.  Other columns are ignored.
    """
    # Stable sorts by falling length put the winner first.
    ranked = [r for group in (rules, patterns or []) for r in sorted(group, key=lambda r: -len(r.name))]

    @F.pandas_udf("rule string, verdict string, pattern string")
    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = Automaton(ranked)
        given = [r.name for r in ranked]
        names = np.array([*given[: len(rules)], *[None] * (len(given) - len(rules) + 1)], object)
        general = np.array([*[None] * len(rules), *given[len(rules) :], None], object)
        verdicts = np.array([*(r.verdict for r in ranked), "allow"], object)
        for hosts, paths in batches:
            fits = automaton.matches(["." + h + p for h, p in zip(hosts, paths)])
            # The last column stands for no rule and always fits.
            first = np.column_stack([fits, np.ones(len(fits), bool)]).argmax(axis=1)
            yield pd.DataFrame({"rule": names[first], "verdict": verdicts[first], "pattern": general[first]})

    host, path = url_parts(F.col(url_col))
    parts = pages.select(id_col, host.alias("host"), path.alias("path"))
    return parts.select(id_col, "host", "path", decide("host", "path").alias("d")).select(id_col, "host", "path", "d.*")
