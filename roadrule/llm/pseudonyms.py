"""Format-preserving pseudonyms for personal data in texts.

Each value found is checked, then replaced by another one of its format: a card
number by a card number, a date by a date.  A keyed Feistel network permutes
the values of a format, so equal values have equal pseudonyms in all documents,
different values have different ones, and the key's owner can restore them.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
ALPHABETS = (digits, ascii_lowercase, ascii_uppercase)
# Letters and digits that are permuted together.
BLOCK = 256

# Named groups say what a match may be; the checks below decide.  Each pattern
# searches only what the ones before it have left, so that a date or a card
# number beside other digits is not taken for a part of something longer.
VALUES = re.compile(
    r"""
      (?<![\w.%+-]) (?P<email> [\w.%+-]++ @ [A-Za-z0-9-]+ (?: \. [A-Za-z0-9-]+ )+ )
    | (?<! [^\W_] ) (?i: password | passwd | pwd | secret | token | api[_-]?key ) ["']? \s* [=:] \s* ["']? (?P<secret> [^\s"',;]{6,} )
    | \b (?P<access_key> (?: AKIA | ASIA ) [A-Z0-9]{16} ) \b
    | (?<! [\w.] ) (?P<ip> \d{1,3} (?: \. \d{1,3} ){3} ) (?! \.?\d )
    | (?<! [\w-] ) (?P<date> \d{4} - \d\d - \d\d | \d\d / \d\d / \d{4} | \d\d \. \d\d \. \d{4} ) (?! [\d-] )
    | (?<! [\w-] ) (?P<ssn> \d{3} - \d\d - \d{4} ) (?! [\w-] )
    """,
    re.VERBOSE,
)
CARDS = re.compile(r"(?<![\w+-])(?=\d(?:[ -]?\d){12})(?P<card>\d+(?:[ -]\d+)*)")
# Sixteen digits, in one piece or by fours, are a card number with a wrong check
# digit, and two, two and four a date that does not exist; neither is a phone number.  French and
# North American numbers have a fixed length, others go on to the last group.
PHONES = re.compile(
    r"""
      (?<! \d ) (?: \d{16,} | \d{4} (?: [ -] \d{4} ){3} | \d\d [ ./-] \d\d [ ./-] \d{4} ) (?! \d )
    | (?<! [\w+] ) (?<! \d[./-] ) (?P<phone>
          (?: (?: \+ | 00 ) 33 [ .-]? (?: \(0\) [ ]? )? | 0 ) [1-9] (?: [ .-]? \d\d ){4} (?! \d )
        | (?: \+ | 00 ) 1 [ .-]? (?: \( \d{3} \) [ ]? | \d{3} [ .-]? ) \d{3} [ .-]? \d{4} (?! \d )
        | (?: \+ | 00 ) [1-9] \d{0,14} (?! \d ) (?: [ ]? \( \d{1,5} \) [ ]? \d{1,8} (?! \d ) )?
          (?: (?: [ ][/-][ ] | [ ./-] ) \d{1,8} (?! \d ) ){0,7}
        | (?: 0 [1-9] \d{0,4} | \( 0 [1-9] \d{0,4} \) ) (?: (?: [ ][/-][ ] | [ ./-] ) \d{1,8} (?! \d ) ){1,7} )
    | (?<! [\w+] ) (?P<local> (?: \( \d{2,4} \) [ ]? | \d{2,4} [ .-] ) \d{3,4} [ .-] \d{3,4} ) (?! \d )
    """,
    re.VERBOSE,
)
PHONE_PREFIX = re.compile(r"(?:\+|00)(?:\d{1,3}(?=[ .(/-]))?(?:[ ]?\(0\))?|\(?0|")
GROUP = re.compile(r"\D*\d+")
MARKS = re.compile(r"[0-9@]|AKIA|ASIA|[=:]")


class Permutation:
    """Keyed permutations of the numbers below any size."""

    def __init__(self, key: bytes):
        self._key = key

    def _round(self, size: int, n: int, half: int, bits: int, before: bytes) -> int:
        data = b"%d/%d/%d" % (size, n, half) + before
        width = -(-bits // 8)
        out = b"".join(
            hashlib.blake2b(data + b"/%d" % i, key=self._key, digest_size=64).digest() for i in range(-(-width // 64))
        )
        return int.from_bytes(out[:width], "little") & ((1 << bits) - 1)

    def apply(self, value: int, size: int, back: bool = False, before: bytes = b"") -> int:
        """The image of ``value``, or with ``back`` the value whose image it is.

        Each ``before`` gives another permutation.

        The network permutes numbers of an even number of bits.  Results of
        ``size`` or more go through it again until one is small enough.
        """
        if size < 2:
            return value
        bits = -(-(size - 1).bit_length() // 2)
        mask = (1 << bits) - 1
        while True:
            left, right = value >> bits, value & mask
            for n in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = right ^ self._round(size, n, left, bits, before), left
                else:
                    left, right = right, left ^ self._round(size, n, right, bits, before)
            value = left << bits | right
            if value < size:
                return value


def luhn_digit(number: str) -> str:
    """The check digit that completes the digits of ``number``."""
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(number)))
    return str(-total % 10)


def card_spans(run: str) -> list[tuple[int, int]]:
    """Where card numbers with a right check digit lie in a run of digit groups.

    They start and end with a group.  Beside other groups, a number must be
    written as cards are: in one piece, or in groups of three digits or more
    with four at least in the first.  Where several overlap, the one nearest to
    the usual 16 digits counts.
    """
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    found = []
    for i, (start, _) in enumerate(groups):
        number, usual = "", groups[i][1] - start > 3
        for a, end in groups[i : i + 19]:
            number += run[a:end]
            usual = usual and end - a > 2
            if len(number) > 19:
                break
            if len(number) > 12 and (usual or end - start == len(run)) and luhn_digit(number[:-1]) == number[-1]:
                found.append((abs(len(number) - 16), start, end))
    taken, spans = bytearray(len(run)), []
    for _, start, end in sorted(found):
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            spans.append((start, end))
    return sorted(spans)


def phone_spans(run: str) -> list[tuple[int, int]]:
    """The longest start of a run of digit groups that has the 8 to 15 digits of a phone number, if any."""
    size, end = -2 * run.startswith("00"), 0
    for group in re.finditer(r"\d+", run):
        size += len(group[0])
        if size > 15:
            break
        if size > 7:
            end = group.end()
    return [(0, end)] if end else []


SPANS = {"card": card_spans, "phone": phone_spans}


class Pseudonyms:
    """Replaces the personal values of a text; with ``back`` it restores them."""

    def __init__(self, key: str, back: bool = False):
        self._permutation = Permutation(hashlib.sha256(key.encode()).digest())
        self._back = back

    def _permuted(self, value: int, size: int, before: bytes = b"") -> int:
        return self._permutation.apply(value, size, self._back, before)

    def _spelled(self, text: str) -> str:
        """``text`` with its ASCII letters and digits permuted within their kinds; others stay in place.

        Long texts are permuted block by block, each in a way that depends on
        the pseudonyms of the blocks before it.
        """
        places = [(i, a) for i, c in enumerate(text) for a in ALPHABETS if c in a]
        out, before = list(text), b""
        for at in range(0, len(places), BLOCK):
            block = places[at : at + BLOCK]
            value, size = 0, 1
            for i, alphabet in block:
                value, size = value * len(alphabet) + alphabet.index(text[i]), size * len(alphabet)
            value = self._permuted(value, size, before)
            for i, alphabet in reversed(block):
                value, place = divmod(value, len(alphabet))
                out[i] = alphabet[place]
            coded = text if self._back else out
            before = hashlib.blake2b(before + "".join(coded[i] for i, _ in block).encode(), digest_size=16).digest()
        return "".join(out)

    def _email(self, value: str) -> str:
        name, domain = value.split("@")
        return f"{self._spelled(name)}@{domain}"

    def _secret(self, value: str) -> str:
        return self._spelled(value)

    def _access_key(self, value: str) -> str:
        return value[:4] + self._spelled(value[4:])

    def _ip(self, value: str) -> str | None:
        parts = [int(x) for x in value.split(".")]
        if max(parts) > 255 or ".".join(map(str, parts)) != value:
            return None
        number = self._permuted(int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, number.to_bytes(4, "big")))

    def _date(self, value: str) -> str | None:
        year, month, day = (0, 5, 8) if value[4] == "-" else (6, 0, 3) if value[2] == "/" else (6, 3, 0)
        try:
            found = date(int(value[year : year + 4]), int(value[month : month + 2]), int(value[day : day + 2]))
        except ValueError:
            return None
        if not FIRST_DAY <= found <= LAST_DAY:
            return None
        days = self._permuted((found - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1)
        new = FIRST_DAY + timedelta(days)
        out = list(value)
        out[year : year + 4], out[month : month + 2], out[day : day + 2] = f"{new:%Y}", f"{new:%m}", f"{new:%d}"
        return "".join(out)

    def _card(self, value: str) -> str:
        body = self._spelled(re.sub(r"\D", "", value)[:-1])
        new = iter(body + luhn_digit(body))
        return "".join(next(new) if c.isdigit() else c for c in value)

    def _ssn(self, value: str) -> str | None:
        if not self._issued(value):
            return None
        # Going on past numbers that are never issued permutes the others among themselves.
        while not self._issued(value := self._spelled(value)):
            pass
        return value

    @staticmethod
    def _issued(value: str) -> bool:
        return value[:3] not in ("000", "666") and value[0] != "9"

    def _phone(self, value: str) -> str:
        prefix = PHONE_PREFIX.match(value)[0]
        body = value[len(prefix) :]
        zero = re.search(r"\d", body)[0] == "0"
        # The first digit stays zero or not, as it tells how the number is read.
        while (re.search(r"\d", body := self._spelled(body))[0] == "0") != zero:
            pass
        return prefix + body

    def _search(self, pattern: re.Pattern, text: str, at: int, stop: int) -> Iterator[tuple[int, int, str, str]]:
        """Start, end, kind and pseudonym of the values that ``pattern`` finds between two places."""
        while match := pattern.search(text, at, stop):
            at, kind = match.end(), match.lastgroup
            if kind is None:
                continue
            kind = "phone" if kind == "local" else kind
            run, first = match[match.lastgroup], match.start(match.lastgroup)
            spans = SPANS[kind](run) if kind in SPANS else [(0, len(run))]
            values = [(start, end, getattr(self, f"_{kind}")(run[start:end])) for start, end in spans]
            if kind == "phone" and spans:
                at = first + spans[0][1]
            elif kind != "card" and (not spans or values[0][2] is None):
                # The next group of digits may begin another value.
                at = GROUP.match(text, first).end()
            yield from ((first + start, first + end, kind, v) for start, end, v in values if v is not None)

    def replace(self, text: str | None) -> tuple[str | None, dict[str, int]]:
        """The text with its values replaced, and how many of each kind there were."""
        if not text or not MARKS.search(text):
            return text, Counter()
        found: list[tuple[int, int, str, str]] = []
        for pattern in (VALUES, CARDS, PHONES):
            starts, ends = [f[0] for f in found], [f[1] for f in found]
            gaps = zip([0, *ends], [*starts, len(text)])
            found = sorted([*found, *(f for at, stop in gaps for f in self._search(pattern, text, at, stop))])
        out, at = [], 0
        for start, end, _, value in found:
            out += text[at:start], value
            at = end
        return "".join(out) + text[at:], Counter(kind for _, _, kind, _ in found)


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text, n_values, kinds``: every text with pseudonyms for the personal values in it.

    Replaced are e-mail names, passwords and keys, network addresses, calendar
    dates, card numbers with a right check digit, social-security and phone
    numbers.  ``kinds`` counts them by kind.  Numbers that fail their check
    stay.  A null text stays null.  Other columns are ignored.
    """

    @F.pandas_udf("text string, n_values long, kinds map<string,long>")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        replace = Pseudonyms(key).replace
        for texts in batches:
            rows = [replace(t) for t in texts]
            yield pd.DataFrame(
                {
                    "text": [t for t, _ in rows],
                    "n_values": [sum(k.values()) for _, k in rows],
                    "kinds": [dict(k) for _, k in rows],
                }
            )

    return docs.select(id_col, replaced(F.col(text_col)).alias("r")).select(id_col, "r.*")
