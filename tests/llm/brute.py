"""Plain single-machine answers that the operators' results are compared with."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def exact_copies(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    out = {}
    for content, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(content.encode()).hexdigest()
        out |= {doc: (keep, len(members), doc == keep, digest) for _, doc in members}
    return out


def shingles(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def near_copies(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    holders = defaultdict(list)
    for doc, found in sets.items():
        for s in found:
            holders[s].append(doc)
    label = {doc: doc for doc in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for doc, found in sets.items():
        for other, shared in Counter(o for s in found for o in holders[s] if o > doc).items():
            if 100 * shared >= 75 * (len(found) + len(sets[other]) - shared):
                a, b = sorted((root(doc), root(other)))
                label[b] = a
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in sets}


def quality(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    duplicate_lines = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), symbols, duplicate_lines, len(repeated), failed


def token_ids(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def repeated_bytes(rows, length):
    """Per document the bytes that lie in a string of ``length`` bytes that starts at two places at least."""
    data = {doc: (text or "").encode() for doc, text in rows}
    starts = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for doc, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if starts[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, x in enumerate(gone) if x and (not i or not gone[i - 1]))
        kept = bytes(c for c, x in zip(b, gone) if not x)
        out[doc] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def runs(words):
    """Every run as (start, length, period), by trying each period at each place."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - q]:
                j += 1
            stretch = words[i - q : j]
            if len(stretch) >= max(24, 3 * q) and not any(
                stretch[p:] == stretch[:-p] for p in range(1, q)
            ):
                found.append((i - q, len(stretch), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def resampled(rows, target, percent, seed):
    """Per document: features, weight, score and rank, straight from the definition."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        words = word.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        return words, [zlib.crc32(f.encode()) % 10_000 for f in words + pairs]

    texts = {doc: split(text) for doc, text in rows}
    s = Counter(b for _, found in texts.values() for b in found)
    t = Counter(b for text in target for b in split(text)[1])
    n_s, n_t = s.total() + 10_000, t.total() + 10_000
    out, eligible = {}, []
    for doc, (words, found) in texts.items():
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(found), weight, score, None]
        if len(words) >= 20:
            eligible.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(eligible)[: len(eligible) * percent // 100], 1):
        out[doc][3] = rank
    return {doc: tuple(v) for doc, v in out.items()}


def top_matches(queries, candidates, k):
    def whole(vector):
        usable = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
        return [math.floor(256 * x) for x in vector] if usable else None

    held = [(i, whole(v)) for i, v in candidates if i is not None and whole(v) is not None]
    out = []
    for query, vector in queries:
        if whole(vector) is not None:
            scores = [(-sum(a * b for a, b in zip(whole(vector), v)), i) for i, v in held if i != query]
            out += [(query, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out
