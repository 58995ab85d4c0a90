import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from llm import brute
from roadrule.llm import encoding, token_files
from roadrule.llm.encoding import Encoder, read_tokenizer
from roadrule.llm.packing import fill_sequences, pack_documents
from roadrule.llm.token_files import (
    decode_levels,
    encode_levels,
    id_at,
    read_token_files,
    read_tokens,
    write_token_files,
)
from roadrule.llm.word_pieces import WORD_START, PieceCounter, count_pieces, read_pieces

TEXTS = [
    None,
    "",
    "  ",
    "Hello  world,\n\nit's 12345 o'clock!  ",
    "a\u2003b\x1c c\x85d <|endoftext|> e",
    "\U0001f600 " * 40,
    "naïve Straße\t\r\n\tend ",
    "word " * 9000,
    "x" * 5000,
]


def test_pieces_of_text_encode_like_the_whole():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        source = read_tokenizer(name)
        whole, encoder = Tokenizer.from_str(source), Encoder(source)
        for text in TEXTS[1:]:
            ids = whole.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text[:40]


def test_texts_encoded_together_get_the_ids_of_each_whole_text(monkeypatch):
    monkeypatch.setattr(encoding, "GROUP_CHARACTERS", 500)
    rng = random.Random(7)
    # Made-up fragments: letters that normalisation changes or joins, and every kind of boundary.
    parts = [*"aBéÉßİŉЖйſžΣ²中.,'1-_=[~", "e\u0301", "\u0338", "'s", "'LL", " ", "  ", "\n", "\n\n", "\r\n", "\u2003", "the", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [f"x{letter}y {letter}" for letter in encoding.LETTERS] + TEXTS[1:]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        source = read_tokenizer(name)
        whole, together = Tokenizer.from_str(source), Encoder(source).encode_all(texts)
        for text, found in zip(texts, together, strict=True):
            assert np.frombuffer(found, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_plain_words_skip_the_splitting_of_text(monkeypatch):
    split = []
    encoder = Encoder(read_tokenizer("byte_bpe_50k.json"))
    plain = encoder._plain
    monkeypatch.setattr(encoder, "_plain", lambda text: split.append(text) or plain(text))
    list(encoder.encode_all(["Some words, naïve ones.\nAnd more words, other ones."]))
    assert sorted(split) == ["\n", ",", "."]


def test_codes_give_every_id_back():
    rng = random.Random(4)
    for n in (0, 1, 511, 512, 513, 3000):
        ids = [rng.choice([0, 2, 255, 256, 49_999, 65_536, 2**32 - 1]) for _ in range(n)]
        levels = encode_levels(np.array(ids, np.uint32))
        assert decode_levels(levels).tolist() == ids
        assert [id_at(levels, i) for i in range(n)] == ids


def test_token_files_hold_all_documents_in_order(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 3000)
    source = read_tokenizer("byte_bpe_50k.json")
    rows = [(7 * i % 100, text) for i, text in enumerate(TEXTS * 3)]
    write_token_files(documents(rows), f"{scratch}/ids", source)
    found = {r[0]: tuple(r)[1:] for r in read_token_files(spark, f"{scratch}/ids").collect()}
    start, want, whole = 0, {}, Tokenizer.from_str(source)
    for doc, text in sorted(rows):
        ids = brute.token_ids(whole, text, 2)
        want[doc] = (start, len(ids), brute.checksum(ids))
        start += len(ids)
    assert found == want
    write_token_files(documents([]), f"{scratch}/none", source)
    assert read_token_files(spark, f"{scratch}/none").collect() == []


def test_chosen_tokens_are_read_alone(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 3000)
    source = read_tokenizer("byte_bpe_50k.json")
    rows = [(i % 20, text) for i, text in enumerate(TEXTS * 3)]
    write_token_files(documents(rows), f"{scratch}/ids", source)
    whole = Tokenizer.from_str(source)
    encoded = [(doc, brute.token_ids(whole, text, 2)) for doc, text in rows]
    rng = random.Random(2)
    wanted = [(rng.randrange(22), rng.choice([-1, 0, 1, 5, 30, 700, 8999, 9001, None])) for _ in range(300)]
    want = sorted(
        (doc, place, ids[place])
        for doc, place in set(wanted) if place is not None
        for other, ids in encoded if other == doc and 0 <= place < len(ids)
    )
    found = read_tokens(spark, f"{scratch}/ids", spark.createDataFrame(wanted, "id long, place long"))
    assert sorted(tuple(r) for r in found.collect()) == want


def test_sequences_are_filled_exactly_where_lengths_allow():
    # 6+4, 5+3+2 and 4+4+1+1 fill sequences of ten.
    counts = np.bincount([6, 4, 5, 3, 2, 4, 4, 1, 1], minlength=11)
    patterns = fill_sequences(counts)
    assert sum(n for _, n in patterns) == 3
    rng = random.Random(9)
    for _ in range(30):
        counts = np.array([0] + [rng.choice([0, 0, 1, 2, 50]) for _ in range(40)])
        used = np.zeros(41, int)
        for pattern, times in fill_sequences(counts.copy()):
            assert sum(pattern) <= 40
            for length in pattern:
                used[length] += times
        assert used.tolist() == counts.tolist()


def test_packed_pieces_fill_sequences_without_gaps(documents, word_tokenizer):
    rng = random.Random(6)
    rows = list(enumerate(TEXTS + [" ".join(["word"] * int(rng.expovariate(0.004))) for _ in range(400)])) + [(3, "again")]
    placed = pack_documents(documents(rows), word_tokenizer, capacity=2048).collect()
    whole = Tokenizer.from_str(word_tokenizer)
    want = []
    for doc, text in rows:
        ids = brute.token_ids(whole, text, 0)
        cut = range(0, len(ids), 2048)
        want += [(doc, i, at, len(ids[at : at + 2048]), brute.checksum(ids[at : at + 2048])) for i, at in enumerate(cut)]
    assert sorted(tuple(r)[:5] for r in placed) == sorted(want)
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= sum(r.length for r in placed) / 2048 * 1.02 + 1
    assert pack_documents(documents([]), word_tokenizer).collect() == []


def longest_match(pieces, word):
    n = at = 0
    while at < len(word):
        at += next((k for k in range(len(word) - at, 0, -1) if word[at : at + k] in pieces), 1)
        n += 1
    return n


def test_piece_counts_match_longest_match_splitting(documents):
    rng = random.Random(7)
    for _ in range(60):
        pieces = {"".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(rng.randrange(1, 14))}
        counter = PieceCounter(list(pieces))
        for _ in range(40):
            word = "".join(rng.choices("abcd", k=rng.randrange(0, 20)))
            assert counter.count(word) == longest_match(pieces, word), (pieces, word)

    pieces = read_pieces("piece_bpe_32k.model")
    known = set(pieces)
    rows = list(enumerate(TEXTS))
    found = {r.doc_id: (r.n_words, r.n_pieces) for r in count_pieces(documents(rows), pieces).collect()}
    for doc, text in rows:
        words = brute.WORD.findall(text or "")
        assert found[doc] == (len(words), sum(longest_match(known, WORD_START + w) for w in words))
    assert count_pieces(documents([]), pieces).collect() == []
