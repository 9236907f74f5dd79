"""Importance sampling, vector codes and passage removal against plain versions of their definitions.

All texts and vectors in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import importance, jobs, repeated_passages, vector_codes
from tests.compare import rows_of
from tests.llm.test_documents import ODD_TEXTS, documents, sample_texts


def plain_resample(docs, target, longest, percent=10):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    bucket = lambda f: crc32(f.encode()) % 10_000
    found = {i: features(t) for i, t in docs}
    s, t = Counter(bucket(f) for _, fs in found.values() for f in fs), Counter(bucket(f) for x in target for f in features(x)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: floor(1000 * log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = {}
    for i, (_, fs) in found.items():
        weight = sum(gain(bucket(f)) for f in fs) // len(fs) if fs else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = (len(fs), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))))
    able = sorted((-rows[i][2], i) for i in found if found[i][0] >= 20)
    ranks = {i: n for n, (_, i) in enumerate(able[: len(able) * percent // 100], 1)}
    return {(i, *row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 2])
def test_importance_sample_equals_plain_version(spark, tables_dir, longest):
    texts = ODD_TEXTS + sample_texts(spark, tables_dir) + ["the same words in every text " * 5] * 60
    target = [r.text for r in jobs.table(spark, tables_dir, "benchmark").collect()] + [None, ""]
    found = importance.resample(documents(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)
    assert set(rows_of(found)) == plain_resample(list(enumerate(texts)), target, longest)


def test_bit_planes_take_no_more_room_than_counts_need():
    """Also for counts beyond a byte, rows without any, and buckets that fill no whole 64-bit word."""
    counts = np.zeros((128, 10_000), np.int64)
    counts[::2, ::3], counts[5, 9_999] = 3, 70_000
    gains = np.arange(10_000) % 4_001 - 2_000
    assert (importance.gain_sums(counts, gains) == counts @ gains).all()
    assert not importance.gain_sums(counts[:0], gains).size and not importance.gain_sums(counts[1:2], gains).any()
    few = np.minimum(counts, 3)
    tracemalloc.start()
    importance.gain_sums(few, gains)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < few.nbytes


def test_importance_of_small_tables(spark):
    docs = documents(spark, ["word " * 30, "word " * 30, None])
    twice = docs.union(docs).union(docs.selectExpr("null", "text", "lang", "source", "n_chars", "id", "place", "bands"))
    nothing = docs.limit(0)
    assert importance.resample(nothing, docs).count() == 0
    assert sorted(r.rank for r in importance.resample(twice, nothing, percent=50).collect() if r.rank) == [1, 2, 3]
    assert not [r for r in importance.resample(docs, docs).collect() if r.rank]


def plain_codes(rows, entries=16, rounds=6):
    kept = {i: [floor(4096 * x) for x in v] for i, v in sorted(rows)}
    width = len(next(iter(kept.values()))) // 8
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(v, p) for v in list(kept.values())[:entries]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda k: (far(part(v, p), books[p][k]), k))
    for _ in range(rounds):
        owners = {i: [nearest(v, p) for p in range(8)] for i, v in kept.items()}
        for p in range(8):
            for k in range(len(books[p])):
                own = [part(v, p) for i, v in kept.items() if owners[i][p] == k]
                books[p][k] = [sum(c) // len(own) for c in zip(*own)] if own else books[p][k]
    codes = {i: [nearest(v, p) for p in range(8)] for i, v in kept.items()}
    error = {i: sum(far(part(v, p), books[p][codes[i][p]]) for p in range(8)) for i, v in kept.items()}
    return {(i, "".join(f"{k:02x}" for k in codes[i]), error[i]) for i in kept}, np.array(books)


@pytest.mark.parametrize("n, block, leaf", [(700, 4096, 16), (700, 150, 1), (5, 4096, 16), (1, 4096, 16)])
def test_vector_codes_equal_plain_version(spark, monkeypatch, n, block, leaf):
    monkeypatch.setattr(vector_codes, "BLOCK", block)
    monkeypatch.setattr(vector_codes, "LEAF", leaf)
    rng = random.Random(n)
    centres = [[float(rng.choice([-1, 0, 0.5, 1])) for _ in range(24)] for _ in range(12)]
    rows = [(i, [c + rng.choice([0, 0, 0.001, rng.gauss(0, 0.2)]) for c in rng.choice(centres)]) for i in range(n)]
    odd = [(1000, None), (1001, [None] * 24), (1002, [float("nan")] * 24), (1003, [float("-inf")] + [0.0] * 23)]
    vectors = spark.createDataFrame([(i, v, None if i % 3 else i % 2, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, label int, length string")
    codes, books = vector_codes.compress(vectors.repartition(3))
    want, want_books = plain_codes(rows)
    assert set(rows_of(codes.select("vec_id", "code", "error"))) == want
    assert (books[24] == want_books).all()


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes.compress(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books == {}
    rows = [(1, [1.0] * 8, 1), (1, [1.0] * 8, 1), (None, [0.0] * 8, None), (2, [0.5] * 3, None), (3, [], 1), (4, [3e38] * 8, 1)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, schema))
    assert rows_of(codes.select("vec_id", "label", "length", "error")) == {(1, 1, 8, 0): 2, (None, None, 8, 0): 1, (2, None, 3, 0): 1, (3, 1, 0, 0): 1}


def test_errors_add_up_by_label(spark, odd_dir):
    rows = jobs.vector_compression(spark, odd_dir).collect()
    labels = {r.vec_id: r.label for r in jobs.table(spark, odd_dir, "embeddings").collect()}
    total = Counter()
    for r in rows:
        total[labels[r.vec_id]] += r.error
    assert rows and all(r.label_error == total[labels[r.vec_id]] for r in rows)


def plain_removal(texts, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k : k + length]), i)
    found = set()
    for i, ws in words.items():
        gone = {k + j for k in range(len(ws) - length + 1) if first[tuple(ws[k : k + length])] < i for j in range(length)}
        found.add((i, len(ws), len(gone), " ".join(w for k, w in enumerate(ws) if k not in gone)))
    return found


@pytest.mark.parametrize("length, part_bytes", [(13, 1 << 24), (13, 3_000), (2, 3_000), (5, 20_000)])
def test_removed_passages_equal_plain_version(spark, tables_dir, monkeypatch, length, part_bytes):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", part_bytes)
    rng = random.Random(length)
    passages = [[f"w{rng.randrange(50)}" for _ in range(n)] for n in (12, 13, 14, 30, 60) for _ in range(4)]
    mixed = [" ".join(w for _ in range(3) for w in rng.choice(passages) + [f"own{rng.random()}"]) for _ in range(60)]
    texts = ODD_TEXTS + sample_texts(spark, tables_dir, 60) + mixed + ["one and the same text of more than thirteen words, " * 2] * 50
    got = repeated_passages.remove_repeats(documents(spark, texts), length=length)
    assert set(rows_of(got)) == plain_removal(list(enumerate(texts)), length)


def test_passages_of_repeated_rows_and_rows_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (3, text + " new"), (4, None)], "doc_id long, text string")
    got = rows_of(repeated_passages.remove_repeats(docs))
    assert got == {(2, 20, 0, text): 2, (None, 20, 0, text): 1, (3, 21, 20, "new"): 1, (4, 0, 0, ""): 1}
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


def test_words_of_a_part_take_little_memory():
    """A task holds the hashes of its words, but no further arrays as long as its text."""
    docs = pa.table({"id": range(2000), "text": [" ".join(f"w{n * k % 977}" for k in range(100)) for n in range(2000)]})
    repeated_passages.powers()
    tracemalloc.start()
    try:
        part = repeated_passages.Part(docs, 13)
        assert tracemalloc.get_traced_memory()[1] < 40 * len(part.words)
    finally:
        tracemalloc.stop()


def test_word_hashes_tell_words_apart(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 16)
    repeated_passages.powers.cache_clear()
    letters = "ab é中\t\x0b\x1c\x85 \n"
    rng = random.Random(0)
    texts = [None, ""] + ["".join(rng.choices(letters, k=rng.choice([1, 5, 60]))) for _ in range(3000)] + ["x" * 40 + " y" * 9]
    sizes, hashes = repeated_passages.word_hashes(pa.array(texts)[1:])
    words = [w for t in texts[1:] for w in t.encode().split()]
    repeated_passages.powers.cache_clear()
    assert sizes.tolist() == [len(t.encode().split()) for t in texts[1:]]
    assert len(words) == len(hashes) and len(set(words)) == len(set(hashes.tolist())) == len(set(zip(words, hashes.tolist())))
