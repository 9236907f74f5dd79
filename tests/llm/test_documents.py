"""Operators on documents, compared with the tokenizers' own libraries, SQL statements and brute force.

All texts in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from quarry.llm import exact_duplicates, jobs, mixture, near_duplicates, quality, repeated_lines, token_counts, word_bpe
from tests.compare import assert_same_rows, rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, place string, bands string"
ODD_TEXTS = [
    None, "", " ", "  two  spaces ", "\n", "a\n\nb", "The end.", "THE END.", "x" * 5000, "word " * 3000, "it's we'LL I'm", "naïve café",
    "İstanbul ΣΊΣΥΦΟΣ ς", "中文字 と かな", "é ﬁ ½²", "🧪👩‍🚀", "tab\tand\x1c\x85control\x00", "▁x▁ _under_score", "1234 5.6",
    "<|endoftext|> a <|ENDOFTEXT|> <s> </s> <0x41>", "dup line here\nother line one", "dup line here\nother line two", "  DUP LINE HERE \t",
]


def documents(spark, texts, sources=("a", None, "b")):
    """Rows with extra columns whose names the operators use inside."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), -i, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sample_texts(spark, tables_dir, n=200):
    return [r.text for r in jobs.table(spark, tables_dir, "documents").orderBy("doc_id").limit(n).collect()]


def test_token_counts_equal_the_library(spark, tables_dir):
    from sentencepiece import SentencePieceProcessor

    file = jobs.tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    texts = ODD_TEXTS + sample_texts(spark, tables_dir)
    got = documents(spark, texts).select("doc_id", token_counts.token_count(F.col("text"), file).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_encodings_and_decodings_equal_the_library(spark, tables_dir):
    from tokenizers import Tokenizer

    file = jobs.tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    letters = "ab' TshE\n.1é́İΣ中\x1c"
    rng = random.Random(0)
    texts = ODD_TEXTS + sample_texts(spark, tables_dir) + ["".join(rng.choices(letters, k=30)) for _ in range(500)]
    encoded = documents(spark, texts).select("doc_id", word_bpe.encode(F.col("text"), file).alias("ids"), word_bpe.digests(F.col("text"), file).alias("found"))
    got = encoded.select("*", word_bpe.decode(F.col("ids"), file).alias("text"))
    for row in got.collect():
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.text == library.decode(want, skip_special_tokens=False)
        digests = [hashlib.sha256(x).hexdigest() for x in (b"".join(i.to_bytes(4, "little") for i in want), row.text.encode())]
        assert tuple(row.found) == (len(want), *digests)


@pytest.mark.parametrize("job, sql", [("identical_documents", "IDENTICAL_DOCUMENTS_SQL"), ("repeated_line_removal", "REPEATED_LINE_REMOVAL_SQL")])
def test_exact_jobs_equal_sql(spark, tables_dir, duck, odd_dir, odd_duck, tmp_path, job, sql):
    assert_same_rows(getattr(jobs, job)(spark, tables_dir), duck, getattr(jobs, sql))
    assert_same_rows(getattr(jobs, job)(spark, odd_dir), odd_duck, getattr(jobs, sql))
    documents(spark, ODD_TEXTS * 3).write.parquet(f"{tmp_path}/documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents.parquet/*.parquet'")
    assert_same_rows(getattr(jobs, job)(spark, str(tmp_path)), con, getattr(jobs, sql))


def test_a_line_of_all_documents_stays_in_the_first(spark):
    docs = documents(spark, [f"own line number {i}\na line that all share" for i in range(3000)]).repartition(7)
    dropped = {r.doc_id: r.n_dropped for r in repeated_lines.keep_bitmaps(docs).collect()}
    assert dropped == {i: 1 for i in range(1, 3000)}


def test_time_for_lines_grows_with_their_number(spark):
    """Twice the lines take about twice the time, not four times."""
    took = []
    for n in (100_000, 200_000, 400_000):
        long = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(F.lit("line number "), i)), "\n")
        docs = spark.range(2).select(F.col("id").alias("doc_id"), long.alias("text"))
        kept = docs.join(repeated_lines.keep_bitmaps(docs).withColumnRenamed("doc_id", "other"), F.col("doc_id") == F.col("other"), "left").checkpoint()
        start = time.perf_counter()
        found = kept.select("doc_id", "n_dropped", F.length(repeated_lines.kept_text(F.col("text"), F.col("keep"))).alias("left")).collect()
        took.append(time.perf_counter() - start)
        assert {(r.doc_id, r.n_dropped, r.left > 0) for r in found} == {(0, None, True), (1, n, False)}
    assert took[2] < 3 * took[1] + 1


def test_long_stretches_are_not_remembered():
    counter = token_counts.PieceCounter(jobs.tokenizer("piece_bpe_32k.model"))
    for i in range(300):
        counter.count(chr(0x4E00 + i) * 2000 + " short")
    assert sum(map(len, counter)) + sum(map(len, counter.fragments)) < 1000


def jaccard_links(texts):
    grams = {}
    for i, t in enumerate(texts):
        words = (t or "").lower().split()
        grams[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return [(a, b) for a, b in combinations(grams, 2) if grams[a] and grams[b] and 5 * len(grams[a] & grams[b]) >= 4 * len(grams[a] | grams[b])]


def groups(n, links):
    """Smallest member of each one's group, by plain relabelling."""
    low = list(range(n))
    for _ in range(n):
        before = list(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low
    return low


@pytest.mark.parametrize("block", [500, 7])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(1)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(120)] for _ in range(12)]
    texts = list(ODD_TEXTS) + ["short text", "Short  text", None]
    for words in base:
        for changes in (0, 0, 1, 1, 2, 2, 5, 30):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    links = jaccard_links(texts)
    low = groups(len(texts), links)
    got = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in near_duplicates.similar_documents(documents(spark, texts)).collect()}
    assert got == {i: (low[i], sum(i in link for link in links), low[i] == i) for i in range(len(texts))}


def chain(n: int) -> list[str]:
    """Each text shares much with the next one, just too little to be linked."""
    return [" ".join(f"w{i}" for i in range(20 * k, 20 * k + 200)) for k in range(n)]


def test_a_chain_of_candidates_is_not_compared_all_with_all(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    texts = chain(150) + [f"{chain(1)[0]} new{i}" for i in range(45)]
    links = jaccard_links(texts)
    low = groups(len(texts), links)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.similar_documents(documents(spark, texts)).collect()}
    assert got == {i: (low[i], sum(i in link for link in links)) for i in range(len(texts))}

    sent = []
    for n in (200, 400):  # neighbours share a band, and all are one cluster
        buckets = spark.range(n - 1).selectExpr("explode(array(id, id + 1)) AS id", "id AS bucket", "id AS leader")
        clusters = spark.range(n).selectExpr("id", "0L AS cluster")
        sent.append(near_duplicates.meetings(buckets, clusters).count())
    assert sent[1] < 2.1 * sent[0] < 2000


def test_banding_reaches_its_recall():
    bands, rows = near_duplicates.bands_for(0.8, 0.99, 128)
    assert bands * rows <= 128 and 1 - (1 - 0.8**rows) ** bands >= 0.99
    with pytest.raises(ValueError):
        near_duplicates.bands_for(0.1, 0.999, 10)


def test_quality_on_held_out_documents(spark, tables_dir):
    labels = jobs.table(spark, tables_dir, "labels").select("doc_id", "quality")
    held = jobs.document_quality(spark, tables_dir).where("held_out").join(labels, "doc_id").collect()
    assert len(held) > 40 and sum(r.predicted == r.quality for r in held) / len(held) > 0.95
    assert all(0 <= r.score <= 1 for r in held)


def test_quality_without_labels_knows_nothing(spark):
    docs = documents(spark, ODD_TEXTS)
    weights = quality.train(docs, spark.createDataFrame([(1, None)], "doc_id long, label int"))
    assert {r[0] for r in docs.select(quality.score(docs, F.col("text"), weights)).collect()} == {0.5}


def test_mixture_meets_targets(spark, odd_dir):
    docs = jobs.table(spark, odd_dir, "documents")
    mixed = jobs.source_mixture(spark, odd_dir)
    assert rows_of(mixed) == rows_of(jobs.source_mixture(spark, odd_dir))
    by_source = mixed.join(docs, "doc_id").groupBy("source").agg(
        F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("words"), F.max("source_size").alias("size"),
        F.max(F.col("taken") - 2 * F.col("size")).alias("over"),
    ).orderBy(F.asc_nulls_last("source")).collect()
    assert abs(sum(r.target for r in by_source) / sum(r.words for r in by_source) - 1.5) < 1e-9
    rates = {round(r.target / (3, 1, 2)[i % 3], 6) for i, r in enumerate(by_source) if r.target < 2 * r.size - 1e-6}
    assert len(rates) == 1
    for r in by_source:
        assert r.over <= 0 and r.words == r.size and abs(r.taken - r.target) <= 0.01 * r.target


def test_small_sources_of_a_mixture_meet_their_targets(spark):
    """One source holds 0.001% of all words, and two hundred others less than that each."""
    sizes = [("large", 1_000)] * 2_000 + [("small", 4)] * 5 + [(f"tiny {i}", 3) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, d struct<source: string, n: int>").select(
        "doc_id", "d.source", F.repeat(F.lit("word "), F.col("d.n")).alias("text")
    )
    mixed = mixture.mix_sources(docs, [1.0]).join(docs, "doc_id").groupBy("source")
    for r in mixed.agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert r.target > 0 and abs(r.taken - r.target) <= 1 + 0.001 * r.target


def test_apportioned_seats_equal_highest_quotients(spark):
    rng = random.Random(0)
    groups = {g: ([rng.choice([1, 3, 50, 7_000]) * rng.random() for _ in range(rng.randint(1, 30))], rng.randint(0, 400)) for g in range(40)}
    rows = [(g, i, c, seats) for g, (claims, seats) in groups.items() for i, c in enumerate(claims)]
    got = mixture.apportion(spark.createDataFrame(rows, "g long, i long, claim double, seats long"), ["g"], "i", "claim", "seats").collect()
    want = {(g, i): 0 for g, i, _, _ in rows}
    for g, (claims, seats) in groups.items():
        for _, i in sorted(((-c / (2 * k + 1), i) for i, c in enumerate(claims) for k in range(seats)))[:seats]:
            want[g, i] += 1
    assert {(r.g, r.i): r.quota for r in got} == want


def test_mixture_of_odd_rows(spark):
    got = mixture.mix_sources(documents(spark, ODD_TEXTS), [3.0, 1.0, 2.0]).collect()
    assert len(got) == len(ODD_TEXTS) and all(0 <= r.taken <= 2 * r.size for r in got)


def test_repeated_rows_and_rows_without_an_id(spark):
    line = "a line that several rows share"
    texts = [(1, "one " * 9), (1, "one " * 9), (2, "one " * 9), (None, "one " * 9), (None, None), (3, f"{line}\nthree"), (4, line), (4, line), (None, line)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts], "doc_id long, text string, source string")

    same = exact_duplicates.identical_texts(docs).select("doc_id", "keep_id", "group_size", "kept")
    ones = {(1, 2, 4, False): 2, (2, 2, 4, True): 1, (None, 2, 4, False): 1}
    assert rows_of(same) == {**ones, (None, None, 1, True): 1, (3, 3, 1, True): 1, (4, 4, 3, True): 2, (None, 4, 3, False): 1}

    near = near_duplicates.similar_documents(docs)
    assert rows_of(near) == {(1, 1, 2, True): 2, (2, 1, 2, False): 1, (None, None, 0, True): 3, (3, 3, 0, True): 1, (4, 4, 1, True): 2}

    # Only texts of a single line are shared in full here; document 2 loses its line to document 1.
    assert rows_of(repeated_lines.keep_bitmaps(docs).select("doc_id", "n_dropped")) == {(2, 1): 1, (4, 1): 1}

    mixed = mixture.mix_sources(docs, [1.0])
    assert mixed.count() == len(texts) and rows_of(mixed) == rows_of(mixture.mix_sources(docs.repartition(5), [1.0]))


def test_near_duplicates_of_repeated_rows_are_counted_once_a_row(spark):
    words = [f"w{i}" for i in range(100)]
    near = " ".join(words[:-1] + ["new"])
    docs = spark.createDataFrame([(1, " ".join(words)), (1, " ".join(words)), (2, near), (3, near)], "doc_id long, text string")
    got = near_duplicates.similar_documents(docs)
    assert rows_of(got) == {(1, 1, 3, True): 2, (2, 1, 3, False): 1, (3, 1, 3, False): 1}


def test_empty_tables(spark):
    docs = documents(spark, []).select("doc_id", "text", "source")
    assert exact_duplicates.identical_texts(docs).count() == 0
    assert repeated_lines.keep_bitmaps(docs).count() == 0
    assert near_duplicates.similar_documents(docs).count() == 0
    assert mixture.mix_sources(docs, [1.0]).count() == 0
    assert docs.select(token_counts.token_count(F.col("text"), os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")).count() == 0
