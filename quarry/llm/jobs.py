"""Ready jobs ``(spark, tables_dir) -> DataFrame`` over the ``documents``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    exact_duplicates,
    importance,
    main_text,
    mixture,
    near_duplicates,
    quality,
    repeated_lines,
    repeated_passages,
    token_counts,
    vector_codes,
    vector_duplicates,
    word_bpe,
)
from quarry.sources.tables import table_path

#: Texts with more tokens than this don't fit a training window.
WINDOW_TOKENS = 4096
#: Documents scored lower are rejected.
LEAST_QUALITY = 0.3
#: Weights of the sources in the order of their names, repeated as needed.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def tokenizer(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, UTF-8 bytes and tokens of its text, and whether it exceeds a training window."""
    text = F.coalesce("text", F.lit(""))
    n_tokens = token_counts.token_count(text, tokenizer("piece_bpe_32k.model"))
    return (
        table(spark, tables_dir, "documents")
        .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id; the classifier never learns from them."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The chance that a reader marks a document as good, for each row of ``docs``."""
    labels = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality.score(docs, F.col("text"), quality.train(docs, labels))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its quality score and whether that is high enough to keep it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality_score(docs, table(spark, tables_dir, "labels"))
    return docs.select("doc_id", score.alias("score")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its class of near duplicates, its number of links, and whether it is the one to keep."""
    return near_duplicates.similar_documents(table(spark, tables_dir, "documents"))


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the one to keep of those with the same text."""
    return exact_duplicates.identical_texts(table(spark, tables_dir, "documents"))


IDENTICAL_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many of them an earlier document holds, and a digest of what stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.join(repeated_lines.keep_bitmaps(docs), "doc_id", "left").select(
        "doc_id",
        F.size(repeated_lines.lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(repeated_lines.kept_text(F.col("text"), F.col("keep")), 256).alias("kept_sha256"),
    )


REPEATED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), marked AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words a weighted mix of all sources takes."""
    return mixture.mix_sources(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of tokens, and digests of its token ids and of the text they decode to."""
    found = word_bpe.digests(F.col("text"), tokenizer("word_bpe_49k.json"))
    return table(spark, tables_dir, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, its number of near duplicates, its component, and whether it is the one to keep."""
    return vector_duplicates.similar_vectors(table(spark, tables_dir, "embeddings"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page, the text of its article without the site around it."""
    pages = table(spark, tables_dir, "pages")
    model = main_text.train(pages)
    texts = pages.select("page_id", "url", main_text.extract(F.col("html"), model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much its words resemble those of the benchmark, and its place in a sample drawn by that."""
    return importance.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def vector_compression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector, its short code, the squared error of that, and the errors of all vectors with its label."""
    codes, codebooks = vector_codes.compress(table(spark, tables_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digests = {length: vector_codes.codebook_digest(books) for length, books in codebooks.items()}
    digest = F.lit(None).cast("string")
    for length, value in digests.items():
        digest = F.when(F.col("length") == length, value).otherwise(digest)
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of_label"])).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256")
    )


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, how many of them stand in passages of an earlier document, and a digest of the rest."""
    left = repeated_passages.remove_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
