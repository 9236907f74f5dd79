"""Prepare a training corpus from raw documents: filter, remove repetition, mix the sources and encode.

``STAGES`` lists the steps. Each takes the session, the documents the step before has kept, and the folder of the
tables, and returns the documents it keeps; the last one returns their token ids. Documents may have any further
columns. Null texts count as empty. A document without an id is never taken for a copy of another one, and rows that
repeat an id share its fate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import jobs, mixture, near_duplicates, repeated_lines, word_bpe
from quarry.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return docs.where(jobs.quality_score(docs, jobs.table(spark, tables_dir, "labels")) >= jobs.LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds; every document stays, with what is left of its text."""
    bitmaps = repeated_lines.keep_bitmaps(docs).select(F.col("doc_id").alias("shortened"), "keep")
    text = repeated_lines.kept_text(docs["text"], bitmaps["keep"])
    kept = docs.join(bitmaps, docs["doc_id"] == bitmaps["shortened"], "left").select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns)
    )
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    copies = near_duplicates.similar_documents(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their weights.

    A document stands in the result as often as the mix takes its words, rounded to whole documents.
    """
    taken = mixture.mix_sources(docs, jobs.SOURCE_WEIGHTS).where("taken > 0")
    times = taken.groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    copies = times.select(F.col("doc_id").alias("taken_id"), F.explode(F.array_repeat(F.lit(1), F.col("times"))))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"])).select(*(docs[c] for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace texts by token ids."""
    ids = word_bpe.encode(F.col("text"), jobs.tokenizer("word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written before the next one starts."""
    docs = jobs.table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
