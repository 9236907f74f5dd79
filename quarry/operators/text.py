"""Corpus operators: tokens, word counts, term counts and the inverted index.

All operators take a DataFrame of lines (``line`` and, where files matter, ``path`` or ``file``) and return
a DataFrame; they never collect data to the driver. Counting uses ``groupBy``, which Spark plans as a partial
aggregate before the shuffle, so a very frequent word costs one partial row per task, not one row per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import base_name, split_words


def with_file(lines: DataFrame, path: str = "path") -> DataFrame:
    """Tag each line with its file's base name, so equal names in different folders are one file."""
    return lines.select(base_name(path).alias("file"), F.col("line"))


def token_emit(lines: DataFrame, col: str = "line", sep: str = "\t") -> DataFrame:
    """One ``(token, 1)`` row per non-empty ``sep``-separated token, without aggregating (no shuffle)."""
    return (
        lines.select(F.explode(F.split(F.col(col), sep)).alias("token"))
        .where(F.col("token") != "")
        .select("token", F.lit(1).alias("n"))
    )


def word_count(lines: DataFrame, col: str = "line", sep: str = "\t") -> DataFrame:
    """Count non-empty ``sep``-separated tokens, case-sensitively."""
    return token_emit(lines, col, sep).groupBy(F.col("token").alias("word")).agg(F.count("*").alias("n"))


def with_side_value(counts: DataFrame, side: str) -> DataFrame:
    """Attach a small side value to every row as a column.

    The value travels inside the plan as a literal, so every task has it without a join or an extra stage.
    """
    return counts.withColumn("side", F.lit(side))


def attach_side_table(df: DataFrame, side: DataFrame, on: str | list[str]) -> DataFrame:
    """Left-join a keyed side table; adaptive execution broadcasts it if it turns out to be small in bytes."""
    return df.join(side, on=on, how="left")


def keyword_count(lines: DataFrame, keywords: list[str], col: str = "line", sep: str = ",") -> DataFrame:
    """Count ``sep``-separated tokens equal to one of ``keywords``, exactly (no trimming, no case folding).

    The keyword list is a literal IN-list that Catalyst turns into a hash-set lookup; tokens that are not
    keywords are dropped before the shuffle.
    """
    tokens = lines.select(F.explode(F.split(F.col(col), sep)).alias("word"))
    keep = F.col("word").isin(list(keywords)) if keywords else F.lit(False)
    return tokens.where(keep).groupBy("word").agg(F.count("*").alias("n"))


def words(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per white-space separated word (space, tab, CR, FF, VT), empty tokens dropped."""
    return (
        lines.select(*keep, F.explode(split_words("line")).alias("word"))
        .where(F.col("word") != "")
    )


def corpus_word_counts(lines: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of every white-space separated word over all lines."""
    return words(lines).groupBy("word").agg(F.count("*").alias("n"))


def term_counts(lines: DataFrame) -> DataFrame:
    """``(word, file, n)``: occurrences of every word in every file (base name)."""
    return (
        words(with_file(lines), keep=("file",))
        .groupBy("word", "file")
        .agg(F.count("*").alias("n"))
        .select("word", "file", "n")
    )


def inverted_index(counts: DataFrame) -> DataFrame:
    """``(word, postings)`` from term counts: every file holding the word once, sorted by file.

    Postings are ``struct<file, n>`` so that file names containing separators stay intact.
    """
    return counts.groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("file", "n"))).alias("postings")
    )


def postings_to_counts(index: DataFrame) -> DataFrame:
    """The long form ``(word, file, n)`` of an inverted index."""
    return index.select("word", F.inline("postings")).select("word", "file", "n")


def document_frequency(counts: DataFrame) -> DataFrame:
    """``(word, files, n)``: number of files holding each word and its total occurrences."""
    return counts.groupBy("word").agg(F.count("*").alias("files"), F.sum("n").alias("n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` first words by count descending, then word ascending, numbered 1 to ``k``.

    ``orderBy(..).limit(k)`` is planned as a per-task top-k followed by a merge of ``k`` rows per task,
    so no full sort happens; the ranking window then runs over at most ``k`` rows.
    """
    from pyspark.sql import Window

    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "word", "n")


def top_words_per_file(counts: DataFrame, k: int = 3) -> DataFrame:
    """``(file, rank, word, n)``: each file's ``k`` most frequent words, ties by word.

    The window is partitioned by file over term counts, so each task ranks the distinct words of its files
    (bounded by the vocabulary, not by the number of occurrences).
    """
    from pyspark.sql import Window

    w = Window.partitionBy("file").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.select("file", "word", "n", F.row_number().over(w).cast("bigint").alias("rank"))
    return ranked.where(F.col("rank") <= k).select("file", "rank", "word", "n")


def search(lines: DataFrame, wanted: list[str]) -> DataFrame:
    """``(file, matched, score)`` for every file (base name) that holds one of the ``wanted`` words.

    ``matched`` counts the distinct wanted words in the file. The score adds, for each of them, its occurrences times
    ``ln(files / files that hold it)``, so a rare word weighs more and one that every file holds weighs nothing.

    Other words are dropped before the first shuffle. The number of files is a subquery that reads file names alone;
    the table of weights has one row for each wanted word found.
    """
    n_files = lines.agg(F.count_distinct(base_name("path"))).scalar()
    tagged = words(with_file(lines), keep=("file",))
    found = tagged.where(F.col("word").isin(list(wanted)) if wanted else F.lit(False))
    counts = found.groupBy("word", "file").agg(F.count("*").alias("n"))
    # Counting by ``n`` keeps that column in both uses of the counts, so Spark works them out once.
    weights = counts.groupBy("word").agg(F.ln(n_files / F.count_if(F.col("n") > 0)).alias("weight"))
    return (
        counts.join(weights, "word")
        .groupBy("file")
        .agg(F.count("*").cast("int").alias("matched"), F.sum(F.col("n") * F.col("weight")).alias("score"))
    )


def heavy_hitters(df: DataFrame, col: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Items of ``col`` that make up at least ``support`` of its N values, with estimates within ``error * N``.

    No item below ``support - error`` is reported. The sketch tracks enough items to be off by at most
    ``error / 4 * N``, and items are reported from the middle between the two bounds on.
    """
    tracked = round(16 / error)
    summary = df.agg(F.expr(f"approx_top_k(`{col}`, {round(2 / error)}, {tracked})").alias("top"), F.count(col).alias("total"))
    return summary.select("total", F.inline("top")).where(F.col("count") >= F.col("total") * (support - error / 2)).select(
        F.col("item").alias(col), F.col("count").alias("est")
    )
