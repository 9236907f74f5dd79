"""Corpus jobs over ``corpus_lines`` (path, offset, line): word counts, term counts and the inverted index.

Each ``*_SQL`` constant states in DuckDB SQL, over the raw tables, what the job beside it returns; the tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text
from quarry.session import use_utc
from quarry.sources import sinks
from quarry.sources.tables import read_table

#: Keywords counted by default: frequent words of the corpus, in two cases.
DEFAULT_KEYWORDS = ("hello", "tom", "jerry", "the", "Hello")

#: Words searched for by default: a frequent one and two that are spelt in several ways.
DEFAULT_SEARCH = ("data", "Node", "HELLO")

#: Side value attached to every word-count row by default.
DEFAULT_SIDE = "corpus word counts"


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "corpus_lines")


def scan_with_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus line tagged with the base name of its file."""
    return text.with_file(corpus(spark, tables_dir))


def token_emit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(token, 1)`` row per tab-separated token of every line."""
    return text.token_emit(corpus(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab-separated token counts over the whole corpus."""
    return text.word_count(corpus(spark, tables_dir))


def word_count_with_side_data(spark: SparkSession, tables_dir: str, side: str = DEFAULT_SIDE) -> DataFrame:
    """Tab-separated token counts, each row carrying the side value as a column."""
    return text.with_side_value(text.word_count(corpus(spark, tables_dir)), side)


def keyword_count(spark: SparkSession, tables_dir: str, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Occurrences of the keywords among comma-separated tokens."""
    return text.keyword_count(corpus(spark, tables_dir), list(keywords))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, file, n)`` per base-named file."""
    return text.term_counts(corpus(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, postings)``: the corpus's inverted index."""
    return text.inverted_index(text.term_counts(corpus(spark, tables_dir)))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, files, n)`` per word."""
    return text.document_frequency(text.term_counts(corpus(spark, tables_dir)))


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent white-space separated words."""
    return text.top_words(text.corpus_word_counts(corpus(spark, tables_dir)), k)


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent white-space separated words of every file (base name)."""
    return text.top_words_per_file(text.term_counts(corpus(spark, tables_dir)), k)


def search_corpus(spark: SparkSession, tables_dir: str, words=DEFAULT_SEARCH) -> DataFrame:
    """Files that hold any of ``words``, scored by how often and how distinctively they do."""
    return text.search(corpus(spark, tables_dir), list(words))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter words (at least 0.1% of all words) with counts within 0.05% of all words."""
    return text.heavy_hitters(text.words(corpus(spark, tables_dir)), "word")


def run_term_counts(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write ``word TAB file TAB n`` lines; refuses to overwrite an existing output folder."""
    sinks.write_delimited(term_counts(spark, tables_dir), out, mode=sinks.FAIL_IF_EXISTS)


def run_inverted_index(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the inverted index as ``word TAB postings-as-JSON`` lines, replacing earlier output."""
    sinks.write_delimited(inverted_index(spark, tables_dir), out)


def run_word_count(spark: SparkSession, tables_dir: str, out: str) -> None:
    sinks.write_delimited(word_count(spark, tables_dir), out)


def run_keyword_count(spark: SparkSession, tables_dir: str, out: str, keywords=DEFAULT_KEYWORDS) -> None:
    sinks.write_delimited(keyword_count(spark, tables_dir, keywords), out)


def run_token_emit(spark: SparkSession, tables_dir: str, out: str) -> None:
    sinks.write_delimited(token_emit(spark, tables_dir), out)


def run_word_count_with_side_data(spark: SparkSession, tables_dir: str, out: str, side: str = DEFAULT_SIDE) -> None:
    sinks.write_delimited(word_count_with_side_data(spark, tables_dir, side), out)


_WORDS = (
    "SELECT regexp_extract(path, '([^/]*)$', 1) AS file, "
    "unnest(regexp_split_to_array(line, '[ \\t\\r\\f\\v]+')) AS word FROM corpus_lines"
)

SCAN_WITH_FILENAME_SQL = "SELECT regexp_extract(path, '([^/]*)$', 1) AS file, line FROM corpus_lines"

TOKEN_EMIT_SQL = """
SELECT token, CAST(1 AS INTEGER) AS n
FROM (SELECT unnest(string_split(line, '\t')) AS token FROM corpus_lines)
WHERE token <> ''
"""

WORD_COUNT_SQL = f"""
SELECT token AS word, count(*) AS n FROM ({TOKEN_EMIT_SQL}) GROUP BY token
"""

WORD_COUNT_WITH_SIDE_DATA_SQL = f"""
SELECT word, n, '{DEFAULT_SIDE}' AS side FROM ({WORD_COUNT_SQL})
"""

KEYWORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ',')) AS word FROM corpus_lines)
WHERE word IN ({", ".join(f"'{k}'" for k in DEFAULT_KEYWORDS)})
GROUP BY word
"""

TERM_COUNTS_SQL = f"""
SELECT word, file, count(*) AS n FROM ({_WORDS}) WHERE word <> '' GROUP BY word, file
"""

INVERTED_INDEX_SQL = f"""
SELECT word, list({{'file': file, 'n': n}} ORDER BY file) AS postings
FROM ({TERM_COUNTS_SQL}) GROUP BY word
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*) AS files, CAST(sum(n) AS BIGINT) AS n FROM ({TERM_COUNTS_SQL}) GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM ({_WORDS}) WHERE word <> '' GROUP BY word)
ORDER BY n DESC, word LIMIT 10
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file, rank, word, n FROM (
  SELECT file, word, n, row_number() OVER (PARTITION BY file ORDER BY n DESC, word) AS rank
  FROM ({TERM_COUNTS_SQL}))
WHERE rank <= 3
"""

SEARCH_CORPUS_SQL = f"""
WITH c AS (SELECT word, file, n FROM ({TERM_COUNTS_SQL}) WHERE word IN ({", ".join(f"'{w}'" for w in DEFAULT_SEARCH)})),
f AS (SELECT count(DISTINCT regexp_extract(path, '([^/]*)$', 1)) AS n_files FROM corpus_lines),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word)
SELECT file, CAST(count(*) AS INTEGER) AS matched, sum(n * ln(n_files / df)) AS score
FROM c JOIN d USING (word), f GROUP BY file
"""
