"""File jobs over ``corpus_lines``: archives of small files and compaction into few large files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import use_utc, work_dir
from quarry.sources import archive, sinks, smallfiles
from quarry.sources.tables import read_table


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(name, content)``: every corpus file rebuilt from its lines."""
    use_utc(spark)
    return archive.files_from_lines(read_table(spark, tables_dir, "corpus_lines"))


def pack_corpus(spark: SparkSession, tables_dir: str, dst: str, compression: str = "BLOCK") -> None:
    """Write the corpus as a name-to-content archive at ``dst`` (which must not exist)."""
    archive.write_archive(corpus_files(spark, tables_dir), dst, compression)


def pack_small_files(
    spark: SparkSession, tables_dir: str, compression: str = "BLOCK", dst: str | None = None
) -> DataFrame:
    """Pack the corpus into an archive and return its records ``(name, content, size_bytes)``.

    The archive goes to ``dst``, or to a fresh folder under the session's checkpoint folder. The rows are
    read back from the written archive, so they show exactly what it holds.
    """
    dst = dst or work_dir(spark, f"archive-{compression.lower()}")
    pack_corpus(spark, tables_dir, dst, compression)
    packed = archive.read_archive(spark, dst)
    return packed.select("name", "content", F.octet_length("content").cast("bigint").alias("size_bytes"))


def compact_small_files(
    spark: SparkSession, tables_dir: str, target_bytes: int = smallfiles.TARGET_BYTES, dst: str | None = None
) -> DataFrame:
    """Compact ``corpus_lines`` into few large files and return the compacted table ``(path, offset, line)``."""
    use_utc(spark)
    dst = dst or work_dir(spark, "compacted")
    smallfiles.compact(read_table(spark, tables_dir, "corpus_lines"), dst, target_bytes)
    return spark.read.parquet(dst).select("path", "offset", "line")


def run_archive_word_counts(spark: SparkSession, archive_path: str, out: str) -> None:
    """Write ``name TAB word TAB n`` lines for an archive, replacing earlier output."""
    sinks.write_delimited(archive.archive_word_counts(archive.read_archive(spark, archive_path)), out)


CORPUS_FILES_SQL = """
SELECT path AS name, string_agg(line || chr(10), '' ORDER BY "offset") AS content FROM corpus_lines GROUP BY path
"""

PACK_SMALL_FILES_SQL = f"""
SELECT name, content, CAST(octet_length(encode(content)) AS BIGINT) AS size_bytes FROM ({CORPUS_FILES_SQL})
"""

COMPACT_SMALL_FILES_SQL = 'SELECT path, "offset", line FROM corpus_lines'
