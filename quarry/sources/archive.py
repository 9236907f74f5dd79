"""Archives of small files: Hadoop SequenceFiles of ``Text`` name to ``Text`` content.

Packing many small files into one archive per task keeps the file count (and the name-node load) low; the
archive can be compressed per record or per block of records. SequenceFiles are a Hadoop format, so the
write and read go through the RDD API at this I/O edge only; all other work stays in DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compression modes of an archive.
COMPRESSION_MODES = ("NONE", "RECORD", "BLOCK")

_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_TEXT = "org.apache.hadoop.io.Text"
_CODEC = "org.apache.hadoop.io.compress.GzipCodec"


def files_from_lines(lines: DataFrame) -> DataFrame:
    """``(name, content)`` per path: the path's lines in offset order, each followed by ``\\n``.

    This reproduces each file's bytes from a table of its lines; files whose lines are all empty are kept.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", "line")))
    return lines.groupBy(F.col("path").alias("name")).agg(
        F.concat_ws("", F.transform(ordered, lambda r: F.concat(r["line"], F.lit("\n")))).alias("content")
    )


def files_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """``(name, content)`` for every file under ``root``; Spark packs many small files per task.

    Like every Spark file scan, this skips empty files and names starting with ``_`` or ``.``.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return raw.select(F.col("path").alias("name"), F.decode("content", "UTF-8").alias("content"))


def write_archive(files: DataFrame, path: str, compression: str = "BLOCK") -> None:
    """Write ``(name, content)`` rows as a SequenceFile archive; fails if ``path`` exists.

    ``compression`` is ``NONE``, ``RECORD`` (each value compressed) or ``BLOCK`` (runs of records
    compressed together, usually much smaller for many small files), with gzip.
    """
    mode = compression.upper()
    if mode not in COMPRESSION_MODES:
        raise ValueError(f"compression must be one of {COMPRESSION_MODES}, not {compression!r}")
    conf = {"mapreduce.output.fileoutputformat.compress": "false" if mode == "NONE" else "true"}
    if mode != "NONE":
        conf["mapreduce.output.fileoutputformat.compress.type"] = mode
        conf["mapreduce.output.fileoutputformat.compress.codec"] = _CODEC
    files.select("name", "content").rdd.map(tuple).saveAsNewAPIHadoopFile(
        path, _OUTPUT_FORMAT, keyClass=_TEXT, valueClass=_TEXT, conf=conf
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(name, content)`` for every record of a SequenceFile archive (any compression mode)."""
    rdd = spark.sparkContext.sequenceFile(path, _TEXT, _TEXT)
    return spark.createDataFrame(rdd, "name string, content string")


def archive_word_counts(files: DataFrame) -> DataFrame:
    """``(name, word, n)``: words per record, split on each ``\\n`` and then on each single space.

    Tabs, commas and carriage returns stay inside words; empty tokens are dropped.
    """
    words = files.select("name", F.explode(F.split("content", "[\n ]")).alias("word")).where(F.col("word") != "")
    return words.groupBy("name", "word").agg(F.count("*").alias("n"))
