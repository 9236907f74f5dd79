"""Readers of plain text files: one row per line, optionally tagged with the file it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(line)`` for every line of the files or folders in ``paths`` (lines split on ``\\n``, ``\\r\\n``)."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def scan_lines_with_path(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(path, line)``: every line with the full path of its file, in the form the line tables use.

    Files of folders inside ``paths`` are read too.

    The scan's file metadata gives a URI whose special characters are percent-encoded; it is decoded so
    names with spaces, ``+`` or non-Latin characters come out as written (``+`` is protected first, since
    URL decoding would turn it into a space).
    """
    uri = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, "^file:(//)?", "")
    return spark.read.option("recursiveFileLookup", True).text(paths).select(path.alias("path"), F.col("value").alias("line"))
