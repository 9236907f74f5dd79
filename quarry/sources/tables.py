"""Readers for the Parquet tables of raw lines that the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.text import scan_lines_with_path

#: Stands before a folder of plain text files that takes the place of a folder of tables.
TEXT_FOLDER = "text:"

#: Tables of raw text lines: ``path`` of the source file and ``line`` without its newline.
LINE_TABLES = (
    "traffic_lines",
    "access_lines",
    "track_lines",
    "corpus_lines",
    "ip_lines",
    "feed_lines",
    "friend_lines",
    "family_lines",
    "registry_lines",
    "score_lines",
    "number_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir``; columns a job does not use are pruned from the scan.

    From ``text:<folder>``, the lines of that folder's text files are read instead, whatever the table's name.
    """
    if tables_dir.startswith(TEXT_FOLDER):
        return scan_lines_with_path(spark, tables_dir.removeprefix(TEXT_FOLDER))
    return spark.read.parquet(table_path(tables_dir, name))
