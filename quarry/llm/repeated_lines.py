"""Lines that several documents share, dropped everywhere but in the first document that holds them.

Only hashes of lines travel, range-partitioned and sorted by hash, document and position, so that first
occurrences can be streamed. The range key includes the document: a line that a third of all documents hold is
spread over many partitions. Only the lines at partition edges can continue elsewhere, at most two for each
partition, and a table of those joins the pieces. The result is a bitmap for each document instead of its text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

BLANKS = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: blanks stripped at both ends, A to Z in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(key) == F.length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, string.ascii_uppercase, string.ascii_lowercase))


def keep_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = 10) -> DataFrame:
    """Which lines of each document to keep.

    Args:
        docs: one row for each id; further columns are ignored. Repeats of a row count once. Rows without an id
            lose no lines, and no other row loses lines to them.
        shortest: lines with keys of fewer code points are never dropped.

    Returns:
        A row for each document that loses lines: the id, ``n_dropped``, and ``keep``, a bitmap: for a line at position
        ``p`` from 0, bit ``p % 64`` of the number at ``p / 64`` tells whether it stays. The bitmap ends with the last
        line dropped; all lines after it stay. Repeats inside the first document stay. Texts may have any length and any
        number of lines.

    Keys are compared by two independent 64-bit hashes.
    """
    known = docs.where(F.col(id_column).isNotNull())
    lines = known.select(F.col(id_column).alias("id"), F.posexplode(lines_of(F.col(text_column))).alias("place", "line"))
    keys = lines.select("id", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= shortest)
    # Written once, as the ranges below are found by a look at all hashes before they are dealt out.
    hashed = reliable_checkpoint(keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "place"))
    ranged = reliable_checkpoint(
        hashed.repartitionByRange("h1", "h2", "id")
        .sortWithinPartitions("h1", "h2", "id", "place")
        .withColumn("part", F.spark_partition_id())
    )
    edges = ranged.groupBy("part").agg(
        F.min(F.struct("h1", "h2", "id")).alias("low"), F.max(F.struct("h1", "h2", (-F.col("id")).alias("id"))).alias("high")
    )
    starts = (
        edges.select("low.h1", "low.h2", "low.id")
        .union(edges.select("high.h1", "high.h2", -F.col("high.id")))
        .groupBy("h1", "h2")
        .agg(F.min("id").alias("edge_first"))
    )
    within = Window.partitionBy("h1", "h2", "part").orderBy("id", "place")
    dropped = (
        ranged.withColumn("part_first", F.first("id").over(within))
        .join(F.broadcast(starts), ["h1", "h2"], "left")  # at most two rows for each partition
        .where(F.col("id") > F.least("part_first", "edge_first"))
    )
    words = dropped.groupBy("id", F.expr("place div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("gone")
    )
    listed = words.groupBy(F.col("id").alias(id_column)).agg(
        F.sum(F.bit_count("gone")).alias("n_dropped"), F.array_sort(F.collect_list(F.struct("word", "gone"))).alias("words")
    )
    before = lambda i: F.coalesce(F.get("words", i - 1)["word"], F.lit(-1))
    filled = lambda x, i: F.concat(F.array_repeat(F.lit(-1).cast("long"), x["word"] - before(i) - 1), F.array(F.bitwise_not(x["gone"])))
    return listed.select(id_column, "n_dropped", F.flatten(F.transform("words", filled)).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap keeps, joined by line breaks; the whole text without a bitmap."""
    stays = lambda _, i: F.coalesce(F.getbit(F.get(keep, F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(lines_of(text), stays), "\n"))
