"""Incremental jobs: tables kept current by merging each new batch of input, each batch counted once.

* traffic totals per phone, merged batch by batch;
* the corpus inverted index, of which each batch rewrites the words that it holds;
* visit checkpoints, walked on from each IP's last anchor, or from the anchor before a late hit.

Each job takes the batch as a DataFrame of raw lines and a ``batch_id``; see :mod:`quarry.sources.versioned`
for how versions and the ledger make re-runs harmless.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import ingest, text, usage, visits
from quarry.sources import versioned


# -- traffic totals --------------------------------------------------------------------------------------


def upsert_traffic_totals(spark: SparkSession, root: str, batch_lines: DataFrame, batch_id: str) -> bool:
    """Merge a batch of raw usage lines into the per-phone totals table at ``root``."""
    batch = usage.traffic_totals(ingest.accepted(ingest.parse_traffic(batch_lines), *ingest.TRAFFIC_COLUMNS))

    def merge(current: DataFrame | None) -> DataFrame:
        return batch if current is None else usage.merge_totals(current, batch)

    return versioned.apply_batch(spark, root, batch_id, merge)


# -- inverted index --------------------------------------------------------------------------------------


def upsert_inverted_index(spark: SparkSession, root: str, batch_lines: DataFrame, batch_id: str) -> bool:
    """Merge the term counts of a batch of corpus lines into the inverted index at ``root``.

    Postings of files already indexed for a word have their counts increased; new files and words are added. Only words
    of the batch are written, each with all its postings; :func:`read_inverted_index` takes the latest of each word.
    """
    entries = versioned.ledger(spark, root)
    if any(r["batch_id"] == batch_id for r in entries):
        return False
    new = text.term_counts(batch_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stored = versioned.read_all_parts(spark, root, versioned.TABLE, entries)
        counts = new
        if stored is not None:
            known = _latest_postings(stored.join(new.select("word").distinct(), "word", "left_semi"))
            both = text.postings_to_counts(known).unionByName(new)
            counts = both.groupBy("word", "file").agg(F.sum("n").alias("n"))
        merged = text.inverted_index(counts).withColumn("batch", F.lit(len(entries) + 1))
        return versioned.commit_batch(spark, root, batch_id, {versioned.TABLE: merged}, entries)
    finally:
        new.unpersist()


def _latest_postings(stored: DataFrame) -> DataFrame:
    return stored.groupBy("word").agg(F.max_by("postings", "batch").alias("postings"))


def read_inverted_index(spark: SparkSession, root: str) -> DataFrame | None:
    """The index ``(word, postings)`` after the last applied batch, or ``None`` before any word was stored."""
    stored = versioned.read_all_parts(spark, root, versioned.TABLE)
    return None if stored is None else _latest_postings(stored)


# -- visit checkpoints -----------------------------------------------------------------------------------

#: What each batch stores, all times in epoch milliseconds: its distinct hits; the last anchor of every IP so far;
#: the intervals it found; and where it walked an IP again, which replaces later intervals of earlier batches.
TIMES_SCHEMA = "ip string, t bigint"
ANCHORS_SCHEMA = "ip string, a bigint"
INTERVALS_SCHEMA = "ip string, s bigint, e bigint, batch bigint"
RESTARTS_SCHEMA = "ip string, s bigint, batch bigint"


def upsert_visit_checkpoints(
    spark: SparkSession,
    root: str,
    batch_lines: DataFrame,
    batch_id: str,
    threshold_ms: int = visits.CHECKPOINT_MS,
) -> bool:
    """Update the per-IP state and the intervals at ``root`` with one batch of log lines.

    Each IP of the batch is walked on from the anchor before its first new hit, over the new hits and the stored times
    after them. So a batch reads stored times and intervals only from its earliest hit on, and writes only new
    intervals. All parts come from one walk, so a batch costs one shuffle however small it is.
    """
    entries = versioned.ledger(spark, root)
    if any(r["batch_id"] == batch_id for r in entries):
        return False
    batch = F.lit(len(entries) + 1).cast("bigint").alias("batch")
    new = ingest.hits(batch_lines).select("ip", F.unix_millis("ts").alias("t"))
    rows = new.select("ip", "t", F.lit(visits.NEW).alias("kind"), batch)
    if entries:
        anchors = versioned.read_part(spark, root, "anchors", entries, ANCHORS_SCHEMA)
        rows = rows.union(anchors.select("ip", "a", F.lit(visits.ANCHOR), batch))
        earliest = new.agg(F.min("t")).first()[0]
        if earliest is not None:
            times, intervals, restarts = (
                versioned.read_all_parts(spark, root, part, entries, schema)
                for part, schema in (("times", TIMES_SCHEMA), ("intervals", INTERVALS_SCHEMA), ("restarts", RESTARTS_SCHEMA))
            )
            rows = (
                rows.union(times.where(F.col("t") >= earliest).select("ip", "t", F.lit(visits.STORED), batch))
                .union(intervals.where(F.col("e") > earliest).select("ip", "s", F.lit(visits.ANCHOR), "batch"))
                .union(restarts.select("ip", "s", F.lit(visits.RESTART), "batch"))
            )
    parts = {
        "times": F.struct("ip", F.col("s").alias("t")),
        "anchors": F.struct("ip", F.col("s").alias("a")),
        "intervals": F.struct("ip", "s", "e", batch),
        "restarts": F.struct("ip", "s", batch),
    }
    walked = visits.walk_on(rows, threshold_ms)
    found = walked.select(*(F.when(F.col("part") == part, row).alias(part) for part, row in parts.items()), "part")
    return versioned.commit_rows(spark, root, batch_id, found, entries)


def valid_intervals(spark: SparkSession, root: str, entries: list) -> DataFrame:
    """The intervals ``(ip, s, e)`` that no later batch has replaced."""
    found = versioned.read_all_parts(spark, root, "intervals", entries, INTERVALS_SCHEMA)
    restarts = versioned.read_all_parts(spark, root, "restarts", entries, RESTARTS_SCHEMA)
    later = Window.partitionBy("ip").orderBy(F.desc("batch")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        found.unionByName(restarts, allowMissingColumns=True)
        .withColumn("again", F.min(F.when(F.col("e").isNull(), F.col("s"))).over(later))
        .where("e is not null and (again is null or e <= again)")
        .select("ip", "s", "e")
    )


def read_visit_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """The intervals ``(ip, start_ts, end_ts, elapsed_ms)`` after the last applied batch."""
    return visits.readable_intervals(valid_intervals(spark, root, versioned.ledger(spark, root)))


def batches_in_order(df: DataFrame, key: F.Column) -> list[str]:
    """Distinct batch keys (such as the date in a path), oldest first; one small row per batch."""
    return [r[0] for r in df.select(key.alias("_b")).distinct().orderBy("_b").collect()]
