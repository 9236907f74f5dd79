"""Structured Streaming jobs over folders where files of raw ``(path, line)`` rows keep arriving.

Each job reads its landing folder with the file stream source, works through all files that have arrived, and stops;
started again with the same checkpoint folder, it goes on with the files that came since.

* **Totals** (:data:`WORD_COUNT` and its neighbours) are streaming aggregations whose state Spark keeps in its state
  store. They have no watermark, so a row counts however late its file arrives. Each micro-batch appends the totals
  that it changed to the output table, and :func:`read_totals` takes the latest of each key.
* **Hits** are parsed, and optionally matched with a fixed table, and appended by the file sink, which never shows a
  micro-batch twice.
* **Track runs** depend on the order of a phone's records, which late files change. Their micro-batches rebuild the
  phones they touch, in a table of :mod:`quarry.sources.versioned`.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import feed, ingest, text, tracks, usage, visits
from quarry.session import reliable_checkpoint
from quarry.sources import versioned

#: Schema of the arriving files: one raw line and the path of the file it came from.
LINES_SCHEMA = "path string, line string"


def arriving_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of the files in ``source``, as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def process_available(
    rows: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None], output_mode: str = "append"
) -> None:
    """Hand the micro-batches of all files that have arrived to ``process`` and stop."""
    query = (
        rows.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# -- totals ----------------------------------------------------------------------------------------------


class Totals(NamedTuple):
    """Totals to keep current: an aggregation over raw lines, and the columns that name its groups."""

    of_lines: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]


#: White-space separated words and their counts.
WORD_COUNT = Totals(text.corpus_word_counts, ("word",))

#: The four counter sums per phone.
TRAFFIC_TOTALS = Totals(
    lambda lines: usage.traffic_totals(ingest.accepted(ingest.parse_traffic(lines), *ingest.TRAFFIC_COLUMNS)), ("phone",)
)

#: Hits per IP and clock hour.
HOURLY_HITS = Totals(lambda lines: visits.hourly_hits(ingest.hits(lines)), ("ip", "window_start"))

#: First and last hit per IP; a late file with earlier hits moves the first one back.
VISIT_SPAN = Totals(lambda lines: visits.visit_span(ingest.hits(lines)), ("ip",))

#: Posts and profile name per user; a profile that arrives after its posts fills in the name.
POSTS_PER_USER = Totals(
    lambda lines: feed.posts_per_user(ingest.accepted(ingest.parse_feed(lines), *ingest.FEED_COLUMNS)), ("user_id",)
)


def update_totals(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out: str,
    totals: Totals,
    max_files_per_trigger: int | None = None,
) -> None:
    """Add every file that has arrived in ``source`` to the totals in ``out``.

    A micro-batch that is repeated after a stop starts from the state before it, so it appends the same totals under
    the same number, which changes nothing for readers. ``out`` belongs to ``checkpoint``: use both or neither again.
    """

    def append(changed: DataFrame, number: int) -> None:
        changed.withColumn("micro_batch", F.lit(number).cast("bigint")).write.mode("append").parquet(out)

    lines = arriving_lines(spark, source, max_files_per_trigger)
    process_available(totals.of_lines(lines), checkpoint, append, "update")


def read_totals(spark: SparkSession, out: str, totals: Totals) -> DataFrame:
    """The current totals, one row per group, with the columns of the aggregation."""
    log = spark.read.parquet(out)
    columns = [c for c in log.columns if c != "micro_batch"]
    latest = F.max_by(F.struct(*columns), "micro_batch").alias("latest")
    return log.groupBy(*totals.keys).agg(latest).select("latest.*")


# -- track runs ------------------------------------------------------------------------------------------


def track_runs_batches(root: str) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: store the new accepted records, then rebuild the runs of the phones they touch.

    A late record can split a run or join two, so a touched phone's runs are rebuilt from all of its
    records; runs of other phones are carried over unchanged. New lines are parsed once and checkpointed. Sorting
    records across the cluster goes over them twice, so those of touched phones wait on the executors' disks
    instead of being picked from all stored records again.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        entries = versioned.ledger(spark, root)
        batch_id = f"epoch-{epoch_id}"
        if any(r["batch_id"] == batch_id for r in entries):
            return
        new = reliable_checkpoint(ingest.accepted(ingest.parse_tracks(batch), *ingest.TRACK_COLUMNS, "line"))
        old = versioned.read_all_parts(spark, root, "records", entries)
        old_runs = versioned.read_part(spark, root, "runs", entries)
        touched = new.select("phone").distinct()
        if old is None:
            rebuilt = tracks.track_runs(new)
        else:
            earlier = old.join(touched, "phone", "left_semi").persist(StorageLevel.DISK_ONLY)
            try:
                rebuilt = tracks.track_runs(earlier.unionByName(new))
            finally:
                earlier.unpersist()
        runs = rebuilt if old_runs is None else old_runs.join(touched, "phone", "left_anti").unionByName(rebuilt)
        versioned.commit_batch(spark, root, batch_id, {"records": new, "runs": runs}, entries)

    return process


def read_track_runs(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_part(spark, root, "runs")


# -- hits ------------------------------------------------------------------------------------------------


def _append_available(rows: DataFrame, checkpoint: str, out: str, *partitions: str) -> None:
    """Append the rows of all files that have arrived to ``out``, exactly once.

    The file sink commits each micro-batch's files in its metadata log, so a restart never writes a
    micro-batch twice and readers of ``out`` only see committed files.
    """
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .partitionBy(*partitions)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_access_log_stream(spark: SparkSession, source: str, checkpoint: str, out: str) -> None:
    """Append parsed hits and quarantined lines to ``out`` as files arrive.

    Accepted rows land under ``outcome=accepted`` and set-aside rows, with their line and reason, under
    ``outcome=quarantined``.
    """
    parsed = ingest.parse_access_log(arriving_lines(spark, source))
    ok = F.col("reason").isNull()
    rows = parsed.select(
        "path",
        "ip",
        "ts",
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("outcome"),
    )
    _append_available(rows, checkpoint, out, "outcome")


def read_ingested_hits(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).where(F.col("outcome") == "accepted").select("path", "ip", "ts")


def flag_listed_visitors(spark: SparkSession, source: str, checkpoint: str, out: str, listed: DataFrame) -> None:
    """Append ``(path, ip, ts, n_files)`` for every hit whose IP is in ``listed``, as log files arrive.

    ``listed`` has one row ``(value, n_files)`` for each listed value, as :func:`quarry.operators.lists.listings`
    returns it. It is read again for each micro-batch, so pass a stored table if working it out is costly.
    """
    hits = ingest.accepted(ingest.parse_access_log(arriving_lines(spark, source)), *ingest.ACCESS_COLUMNS)
    flagged = hits.join(listed, F.col("ip") == F.col("value")).select("path", "ip", "ts", "n_files")
    _append_available(flagged, checkpoint, out)
