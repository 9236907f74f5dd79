"""Web-log operators over visitor hits ``(ip, ts)``: spans, checkpoints, ordering and calendar reports."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parse import ACCESS_LOG_REQUEST
from quarry.operators.ordering import positions, segments

#: Minimum distance between two visit checkpoints: 30 minutes.
CHECKPOINT_MS = 1_800_000

#: Silence that closes a visit session: 30 minutes.
SESSION_GAP_MS = 1_800_000

#: Date styles of the calendar report, numbered 1 to 8.
CALENDAR_STYLES = {
    1: "yyyy年MM月dd日 HH时mm分 E",
    2: "yyyy-MM-dd HH:mm:ss",
    3: "yyyy年MM月dd日  E",
    4: "yyyy-MM-dd",
    5: "MM月dd日HH时 E",
    6: "yyyy-MM",
    7: "yyyy年MM月dd日 HH时mm分ss秒",
    8: "dd日MM月yyyy年 HH时mm分ss秒",
}

#: Time format of web-server logs, used for readable visit bounds.
LOG_TIME = "dd/MMM/yyyy:HH:mm:ss"


def visit_span(hits: DataFrame) -> DataFrame:
    """``(ip, first_ts, last_ts, minutes)`` with whole minutes between the first and last hit."""
    return hits.groupBy("ip").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).select(
        "ip",
        "first_ts",
        "last_ts",
        F.floor((F.unix_millis("last_ts") - F.unix_millis("first_ts")) / F.lit(60000)).cast("bigint").alias("minutes"),
    )


def dwell_text(seconds: Column) -> Column:
    """``{d}天{h}小时{m}分{s}秒`` for a number of seconds."""
    return F.format_string(
        "%d天%d小时%d分%d秒",
        F.floor(seconds / 86400),
        F.floor((seconds % 86400) / 3600),
        F.floor((seconds % 3600) / 60),
        seconds % 60,
    )


def dwell_report(hits: DataFrame) -> DataFrame:
    """``(ip, start_text, end_text, dwell_text)``: visit bounds in log format and the dwell time."""
    span = visit_span(hits)
    seconds = F.unix_seconds("last_ts") - F.unix_seconds("first_ts")
    return span.select(
        "ip",
        F.date_format("first_ts", LOG_TIME).alias("start_text"),
        F.date_format("last_ts", LOG_TIME).alias("end_text"),
        dwell_text(seconds).alias("dwell_text"),
    )


def order_within_key(hits: DataFrame) -> DataFrame:
    """``(ip, seq, ts)``: each IP's hits numbered from 1 in time order.

    Uses :func:`quarry.operators.ordering.positions`, so a crawler IP with a large share of all hits is
    numbered by several tasks instead of one.
    """
    return positions(hits.select("ip", "ts"), [F.col("ts").asc()], keys=["ip"], name="seq").select("ip", "seq", "ts")


def visit_checkpoints(hits: DataFrame, threshold_ms: int = CHECKPOINT_MS) -> DataFrame:
    """``(ip, start_ts, end_ts, elapsed_ms)`` between successive anchors at least ``threshold_ms`` apart.

    The anchor starts at an IP's first hit; a hit at least ``threshold_ms`` after the anchor closes an
    interval and becomes the next anchor.
    """
    return readable_intervals(anchor_walk(hit_times(hits), threshold_ms).where("e is not null"))


def hit_times(hits: DataFrame) -> DataFrame:
    """Distinct ``(ip, t)`` with ``t`` in epoch milliseconds."""
    return hits.select("ip", F.unix_millis("ts").alias("t")).distinct()


def readable_intervals(intervals: DataFrame) -> DataFrame:
    """Intervals ``(ip, s, e)`` in epoch milliseconds as ``(ip, start_ts, end_ts, elapsed_ms)``."""
    return intervals.select(
        "ip",
        F.timestamp_millis("s").alias("start_ts"),
        F.timestamp_millis("e").alias("end_ts"),
        (F.col("e") - F.col("s")).alias("elapsed_ms"),
    )


def anchor_walk(times: DataFrame, threshold_ms: int = CHECKPOINT_MS) -> DataFrame:
    """Intervals ``(ip, s, e)`` of the anchor walk over times ``(ip, t)`` in epoch milliseconds.

    The interval that starts at an IP's last anchor is still open and has no ``e``.

    Each anchor depends on the one before, so an IP's times are walked in order by one task. They stream
    through it in Arrow batches, and only the current anchor is kept. Log times are whole seconds, so even
    an IP that sends most of the log has at most 86,400 distinct times a day.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, anchor = None, None
        for batch in batches:
            found = []
            for ip, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if anchor is None or ip != current:
                    if anchor is not None:
                        found.append((current, anchor, None))
                    current, anchor = ip, t
                elif t - anchor >= threshold_ms:
                    found.append((ip, anchor, t))
                    anchor = t
            yield intervals(found)
        if anchor is not None:
            yield intervals([(current, anchor, None)])

    def intervals(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((), (), ())
        kinds = pa.string(), pa.int64(), pa.int64()
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["ip", "s", "e"])

    in_order = times.select("ip", "t").repartition("ip").sortWithinPartitions("ip", "t")
    return in_order.mapInArrow(walk, "ip string, s bigint, e bigint")


#: What a time stands for when a walk goes on: where a batch walked an IP again, an anchor, a stored hit, or a new hit.
RESTART, ANCHOR, STORED, NEW = 0, 1, 2, 3


def walk_on(rows: DataFrame, threshold_ms: int = CHECKPOINT_MS) -> DataFrame:
    """Go on with the anchor walks of IPs that have new hits: ``(part, ip, s, e)``.

    ``rows`` holds ``(ip, t, kind, batch)``: the new hits, each IP's last anchor (both with the new batch's number), all
    restarts, and from the earliest new hit on also the other anchors (the one before that hit included) and all stored
    hits. A restart replaces the anchors of earlier batches from there on. The result has, by ``part``:

    * ``times``: the distinct new hits ``s``;
    * ``anchors``: the last anchor ``s`` of every IP, with new hits or without;
    * ``intervals``: the intervals from ``s`` to ``e`` found from the first new hit on;
    * ``restarts``: where the new hits began before the last anchor, the anchor ``s`` after which known intervals end.

    Until an IP's first new hit the walk follows the known anchors; from there on it finds them anew.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = anchor = restart = latest = None
        late, newest = False, 0
        for rows in batches:
            found = []
            for ip, t, kind, batch in zip(*(column.to_pylist() for column in rows.columns)):
                if ip != current:
                    if anchor is not None:
                        found.append(("anchors", current, anchor, None))
                    current, anchor, restart, latest, late, newest = ip, None, None, None, False, 0
                if kind == RESTART:
                    newest = max(newest, batch)
                if batch < newest or kind == RESTART:
                    continue
                if anchor is None:
                    anchor = t
                if kind == NEW and t != latest:
                    found.append(("times", ip, t, None))
                    latest = t
                    if restart is None:
                        restart = anchor
                if restart is None:
                    if kind == ANCHOR:
                        anchor = t
                    continue
                if kind == ANCHOR and not late:
                    found.append(("restarts", ip, restart, None))
                    late = True
                if t - anchor >= threshold_ms:
                    found.append(("intervals", ip, anchor, t))
                    anchor = t
            yield rows_of(found)
        if anchor is not None:
            yield rows_of([("anchors", current, anchor, None)])

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else ((), (), (), ())
        kinds = pa.string(), pa.string(), pa.int64(), pa.int64()
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "ip", "s", "e"])

    in_order = rows.select("ip", "t", "kind", "batch").repartition("ip").sortWithinPartitions("ip", "t", "kind")
    return in_order.mapInArrow(walk, "part string, ip string, s bigint, e bigint")


def calendar_counts(hits: DataFrame, styles: tuple[int, ...] = tuple(CALENDAR_STYLES)) -> DataFrame:
    """``(style, label, n)``: hits per calendar label in each chosen date style.

    The labels of all styles are generated per hit and counted by one aggregation, which Spark reduces per
    task before the shuffle to at most one row per distinct label.
    """
    labels = F.array(
        *[
            F.struct(F.lit(s).cast("int").alias("style"), F.date_format("ts", CALENDAR_STYLES[s]).alias("label"))
            for s in styles
        ]
    )
    return (
        hits.select(F.inline(labels))
        .groupBy("style", "label")
        .agg(F.count("*").alias("n"))
    )


def period_report(hits: DataFrame, as_of: str) -> DataFrame:
    """``(ip, today, yesterday, month_to_date, prev_month)`` hit counts relative to the date ``as_of``."""
    day = F.to_date("ts")
    ref = F.to_date(F.lit(as_of))
    month_start = F.trunc(ref, "month")
    prev_start = F.add_months(month_start, -1)
    return hits.groupBy("ip").agg(
        F.count_if(day == ref).alias("today"),
        F.count_if(day == F.date_sub(ref, 1)).alias("yesterday"),
        F.count_if((day >= month_start) & (day <= ref)).alias("month_to_date"),
        F.count_if((day >= prev_start) & (day < month_start)).alias("prev_month"),
    )


def daily_page_views(hits: DataFrame) -> DataFrame:
    """``(day, page_views, visitors)``: hits and exact distinct IPs per UTC day."""
    return hits.groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("page_views"), F.count_distinct("ip").alias("visitors")
    )


def page_report(log: DataFrame) -> DataFrame:
    """``(url, views, visitors, errors, bytes)`` per requested URL, from accepted log lines ``(ip, line)``.

    Lines cut short before the number of bytes count nowhere. A URL keeps its query string. Errors have a status of 400
    to 599.
    """
    requests = log.where(F.col("line").rlike(ACCESS_LOG_REQUEST)).select(
        "ip",
        *(F.regexp_extract("line", ACCESS_LOG_REQUEST, i + 3).alias(c) for i, c in enumerate(("url", "status", "sent"))),
    )
    return requests.groupBy("url").agg(
        F.count("*").alias("views"),
        F.count_distinct("ip").alias("visitors"),
        F.count_if(F.col("status").between("400", "599")).alias("errors"),
        F.sum(F.when(F.col("sent") == "-", 0).otherwise(F.col("sent").try_cast("bigint"))).alias("bytes"),
    )


def request_bursts(hits: DataFrame, seconds: int = 60) -> DataFrame:
    """``(ip, peak_hits, peak_start)``: the most hits of each IP within ``seconds``, and when that span first begins.

    Hits are counted per second first. Spans of ``seconds`` are then looked at one stretch of time at a time: each second
    also goes to the stretch before it, whose last spans reach into it. So even an IP that sends most of the log is
    spread over tasks.
    """
    counts = hits.groupBy("ip", F.unix_seconds("ts").alias("t")).agg(F.count("*").alias("n"))
    stretch = F.floor(F.col("t") / seconds)
    placed = counts.select("*", stretch.alias("own"), F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    ahead = Window.partitionBy("ip", "stretch").orderBy("t").rangeBetween(0, seconds - 1)
    spans = placed.select("ip", "t", "own", "stretch", F.sum("n").over(ahead).alias("n")).where("own = stretch")
    peak = F.max(F.struct("n", (-F.col("t")).alias("earliest"))).alias("peak")
    return spans.groupBy("ip").agg(peak).select(
        "ip", F.col("peak.n").alias("peak_hits"), F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_start")
    )


def visitor_retention(hits: DataFrame) -> DataFrame:
    """``(first_week, weeks_later, visitors, share)``: how many IPs first seen in a week have hits in each later one.

    Weeks start on Monday. An IP is reduced to its set of weeks before the shuffle.
    """
    weeks = hits.groupBy("ip").agg(F.array_sort(F.collect_set(F.trunc("ts", "week"))).alias("weeks"))
    seen = weeks.select(F.col("weeks")[0].alias("first_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    visitors = seen.groupBy("first_week", later).agg(F.count("*").alias("visitors"))
    all_of_week = F.max("visitors").over(Window.partitionBy("first_week"))  # every visitor is there in the first week
    return visitors.withColumn("share", F.col("visitors") / all_of_week)


def approx_daily_visitors(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(day, approx_visitors)``: HyperLogLog++ estimate of distinct IPs per UTC day."""
    return hits.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("ip", rsd).alias("approx_visitors")
    )


def hourly_hits(hits: DataFrame) -> DataFrame:
    """``(ip, window_start, window_end, hits)`` per IP and clock hour."""
    return (
        hits.groupBy("ip", F.window("ts", "1 hour").alias("w"))
        .agg(F.count("*").alias("hits"))
        .select("ip", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hits")
    )


def visit_sessions(hits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """``(ip, session, start_ts, end_ts, hits)``: sessions split where a hit follows the previous one by
    ``gap_ms`` or more; unlike checkpoints, the gap is measured from the previous hit.

    Sessions are numbered per IP in time order by :func:`quarry.operators.ordering.segments`, so a crawler
    IP with a large share of the log is still split over many tasks.
    """
    numbered = segments(
        hits.select("ip", "ts"),
        keys=["ip"],
        order=[F.col("ts").asc()],
        carry=["ts"],
        starts_new=lambda prev: F.unix_millis("ts") - F.unix_millis(prev["ts"]) >= gap_ms,
        name="session",
    )
    return numbered.groupBy("ip", "session").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count("*").alias("hits")
    )
