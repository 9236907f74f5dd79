"""Trajectory jobs over ``track_lines``: merged access-point runs and per-access-point visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import ingest, presence, tracks
from quarry.plans.ingest import INGEST_TRACKS_SQL, lines_of
from quarry.sources import sinks


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted trajectory records with their original line (the last tie-breaker of the order)."""
    return ingest.accepted(ingest.parse_tracks(lines_of(spark, tables_dir, "track_lines")), *ingest.TRACK_COLUMNS, "line")


def track_run_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phone's consecutive records at one access point collapsed into runs."""
    return tracks.track_runs(records(spark, tables_dir))


def access_point_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, distinct phones and total measure per access point."""
    return tracks.access_point_visits(track_run_merge(spark, tables_dir))


def access_point_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between access points, as an origin-destination table."""
    return tracks.access_point_flows(track_run_merge(spark, tables_dir))


def phone_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of phones that were at one access point at the same time, for how long, and since when."""
    return presence.encounters(records(spark, tables_dir))


def run_track_run_merge(spark: SparkSession, tables_dir: str, out: str) -> None:
    sinks.write_delimited(track_run_merge(spark, tables_dir), out)


RECORDS_SQL = INGEST_TRACKS_SQL.replace("SELECT path, f[1] AS phone", "SELECT path, line, f[1] AS phone").replace(
    "SELECT path, regexp_split_to_array", "SELECT path, line, regexp_split_to_array"
)

TRACK_RUN_MERGE_SQL = f"""
WITH t AS ({RECORDS_SQL}),
o AS (SELECT *, row_number() OVER w AS seq, lag(ap) OVER w AS pap FROM t
      WINDOW w AS (PARTITION BY phone ORDER BY start_key, start_text, line)),
r AS (SELECT *, sum(CASE WHEN pap IS NULL OR pap <> ap THEN 1 ELSE 0 END)
                 OVER (PARTITION BY phone ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM o)
SELECT phone, any_value(ap) AS ap, CAST(run AS BIGINT) AS run, arg_max(area, seq) AS area, arg_max(cell, seq) AS cell,
       arg_max(start_text, seq) AS start_text, arg_max(end_text, seq) AS end_text,
       arg_max(direction, seq) AS direction, CAST(sum(measure) AS BIGINT) AS total_measure,
       arg_max(state, seq) AS state
FROM r GROUP BY phone, run
"""

ACCESS_POINT_VISITS_SQL = f"""
SELECT ap, count(*) AS runs, count(DISTINCT phone) AS phones, CAST(sum(total_measure) AS BIGINT) AS total_measure
FROM ({TRACK_RUN_MERGE_SQL}) GROUP BY ap
"""

ACCESS_POINT_FLOWS_SQL = f"""
WITH m AS (SELECT phone, ap AS from_ap, lead(ap) OVER (PARTITION BY phone ORDER BY run) AS to_ap FROM ({TRACK_RUN_MERGE_SQL}))
SELECT from_ap, to_ap, count(*) AS moves, count(DISTINCT phone) AS phones FROM m WHERE to_ap IS NOT NULL GROUP BY from_ap, to_ap
"""

#: A time written as 14 digits, null if it is no real date and time.
TIME_SQL = "CASE WHEN regexp_full_match({text}, '[0-9]{{14}}') THEN try_strptime({text}, '%Y%m%d%H%M%S') END"

PHONE_ENCOUNTERS_SQL = f"""
WITH t AS (SELECT DISTINCT ap, phone, {TIME_SQL.format(text="start_key")} AS s, {TIME_SQL.format(text="end_text")} AS e FROM ({RECORDS_SQL})),
o AS (SELECT *, max(e) OVER (PARTITION BY ap, phone ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
      FROM t WHERE s < e),
n AS (SELECT *, sum(CASE WHEN s <= covered THEN 0 ELSE 1 END) OVER (PARTITION BY ap, phone ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS stay FROM o),
m AS (SELECT ap, phone, min(s) AS s, max(e) AS e FROM n GROUP BY ap, phone, stay)
SELECT a.ap, a.phone AS phone_a, b.phone AS phone_b,
       CAST(sum(epoch(least(a.e, b.e)) - epoch(greatest(a.s, b.s))) AS BIGINT) AS seconds, min(greatest(a.s, b.s)) AS first_ts
FROM m a JOIN m b ON a.ap = b.ap AND a.phone < b.phone AND a.s < b.e AND b.s < a.e
GROUP BY a.ap, a.phone, b.phone
"""
