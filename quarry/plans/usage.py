"""Telecom usage jobs over ``traffic_lines``: per-phone totals, routing, ranking, daily reports and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ingest, presence, sketches, usage
from quarry.plans import tracks
from quarry.plans.ingest import INGEST_TRAFFIC_SQL, lines_of
from quarry.sources import sinks

#: Quantiles of bytes per record reported for capacity planning.
BYTES_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted usage records (see :func:`quarry.operators.ingest.parse_traffic`)."""
    return ingest.accepted(ingest.parse_traffic(lines_of(spark, tables_dir, "traffic_lines")), *ingest.TRAFFIC_COLUMNS)


def phone_flow_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(phone, up, down, total)`` bytes per phone."""
    return usage.flow_totals(records(spark, tables_dir))


def traffic_totals_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four counter sums per phone, with ``route`` 0 for 11-character phones and 1 for the rest."""
    return usage.with_route(usage.traffic_totals(records(spark, tables_dir)))


def flow_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone's flow totals with its position by total descending, phone ascending."""
    return usage.flow_ranking(usage.flow_totals(records(spark, tables_dir)))


def traffic_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte sums and record counts per phone and report day."""
    return usage.daily_totals(records(spark, tables_dir))


def traffic_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and record counts per phone and hour of day, for peak-usage reports."""
    return usage.hourly_profile(records(spark, tables_dir))


def approx_distinct_phones_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct phones per report day."""
    return usage.approx_distinct_phones_daily(records(spark, tables_dir))


def traffic_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of up plus down bytes per record."""
    recs = records(spark, tables_dir)
    return sketches.quantiles(recs, F.col("up_bytes") + F.col("down_bytes"), BYTES_QUANTILES)


def phone_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per phone: how active it is, which site it uses most and where it mostly stays."""
    parsed = ingest.parse_traffic(lines_of(spark, tables_dir, "traffic_lines"), {"host": 4})
    records = ingest.accepted(parsed, "phone", "host", "report_ts", "up_bytes", "down_bytes")
    return presence.phone_profiles(records, tracks.records(spark, tables_dir))


def site_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage by site category and host, with subtotals per category and a grand total."""
    parsed = ingest.parse_traffic(lines_of(spark, tables_dir, "traffic_lines"), {"host": 4, "category": 5})
    return usage.site_usage(ingest.accepted(parsed, "phone", "host", "category", "up_bytes", "down_bytes"))


def traffic_by_access_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage per access point, each record placed where its phone was last seen."""
    return presence.usage_by_place(records(spark, tables_dir), tracks.records(spark, tables_dir))


def run_phone_flow_totals(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write ``phone TAB up TAB down TAB total`` lines; refuses to overwrite existing output."""
    sinks.write_delimited(phone_flow_totals(spark, tables_dir), out, mode=sinks.FAIL_IF_EXISTS)


def run_traffic_totals_routed(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write route 0 to ``out/route=0`` and route 1 to ``out/route=1``, replacing earlier output."""
    sinks.write_routed(traffic_totals_routed(spark, tables_dir), out)


_RECORDS = f"({INGEST_TRAFFIC_SQL})"

PHONE_FLOW_TOTALS_SQL = f"""
SELECT phone, CAST(sum(up_bytes) AS BIGINT) AS up, CAST(sum(down_bytes) AS BIGINT) AS down,
       CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total
FROM {_RECORDS} GROUP BY phone
"""

TRAFFIC_TOTALS_ROUTED_SQL = f"""
SELECT phone, CAST(sum(up_packets) AS BIGINT) AS up_packets, CAST(sum(down_packets) AS BIGINT) AS down_packets,
       CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes,
       CAST(CASE WHEN length(phone) = 11 THEN 0 ELSE 1 END AS INTEGER) AS route
FROM {_RECORDS} GROUP BY phone
"""

FLOW_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, phone) AS position, phone, up, down, total
FROM ({PHONE_FLOW_TOTALS_SQL})
"""

TRAFFIC_DAILY_TOTALS_SQL = f"""
SELECT phone, CAST(report_ts AS DATE) AS day, CAST(sum(up_bytes) AS BIGINT) AS up_bytes,
       CAST(sum(down_bytes) AS BIGINT) AS down_bytes, count(*) AS n_records
FROM {_RECORDS} GROUP BY phone, CAST(report_ts AS DATE)
"""

TRAFFIC_HOURLY_PROFILE_SQL = f"""
SELECT phone, CAST(hour(report_ts) AS INTEGER) AS hour, CAST(sum(up_bytes) AS BIGINT) AS up_bytes,
       CAST(sum(down_bytes) AS BIGINT) AS down_bytes, count(*) AS n_records
FROM {_RECORDS} WHERE report_ts IS NOT NULL GROUP BY phone, hour(report_ts)
"""

_SITE_RECORDS = INGEST_TRAFFIC_SQL.replace("SELECT path, f[2] AS phone", "SELECT path, f[5] AS host, f[6] AS category, f[2] AS phone").replace(
    "SELECT path, phone, report_ts", "SELECT host, category, phone, report_ts"
)

SITE_USAGE_REPORT_SQL = f"""
SELECT category, host, count(*) AS n_records, count(DISTINCT phone) AS phones,
       CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
FROM ({_SITE_RECORDS}) GROUP BY GROUPING SETS ((category, host), (category), ())
"""

TRAFFIC_BY_ACCESS_POINT_SQL = f"""
WITH seen AS (
  SELECT phone, ts, arg_max(ap, (start_text, line)) AS ap
  FROM (SELECT *, {tracks.TIME_SQL.format(text="start_key")} AS ts FROM ({tracks.RECORDS_SQL})) WHERE ts IS NOT NULL GROUP BY phone, ts)
SELECT seen.ap, count(*) AS n_records, count(DISTINCT u.phone) AS phones,
       CAST(sum(up_bytes) AS BIGINT) AS up_bytes, CAST(sum(down_bytes) AS BIGINT) AS down_bytes
FROM {_RECORDS} u ASOF LEFT JOIN seen ON u.phone = seen.phone AND u.report_ts >= seen.ts
GROUP BY seen.ap
"""

PHONE_PROFILES_SQL = f"""
WITH u AS ({_SITE_RECORDS}),
t AS (SELECT phone, ap, measure, {tracks.TIME_SQL.format(text="start_key")} AS ts FROM ({tracks.RECORDS_SQL})),
d AS (SELECT phone, count(DISTINCT CAST(ts AS DATE)) AS active_days
      FROM (SELECT phone, report_ts AS ts FROM u UNION ALL SELECT phone, ts FROM t) GROUP BY phone),
n AS (SELECT phone, count(*) AS n_records, CAST(sum(up_bytes + down_bytes) AS BIGINT) AS bytes FROM u GROUP BY phone),
h AS (SELECT phone, host, row_number() OVER (PARTITION BY phone ORDER BY sum(up_bytes + down_bytes) DESC, host) AS place
      FROM u WHERE host <> '' GROUP BY phone, host),
a AS (SELECT phone, ap, row_number() OVER (PARTITION BY phone ORDER BY sum(measure) DESC, ap) AS place,
             count(*) OVER (PARTITION BY phone) AS n_aps FROM t GROUP BY phone, ap)
SELECT d.phone, active_days, coalesce(n_records, 0) AS n_records, coalesce(bytes, 0) AS bytes, host AS top_host,
       coalesce(n_aps, 0) AS n_aps, ap AS main_ap
FROM d LEFT JOIN n ON n.phone = d.phone LEFT JOIN h ON h.phone = d.phone AND h.place = 1
LEFT JOIN a ON a.phone = d.phone AND a.place = 1
"""
