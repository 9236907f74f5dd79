"""Web-log jobs over ``access_lines``: visit spans, checkpoints, ordering and calendar reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.parse import ACCESS_LOG_REQUEST
from quarry.operators import ingest, visits
from quarry.plans.ingest import INGEST_ACCESS_LOG_SQL, lines_of
from quarry.sources import sinks

#: Reporting date of the period report when none is given: mid-June of the log's span.
DEFAULT_AS_OF = "2013-06-15"


def hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted ``(ip, ts)`` hits of the access log."""
    return ingest.hits(lines_of(spark, tables_dir, "access_lines"))


def visit_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.visit_span(hits(spark, tables_dir))


def dwell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.dwell_report(hits(spark, tables_dir))


def order_within_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.order_within_key(hits(spark, tables_dir))


def visit_checkpoints(spark: SparkSession, tables_dir: str, threshold_ms: int = visits.CHECKPOINT_MS) -> DataFrame:
    return visits.visit_checkpoints(hits(spark, tables_dir), threshold_ms)


def calendar_counts(
    spark: SparkSession, tables_dir: str, styles: tuple[int, ...] = tuple(visits.CALENDAR_STYLES)
) -> DataFrame:
    return visits.calendar_counts(hits(spark, tables_dir), styles)


def period_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return visits.period_report(hits(spark, tables_dir), as_of)


def daily_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.daily_page_views(hits(spark, tables_dir))


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct visitors, failed requests and bytes per URL."""
    parsed = ingest.parse_access_log(lines_of(spark, tables_dir, "access_lines"))
    return visits.page_report(ingest.accepted(parsed, "ip", "line"))


def request_bursts(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Each visitor's busiest minute, to find crawlers and attacks."""
    return visits.request_bursts(hits(spark, tables_dir), seconds)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen in each week, how many come back in each later week."""
    return visits.visitor_retention(hits(spark, tables_dir))


def approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.approx_daily_visitors(hits(spark, tables_dir))


def visit_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = visits.SESSION_GAP_MS) -> DataFrame:
    """Gap-based visit sessions per IP (a silence of 30 minutes or more starts a new session)."""
    return visits.visit_sessions(hits(spark, tables_dir), gap_ms)


def run_visit_span(spark: SparkSession, tables_dir: str, out: str) -> None:
    sinks.write_delimited(visit_span(spark, tables_dir), out)


def run_visit_checkpoints(spark: SparkSession, tables_dir: str, out: str) -> None:
    sinks.write_delimited(visit_checkpoints(spark, tables_dir), out)


_HITS = f"(SELECT ip, ts FROM ({INGEST_ACCESS_LOG_SQL}))"

VISIT_SPAN_SQL = f"""
SELECT ip, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST((epoch_ms(max(ts)) - epoch_ms(min(ts))) // 60000 AS BIGINT) AS minutes
FROM {_HITS} GROUP BY ip
"""

DWELL_REPORT_SQL = f"""
WITH s AS (SELECT ip, min(ts) AS a, max(ts) AS b,
                  CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS d FROM {_HITS} GROUP BY ip)
SELECT ip, strftime(a, '%d/%b/%Y:%H:%M:%S') AS start_text, strftime(b, '%d/%b/%Y:%H:%M:%S') AS end_text,
       printf('%d天%d小时%d分%d秒', d // 86400, (d % 86400) // 3600, (d % 3600) // 60, d % 60) AS dwell_text
FROM s
"""

ORDER_WITHIN_KEY_SQL = f"""
SELECT ip, row_number() OVER (PARTITION BY ip ORDER BY ts) AS seq, ts FROM {_HITS}
"""

VISIT_CHECKPOINTS_SQL = f"""
WITH RECURSIVE h AS (SELECT DISTINCT ip, epoch_us(ts) // 1000 AS t FROM {_HITS}),
nx AS (SELECT a.ip, a.t, (SELECT min(b.t) FROM h b WHERE b.ip = a.ip AND b.t >= a.t + 1800000) AS n FROM h a),
chain AS (
  SELECT ip, min(t) AS t FROM h GROUP BY ip
  UNION ALL
  SELECT c.ip, x.n FROM chain c JOIN nx x ON x.ip = c.ip AND x.t = c.t WHERE x.n IS NOT NULL)
SELECT c.ip, make_timestamp(c.t * 1000) AS start_ts, make_timestamp(x.n * 1000) AS end_ts,
       CAST(x.n - c.t AS BIGINT) AS elapsed_ms
FROM chain c JOIN nx x ON x.ip = c.ip AND x.t = c.t WHERE x.n IS NOT NULL
"""

CALENDAR_COUNTS_SQL = f"""
WITH l AS (
  SELECT unnest([
    {{'style': 1, 'label': strftime(ts, '%Y年%m月%d日 %H时%M分 %a')}},
    {{'style': 2, 'label': strftime(ts, '%Y-%m-%d %H:%M:%S')}},
    {{'style': 3, 'label': strftime(ts, '%Y年%m月%d日  %a')}},
    {{'style': 4, 'label': strftime(ts, '%Y-%m-%d')}},
    {{'style': 5, 'label': strftime(ts, '%m月%d日%H时 %a')}},
    {{'style': 6, 'label': strftime(ts, '%Y-%m')}},
    {{'style': 7, 'label': strftime(ts, '%Y年%m月%d日 %H时%M分%S秒')}},
    {{'style': 8, 'label': strftime(ts, '%d日%m月%Y年 %H时%M分%S秒')}}]) AS x
  FROM {_HITS})
SELECT CAST(x.style AS INTEGER) AS style, x.label AS label, count(*) AS n FROM l GROUP BY 1, 2
"""

PERIOD_REPORT_SQL = f"""
WITH d AS (SELECT ip, CAST(ts AS DATE) AS day FROM {_HITS})
SELECT ip,
  count(*) FILTER (WHERE day = DATE '{DEFAULT_AS_OF}') AS today,
  count(*) FILTER (WHERE day = DATE '{DEFAULT_AS_OF}' - INTERVAL 1 DAY) AS yesterday,
  count(*) FILTER (WHERE day >= date_trunc('month', DATE '{DEFAULT_AS_OF}') AND day <= DATE '{DEFAULT_AS_OF}')
    AS month_to_date,
  count(*) FILTER (WHERE day >= date_trunc('month', DATE '{DEFAULT_AS_OF}') - INTERVAL 1 MONTH
                     AND day < date_trunc('month', DATE '{DEFAULT_AS_OF}')) AS prev_month
FROM d GROUP BY ip
"""

DAILY_PAGE_VIEWS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, count(*) AS page_views, count(DISTINCT ip) AS visitors
FROM {_HITS} GROUP BY 1
"""

VISIT_SESSIONS_SQL = f"""
WITH o AS (SELECT ip, ts, lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS prev FROM {_HITS}),
f AS (SELECT ip, ts, CASE WHEN prev IS NULL OR epoch_ms(ts) - epoch_ms(prev) >= 1800000 THEN 1 ELSE 0 END AS new
      FROM o),
s AS (SELECT ip, ts, sum(new) OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM f)
SELECT ip, CAST(session AS BIGINT) AS session, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits
FROM s GROUP BY ip, session
"""

_REQUEST = ACCESS_LOG_REQUEST.replace("\\z", "$")

PAGE_REPORT_SQL = f"""
WITH l AS ({INGEST_ACCESS_LOG_SQL.replace("SELECT path,", "SELECT line, path,")}),
r AS (SELECT ip, regexp_extract(line, '{_REQUEST}', ['ip2', 'time', 'url', 'status', 'sent']) AS x FROM l
      WHERE regexp_matches(line, '{_REQUEST}'))
SELECT x.url AS url, count(*) AS views, count(DISTINCT ip) AS visitors,
       count(*) FILTER (WHERE CAST(x.status AS INTEGER) BETWEEN 400 AND 599) AS errors,
       CAST(sum(CASE WHEN x.sent = '-' THEN 0 ELSE CAST(x.sent AS BIGINT) END) AS BIGINT) AS bytes
FROM r GROUP BY x.url
"""

REQUEST_BURSTS_SQL = f"""
WITH c AS (SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
           FROM {_HITS})
SELECT ip, n AS peak_hits, min(ts) AS peak_start FROM c
WHERE (ip, n) IN (SELECT (ip, max(n)) FROM c GROUP BY ip) GROUP BY ip, n
"""

VISITOR_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT ip, CAST(date_trunc('week', ts) AS DATE) AS week FROM {_HITS}),
f AS (SELECT ip, week, min(week) OVER (PARTITION BY ip) AS first_week FROM w),
v AS (SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS visitors FROM f GROUP BY 1, 2)
SELECT first_week, weeks_later, visitors,
       visitors / (SELECT count(DISTINCT ip) FROM f WHERE f.first_week = v.first_week) AS share
FROM v
"""
