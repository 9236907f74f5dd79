"""Ingest jobs: type the raw line tables and set aside what cannot be read, plus a validation report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parse import REPORT_TIME_PATTERNS, first_matching_time
from quarry.functions.text import drop_one_trailing_cr
from quarry.operators import ingest
from quarry.session import use_utc
from quarry.sources.tables import read_table


def lines_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name).select("path", "line")


def ingest_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed usage records ``(path, phone, report_ts, up_packets, down_packets, up_bytes, down_bytes)``."""
    parsed = ingest.parse_traffic(lines_of(spark, tables_dir, "traffic_lines"))
    return ingest.accepted(parsed, *ingest.TRAFFIC_COLUMNS)


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor hits ``(path, ip, ts)``."""
    parsed = ingest.parse_access_log(lines_of(spark, tables_dir, "access_lines"))
    return ingest.accepted(parsed, *ingest.ACCESS_COLUMNS)


def ingest_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trajectory records."""
    parsed = ingest.parse_tracks(lines_of(spark, tables_dir, "track_lines"))
    return ingest.accepted(parsed, *ingest.TRACK_COLUMNS)


def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles and posts of the JSON feed, values as text."""
    parsed = ingest.parse_feed(lines_of(spark, tables_dir, "feed_lines"))
    return ingest.accepted(parsed, *ingest.FEED_COLUMNS)


def scan_json_lines(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = ("_id", "city", "reposts")) -> DataFrame:
    """The chosen fields of every JSON object of the feed, as text, and the names of its keys."""
    parsed = ingest.parse_json_lines(lines_of(spark, tables_dir, "feed_lines"), list(fields))
    return ingest.accepted(parsed, "path", *fields, "keys")


def run_scan_json_lines(spark: SparkSession, tables_dir: str, out: str, fields: tuple[str, ...] = ("_id", "city", "reposts")) -> int:
    """Write the chosen fields of every JSON object, replacing earlier output; return the number of dropped lines.

    Lines are counted while they are written, so they are read and parsed once.
    """
    parsed = ingest.parse_json_lines(lines_of(spark, tables_dir, "feed_lines"), list(fields))
    dropped = Observation()
    counted = parsed.observe(dropped, F.count_if(F.col("reason").isNotNull()).alias("dropped"))
    ingest.accepted(counted, "path", *fields, "keys").write.mode("overwrite").parquet(out)
    return dropped.get["dropped"]


def ingest_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed ``(person, friend)`` edges, repeats kept."""
    return ingest.friend_edges(ingest.parse_friend_lists(lines_of(spark, tables_dir, "friend_lines")))


def ingest_family_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(child, parent)`` edges, repeats kept."""
    return ingest.accepted(ingest.parse_family(lines_of(spark, tables_dir, "family_lines")), "child", "parent")


def classify_registry_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factory and address records ``(kind, id, name)`` of the registry files."""
    return ingest.accepted(ingest.parse_registry(lines_of(spark, tables_dir, "registry_lines")), "kind", "id", "name")


def normalize_report_times(
    spark: SparkSession, tables_dir: str, patterns: tuple[str, ...] | None = None
) -> DataFrame:
    """``(path, raw, report_ts)`` for records whose report time matches one of ``patterns``, tried in order."""
    patterns = patterns or tuple(p for p, _ in REPORT_TIME_PATTERNS)
    return _typed_report_times(lines_of(spark, tables_dir, "traffic_lines"), patterns).where(
        F.col("report_ts").isNotNull()
    ).select("path", "raw", "report_ts")


def _typed_report_times(lines: DataFrame, patterns) -> DataFrame:
    raw = F.substring_index(drop_one_trailing_cr(F.col("line")), "\t", 1)
    return lines.select("path", "line", raw.alias("raw"), first_matching_time(raw, list(patterns)).alias("report_ts"))


def run_normalize_report_times(spark: SparkSession, tables_dir: str, out: str, patterns=None) -> None:
    """Write typed times to ``out/outcome=accepted`` and unmatched rows to ``out/outcome=quarantined``."""
    patterns = patterns or tuple(p for p, _ in REPORT_TIME_PATTERNS)
    typed = _typed_report_times(lines_of(spark, tables_dir, "traffic_lines"), patterns)
    typed = typed.withColumn("reason", F.when(F.col("report_ts").isNull(), F.lit("no pattern matches")))
    ingest.write_split(typed, ["path", "raw", "report_ts"], out)


#: Parser and write columns of every ingest job, by raw table.
INGEST_RULES = {
    "traffic_lines": (ingest.parse_traffic, ingest.TRAFFIC_COLUMNS),
    "access_lines": (ingest.parse_access_log, ingest.ACCESS_COLUMNS),
    "track_lines": (ingest.parse_tracks, ingest.TRACK_COLUMNS),
    "feed_lines": (ingest.parse_feed, ingest.FEED_COLUMNS),
    "friend_lines": (ingest.parse_friend_lists, ["path", "person", "friends"]),
    "family_lines": (ingest.parse_family, ["path", "child", "parent"]),
    "registry_lines": (ingest.parse_registry, ["path", "kind", "id", "name"]),
    "score_lines": (ingest.parse_scores, ["path", "name", "score"]),
    "number_lines": (ingest.parse_numbers, ["path", "value"]),
}


def run_ingest(spark: SparkSession, tables_dir: str, table: str, out: str) -> None:
    """Write one raw table's typed rows and its quarantine (path, line, reason) in a single pass.

    Friend lists are written as their edge table: one ``(path, person, friend)`` row per named friend.
    """
    parse, cols = INGEST_RULES[table]
    parsed = parse(lines_of(spark, tables_dir, table))
    if table == "friend_lines":
        edges = ingest.accepted(parsed, "path", "person", "friends").select(
            "path", "person", F.explode(F.split("friends", ",")).alias("friend"), F.lit(None).cast("string").alias("reason")
        ).where(F.col("friend") != "")
        set_aside = parsed.where(F.col("reason").isNotNull()).select(
            "path", F.lit(None).cast("string").alias("person"), F.lit(None).cast("string").alias("friend"), "reason",
            "line",
        )
        parsed = edges.withColumn("line", F.lit(None).cast("string")).unionByName(set_aside)
        cols = ["path", "person", "friend"]
    if table == "family_lines":  # headers and blank lines are skipped, not set aside
        parsed = parsed.where(F.col("reason").isNull() | ~F.col("reason").isin(ingest.SKIP_HEADER, ingest.SKIP_BLANK))
    ingest.write_split(parsed, cols, out)


#: Tables of the validation report, in report order.
REPORTED_TABLES = (
    "traffic_lines", "access_lines", "track_lines", "feed_lines",
    "friend_lines", "family_lines", "score_lines", "number_lines",
)


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table: lines, accepted, skipped (blank or header) and rejected counts.

    Each table is parsed and counted in one aggregation pass; the eight one-row results are unioned.
    """
    reports = []
    for table in REPORTED_TABLES:
        parse, _ = INGEST_RULES[table]
        parsed = parse(lines_of(spark, tables_dir, table))
        ok = F.col("reason").isNull()
        header = F.col("reason") == ingest.SKIP_HEADER
        skipped = ~ok & (ingest.is_blank(F.col("line")) | header)
        reports.append(
            parsed.agg(
                F.count("*").alias("lines"),
                F.count_if(ok).alias("accepted"),
                F.count_if(skipped).alias("skipped"),
            ).select(
                F.lit(table).alias("table"),
                "lines",
                "accepted",
                "skipped",
                (F.col("lines") - F.col("accepted") - F.col("skipped")).alias("rejected"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


# -- DuckDB statements of the results ------------------------------------------------------------------------

_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_HEAD = "^(\\S+?)(?: - - |--)\\[(\\d{2}/(?:" + _MONTHS + ")/\\d{4}:\\d{2}:\\d{2}:\\d{2})"

INGEST_TRAFFIC_SQL = """
WITH t AS (SELECT path, string_split(regexp_replace(line, '\\r$', ''), '\t') AS f FROM traffic_lines),
p AS (
  SELECT path, f[2] AS phone,
    CASE WHEN regexp_full_match(f[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS report_ts,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS up_packets,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS down_packets,
    CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS BIGINT) END AS up_bytes,
    CASE WHEN regexp_full_match(f[10], '-?[0-9]+') THEN TRY_CAST(f[10] AS BIGINT) END AS down_bytes,
    len(f) AS n
  FROM t)
SELECT path, phone, report_ts, up_packets, down_packets, up_bytes, down_bytes FROM p
WHERE n >= 10 AND up_packets IS NOT NULL AND down_packets IS NOT NULL
  AND up_bytes IS NOT NULL AND down_bytes IS NOT NULL
"""

INGEST_ACCESS_LOG_SQL = f"""
WITH m AS (
  SELECT path, regexp_extract(line, '{_HEAD}', 1) AS ip, regexp_extract(line, '{_HEAD}', 2) AS t
  FROM access_lines WHERE regexp_matches(line, '{_HEAD}')),
p AS (
  SELECT path, ip, try_strptime(CASE WHEN substr(t, 13, 2) = '24'
                                     THEN substr(t, 1, 12) || '00' || substr(t, 15) ELSE t END,
                                '%d/%b/%Y:%H:%M:%S') AS ts
  FROM m)
SELECT path, ip, ts FROM p WHERE ts IS NOT NULL
"""

INGEST_TRACKS_SQL = """
WITH t AS (
  SELECT path, regexp_split_to_array(regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'), '[ \\t\\r]+') AS f
  FROM track_lines)
SELECT path, f[1] AS phone, f[2] AS ap, f[3] AS area, f[4] AS cell, f[5] AS start_text,
       split_part(f[5], '.', 1) AS start_key, f[6] AS end_text, f[7] AS direction,
       TRY_CAST(f[8] AS BIGINT) AS measure, f[9] AS state
FROM t WHERE len(f) = 9 AND regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
"""

INGEST_FRIEND_LISTS_SQL = """
SELECT person, friend FROM (
  SELECT split_part(line, ':', 1) AS person, unnest(string_split(split_part(line, ':', 2), ',')) AS friend
  FROM friend_lines WHERE strpos(line, ':') > 0 AND split_part(line, ':', 1) <> '')
WHERE friend <> ''
"""

INGEST_FAMILY_EDGES_SQL = """
WITH t AS (SELECT list_filter(regexp_split_to_array(line, '[ \\t\\r]+'), lambda x: x <> '') AS f FROM family_lines)
SELECT f[1] AS child, f[2] AS parent FROM t WHERE len(f) = 2 AND f[1] <> 'child'
"""

CLASSIFY_REGISTRY_RECORDS_SQL = """
WITH t AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS file, string_split(line, '\t') AS f FROM registry_lines)
SELECT CASE WHEN file = 'f.txt' THEN 'factory' ELSE 'address' END AS kind,
       CASE WHEN file = 'f.txt' THEN f[2] ELSE f[1] END AS id,
       CASE WHEN file = 'f.txt' THEN f[1] ELSE f[2] END AS name
FROM t
WHERE file IN ('f.txt', 'a.txt') AND len(f) >= 2
  AND NOT ((file = 'f.txt' AND f[1] = 'factoryname') OR (file = 'a.txt' AND f[1] = 'addressID'))
"""

NORMALIZE_REPORT_TIMES_SQL = """
WITH t AS (SELECT path, split_part(regexp_replace(line, '\\r$', ''), '\t', 1) AS raw FROM traffic_lines),
p AS (
  SELECT path, raw, coalesce(
    CASE WHEN regexp_full_match(raw, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S') END,
    CASE WHEN regexp_full_match(raw, '\\d{4}/\\d{2}/\\d{2} \\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(raw, '%Y/%m/%d %H:%M:%S') END) AS report_ts
  FROM t)
SELECT path, raw, report_ts FROM p WHERE report_ts IS NOT NULL
"""

INGEST_FEED_SQL = """
WITH v AS (
  SELECT path, CAST(line AS JSON) AS j
  FROM (SELECT path, line FROM feed_lines WHERE json_valid(line))
  WHERE json_type(CAST(line AS JSON)) = 'OBJECT'),
k AS (
  SELECT path, j,
    CASE WHEN list_contains(json_keys(j), 'user_id') THEN 'post'
         WHEN list_contains(json_keys(j), '_id') THEN 'profile' END AS kind
  FROM v)
SELECT path, kind, json_extract_string(j, '$._id') AS id,
       CASE WHEN kind = 'post' THEN json_extract_string(j, '$.user_id') END AS user_id,
       CASE WHEN kind = 'profile' THEN json_extract_string(j, '$.name') END AS name,
       json_extract_string(j, '$.text') AS text,
       json_extract_string(j, '$.created_at') AS created_at
FROM k WHERE kind IS NOT NULL
"""

SCAN_JSON_LINES_SQL = """
WITH v AS (SELECT path, CAST(line AS JSON) AS j FROM (SELECT path, line FROM feed_lines WHERE json_valid(line))
           WHERE json_type(CAST(line AS JSON)) = 'OBJECT')
SELECT path, json_extract_string(j, '$._id') AS _id, json_extract_string(j, '$.city') AS city,
       json_extract_string(j, '$.reposts') AS reposts, list_sort(list_distinct(json_keys(j))) AS keys
FROM v
"""

_BLANK = "regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')"
_LONG = "(regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
_SIGNED = "(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"

INGEST_QUALITY_REPORT_SQL = f"""
WITH flags AS (
  SELECT 'traffic_lines' AS tbl, line, FALSE AS header,
         coalesce(len(f) >= 10 AND {_LONG.format(f="f[7]")} AND {_LONG.format(f="f[8]")}
                  AND {_LONG.format(f="f[9]")} AND {_LONG.format(f="f[10]")}, FALSE) AS ok
  FROM (SELECT line, string_split(regexp_replace(line, '\\r$', ''), '\t') AS f FROM traffic_lines)
  UNION ALL
  SELECT 'access_lines', line, FALSE,
         coalesce(regexp_matches(line, '{_HEAD}')
           AND try_strptime(CASE WHEN substr(t, 13, 2) = '24' THEN substr(t, 1, 12) || '00' || substr(t, 15) ELSE t END,
                            '%d/%b/%Y:%H:%M:%S') IS NOT NULL, FALSE)
  FROM (SELECT line, regexp_extract(line, '{_HEAD}', 2) AS t FROM access_lines)
  UNION ALL
  SELECT 'track_lines', line, FALSE, coalesce(len(f) = 9 AND {_LONG.format(f="f[8]")}, FALSE)
  FROM (SELECT line, regexp_split_to_array(regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'),
                                           '[ \\t\\r]+') AS f FROM track_lines)
  UNION ALL
  SELECT 'feed_lines', line, FALSE,
         CASE WHEN json_valid(line) THEN
           CASE WHEN json_type(CAST(line AS JSON)) = 'OBJECT'
                THEN list_contains(json_keys(CAST(line AS JSON)), 'user_id')
                     OR list_contains(json_keys(CAST(line AS JSON)), '_id')
                ELSE FALSE END
         ELSE FALSE END
  FROM feed_lines
  UNION ALL
  SELECT 'friend_lines', line, FALSE, strpos(line, ':') > 0 AND split_part(line, ':', 1) <> '' FROM friend_lines
  UNION ALL
  SELECT 'family_lines', line, coalesce(f[1] = 'child', FALSE), coalesce(len(f) = 2 AND f[1] <> 'child', FALSE)
  FROM (SELECT line, list_filter(regexp_split_to_array(line, '[ \\t\\r]+'), lambda x: x <> '') AS f
        FROM family_lines)
  UNION ALL
  SELECT 'score_lines', line, line = 'name score', coalesce(f[1] <> '' AND {_SIGNED.format(f="s")}, FALSE)
  FROM (SELECT line, string_split(line, ' ') AS f,
               regexp_replace(string_split(line, ' ')[2], '^\\s+|\\s+$', '', 'g') AS s FROM score_lines)
  UNION ALL
  SELECT 'number_lines', line, FALSE, coalesce({_SIGNED.format(f="v")}, FALSE)
  FROM (SELECT line, regexp_replace(line, '^[\\s[:cntrl:]]+|[\\s[:cntrl:]]+$', '', 'g') AS v FROM number_lines))
SELECT tbl AS "table", count(*) AS lines, count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE NOT ok AND ({_BLANK} OR header)) AS skipped,
       count(*) FILTER (WHERE NOT ok AND NOT ({_BLANK} OR header)) AS rejected
FROM flags GROUP BY tbl
"""
