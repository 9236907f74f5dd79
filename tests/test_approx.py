"""Approximate jobs checked against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

import pytest

from quarry.plans import corpus, ingest, usage, weblog

WORDS = "SELECT unnest(regexp_split_to_array(line, '[ \\t\\r\\f\\v]+')) AS w FROM corpus_lines"


def test_heavy_hitters_within_bounds(spark, duck, tables_dir):
    exact = dict(duck.execute(f"SELECT w, count(*) FROM ({WORDS}) WHERE w <> '' GROUP BY w").fetchall())
    n = sum(exact.values())
    got = {r.word: r.est for r in corpus.approx_top_words(spark, tables_dir).collect()}
    for word, f in exact.items():
        if f >= 0.001 * n:
            assert word in got, word
    for word, est in got.items():
        assert exact[word] >= 0.0005 * n
        assert abs(est - exact[word]) <= 0.0005 * n


def _rank_ok(values, q, v):
    n = len(values)
    below_or_equal = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return v in set(values) and below_or_equal >= (q - 0.001) * n and below <= (q + 0.001) * n


def test_bytes_quantiles(spark, tables_dir):
    values = [r.up_bytes + r.down_bytes for r in usage.records(spark, tables_dir).collect()]
    got = {r.q: r.value for r in usage.traffic_bytes_quantiles(spark, tables_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        assert _rank_ok(values, q, v), (q, v)


@pytest.mark.parametrize(
    "job,sql",
    [
        (usage.approx_distinct_phones_daily,
         f"SELECT CAST(report_ts AS DATE), count(DISTINCT phone) FROM ({ingest.INGEST_TRAFFIC_SQL}) "
         "WHERE report_ts IS NOT NULL GROUP BY 1"),
        (weblog.approx_daily_visitors,
         f"SELECT CAST(ts AS DATE), count(DISTINCT ip) FROM ({ingest.INGEST_ACCESS_LOG_SQL}) GROUP BY 1"),
    ],
)
def test_distinct_estimates_per_day(spark, duck, tables_dir, job, sql):
    exact = dict(duck.execute(sql).fetchall())
    got = {r[0]: r[1] for r in job(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)
