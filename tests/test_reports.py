"""Log and network reports against small cases and plain versions. All input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.operators import feed, graph, ingest, tracks, visits


def log(spark, *lines):
    return ingest.parse_access_log(spark.createDataFrame([("/w/a", line) for line in lines], "path string, line string"))


def shortest_steps(edges):
    """Breadth-first search from every person."""
    parents = {}
    for child, parent in edges:
        parents.setdefault(child, set()).add(parent)
    found = {}
    for person in parents:
        level, steps = {person}, 0
        while level:
            steps += 1
            level = {p for one in level for p in parents.get(one, ()) if (person, p) not in found}
            found |= {(person, p): steps for p in level}
    return found


@pytest.mark.parametrize("most", [None, 1, 3, 6])
def test_ancestors_at_any_distance(spark, most):
    """A long line with short cuts, a ring, someone who is their own parent, and random edges."""
    draw = random.Random(3)
    edges = [(f"a{i:02}", f"a{i + 1:02}") for i in range(21)] + [("a03", "a09"), ("a05", "a06")]
    edges += [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)] + [("self", "self"), ("self", "a18")]
    edges += [(f"x{draw.randrange(12)}", f"x{draw.randrange(12)}") for _ in range(20)]
    rows = graph.ancestors(spark.createDataFrame(edges, "child string, parent string"), most).collect()
    want = {pair: steps for pair, steps in shortest_steps(edges).items() if most is None or steps <= most}
    assert len(rows) == len(want)
    assert {(r.person, r.ancestor): r.generations for r in rows} == want


def test_busiest_minute_starts_at_any_second(spark):
    times = ["10:00:50", "10:00:55", "10:01:40", "10:01:50", "10:01:50"]
    hits = ingest.accepted(log(spark, *(f"x - - [03/May/2013:{t} +0800] " for t in times[:4])), "ip", "ts")
    assert [tuple(r) for r in visits.request_bursts(hits).collect()] == [("x", 3, dt.datetime(2013, 5, 3, 10, 0, 50))]

    draw = random.Random(4)
    start = dt.datetime(2013, 5, 3, 23, 58)
    rows = [(draw.choice("aaab"), start + dt.timedelta(seconds=draw.randrange(400))) for _ in range(150)]
    for seconds in (1, 7, 60):
        got = {r.ip: (r.peak_hits, r.peak_start) for r in visits.request_bursts(spark.createDataFrame(rows, "ip string, ts timestamp"), seconds).collect()}
        for ip in "ab":
            own = [t for i, t in rows if i == ip]
            spans = {t: sum(t <= u < t + dt.timedelta(seconds=seconds) for u in own) for t in own}
            most = max(spans.values())
            assert got[ip] == (most, min(t for t, n in spans.items() if n == most))


def test_page_report_counts_complete_lines_only(spark):
    head = "x - - [03/May/2013:10:00:00 +0800]"
    lines = [
        f'{head} "GET /a?b=1 HTTP/1.1" 200 10', f'{head} "HEAD /a?b=1 HTTP/1.1" 404 - "-" "agent"',
        f'{head} "GET /a HTTP/1.1" 599 5\r', f'{head} "GET /a HTTP/1.1" 600 7',
        f'{head} "GET /a HTTP/1.1" 200', f'{head} "GET /a HTTP/1.1" 200 1x', f'{head} "GET  /a HTTP/1.1" 200 1',
        f'{head} "/a HTTP/1.1" 200 1', f'{head} x] "GET /a HTTP/1.1" 200 1', '"GET /a HTTP/1.1" 200 1',
    ]
    got = {tuple(r) for r in visits.page_report(ingest.accepted(log(spark, *lines), "ip", "line")).collect()}
    assert got == {("/a?b=1", 2, 1, 1, 10), ("/a", 2, 1, 1, 12)}


def test_returning_visitors(spark):
    days = [("x", 5), ("x", 6), ("x", 6), ("x", 20), ("y", 1), ("z", 6)]  # May 6 and 20, 2013 were Mondays
    hits = spark.createDataFrame([(ip, dt.datetime(2013, 5, d)) for ip, d in days], "ip string, ts timestamp")
    got = sorted(tuple(r) for r in visits.visitor_retention(hits).collect())
    first, second = dt.date(2013, 4, 29), dt.date(2013, 5, 6)
    assert got == [(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 3, 1, 0.5), (second, 0, 1, 1.0)]


def test_moves_between_access_points(spark):
    runs = [("p", 1, "A"), ("p", 2, "B"), ("p", 3, "A"), ("p", 4, "B"), ("q", 1, "A"), ("q", 2, "B"), ("r", 1, "A")]
    flows = tracks.access_point_flows(spark.createDataFrame(runs, "phone string, run bigint, ap string"))
    assert {tuple(r) for r in flows.collect()} == {("A", "B", 3, 2), ("B", "A", 1, 1)}


def test_months_are_ranked_apart(spark):
    post = ("post", None)
    rows = [(*post, "u1", None, t) for t in ("2013-05-31 23:59:59", "2013-05-01 00:00:00", "2013-02-30 00:00:00", None)]
    rows += [(*post, "u2", None, t) for t in ("2013-05-02 00:00:00", "2013-6-01 00:00:00", "soon", "2013-06-01 00:00:00")]
    rows += [(*post, "", None, "2013-05-01 00:00:00"), ("profile", "u2", None, "Bo", None), ("profile", "u3", None, "Cy", None)]
    parsed = spark.createDataFrame(rows, "kind string, id string, user_id string, name string, created_at string")
    got = {tuple(r) for r in feed.monthly_leaderboard(parsed).collect()}
    assert got == {
        ("2013-05", 1, "u1", "", 2), ("2013-05", 2, "u2", "Bo", 1), ("2013-06", 1, "u2", "Bo", 1),
        (None, 1, "u1", "", 2), (None, 2, "u2", "Bo", 2),
    }
