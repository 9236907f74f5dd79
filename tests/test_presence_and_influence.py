"""JSON values, positions carried along, encounters and influence against plain versions.

All rows in this file are made up for the tests, malformed JSON included.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import graph, ingest, presence
from quarry.operators.ordering import carry_forward, positions
from quarry.plans.ingest import run_scan_json_lines
from quarry.session import work_dir
from tests.compare import rows_of

REJECTED = [
    '{"_id":"1"},"b":{"c":2}', '{"_id":"1"},{"_id":"2"}', '{"_id":"1"}],"b":[{"c":2}', '{"_id":"1"}} x', '{"_id":"1"} x', '{"_id":01}', '{"_id":1.2.3}',
    '{"_id":NaN}', "{'_id':1}", '{"_id":1', "[]", "null", "", "  ", '"text"',
]
ACCEPTED = {
    '{"_id":1.50,"a":1e3,"b":-0.0}': ("1.50", "1e3", "-0.0", ["_id", "a", "b"]),
    ' {"b":7.10,"_id":"x \\"5\\" \\\\","a":"1.50, 2"}\r': ('x "5" \\', "1.50, 2", "7.10", ["_id", "a", "b"]),
    '{"a":{"n":1.50,"t":["2",3.0]},"b":true,"_id":null}': (None, '{"n":1.50,"t":["2",3.0]}', "true", ["_id", "a", "b"]),
    '{"A":"1","a":" é\\u00e9 ","ä":0}': (None, " éé ", None, ["A", "a", "ä"]),
    '{"_id":"' + "5\\n" * 20_000 + '","b":1.0}': ("5\n" * 20_000, None, "1.0", ["_id", "b"]),
    "{}": (None, None, None, []),
}


def test_json_values_as_written(spark):
    lines = spark.createDataFrame([("/f", x) for x in [*REJECTED, *ACCEPTED]], "path string, line string")
    rows = {r.line: r for r in ingest.parse_json_lines(lines, ["_id", "a", "b"]).collect()}
    assert all(rows[x].reason for x in REJECTED)
    assert {x: (rows[x]["_id"], rows[x]["a"], rows[x]["b"], rows[x]["keys"]) for x in ACCEPTED} == ACCEPTED
    assert not any(rows[x].reason for x in ACCEPTED)


def test_feed_takes_exactly_one_object(spark):
    lines = spark.createDataFrame([("/f", x) for x in [*REJECTED, '{"_id":1.50,"user_id":2.0}']], "path string, line string")
    assert [(r.kind, r.id, r.user_id) for r in ingest.accepted(ingest.parse_feed(lines)).collect()] == [("post", "1.50", "2.0")]


def test_json_scan_counts_what_it_drops(spark, tables_dir):
    out = work_dir(spark, "test-json")
    dropped = run_scan_json_lines(spark, tables_dir, out, ("text", "name"))
    written = spark.read.parquet(out)
    assert written.columns == ["path", "text", "name", "keys"] and dropped > 0
    assert written.count() + dropped == spark.read.parquet(f"{tables_dir}/feed_lines.parquet").count()


@pytest.mark.parametrize("partitions", ["3", "20"])
def test_values_are_carried_across_partitions(spark, partitions):
    """One key holds most rows, and long stretches have no value."""
    rng = random.Random(0)
    rows = [(rng.choice([None, "a", "b"] + ["busy"] * 9), i, f"v{i}" if rng.random() < 0.02 else None) for i in range(2000)]
    last, want = {}, set()
    for key, i, value in rows:
        last[key] = value or last.get(key)
        want.add((key, i, last[key]))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = carry_forward(spark.createDataFrame(rows, "key string, i int, value string"), ["key"], [F.col("i")], "value")
        assert set(rows_of(got)) == want
        numbered = positions(spark.createDataFrame(rows, "key string, i int, value string"), [F.desc("i")], ["key"], F.col("i") % 3)
        total = {}
        for key, i, _ in reversed(rows):
            total[key] = total.get(key, 0) + i % 3
        assert all(r.position <= total[r.key] + 1 for r in numbered.collect())
        assert sorted(r.position for r in positions(spark.range(500), [F.desc("id")]).collect()) == list(range(1, 501))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def track_rows(n, rng):
    """Positions of few phones at few places, a third of them one phone's; some times are none."""
    start = datetime(2013, 5, 1, 22)
    rows = []
    for i in range(n):
        begin = start + timedelta(seconds=rng.randrange(20_000))
        end = begin + timedelta(seconds=rng.choice([-5, 0, 1, 60, 4000, 9000]))
        texts = [f"{t:%Y%m%d%H%M%S}" for t in (begin, end)]
        texts = rng.choice([texts] * 9 + [["20130631000000", texts[1]]])
        rows.append((rng.choice(["p0", "p0", "p1", "p2", "p3"]), rng.choice(["hub", "hub", "x"]), texts[0] + ".5", texts[0], texts[1], f"line {i % 50}"))
    return rows


def seconds(text):
    try:
        return int((datetime.strptime(text, "%Y%m%d%H%M%S") - datetime(1970, 1, 1)).total_seconds())
    except ValueError:
        return None


def test_encounters_equal_seconds_shared(spark):
    rows = track_rows(60, random.Random(1))
    there = {}
    for phone, ap, _, start, end, _ in rows:
        if seconds(start) and seconds(end):
            there.setdefault((ap, phone), set()).update(range(seconds(start), seconds(end)))
    want = {}
    for (ap, a), one in there.items():
        for (other, b), two in there.items():
            if ap == other and a < b and one & two:
                want[ap, a, b] = (len(one & two), datetime(1970, 1, 1) + timedelta(seconds=min(one & two)))
    found = presence.encounters(spark.createDataFrame(rows * 2, "phone string, ap string, start_text string, start_key string, end_text string, line string"))
    assert want and {tuple(k): (v[0], v[1]) for *k, v in ((r[0], r[1], r[2], (r[3], r[4])) for r in rows_of(found))} == want


def test_usage_goes_to_the_latest_place(spark):
    rng = random.Random(2)
    tracks = track_rows(200, rng)
    used = [(rng.choice(["p0", "p0", "p1", "p4"]), rng.choice([None, *(datetime(2013, 5, 1, 21) + timedelta(seconds=rng.randrange(25_000)) for _ in range(9))]), 1, i) for i in range(400)]
    want = {}
    for phone, ts, up, down in used:
        known = [(seconds(t[3]), t[2], t[5], t[1]) for t in tracks if t[0] == phone and ts and seconds(t[3]) and seconds(t[3]) <= (ts - datetime(1970, 1, 1)).total_seconds()]
        row = want.setdefault(max(known)[3] if known else None, [0, set(), 0, 0])
        row[0], row[2], row[3] = row[0] + 1, row[2] + up, row[3] + down
        row[1].add(phone)
    found = presence.usage_by_place(
        spark.createDataFrame(used, "phone string, report_ts timestamp, up_bytes long, down_bytes long"),
        spark.createDataFrame(tracks, "phone string, ap string, start_text string, start_key string, end_text string, line string"),
    )
    assert set(rows_of(found)) == {(ap, n, len(phones), up, down) for ap, (n, phones, up, down) in want.items()}


def exact_influence(edges):
    people = sorted({p for edge in edges for p in edge})
    at = {p: i for i, p in enumerate(people)}
    step = np.zeros((len(people), len(people)))
    for a, b in set(edges):
        step[at[b], at[a]] = 1
    named = step.sum(0)
    step = np.where(named > 0, step / np.maximum(named, 1), 1 / len(people))
    return dict(zip(people, np.linalg.solve(np.eye(len(people)) - 0.85 * step, np.full(len(people), 0.15 / len(people)))))


@pytest.mark.parametrize("kind", ["random", "ring", "chain", "star"])
def test_influence_is_near_the_exact_solution(spark, kind):
    rng = random.Random(3)
    edges = {
        "random": [(f"m{rng.randrange(60)}", f"m{int(60 * rng.random() ** 3)}") for _ in range(200)],
        "ring": [(f"m{i}", f"m{(i + 1) % 7}") for i in range(7)] + [("m0", "out"), ("in", "m3")],
        "chain": [(f"m{i}", f"m{i + 1}") for i in range(40)],
        "star": [(f"m{i}", "star") for i in range(300)] + [("star", "star")],
    }[kind]
    found = {r.person: r.influence for r in graph.influence(spark.createDataFrame(edges * 2, "person string, friend string")).collect()}
    want = exact_influence(edges)
    assert found.keys() == want.keys() and abs(sum(found.values()) - 1) < 1e-9
    assert all(abs(found[p] / want[p] - 1) < 1e-3 for p in want)


def test_influence_among_nobody(spark):
    assert graph.influence(spark.createDataFrame([], "person string, friend string")).count() == 0
