"""Small hand-made inputs with known answers, one group per job family, odd rows included.

Every input here is made up for the tests, including the deliberately malformed lines, dates and JSON.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import feed, graph, ingest, text, tracks, usage, visits
from quarry.session import work_dir
from quarry.sources import archive


def lines_df(spark, rows):
    """``rows`` are (path, line) pairs; offsets are computed per path as in a real file."""
    out, offsets = [], {}
    for path, line in rows:
        off = offsets.get(path, 0)
        out.append((path, off, line))
        offsets[path] = off + len(line.encode("utf-8")) + 1
    return spark.createDataFrame(out, "path string, offset bigint, line string")


CORPUS = [
    ("/c/x/a.txt", "hello tom"), ("/c/x/a.txt", "hello jerry"), ("/c/x/a.txt", "hello tom"),
    ("/c/y/b.txt", "hello jerry"), ("/c/y/b.txt", "hello jerry"), ("/c/y/b.txt", "tom jerry"),
    ("/c/z/c.txt", "hello jerry"), ("/c/z/c.txt", "hello tom"),
]


def test_term_counts_and_index(spark):
    counts = text.term_counts(lines_df(spark, CORPUS))
    got = {(r.word, r.file): r.n for r in counts.collect()}
    assert got == {
        ("hello", "a.txt"): 3, ("hello", "b.txt"): 2, ("hello", "c.txt"): 2,
        ("jerry", "a.txt"): 1, ("jerry", "b.txt"): 3, ("jerry", "c.txt"): 1,
        ("tom", "a.txt"): 2, ("tom", "b.txt"): 1, ("tom", "c.txt"): 1,
    }
    index = {r.word: [(p.file, p.n) for p in r.postings] for r in text.inverted_index(counts).collect()}
    assert index["hello"] == [("a.txt", 3), ("b.txt", 2), ("c.txt", 2)]
    totals = {r.word: r.n for r in text.corpus_word_counts(lines_df(spark, CORPUS)).collect()}
    assert totals == {"hello": 7, "jerry": 5, "tom": 4}


def test_search_weighs_rare_words_more(spark):
    rows = [*CORPUS, ("/c/z/c.txt", "rare Hello"), ("/c/w/empty.txt", "")]
    found = text.search(lines_df(spark, rows), ["rare", "hello", "rare", "nowhere"])
    got = {r.file: (r.matched, round(r.score, 9)) for r in found.collect()}
    often, rare = math.log(4 / 3), math.log(4)
    assert got == {
        "a.txt": (1, round(3 * often, 9)), "b.txt": (1, round(2 * often, 9)), "c.txt": (2, round(2 * often + rare, 9)),
    }
    assert text.search(lines_df(spark, rows), []).count() == 0


def test_words_keep_case_accents_and_commas(spark):
    rows = [("/d/a.txt", " Hello\thello,  héllo he\u0301llo\r"), ("/d/a.txt", ""), ("/e/a.txt", "hello")]
    got = {(r.word, r.file): r.n for r in text.term_counts(lines_df(spark, rows)).collect()}
    assert got == {("Hello", "a.txt"): 1, ("hello,", "a.txt"): 1, ("héllo", "a.txt"): 1,
                   ("he\u0301llo", "a.txt"): 1, ("hello", "a.txt"): 1}


def test_file_names_are_literal(spark):
    rows = [("/c/b c.txt", "x"), ("/c/data%20x.txt", "x"), ("/c/报告.txt", "x"), ("/d/a+b.txt", "x")]
    files = {r.file for r in text.with_file(lines_df(spark, rows)).collect()}
    assert files == {"b c.txt", "data%20x.txt", "报告.txt", "a+b.txt"}


def test_tokens_split_on_tabs_only(spark):
    rows = [("/a", "a b\t\tc\r"), ("/a", ""), ("/a", "x,y")]
    got = sorted(r.token for r in text.token_emit(lines_df(spark, rows)).collect())
    assert got == ["a b", "c\r", "x,y"]


def test_keyword_count(spark):
    rows = [("/k", "a,b,a"), ("/k", "B, a,c")]
    got = {r.word: r.n for r in text.keyword_count(lines_df(spark, rows), ["a", "b", "z"]).collect()}
    assert got == {"a": 2, "b": 1}
    assert text.keyword_count(lines_df(spark, rows), []).count() == 0


def test_top_words_breaks_ties_by_word(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "word string, n bigint")
    got = [(r.rank, r.word, r.n) for r in text.top_words(counts, 3).orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


IP_LINES = [("/g/x.txt", "10.0.0.1\t\t10.0.0.2"), ("/g/x.txt", "10.0.0.1"), ("/h/y.txt", "10.0.0.2 10.0.0.3"),
            ("/h/z.txt", "10.0.0.3")]


FAMILY = [("Ivo", "Runa"), ("Ivo", "Sten"), ("Runa", "Olga"), ("Sten", "Olga"), ("Sten", "Pavel"), ("Olga", "Wim"), ("Nils", "Sten")]


def test_family_parse_and_grandparents(spark):
    rows = [("/f/a", "child parent")] + [("/f/a", f"{c} {p}") for c, p in FAMILY] + [
        ("/f/a", ""), ("/f/a", "lonely"), ("/f/a", "a b c"), ("/f/a", "child parent\r"), ("/f/a", "x\tx\r")]
    parsed = ingest.parse_family(lines_df(spark, rows))
    edges = ingest.accepted(parsed, "child", "parent")
    assert edges.count() == len(FAMILY) + 1
    assert sorted(r.reason for r in ingest.quarantined(parsed).collect()) == [
        "blank", "header", "header", "not two names", "not two names"]
    pairs = sorted((r.grandchild, r.grandparent) for r in graph.grandparents(edges.where("child <> 'x'")).collect())
    assert pairs == [("Ivo", "Olga"), ("Ivo", "Olga"), ("Ivo", "Pavel"), ("Nils", "Olga"), ("Nils", "Pavel"), ("Runa", "Wim"), ("Sten", "Wim")]


def test_many_children_and_self_parent(spark):
    edges = spark.createDataFrame([(f"k{i}", "p") for i in range(11)] + [("p", "g"), ("s", "s")], "child string, parent string")
    assert graph.grandparents(edges).where("grandparent = 'g'").count() == 11
    anc = {(r.person, r.ancestor): r.generations for r in graph.ancestors(edges).collect()}
    assert anc[("k3", "g")] == 2 and anc[("s", "s")] == 1 and anc[("p", "g")] == 1


def test_ancestors_shortest_distance_with_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("a", "b")], "child string, parent string")
    anc = {(r.person, r.ancestor): r.generations for r in graph.ancestors(edges).collect()}
    assert anc == {("a", "b"): 1, ("a", "c"): 1, ("a", "a"): 2, ("b", "c"): 1, ("b", "a"): 2, ("b", "b"): 3,
                   ("c", "a"): 1, ("c", "b"): 2, ("c", "c"): 2}


def test_registry_join(spark):
    factories = ["factoryname\taddressed", "Kiln and Clay\t70", "Blue Loom\t71", "Salt Works\t70", "Zero\t070", "Nowhere\t99", "no tab"]
    addresses = ["addressID\taddressname", "70\tQuay Street 4", "71\tMill Lane", "72\tEmpty Yard"]
    rows = [("/r/1/f.txt", x) for x in factories] + [("/r/1/a.txt", x) for x in addresses] + [("/r/1/notes.txt", "70\tignored")]
    parsed = ingest.parse_registry(lines_df(spark, rows))
    rec = ingest.accepted(parsed, "kind", "id", "name")
    f = rec.where("kind = 'factory'").select(F.col("name").alias("factoryname"), F.col("id").alias("i"))
    a = rec.where("kind = 'address'").select(F.col("id").alias("j"), F.col("name").alias("addressname"))
    got = sorted((r.factoryname, r.addressname) for r in f.join(a, F.col("i") == F.col("j")).collect())
    assert got == [("Blue Loom", "Mill Lane"), ("Kiln and Clay", "Quay Street 4"), ("Salt Works", "Quay Street 4")]
    assert [r.reason for r in ingest.quarantined(parsed).where("reason <> 'header'").collect()] == ["fewer than 2 fields"]


FRIENDS = {"ada": ["cyd", "eli", "gus"], "bea": ["cyd", "gus"], "cyd": ["ada"], "dov": ["eli", "ada", "cyd"], "eli": ["fay"]}


def test_friends(spark):
    lines = [f"{person}:{','.join(friends)}" for person, friends in FRIENDS.items()]
    parsed = ingest.parse_friend_lists(lines_df(spark, [("/fr", x) for x in [*lines, "nocolon", ":ada"]]))
    edges = ingest.friend_edges(parsed)
    assert edges.count() == 10
    followers = {r.friend: list(r.people) for r in graph.friend_followers(edges).collect()}
    assert followers == {"ada": ["cyd", "dov"], "cyd": ["ada", "bea", "dov"], "eli": ["ada", "dov"], "fay": ["eli"], "gus": ["ada", "bea"]}
    pairs = {(r.a, r.b): list(r.friends) for r in graph.common_friends(edges).collect()}
    assert pairs == {("ada", "bea"): ["cyd", "gus"], ("ada", "dov"): ["cyd", "eli"], ("bea", "dov"): ["cyd"], ("cyd", "dov"): ["ada"]}


def test_friend_lists_keep_duplicates_and_blanks(spark):
    rows = [("/fr", "A:B,C"), ("/fr", "D:B,B"), ("/fr", "E: B,,"), ("/fr", "F:G:H")]
    edges = ingest.friend_edges(ingest.parse_friend_lists(lines_df(spark, rows)))
    followers = {r.friend: list(r.people) for r in graph.friend_followers(edges).collect()}
    assert followers == {"B": ["A", "D", "D"], "C": ["A"], " B": ["E"], "G": ["F"]}


TRAFFIC = [
    "2013-05-03 10:00:00\t10000000001\tmac\tip\thost\tcat\t1\t2\t100\t200\t200",
    "2013-05-03 11:00:00\t10000000001\tmac\tip\thost\tcat\t3\t4\t10\t20\t200\r",
    "\\N\t20000002\tmac\tip\thost\tcat\t5\t6\t400\t500\t200",
    "2013-05-03 11:00:00\t 10000000001 \tmac\tip\thost\tcat\t1\t1\t1\t1",
    "2013-05-03 11:00:00\t10000000009\tmac\tip\thost\tcat\t1\t12a\t1\t1\t200",
    "2013-05-03 11:00:00\t10000000009\tmac\tip",
    "2013-05-03 11:00:00\t10000000009\tmac\tip\thost\tcat\t1\t1\t1\t9223372036854775808\t200",
]


def test_traffic_parse_totals_routes_and_ranking(spark):
    parsed = ingest.parse_traffic(lines_df(spark, [("/t/dt=2013-05-03/f", x) for x in TRAFFIC]))
    records = ingest.accepted(parsed, *ingest.TRAFFIC_COLUMNS)
    assert records.count() == 4 and ingest.quarantined(parsed).count() == 3
    assert records.where("phone = '20000002'").first().report_ts is None
    totals = {r.phone: tuple(r)[1:] for r in usage.with_route(usage.traffic_totals(records)).collect()}
    assert totals["10000000001"] == (4, 6, 110, 220, 0)
    assert totals["20000002"] == (5, 6, 400, 500, 1)
    assert totals[" 10000000001 "][-1] == 1
    ranking = [(r.position, r.phone, r.total) for r in usage.flow_ranking(usage.flow_totals(records)).orderBy("position").collect()]
    assert ranking == [(1, "20000002", 900), (2, "10000000001", 330), (3, " 10000000001 ", 2)]


ACCESS = [
    "192.0.2.1 - - [30/May/2013:10:00:00 +0800] \"GET / HTTP/1.1\" 200 1",
    "192.0.2.1 - - [30/May/2013:10:20:00 +0800] \"GET / HTTP/1.1\" 200 1",
    "192.0.2.1 - - [30/May/2013:10:20:00 +0800] \"GET / HTTP/1.1\" 200 1",
    "192.0.2.1--[30/May/2013:10:30:00 +0800] \"GET / HTTP/1.1\" 200 1",
    "192.0.2.1 - - [30/May/2013:10:50:00",
    "192.0.2.1 - - [30/May/2013:11:10:00 +0800]",
    "192.0.2.1 - - [30/May/2013:11:15:30 +0800]",
    "192.0.2.2 - - [30/May/2013:00:05:00 +0800]",
    "192.0.2.2 - - [30/May/2013:24:05:00 +0800]",
    "192.0.2.3 - - [31/Jun/2013:10:00:00 +0800]",
    "192.0.2.3 - - [30/may/2013:10:00:00 +0800]",
    "",
    "192.0.2.3 [30/May/2013:10:00:00 +0800]",
]


def test_access_log_visits(spark):
    parsed = ingest.parse_access_log(lines_df(spark, [("/w/2013-05-30/a.log", x) for x in ACCESS]))
    hits = ingest.accepted(parsed, "ip", "ts")
    assert hits.count() == 9 and ingest.quarantined(parsed).count() == 4
    cps = sorted((r.ip, r.start_ts, r.end_ts, r.elapsed_ms) for r in visits.visit_checkpoints(hits).collect())
    day = dt.datetime(2013, 5, 30)
    assert cps == [("192.0.2.1", day.replace(hour=10), day.replace(hour=10, minute=30), 1800000),
                   ("192.0.2.1", day.replace(hour=10, minute=30), day.replace(hour=11, minute=10), 2400000)]
    span = {r.ip: r.minutes for r in visits.visit_span(hits).collect()}
    assert span == {"192.0.2.1": 75, "192.0.2.2": 0}
    dwell = {r.ip: (r.start_text, r.dwell_text) for r in visits.dwell_report(hits).collect()}
    assert dwell["192.0.2.1"] == ("30/May/2013:10:00:00", "0天1小时15分30秒")
    assert dwell["192.0.2.2"] == ("30/May/2013:00:05:00", "0天0小时0分0秒")
    seqs = sorted((r.ip, r.seq) for r in visits.order_within_key(hits).collect())
    assert seqs[:7] == [("192.0.2.1", i) for i in range(1, 8)]


def test_checkpoints_are_anchor_based_not_gaps(spark):
    base = dt.datetime(2013, 5, 1)
    hits = spark.createDataFrame([("x", base + dt.timedelta(minutes=m)) for m in (0, 20, 30, 50, 70, 75)], "ip string, ts timestamp")
    got = sorted((r.start_ts, r.end_ts) for r in visits.visit_checkpoints(hits).collect())
    assert got == [(base, base + dt.timedelta(minutes=30)), (base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=70))]


def test_calendar_and_period_reports(spark):
    hits = spark.createDataFrame([("a", dt.datetime(2013, 5, 30, 17, 38, 25))], "ip string, ts timestamp")
    labels = {r.style: r.label for r in visits.calendar_counts(hits).collect()}
    assert labels[1] == "2013年05月30日 17时38分 Thu" and labels[6] == "2013-05"
    assert labels[3] == "2013年05月30日  Thu" and labels[8] == "30日05月2013年 17时38分25秒"
    days = [dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 14),
            dt.datetime(2024, 3, 15, 23, 59), dt.datetime(2024, 3, 16)]
    report = visits.period_report(spark.createDataFrame([("a", d) for d in days], "ip string, ts timestamp"), "2024-03-15")
    assert tuple(report.first())[1:] == (1, 1, 3, 1)


def test_track_runs(spark):
    rows = ["p1 A a1 b1 100.5 c1 d1 5 e1", "p1\tA a2 b2 110.0 c2 d2 7 e2", "p1 B a3 b3 120.0 c3 d3 3 e3",
            "p1 A  a4 b4 130.0 c4 d4 2 e4", "p1 A a5 b5 140.0 c5 d5 NA e5", "p2 A a b 1 c d 1"]
    parsed = ingest.parse_tracks(lines_df(spark, [("/tr/a", x) for x in rows]))
    recs = ingest.accepted(parsed, *ingest.TRACK_COLUMNS, "line")
    assert ingest.quarantined(parsed).count() == 2
    runs = [(r.ap, r.run, r.area, r.start_text, r.total_measure) for r in tracks.track_runs(recs).orderBy("run").collect()]
    assert runs == [("A", 1, "a2", "110.0", 12), ("B", 2, "a3", "120.0", 3), ("A", 3, "a4", "130.0", 2)]


FEED = ['{"_id": "u1", "name": "Ann"}', '{"_id": "u2", "name": "Bo"}', '{"_id": "p1", "user_id": "u1"}',
        '{"_id": "p2", "user_id": "u1"}', '{"_id": "p3", "user_id": "u9"}', "not json", "[]", "null", "{}",
        "{'_id': 'x'}", '{"_id": "p4", "user_id": null}', '{"_id": "p5", "user_id": ""}', '{"_id": "u3"}']


def test_feed_posts_and_leaderboard(spark):
    parsed = ingest.accepted(ingest.parse_feed(lines_df(spark, [("/feed", x) for x in FEED])), *ingest.FEED_COLUMNS)
    assert parsed.count() == 8
    counts = feed.posts_per_user(parsed)
    board = [(r.position, r.user_id, r.name, r.n_posts) for r in feed.user_leaderboard(counts).orderBy("position").collect()]
    assert board == [(1, "u1", "Ann", 2), (2, "u9", "", 1), (3, "u3", "", 0), (4, "u2", "Bo", 0)]


@pytest.mark.parametrize("mode", ["NONE", "RECORD", "BLOCK"])
def test_archive_round_trip(spark, mode):
    files = archive.files_from_lines(lines_df(spark, CORPUS + [("/c/empty.txt", "")]))
    dst = work_dir(spark, "fixture-archive")
    archive.write_archive(files, dst, mode)
    back = {r.name: r.content for r in archive.read_archive(spark, dst).collect()}
    assert back["/c/x/a.txt"] == "hello tom\nhello jerry\nhello tom\n" and back["/c/empty.txt"] == "\n"
    counts = {(r.name, r.word): r.n for r in archive.archive_word_counts(archive.read_archive(spark, dst)).collect()}
    assert counts[("/c/y/b.txt", "jerry")] == 3


def test_normalized_report_times(spark):
    from quarry.functions.parse import first_matching_time

    df = spark.createDataFrame([("2013-05-30 10:00:00",), ("2013/05/30 10:00:00",), ("2013-5-3 10:00:00",),
                                ("2013-06-31 10:00:00",), ("\\N",), ("2013-05-30 24:00:00",)], "raw string")
    got = [r.t for r in df.select(first_matching_time(F.col("raw"), ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss"]).alias("t")).collect()]
    assert got == [dt.datetime(2013, 5, 30, 10), dt.datetime(2013, 5, 30, 10), None, None, None, None]


def test_generic_delimited_parse_and_policies(spark):
    rows = [("/s/a", "name score"), ("/s/a", "ann 80"), ("/s/a", "bo x"), ("/s/a", ""), ("/s/a", " 5")]
    parsed = ingest.parse_delimited(lines_df(spark, rows), " ", {"name": (0, "string"), "score": (1, "long")},
                                    header="name", required=("name",))
    assert [tuple(r) for r in ingest.with_policy(parsed, "drop", ["name", "score"]).collect()] == [("ann", 80)]
    kept = ingest.with_policy(parsed, "keep", ["name", "score"]).collect()
    assert sorted((r.name, r.reason) for r in kept) == [("", "empty required field"), ("ann", None),
                                                         ("bo", "missing or unreadable field")]
    with pytest.raises(ingest.RejectedRows):
        ingest.with_policy(parsed, "fail")


def test_side_table_join(spark):
    words = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n bigint")
    side = spark.createDataFrame([("a", "first")], "word string, note string")
    got = {r.word: r.note for r in text.attach_side_table(words, side, "word").collect()}
    assert got == {"a": "first", "b": None}
    assert {r.side for r in text.with_side_value(words, "banner").collect()} == {"banner"}


def test_text_scan_with_paths(spark, tmp_path):
    from quarry.sources.text import scan_lines_with_path, scan_text

    folder = tmp_path / "in dir"
    folder.mkdir()
    (folder / "a+b c.txt").write_text("x y\nz\n", encoding="utf-8")
    (folder / "报告.txt").write_text("w\n", encoding="utf-8")
    rows = sorted((r.path.rsplit("/", 1)[-1], r.line) for r in scan_lines_with_path(spark, str(folder)).collect())
    assert rows == [("a+b c.txt", "x y"), ("a+b c.txt", "z"), ("报告.txt", "w")]
    assert scan_text(spark, str(folder)).count() == 3


def test_registry_and_feed_writers(spark, tables_dir):
    from quarry.plans import social

    out = work_dir(spark, "test-registry")
    social.run_classify_registry(spark, tables_dir, out)
    tables = {r.table for r in spark.read.parquet(out).select("table").distinct().collect()}
    assert {"factory", "address"} <= tables <= {"factory", "address", "quarantine"}
    feed_out = work_dir(spark, "test-feed")
    dropped = social.run_ingest_feed(spark, tables_dir, feed_out)
    written = spark.read.parquet(feed_out)
    assert {r.table for r in written.select("table").distinct().collect()} == {"profile", "post"}
    assert dropped > 0
    assert written.count() + dropped == spark.read.parquet(f"{tables_dir}/feed_lines.parquet").count()


def test_checkpoints_and_sessions_equal_plain_loops(spark):
    """One IP holds most hits, so its times span several Arrow batches and its sessions several partitions."""
    base = dt.datetime(2013, 5, 1)
    minutes = {"cold": [0, 10, 40, 45], "hot": [0, 0, 5, 29, 30, 31, 59, 60, 95, 96, 200, 230, 231, 400, *range(500, 900, 7)]}
    minutes["hot"] += list(range(1000, 9000, 45))
    rows = [(ip, base + dt.timedelta(minutes=m)) for ip, all_m in minutes.items() for m in all_m]
    checkpoints, sessions = [], []
    for ip, all_m in minutes.items():
        anchor, start, last, n, number = all_m[0], all_m[0], all_m[0], 0, 1
        for m in all_m:
            if m - anchor >= 30:
                checkpoints.append((ip, anchor, m))
                anchor = m
            if m - last >= 30:
                sessions.append((ip, number, start, last, n))
                start, n, number = m, 0, number + 1
            last, n = m, n + 1
        sessions.append((ip, number, start, last, n))
    at = lambda ts: int((ts - base).total_seconds() // 60)
    hits = spark.createDataFrame(rows, "ip string, ts timestamp")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        walked = visits.visit_checkpoints(hits).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r.ip, at(r.start_ts), at(r.end_ts)) for r in walked) == sorted(checkpoints)
    found = visits.visit_sessions(hits).collect()
    assert sorted((r.ip, r.session, at(r.start_ts), at(r.end_ts), r.hits) for r in found) == sorted(sessions)
