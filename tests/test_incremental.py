"""Batch-by-batch and streaming jobs: results equal the one-shot jobs, and repeats change nothing.

All log and usage lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.operators import ingest, tracks, visits
from quarry.plans import upserts
from quarry.session import work_dir
from quarry.sources import versioned
from quarry.streaming import jobs


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line string")


def _traffic(phone, up, down):
    return f"2013-05-03 10:00:00\t{phone}\tm\ti\th\tc\t1\t1\t{up}\t{down}\t200"


def test_traffic_upsert_counts_each_batch_once(spark):
    root = work_dir(spark, "test-upsert")
    first = _lines(spark, [("/t/dt=2013-05-01/a", _traffic("p1", 1, 2)), ("/t/dt=2013-05-01/a", _traffic("p2", 5, 5))])
    second = _lines(spark, [("/t/dt=2013-06-20/a", _traffic("p1", 10, 20)), ("/t/dt=2013-06-20/a", _traffic("p3", 7, 7))])
    assert upserts.upsert_traffic_totals(spark, root, first, "b1")
    assert upserts.upsert_traffic_totals(spark, root, second, "b2")
    assert not upserts.upsert_traffic_totals(spark, root, second, "b2")
    got = {r.phone: (r.up_bytes, r.down_bytes) for r in versioned.read_current(spark, root).collect()}
    assert got == {"p1": (11, 22), "p2": (5, 5), "p3": (7, 7)}


def test_index_upsert_writes_only_words_of_the_batch(spark):
    root = work_dir(spark, "test-index")
    batches = {
        "b1": [("/c/a", "red blue red"), ("/c/b", "blue")],
        "b2": [("/d/a", "red"), ("/d/c", "green")],
        "b3": [("/d/c", "")],
        "b4": [("/d/c", "red green")],
    }
    for batch_id, rows in batches.items():
        assert upserts.upsert_inverted_index(spark, root, _lines(spark, rows), batch_id)
        assert not upserts.upsert_inverted_index(spark, root, _lines(spark, rows), batch_id)
    got = {r.word: [tuple(p) for p in r.postings] for r in upserts.read_inverted_index(spark, root).collect()}
    assert got == {"red": [("a", 3), ("c", 1)], "blue": [("a", 1), ("b", 1)], "green": [("c", 2)]}
    stored = versioned.read_all_parts(spark, root, versioned.TABLE).select("batch", "word").collect()
    assert sorted(map(tuple, stored)) == [(1, "blue"), (1, "red"), (2, "green"), (2, "red"), (4, "green"), (4, "red")]


def _hit(ip, day, hh, mm):
    return f"{ip} - - [{day:02d}/May/2013:{hh:02d}:{mm:02d}:00 +0800] \"GET / HTTP/1.1\" 200 1"


def test_incremental_checkpoints_correct_late_lines(spark):
    root = work_dir(spark, "test-checkpoints")
    day1 = [("/w/2013-05-01/a", _hit("x", 1, 10, m)) for m in (0, 20, 40)]
    day2 = [("/w/2013-05-02/a", _hit("x", 2, 9, 0)), ("/w/2013-05-02/a", _hit("y", 2, 9, 0))]
    # A late line for 1 May arrives in the 3 May file and moves the anchors of that day.
    day3 = [("/w/2013-05-03/a", _hit("x", 1, 10, 30)), ("/w/2013-05-03/a", _hit("y", 3, 9, 0))]
    everything = day1 + day2 + day3
    for batch_id, rows in (("d1", day1), ("d2", day2), ("d3", day3), ("d3", day3)):
        upserts.upsert_visit_checkpoints(spark, root, _lines(spark, rows), batch_id)
    got = sorted(tuple(r) for r in upserts.read_visit_checkpoints(spark, root).collect())
    want = sorted(tuple(r) for r in visits.visit_checkpoints(ingest.hits(_lines(spark, everything))).collect())
    assert got == want
    assert ("x", dt.datetime(2013, 5, 1, 10, 0), dt.datetime(2013, 5, 1, 10, 30), 1800000) in got


def test_incremental_checkpoints_of_shuffled_hits(spark):
    """Hits reach each batch in any order of time, so most batches correct intervals of earlier ones."""
    draw = random.Random(5)
    root = work_dir(spark, "test-shuffled")
    batches = [
        [("/w/a", _hit(draw.choice("xyz"), draw.randint(1, 2), draw.randint(0, 23), draw.randint(0, 59))) for _ in range(25)]
        for _ in range(5)
    ]
    for n, rows in enumerate(batches):
        upserts.upsert_visit_checkpoints(spark, root, _lines(spark, rows), f"b{n}")
        so_far = ingest.hits(_lines(spark, sum(batches[: n + 1], [])))
        got = sorted(tuple(r) for r in upserts.read_visit_checkpoints(spark, root).collect())
        assert got == sorted(tuple(r) for r in visits.visit_checkpoints(so_far).collect())


def test_small_checkpoint_batches_are_written_by_one_task(spark, tmp_path):
    """A batch costs one small write however many parts it has, else runs over many days spend their time on tasks."""
    root = str(tmp_path / "table")
    for day in (1, 2, 3):
        rows = [("/w/a", _hit(f"ip{n}", max(1, day - n % 2), hour, 0)) for n in range(40) for hour in (day, 20 - day)]
        assert upserts.upsert_visit_checkpoints(spark, root, _lines(spark, rows), f"d{day}")
    for version in (tmp_path / "table").iterdir():
        for part in version.glob("part=*"):
            assert len(list(part.glob("*.parquet"))) == 1, part


def test_unreadable_ledger_is_an_error(spark, tmp_path):
    assert versioned.ledger(spark, str(tmp_path / "none")) == []
    broken = tmp_path / "table" / "version=000001-x" / "part=ledger"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_text("made up for the test: not Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        versioned.ledger(spark, str(tmp_path / "table"))


def test_streaming_totals_survive_restarts_and_late_files(spark):
    base = work_dir(spark, "test-stream")
    landing, checkpoint, out = f"{base}/landing", f"{base}/checkpoint", f"{base}/totals"
    waves = [
        [("/t/dt=2013-05-01/a", _traffic("p1", 1, 2)), ("/t/dt=2013-05-01/a", "junk")],
        [("/t/dt=2013-05-02/a", _traffic("p1", 3, 4)), ("/t/dt=2013-05-02/a", _traffic("p2", 1, 1))],
        [("/t/dt=2013-04-30/late", _traffic("p2", 9, 9))],
    ]
    for rows in waves:
        _lines(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        jobs.update_totals(spark, landing, checkpoint, out, jobs.TRAFFIC_TOTALS)
    jobs.update_totals(spark, landing, checkpoint, out, jobs.TRAFFIC_TOTALS)
    got = {r.phone: (r.up_bytes, r.down_bytes) for r in jobs.read_totals(spark, out, jobs.TRAFFIC_TOTALS).collect()}
    assert got == {"p1": (4, 6), "p2": (10, 10)}


def test_interrupted_micro_batch_counts_once(spark, monkeypatch):
    """The totals of the second wave are written, but the run stops before the micro-batch is recorded as done."""
    base = work_dir(spark, "test-replay")
    landing, checkpoint, out = f"{base}/landing", f"{base}/checkpoint", f"{base}/totals"
    run = jobs.process_available

    def stopping(rows, checkpoint, process, output_mode):
        def write_and_stop(batch, number):
            process(batch, number)
            raise RuntimeError("stopped by the test")

        run(rows, checkpoint, write_and_stop, output_mode)

    _lines(spark, [("/c/a", "a b a")]).write.mode("append").parquet(landing)
    jobs.update_totals(spark, landing, checkpoint, out, jobs.WORD_COUNT)
    _lines(spark, [("/c/b", "b c")]).write.mode("append").parquet(landing)
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "process_available", stopping)
        with pytest.raises(Exception, match="stopped by the test"):
            jobs.update_totals(spark, landing, checkpoint, out, jobs.WORD_COUNT)
    jobs.update_totals(spark, landing, checkpoint, out, jobs.WORD_COUNT)
    got = [tuple(r) for r in jobs.read_totals(spark, out, jobs.WORD_COUNT).collect()]
    assert sorted(got) == [("a", 2), ("b", 2), ("c", 1)]


def _track(phone, ap, time, measure=1):
    return f"{phone} {ap} area cell 201305030{time}.5 201305030{time} in {measure} on"


def test_track_runs_parse_new_lines_once_and_pick_stored_records_once(spark, monkeypatch):
    """Late records split and join runs, and odd or repeated lines count as in one go."""
    waves = [
        [_track("p1", "A", 10), _track("p1", "A", 30), _track("p1", "B", 50), _track("p2", "A", 10), "junk", "", None],
        [_track("p1", "C", 20), _track("p1", "B", 60), _track("p1", "B", 60), _track("p3", "A", 10)],
        [_track("p1", "B", 40), _track("p3", "A", 20, 7), _track("p3", "A", 20, "x")],
    ]
    root, merge, plans = work_dir(spark, "test-tracks"), tracks.track_runs, []
    with monkeypatch.context() as patched:
        patched.setattr(tracks, "track_runs", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or merge(rows))
        process = jobs.track_runs_batches(root)
        for number, lines in [*enumerate(waves), (2, waves[2])]:
            process(_lines(spark, [("/t/a", line) for line in lines]), number)
    assert len(plans) == 3 and not any("split(" in plan for plan in plans)
    assert all("InMemoryTableScan" in plan for plan in plans[1:])
    lines = _lines(spark, [("/t/a", line) for wave in waves for line in wave])
    at_once = merge(ingest.accepted(ingest.parse_tracks(lines), *ingest.TRACK_COLUMNS, "line"))
    found = sorted(map(tuple, jobs.read_track_runs(spark, root).collect()))
    assert found == sorted(map(tuple, at_once.collect()))
    assert [(r[0], r[1], r[8]) for r in found if r[0] != "p2"] == [("p1", "A", 1), ("p1", "A", 1), ("p1", "B", 4), ("p1", "C", 1), ("p3", "A", 8)]
