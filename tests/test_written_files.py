"""Files that jobs write, read back as plain text, and lines at the edge of what a parser accepts.

All lines in this file are made up for the tests.
"""

from __future__ import annotations

import pytest

from quarry.operators import ingest
from quarry.plans import ingest as ingest_jobs
from quarry.plans import social
from quarry.sources.smallfiles import scan_small_files


def tables(spark, path, name, lines):
    spark.createDataFrame([(f"/x/{p}", line) for p, line in lines], "path string, line string").write.parquet(f"{path}/{name}.parquet")
    return str(path)


def text(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_header_text_keeps_names_as_written(spark, tmp_path):
    rows = [("f.txt", "factoryname\taddressed"), ("f.txt", "  North  Mill \t7"), ("a.txt", "addressID\taddressname"), ("a.txt", "7\t Quay 1 ")]
    out = f"{tmp_path}/out"
    social.run_factory_addresses(spark, tables(spark, tmp_path, "registry_lines", rows), out)
    social.run_factory_addresses(spark, str(tmp_path), out)  # a rerun replaces the output
    assert set(text(spark, out)) == {"factoryname\taddressname", "  North  Mill \t Quay 1 "}


def test_quarantine_of_family_lines_has_only_malformed_ones(spark, tmp_path):
    rows = [("f", line) for line in ("child parent", "", "  ", "Ann Bo", "Ann", "child parent", "Ann Bo Cy")]
    ingest_jobs.run_ingest(spark, tables(spark, tmp_path, "family_lines", rows), "family_lines", f"{tmp_path}/out")
    written = spark.read.parquet(f"{tmp_path}/out")
    assert {r.line for r in written.where("reason is not null").collect()} == {"Ann", "Ann Bo Cy"}


@pytest.mark.parametrize(
    "line, kind",
    [
        ('{"_id":"1","name":"x"}', "profile"),
        (' {"_id":"1","user_id":null} ', "post"),
        ('{"_id":"1"}{"_id":"2"}', None),
        ('{"_id":"1"} x}', None),
        ('{"_id":"1"', None),
        ('{"_id":"1"},"end":true}', None),
        ("[]", None),
        ("null", None),
    ],
)
def test_a_feed_line_is_exactly_one_object(spark, line, kind):
    parsed = ingest.parse_feed(spark.createDataFrame([("/x", line)], "path string, line string"))
    assert parsed.first().kind == kind


@pytest.mark.parametrize("ending, accepted", [("", True), ("\r", True), ("\r\r", False)])
def test_one_carriage_return_is_dropped(spark, ending, accepted):
    fields = ["2013-05-01 10:00:00", "13800000000", "AA:net", "10.0.0.1", "", "", "1", "2", "3", "4", "200"]
    lines = spark.createDataFrame([("/x", "\t".join(fields[:10]) + "\t200" + ending)], "path string, line string")
    if ending == "\r\r":  # the second one is part of the last field, so put it where a number is read
        lines = spark.createDataFrame([("/x", "\t".join([*fields[:9], "4\r", "200"]))], "path string, line string")
    assert (ingest.parse_traffic(lines).first().reason is None) == accepted


def test_session_setting_packs_small_files(spark, tmp_path):
    for n in range(40):
        (tmp_path / f"{n}.txt").write_text("a\nb\n")
    setting, tasks = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(setting)
    try:
        for size in ("128m", "1"):
            spark.conf.set(setting, size)
            scanned = scan_small_files(spark, str(tmp_path))
            tasks.append(scanned.rdd.getNumPartitions())
            assert scanned.count() == 80
    finally:
        spark.conf.set(setting, before)
    assert tasks[0] < tasks[1] == 40
