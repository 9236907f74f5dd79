"""Logs copied with pseudonyms. All lines are made up for the test."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.pseudonyms import pseudonym
from quarry.plans import sharing


def test_long_keys(spark):
    value = spark.range(1).select(pseudonym(F.lit("p"), "k" * 100)).first()[0]
    assert value == hmac.new(b"k" * 100, b"p", hashlib.sha256).hexdigest()


def test_only_personal_values_are_replaced(spark, tmp_path):
    usage = "2013-05-03 10:00:00\t+86 p\t\t10.0.0.1\thost\tc\t1\t1\t5\t7\t200\r"
    hit = '10.0.0.1 - - [03/May/2013:10:00:00 +0800] "GET /10.0.0.1 HTTP/1.1" 200 1'
    track = " \tp  A p c 20130503100000 20130503100100 d 5 p \r"
    tables = {"traffic_lines": [usage, usage, "p\tjunk"], "access_lines": [hit, "10.0.0.1 junk"], "track_lines": [track, "p A"]}
    for name, lines in tables.items():
        rows = [("/x/a", line) for line in lines]
        spark.createDataFrame(rows, "path string, line string").write.parquet(f"{tmp_path}/{name}.parquet")

    def code(value):
        return hmac.new("schlüssel".encode(), value.encode(), hashlib.sha256).hexdigest()

    copied = sharing.pseudonymize_logs(spark, str(tmp_path), "schlüssel", f"{tmp_path}/out")
    phone, ip = code("+86 p"), code("10.0.0.1")
    want = Counter({
        ("telecom", "/x/a", usage.replace("+86 p", phone).replace("10.0.0.1", ip)): 2,
        ("weblog", "/x/a", hit.replace("10.0.0.1", ip, 1)): 1,
        ("tracks", "/x/a", re.sub("p", code("p"), track, count=1)): 1,
    })
    assert Counter(tuple(r) for r in copied.collect()) == want
    written = spark.read.option("lineSep", "\n").text(f"{tmp_path}/out").select("source", "value")
    assert Counter(tuple(r) for r in written.collect()) == Counter({(s, line): n for (s, _, line), n in want.items()})
