"""Raw text folders loaded into line tables. All files are made up for the tests."""

from __future__ import annotations

import pytest

from quarry.plans import corpus, usage
from quarry.sources.landing import land_text_folders

FILES = {
    "corpus/.hidden/_a b%20+.txt": "one two\r\n\n  three \rfour\n",
    "corpus/报告.txt": "héllo\nno newline at the end",
    "corpus/empty.txt": "",
    "telecom/dt=2013-05-01/f.tsv": "2013-05-03 10:00:00\tp1\tm\ti\th\tc\t1\t1\t5\t7\t200\n" * 3,
    "notes/deep/er/x": "\n\n",
}


@pytest.mark.parametrize("block_bytes", [1, 7, 1024])
def test_every_byte_of_every_file_is_kept(spark, tmp_path, block_bytes):
    """Blocks of any length give the same lines, also where a line spans many blocks."""
    for name, content in FILES.items():
        file = tmp_path / "in" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content.encode())
    out = str(tmp_path / "out")
    manifest = land_text_folders(spark, str(tmp_path / "in"), out, block_bytes)
    got = {r.path: (r.source, r.lines, r.size_bytes) for r in manifest.collect()}
    want = {}
    for name, content in FILES.items():
        lines = content.count("\n") + (content != "" and not content.endswith("\n"))
        want["/" + name] = (name.split("/")[0], lines, len(content.encode()))
    assert got == want

    rows = sorted(tuple(r) for r in spark.read.parquet(f"{out}/corpus_lines.parquet").select("path", "offset", "line").collect())
    first, second = "/corpus/.hidden/_a b%20+.txt", "/corpus/报告.txt"
    assert rows == [
        (first, 0, "one two\r"), (first, 9, ""), (first, 10, "  three \rfour"),
        (second, 0, "héllo"), (second, 7, "no newline at the end"),
    ]
    assert spark.read.parquet(f"{out}/notes_lines.parquet").columns == ["path", "line"]

    assert corpus.term_counts(spark, out).where("word = 'two'").count() == 1
    assert [tuple(r) for r in usage.phone_flow_totals(spark, out).collect()] == [("p1", 15, 21, 36)]


def test_empty_folder(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert land_text_folders(spark, str(tmp_path / "in"), str(tmp_path / "out")).count() == 0
