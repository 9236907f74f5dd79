"""The command line runs a report in its own Spark process and writes tab-separated text."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from tests.conftest import data_root


def report(job: str, tables: str, out) -> list[str]:
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    subprocess.run(
        [sys.executable, "-m", "quarry", "report", job, "--tables", tables, "--out", str(out), "--master", "local[2]"],
        check=True, env=env, cwd=repo, timeout=600, capture_output=True,
    )
    return [line for part in out.glob("part-*") for line in part.read_text(encoding="utf-8").splitlines()]


def test_report_writes_text_lines(tmp_path):
    lines = report("inverted_index", os.path.join(data_root(), "sf0.001"), tmp_path / "index")
    assert lines and all(line.count("\t") == 1 for line in lines)
    word, postings = lines[0].split("\t")
    assert word and postings.startswith("[{")


def test_report_reads_a_folder_of_text_files(tmp_path):
    (tmp_path / "in" / "more").mkdir(parents=True)
    (tmp_path / "in" / "a.txt").write_text("red blue\nred\n")
    (tmp_path / "in" / "more" / "b c.txt").write_text("red\n")
    lines = report("inverted_index", f"text:{tmp_path / 'in'}", tmp_path / "index")
    found = {word: json.loads(postings) for word, postings in (line.split("\t") for line in lines)}
    assert found == {"red": [{"file": "a.txt", "n": 2}, {"file": "b c.txt", "n": 1}], "blue": [{"file": "a.txt", "n": 1}]}
