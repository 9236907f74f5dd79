"""Load a tree of raw text files into line tables, byte for byte, with a manifest of the files.

Spark's own text source passes over files whose name starts with ``_`` or ``.``, ends lines at carriage returns too,
and percent-encodes paths. Here every file counts, only ``\\n`` ends a line, and a path is what the file system calls it.

Files are cut into blocks that tasks read on their own, so one huge file is spread like many small ones. A line belongs
to the block in which it starts. A task holds a few thousand lines at a time, and each line whole.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table_path

#: Line table of each top folder; any other folder ``x`` becomes ``x_lines``.
TABLE_OF_FOLDER = {
    "telecom": "traffic_lines",
    "weblog": "access_lines",
    "tracks": "track_lines",
    "corpus": "corpus_lines",
    "iplists": "ip_lines",
    "feed": "feed_lines",
    "friends": "friend_lines",
    "family": "family_lines",
    "registry": "registry_lines",
    "scores": "score_lines",
    "numbers": "number_lines",
}

#: Tables whose lines also carry their byte offset in the file.
WITH_OFFSETS = ("corpus_lines",)

MANIFEST = "manifest"

#: Bytes of one block of a file, and what opening a file counts for when blocks are dealt to tasks.
BLOCK_BYTES = 64 * 1024 * 1024
OPEN_BYTES = 1024 * 1024

#: Bytes and lines after which a task passes on what it has read.
_BATCH_BYTES, _BATCH_LINES = 16 * 1024 * 1024, 20_000

_FILES = "source string, path string, size_bytes bigint"


def _walk(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """Every file below the given top folders, one folder listing at a time."""
    files, base = FileSystem.from_uri(root)
    for source in (s for batch in batches for s in batch["source"].to_pylist()):
        folders = [f"{base}/{source}"]
        while folders:
            found = files.get_file_info(FileSelector(folders.pop()))
            folders += [f.path for f in found if f.type == FileType.Directory]
            inside = [f for f in found if f.type == FileType.File]
            paths = [f.path.removeprefix(base) for f in inside]
            columns = [pa.array([source] * len(inside), pa.string()), pa.array(paths, pa.string())]
            columns.append(pa.array([f.size for f in inside], pa.int64()))
            yield pa.record_batch(columns, ["source", "path", "size_bytes"])


def _lines_from(data: io.BufferedReader, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Offset and bytes of the lines that start in ``[start, end)``."""
    if start:
        data.seek(start - 1)
        start += len(data.readline()) - 1
    while start < end and (line := data.readline()):
        yield start, line.removesuffix(b"\n")
        start += len(line)


def _read_blocks(batches: Iterator[pa.RecordBatch], root: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    files, base = FileSystem.from_uri(root)
    paths, offsets, lines, held = [], [], [], 0

    def batch() -> pa.RecordBatch:
        columns = [pa.array(paths, pa.string()), pa.array(offsets, pa.int64()), pa.array(lines, pa.binary())]
        return pa.record_batch(columns, ["path", "offset", "line"])

    for block in (b for batch_in in batches for b in batch_in.to_pylist()):
        with io.BufferedReader(files.open_input_file(base + block["path"]), 1024 * 1024) as data:
            for offset, line in _lines_from(data, block["start"], block["start"] + block_bytes):
                paths.append(block["path"])
                offsets.append(offset)
                lines.append(line)
                held += len(line)
                if held >= _BATCH_BYTES or len(lines) >= _BATCH_LINES:
                    yield batch()
                    paths, offsets, lines, held = [], [], [], 0
    yield batch()


def read_lines(files: DataFrame, root: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(path, offset, line)`` for every line of ``files``, rows ``(path, size_bytes)`` below the folder ``root``."""
    work = files.agg(F.sum(F.col("size_bytes") + OPEN_BYTES)).first()[0] or 0
    start = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size_bytes") - 1, F.lit(block_bytes).cast("bigint")))
    blocks = files.where("size_bytes > 0").select("path", start.alias("start")).repartition(work // BLOCK_BYTES + 1)
    read = blocks.mapInArrow(
        partial(_read_blocks, root=root, block_bytes=block_bytes), "path string, offset bigint, line binary"
    )
    return read.withColumn("line", F.col("line").cast("string"))


def land_text_folders(spark: SparkSession, root: str, out: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write one line table for each top folder of ``root`` into ``out``, which other jobs then take as their tables.

    Returns the manifest, which is written beside them: ``(source, path, lines, size_bytes)``, one row for each file,
    empty ones included. ``source`` is the top folder, and ``path`` starts with ``/`` and goes on from ``root``. Files
    that lie in ``root`` itself belong to no table and are left out. A table that exists already is an error.
    """
    root = root.rstrip("/")
    top, base = FileSystem.from_uri(root)
    sources = sorted(f.base_name for f in top.get_file_info(FileSelector(base)) if f.type == FileType.Directory)
    folders = spark.createDataFrame([(s,) for s in sources], "source string").repartition(max(len(sources), 1))
    listing = f"{out}/{MANIFEST}_sizes.parquet"
    folders.mapInArrow(partial(_walk, root=root), _FILES).write.parquet(listing)
    files = spark.read.parquet(listing)
    counts = [spark.createDataFrame([], "path string, lines bigint")]
    for source in sources:
        table = TABLE_OF_FOLDER.get(source, f"{source}_lines")
        lines = read_lines(files.where(F.col("source") == source), root, block_bytes)
        written = table_path(out, table)
        (lines if table in WITH_OFFSETS else lines.drop("offset")).write.parquet(written)
        counts.append(spark.read.parquet(written).groupBy("path").agg(F.count("*").alias("lines")))
    manifest = files.join(reduce(DataFrame.unionByName, counts), "path", "left").select(
        "source", "path", F.coalesce("lines", F.lit(0)).alias("lines"), "size_bytes"
    )
    manifest.write.parquet(table_path(out, MANIFEST))
    return spark.read.parquet(table_path(out, MANIFEST))
