"""Many small text files: scanning them with few tasks, and compacting a line table into few large files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import positions

#: Default size of a compacted output file.
TARGET_BYTES = 128 * 1024 * 1024

_LINES_SCHEMA = "path string, offset bigint, line string"


def _split_with_offsets(batches):
    """Per file: its lines (split on ``\\n`` only) and each line's byte offset within the file."""
    for batch in batches:
        paths, offsets, lines = [], [], []
        for path, content in zip(batch["path"], batch["content"]):
            data = bytes(content)
            parts = data.split(b"\n")
            if parts and parts[-1] == b"":
                parts.pop()
            if not parts:
                continue
            lengths = np.fromiter((len(p) + 1 for p in parts), dtype=np.int64, count=len(parts))
            starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            paths.extend([path] * len(parts))
            offsets.append(starts)
            lines.extend(p.decode("utf-8", errors="replace") for p in parts)
        if paths:
            yield pd.DataFrame({"path": paths, "offset": np.concatenate(offsets), "line": lines})


def scan_small_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, offset, line)`` for every line of every file under ``root``.

    Files are read whole with the ``binaryFile`` source, which packs many small files into one task. The session
    settings ``spark.sql.files.maxPartitionBytes`` and ``openCostInBytes`` tell how many. Each task then
    splits its files into lines and computes byte offsets that restart at 0 in every file, so the result
    is the same as reading each file alone.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "content")
    return raw.mapInPandas(_split_with_offsets, _LINES_SCHEMA)


def compaction_bins(lines: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """``(path, bin)``: paths grouped into output files of at most ``target_bytes`` of text.

    A path larger than half the target gets a file of its own. Smaller paths are laid end to end in path
    order and cut every ``target_bytes / 2``: each file then holds less than half a target of paths that
    start in its slot plus at most one path of under half a target, so it stays below the target.
    """
    sizes = lines.groupBy("path").agg(F.sum(F.octet_length("line") + 1).alias("_bytes"))
    half = target_bytes // 2
    small = sizes.where(F.col("_bytes") <= half)
    large = sizes.where(F.col("_bytes") > half)
    placed = positions(small, [F.col("path").asc()], weight=F.col("_bytes"), name="_pos")
    small_bins = placed.select("path", F.floor((F.col("_pos") - 1) / half).cast("bigint").alias("bin"))
    n_small = small_bins.agg(F.max("bin")).first()[0]
    base = 0 if n_small is None else n_small + 1
    large_bins = positions(large, [F.col("path").asc()], name="_k").select(
        "path", (F.col("_k") - 1 + F.lit(base)).cast("bigint").alias("bin")
    )
    return small_bins.unionByName(large_bins)


def compact(lines: DataFrame, out: str, target_bytes: int = TARGET_BYTES, mode: str = "overwrite") -> None:
    """Rewrite a ``(path, offset, line)`` table as few large Parquet files.

    Every row is kept unchanged; the rows of one path land in one file, in offset order. Bins are sent
    to partitions by id (one bin per partition, hence one file per bin).
    """
    bins = compaction_bins(lines, target_bytes)
    n_bins = bins.agg(F.max("bin")).first()[0]
    if n_bins is None:
        lines.select("path", "offset", "line").limit(0).write.mode(mode).parquet(out)
        return
    placed = lines.select("path", "offset", "line").join(bins, "path")
    (
        placed.repartitionById(int(n_bins) + 1, F.col("bin").cast("int"))
        .sortWithinPartitions("path", "offset")
        .drop("bin")
        .write.mode(mode)
        .parquet(out)
    )
