"""Tables updated batch by batch, each batch applied at most once.

A versioned table is a folder with one sub-folder per applied batch (``version=<seq>-<id>``). A version is
written by a single Spark job that holds the batch's data parts and a one-row ledger entry
``(batch_id, version, seq)``, each under its own ``part=<name>`` folder. Spark's commit protocol keeps a
job's files out of sight until the job commits, so a version and its ledger entry appear together; a run
that stops earlier leaves nothing a reader can see. A batch whose id is already in the ledger is skipped,
so re-running a batch changes nothing. Nothing is deleted; superseded versions can be removed by retention.

Two ways of reading a part: the latest version's (a table rewritten by every batch) or every version's
(an append-only table, one segment per batch).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LEDGER = "ledger"
_LEDGER_SCHEMA = "batch_id string, version string, seq bigint"
TABLE = "table"

#: From how many folders on Spark starts a job to list them.
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def _struct_ddl(schema: str) -> str:
    """``'a string, b bigint'`` as ``'struct<a:string,b:bigint>'``."""
    fields = [f.strip().split(None, 1) for f in schema.split(",")]
    return "struct<" + ",".join(f"{name}:{kind}" for name, kind in fields) + ">"


def _read(spark: SparkSession, paths: list[str], part: str, schema: str | None) -> DataFrame:
    """Read a part of some versions. Their folders hold few files each, so the driver lists them sooner than a job would."""
    reader = spark.read.schema(f"{part} {_struct_ddl(schema)}") if schema else spark.read
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, max(int(before), 1000))
    try:
        return reader.parquet(*paths).select(f"{part}.*")
    finally:
        spark.conf.set(_LISTING, before)


def _missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there, and for no other reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def ledger(spark: SparkSession, root: str) -> list:
    """The applied batches ``(batch_id, version, seq)``, oldest first: one small row per batch."""
    try:
        rows = _read(spark, [f"{root}/version=*/part={_LEDGER}"], _LEDGER, _LEDGER_SCHEMA).collect()
    except AnalysisException as error:
        if not _missing(error):
            raise
        return []
    return sorted(rows, key=lambda r: r["seq"])


def applied(spark: SparkSession, root: str, batch_id: str) -> bool:
    return any(r["batch_id"] == batch_id for r in ledger(spark, root))


def commit_batch(spark: SparkSession, root: str, batch_id: str, parts: dict[str, DataFrame], entries=None) -> bool:
    """Write the parts of one batch and its ledger entry as one new version, in one job.

    Returns whether the batch was applied now (``False`` when its id is already in the ledger).
    """
    frames = [_rows_of(part, df) for part, df in parts.items()]
    return commit_rows(spark, root, batch_id, reduce(_append, frames), entries)


def _rows_of(part: str, df: DataFrame) -> DataFrame:
    return df.select(F.struct(*df.columns).alias(part), F.lit(part).alias("part"))


def _append(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b, allowMissingColumns=True)


def commit_rows(spark: SparkSession, root: str, batch_id: str, rows: DataFrame, entries=None) -> bool:
    """As :func:`commit_batch`, from rows of all parts: the column ``part`` names the struct column that holds the row."""
    entries = ledger(spark, root) if entries is None else entries
    if any(r["batch_id"] == batch_id for r in entries):
        return False
    seq = (entries[-1]["seq"] if entries else 0) + 1
    name = f"version={seq:06d}-{uuid.uuid4().hex[:8]}"
    entry = spark.range(0, 1, 1, 1).select(
        F.lit(batch_id).alias("batch_id"), F.lit(name).alias("version"), F.lit(seq).cast("bigint").alias("seq")
    )
    combined = _append(rows, _rows_of(_LEDGER, entry))
    combined.write.mode("errorifexists").partitionBy("part").parquet(f"{root}/{name}")
    return True


def read_part(spark: SparkSession, root: str, part: str, entries=None, schema: str | None = None) -> DataFrame | None:
    """A part of the latest version, or ``None`` before the first batch.

    A part that was empty in that version reads as empty when ``schema`` is given.
    """
    entries = ledger(spark, root) if entries is None else entries
    if not entries:
        return None
    try:
        return _read(spark, [f"{root}/{entries[-1]['version']}/part={part}"], part, schema)
    except AnalysisException as error:
        if schema is None or not _missing(error):
            raise
        return spark.createDataFrame([], schema)


def read_all_parts(
    spark: SparkSession, root: str, part: str, entries=None, schema: str | None = None
) -> DataFrame | None:
    """A part of every version (an append-only table), or ``None`` before any batch wrote that part."""
    entries = ledger(spark, root) if entries is None else entries
    if not entries:
        return None
    try:
        return _read(spark, [f"{root}/version=*/part={part}"], part, schema)
    except AnalysisException as error:
        if not _missing(error):
            raise
        return None if schema is None else spark.createDataFrame([], schema)


def apply_batch(spark: SparkSession, root: str, batch_id: str, merge: Callable[[DataFrame | None], DataFrame]) -> bool:
    """Write ``merge(current)`` as the next version of a rewritten table unless ``batch_id`` was applied."""
    entries = ledger(spark, root)
    if any(r["batch_id"] == batch_id for r in entries):
        return False
    current = read_part(spark, root, TABLE, entries)
    return commit_batch(spark, root, batch_id, {TABLE: merge(current)}, entries)


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The latest version of a rewritten table, or ``None`` before the first batch."""
    return read_part(spark, root, TABLE, schema=schema)
