"""Session helpers: UTC time, shared work folders and reliable checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Every job reads and writes wall-clock times as UTC.
TIME_ZONE = "UTC"

#: Keeps the state of streaming totals on the executors' disks, so that it may exceed their memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "quarry", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run time; the session time
    zone is UTC because all timestamps in the data are UTC wall-clock values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, so parsing and date functions agree with the data."""
    if spark.conf.get("spark.sql.session.timeZone", None) != TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` is read from the session. Only when it is unset (a local session) is a folder
    beside the SQL warehouse chosen and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_quarry_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/quarry-{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan reads one intermediate result twice and both reads must see the same rows and the
    same physical partitions, even if executors are lost and tasks are re-run.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
