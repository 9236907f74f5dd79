"""Copies of the raw logs that can be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import pseudonyms
from quarry.plans.ingest import lines_of
from quarry.session import work_dir

#: Log, the table of its lines, and how they are copied.
LOGS = (
    ("telecom", "traffic_lines", pseudonyms.usage_lines),
    ("weblog", "access_lines", pseudonyms.access_lines),
    ("tracks", "track_lines", pseudonyms.track_lines),
)


def pseudonymize_logs(spark: SparkSession, tables_dir: str, key: str = "k1", out: str | None = None) -> DataFrame:
    """Write the three logs as text with pseudonyms for phones, devices and IPs; returns ``(source, path, line)``.

    Choose a secret ``key`` for data that leaves the house; the default only serves trials. Lines that can't be read may
    hide personal data anywhere and are left out. Text goes to ``source=<log>`` folders in ``out``, or in a fresh folder
    under the session's checkpoint folder. The key itself is never written.
    """
    out = out or work_dir(spark, "pseudonymized")
    copies = [copy(lines_of(spark, tables_dir, table), key).select(F.lit(log).alias("source"), "path", "line") for log, table, copy in LOGS]
    copied = copies[0].unionByName(copies[1]).unionByName(copies[2])
    copied.select("source", "line").write.partitionBy("source").text(out)
    return copied
