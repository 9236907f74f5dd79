"""Trajectory operators: collapse each phone's consecutive records at one access point into runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import segments

#: Fields of a run taken from its last record.
LAST_RECORD_FIELDS = ("area", "cell", "start_text", "end_text", "direction", "state")

#: Order of a phone's records: start time key, then the start text, then the whole line (byte order).
RECORD_ORDER = ("start_key", "start_text", "line")


def track_runs(records: DataFrame) -> DataFrame:
    """``(phone, ap, run, area, cell, start_text, end_text, direction, total_measure, state)``.

    A run is a maximal stretch of a phone's consecutive records (in :data:`RECORD_ORDER`) at one access
    point, so places ``A A B A`` give three runs. Runs are numbered with
    :func:`quarry.operators.ordering.segments`, which stays spread over many tasks even for a phone with a
    large share of the records; each run then sums its measure and takes its last record's fields
    (``max_by`` on the record's position).
    """
    cols = ["phone", "ap", "measure", *LAST_RECORD_FIELDS, *[c for c in RECORD_ORDER if c not in LAST_RECORD_FIELDS]]
    numbered = segments(
        records.select(*dict.fromkeys(cols)),
        keys=["phone"],
        order=[F.col(c).asc() for c in RECORD_ORDER],
        carry=["ap"],
        starts_new=lambda prev: prev["ap"] != F.col("ap"),
        name="run",
    )
    last = F.max_by(F.struct(*LAST_RECORD_FIELDS), F.col("_seq"))
    runs = numbered.groupBy("phone", "run").agg(
        F.first("ap").alias("ap"), F.sum("measure").alias("total_measure"), last.alias("_last")
    )
    return runs.select(
        "phone", "ap", "run",
        *[F.col(f"_last.{c}").alias(c) for c in ("area", "cell", "start_text", "end_text", "direction")],
        "total_measure", F.col("_last.state").alias("state"),
    )


def access_point_visits(runs: DataFrame) -> DataFrame:
    """``(ap, runs, phones, total_measure)`` per access point."""
    return runs.groupBy("ap").agg(
        F.count("*").alias("runs"),
        F.count_distinct("phone").alias("phones"),
        F.sum("total_measure").alias("total_measure"),
    )


def access_point_flows(runs: DataFrame) -> DataFrame:
    """``(from_ap, to_ap, moves, phones)``: how often phones go from one access point straight to the next.

    Each run is the start of one move and the end of the one before. Both halves meet by phone and run number, so the
    moves of a busy phone are spread over tasks.
    """
    ends = F.array(
        F.struct(F.col("run").alias("move"), F.col("ap").alias("from_ap"), F.lit(None).cast("string").alias("to_ap")),
        F.struct((F.col("run") - 1).alias("move"), F.lit(None).cast("string").alias("from_ap"), F.col("ap").alias("to_ap")),
    )
    moves = runs.select("phone", F.inline(ends)).groupBy("phone", "move").agg(F.max("from_ap").alias("from_ap"), F.max("to_ap").alias("to_ap"))
    return (
        moves.where("from_ap is not null and to_ap is not null")
        .groupBy("from_ap", "to_ap")
        .agg(F.count("*").alias("moves"), F.count_distinct("phone").alias("phones"))
    )
