"""Telecom usage operators over typed records ``(phone, report_ts, up_packets, down_packets, up_bytes, down_bytes)``.

Per-phone sums are ordinary hash aggregates: Spark adds up each task's rows before the shuffle, so the one
phone that produces a tenth of all records costs one partial row per task. Sums are exact 64-bit integers;
with ANSI arithmetic an overflow fails the job instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import positions

COUNTERS = ("up_packets", "down_packets", "up_bytes", "down_bytes")

#: Length of a mobile number; records of such phones are routed to output 0, all others to output 1.
MOBILE_LENGTH = 11


def flow_totals(records: DataFrame) -> DataFrame:
    """``(phone, up, down, total)``: upload and download bytes per phone and their sum."""
    return records.groupBy("phone").agg(
        F.sum("up_bytes").alias("up"), F.sum("down_bytes").alias("down")
    ).select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def traffic_totals(records: DataFrame) -> DataFrame:
    """``(phone, up_packets, down_packets, up_bytes, down_bytes)``: the four counters summed per phone."""
    return records.groupBy("phone").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def with_route(totals: DataFrame) -> DataFrame:
    """Add ``route``: 0 for phones of exactly 11 characters (digits are not checked), 1 otherwise."""
    return totals.withColumn(
        "route", F.when(F.length("phone") == MOBILE_LENGTH, F.lit(0)).otherwise(F.lit(1)).cast("int")
    )


def flow_ranking(totals: DataFrame) -> DataFrame:
    """Flow totals numbered 1..n by total descending, then phone ascending."""
    ranked = positions(totals, [F.col("total").desc(), F.col("phone").asc()])
    return ranked.select("position", "phone", "up", "down", "total")


def daily_totals(records: DataFrame) -> DataFrame:
    """``(phone, day, up_bytes, down_bytes, n_records)`` per phone and UTC report day (null when unknown)."""
    return records.groupBy("phone", F.to_date("report_ts").alias("day")).agg(
        F.sum("up_bytes").alias("up_bytes"),
        F.sum("down_bytes").alias("down_bytes"),
        F.count("*").alias("n_records"),
    )


def hourly_profile(records: DataFrame) -> DataFrame:
    """``(phone, hour, up_bytes, down_bytes, n_records)``: usage by hour of day (0-23) of the report time.

    Records without a readable report time have no hour and are left out.
    """
    return (
        records.where(F.col("report_ts").isNotNull())
        .groupBy("phone", F.hour("report_ts").alias("hour"))
        .agg(F.sum("up_bytes").alias("up_bytes"), F.sum("down_bytes").alias("down_bytes"), F.count("*").alias("n_records"))
    )


def approx_distinct_phones_daily(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(day, approx_phones)``: HyperLogLog++ estimate of distinct phones per report day.

    Each task builds one small sketch per day before the shuffle; memory does not grow with the number of
    phones. ``rsd`` 0.01 keeps the estimate well within 5% of the exact count.
    """
    return (
        records.where(F.col("report_ts").isNotNull())
        .groupBy(F.to_date("report_ts").alias("day"))
        .agg(F.approx_count_distinct("phone", rsd).alias("approx_phones"))
    )


def merge_totals(current: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Per-phone totals after adding a batch's totals: existing phones grow, new phones are added."""
    return current.unionByName(batch_totals).groupBy("phone").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def site_usage(records: DataFrame) -> DataFrame:
    """``(category, host, n_records, phones, up_bytes, down_bytes)`` per host, per category (host null) and in all
    (both null).

    A phone counts once in each row. Records are added up per site and phone before they are copied for the subtotals.
    """
    per_phone = records.groupBy("category", "host", "phone").agg(
        F.count("*").alias("n"), F.sum("up_bytes").alias("up"), F.sum("down_bytes").alias("down")
    )
    category, host = F.col("category"), F.col("host")
    return per_phone.groupingSets([[category, host], [category], []], category, host).agg(
        F.sum("n").alias("n_records"),
        F.count_distinct("phone").alias("phones"),
        F.sum("up").alias("up_bytes"),
        F.sum("down").alias("down_bytes"),
    )
