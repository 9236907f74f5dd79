"""Where phones were and when: the access point of any moment, and phones that met at one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parse import strict_timestamp
from quarry.operators.ordering import carry_forward

#: Seconds of one slice of time. Stays are cut at its ends, so no group holds more than a phone's or a place's slice.
SLICE = 3600


def track_time(text: Column) -> Column:
    """A position's time, written as 14 digits; null if it is no real date and time."""
    return strict_timestamp(text, "yyyyMMddHHmmss", "^[0-9]{14}\\z")


def usage_by_place(usage: DataFrame, positions: DataFrame) -> DataFrame:
    """``(ap, n_records, phones, up_bytes, down_bytes)``: usage at the access point where its phone was last seen.

    Args:
        usage: records with ``phone``, ``report_ts``, ``up_bytes`` and ``down_bytes``.
        positions: accepted trajectory records with their ``line``. Of several at one time the last by start text and
            line counts, in byte order.

    A record belongs to its phone's latest position at or before it, however old. Records without a time or an earlier
    position belong to the access point null. Records and positions of one phone and second are first made one row each;
    then both are sorted together and the last access point is carried along, which needs no join and no phone as a whole
    in one task.
    """
    seen = (
        positions.select("phone", track_time(F.col("start_key")).alias("ts"), "ap", "start_text", "line")
        .where("ts is not null")
        .groupBy("phone", "ts")
        .agg(F.max(F.struct("start_text", "line", "ap"))["ap"].alias("ap"))
    )
    used = usage.groupBy("phone", F.col("report_ts").alias("ts")).agg(
        F.count("*").alias("n_records"), F.sum("up_bytes").alias("up_bytes"), F.sum("down_bytes").alias("down_bytes")
    )
    events = used.where("ts is not null").unionByName(seen, allowMissingColumns=True)
    placed = carry_forward(events, ["phone"], [F.col("ts"), F.col("n_records").asc_nulls_first()], "ap").where("n_records is not null")
    undated = used.where("ts is null").withColumn("ap", F.lit(None).cast("string"))
    return (
        placed.unionByName(undated)
        .groupBy("ap")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count_distinct("phone").alias("phones"),
            F.sum("up_bytes").alias("up_bytes"),
            F.sum("down_bytes").alias("down_bytes"),
        )
    )


def stays(positions: DataFrame) -> DataFrame:
    """``(ap, phone, slice, start, end)``: when phones were at access points, in seconds, ends excluded.

    Stays are cut into slices of time. Within a slice a phone's stays at one access point don't overlap.
    """
    seconds = lambda c: F.unix_seconds(track_time(F.col(c)))
    whole = positions.select("ap", "phone", seconds("start_key").alias("from"), seconds("end_text").alias("to")).where("from < to")
    begin = F.col("slice") * SLICE
    cut = (
        whole.withColumn("slice", F.explode(F.sequence(F.expr(f"floor(from / {SLICE})"), F.expr(f"floor((to - 1) / {SLICE})"))))
        .select("ap", "phone", "slice", F.greatest("from", begin).alias("start"), F.least("to", begin + SLICE).alias("end"))
        .groupBy("ap", "phone", "slice", "start")  # at most one row for each second of the slice
        .agg(F.max("end").alias("end"))
    )
    here = Window.partitionBy("ap", "phone", "slice").orderBy("start")
    covered = F.max("end").over(here.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("start") <= F.col("covered"), 0).otherwise(1)).over(here)
    return (
        cut.withColumn("covered", covered)
        .withColumn("stay", number)
        .groupBy("ap", "phone", "slice", "stay")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stay")
    )


def encounters(positions: DataFrame) -> DataFrame:
    """``(ap, phone_a, phone_b, seconds, first_ts)`` for phones that were at one access point in the same second.

    Stays meet within a slice of time only, so a place where many phones stay is spread over its slices, and adaptive
    execution splits a slice that is still too large.
    """
    here = stays(positions)
    a = here.select("ap", "slice", F.col("phone").alias("phone_a"), F.col("start").alias("start_a"), F.col("end").alias("end_a"))
    b = here.select("ap", "slice", F.col("phone").alias("phone_b"), F.col("start").alias("start_b"), F.col("end").alias("end_b"))
    first, last = F.greatest("start_a", "start_b"), F.least("end_a", "end_b")
    return (
        a.join(b, ["ap", "slice"])
        .where((F.col("phone_a") < F.col("phone_b")) & (first < last))
        .groupBy("ap", "phone_a", "phone_b")
        .agg(F.sum(last - first).alias("seconds"), F.timestamp_seconds(F.min(first)).alias("first_ts"))
    )


def phone_profiles(records: DataFrame, positions: DataFrame) -> DataFrame:
    """``(phone, active_days, n_records, bytes, top_host, n_aps, main_ap)`` for every phone in either input.

    ``records`` are usage records with their ``host``. The top host has the most bytes of the phone, the main access
    point the largest sum of ``measure``; ties go to the first by name. Unreadable times add no active day.

    Records are added up per phone and host, positions per phone and access point, before the two meet by phone. So a
    busy phone brings as many rows as it has hosts and access points, each with its set of days.
    """
    size = F.sum(F.col("up_bytes") + F.col("down_bytes"))
    used = records.groupBy("phone", "host").agg(
        F.count("*").alias("n"), size.alias("bytes"), F.collect_set(F.to_date("report_ts")).alias("days")
    )
    stayed = positions.groupBy("phone", "ap").agg(
        F.sum("measure").alias("measure"), F.collect_set(F.to_date(track_time(F.col("start_key")))).alias("days")
    )
    # The least of (-amount, name) has the largest amount, and of those the first name.
    host = F.when(F.col("host") != "", F.struct((-F.col("bytes")).alias("less"), "host"))
    ap = F.when(F.col("ap").isNotNull(), F.struct((-F.col("measure")).alias("less"), "ap"))
    return (
        used.unionByName(stayed, allowMissingColumns=True)
        .groupBy("phone")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("days")))).cast("bigint").alias("active_days"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
            F.min(host)["host"].alias("top_host"),
            F.count("ap").alias("n_aps"),
            F.min(ap)["ap"].alias("main_ap"),
        )
    )
