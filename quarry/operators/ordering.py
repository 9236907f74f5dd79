"""Positions in a total order, computed across the cluster.

``Window.orderBy(..)`` without a partition key, or ``Window.partitionBy(key)`` on a key that holds a large
share of the rows, funnels those rows through one task. ``positions`` instead:

1. range-partitions the rows on ``keys + order`` and sorts each partition (Spark samples the full sort
   key, so even a single hot key is spread over several partitions);
2. checkpoints that result, so the partition of every row is fixed even if tasks are re-run;
3. numbers rows inside each partition: by their place in it, or by a running sum within partition and key;
4. adds, per partition and key, the weight of the same key in earlier partitions. Only the first key of a
   partition can continue from an earlier partition, so this correction table has at most one row per
   partition and is broadcast with that proven bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


#: Bits of `monotonically_increasing_id` that number the rows within a partition.
_ROW_BITS = (1 << 33) - 1


def positions(
    df: DataFrame,
    order: list[Column],
    keys: list[str] = (),
    weight: Column | None = None,
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1 + the total ``weight`` (default 1 per row) of rows before this one.

    Rows are ordered by ``order`` within each combination of ``keys`` (the whole input when ``keys`` is
    empty). Rows that tie on ``order`` get distinct consecutive positions in an unspecified order.
    """
    keys = list(keys)
    n = partitions or _partition_count(df)
    sort_cols = [F.col(k).asc() for k in keys] + list(order)
    base_cols = df.columns
    ranged = (
        df.withColumn("_w", (weight if weight is not None else F.lit(1)).cast("bigint"))
        .repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq"))
    )
    ranged = reliable_checkpoint(ranged)

    if weight is None and not keys:
        before = F.col("_seq").bitwiseAND(F.lit(_ROW_BITS))
    else:
        earlier_here = Window.partitionBy("_part", *keys).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("_w").over(earlier_here), F.lit(0))
    local = ranged.withColumn("_before", before)

    totals = ranged.groupBy("_part", *keys).agg(F.sum("_w").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if not keys:
        earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.select("_part", *keys, F.sum("_total").over(earlier).alias("_offset"))
        .where(F.col("_offset") > 0)
    )
    # At most one row per partition has a positive offset, so this side is bounded by the partition count.
    joined = local.join(F.broadcast(offsets), on=["_part", *keys], how="left")
    position = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_before") + F.lit(1)
    return joined.select(*base_cols, position.cast("bigint").alias(name))


def segments(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    carry: list[str],
    starts_new,
    name: str = "segment",
) -> DataFrame:
    """Number maximal stretches of consecutive rows within each key: add ``_seq`` and ``name`` (from 1).

    ``starts_new(prev)`` receives the previous row's ``carry`` columns (a dict of Columns) and returns
    whether the current row opens a new stretch; the first row of a key always does. ``_seq`` grows with
    the order of the rows, with gaps.

    Rows are range-partitioned and sorted once, on ``keys + order``, so a key holding a large share of them
    is spread over several partitions. Windows then look back within one partition and key. Only a
    partition's last key can go on in the next one; its last row and its count of stretches come from a
    table of one row per partition.
    """
    sort_cols = [F.col(k).asc() for k in keys] + list(order)
    ranged = reliable_checkpoint(
        df.repartitionByRange(_partition_count(df), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq"))
    )
    next_part = F.lead("_part").over(Window.orderBy("_part"))
    here = Window.partitionBy("_part", *keys).orderBy("_seq")
    same_key = F.struct(*keys).eqNullSafe(F.col("_edge_key"))

    last_rows = ranged.groupBy("_part").agg(
        F.max_by(F.struct(*keys), "_seq").alias("_edge_key"), F.max_by(F.struct(*carry), "_seq").alias("_edge")
    )
    before = last_rows.select(next_part.alias("_part"), "_edge_key", "_edge")
    first_here = F.row_number().over(here) == 1
    prev = {c: F.when(first_here, F.col("_edge")[c]).otherwise(F.lag(c).over(here)) for c in carry}
    opens = (first_here & ~F.coalesce(same_key, F.lit(False))) | starts_new(prev)
    counted = (
        ranged.join(F.broadcast(before), "_part", "left")
        .withColumn("_opens", F.when(opens, 1).otherwise(0))
        .withColumn("_n", F.sum("_opens").over(here))
        .select(*df.columns, "_part", "_seq", "_n")
    )

    so_far = Window.partitionBy("_edge_key").orderBy("_part")
    counts = (
        counted.groupBy("_part")
        .agg(F.max_by(F.struct(*keys), "_seq").alias("_edge_key"), F.max_by("_n", "_seq").alias("_n"))
        .select("_part", "_edge_key", F.sum("_n").over(so_far).alias("_earlier"))
        .select(next_part.alias("_part"), "_edge_key", "_earlier")
    )
    number = F.col("_n") + F.when(same_key, F.col("_earlier")).otherwise(0)
    return counted.join(F.broadcast(counts), "_part", "left").select(*df.columns, "_seq", number.cast("bigint").alias(name))


def carry_forward(df: DataFrame, keys: list[str], order: list[Column], value: str) -> DataFrame:
    """Fill each null ``value`` with the last one before it in the order of its key's rows, if there is any.

    Rows are range-partitioned and sorted on ``keys + order``, so a key with a large share of them is spread over
    several partitions. Only a partition's first key can go on from earlier partitions; what it brings along comes from
    a table of one row per partition.
    """
    sort_cols = [F.col(k).asc() for k in keys] + list(order)
    ranged = reliable_checkpoint(
        df.repartitionByRange(_partition_count(df), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_seq"))
    )
    so_far = Window.partitionBy("_part", *keys).orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranged.withColumn("_here", F.last(value, ignorenulls=True).over(so_far))

    last_keys = ranged.groupBy("_part").agg(F.max_by(F.struct(*keys), "_seq").alias("_edge_key"))
    edge_rows = ranged.where(F.col(value).isNotNull()).join(F.broadcast(last_keys), "_part")
    edges = last_keys.join(
        edge_rows.where(F.struct(*keys).eqNullSafe(F.col("_edge_key"))).groupBy("_part").agg(F.max_by(value, "_seq").alias("_edge")), "_part", "left"
    )
    by_key = Window.partitionBy("_edge_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    brought = edges.select("_part", "_edge_key", F.last("_edge", ignorenulls=True).over(by_key).alias("_edge"))
    before = brought.select(F.lead("_part").over(Window.orderBy("_part")).alias("_part"), "_edge_key", "_edge")
    same_key = F.struct(*keys).eqNullSafe(F.col("_edge_key"))
    found = F.coalesce("_here", F.when(same_key, F.col("_edge")))
    return filled.join(F.broadcast(before), "_part", "left").select(*(found.alias(c) if c == value else c for c in df.columns))
