"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as ``(id, component_id)``; the smallest itself has no row.

    Args:
        edges: pairs of ids ``(a, b)`` in any order; repeats, nulls and loops do no harm. Ids without a link to
            another one are not returned.

    Each round hangs every neighbour of an id on the smallest one it knows, first the larger neighbours, then
    the smaller ones, until every id hangs directly on its component's smallest. Rounds grow with the logarithm
    of the longest path. The minimum is taken before the shuffle, so an id with very many links costs one row
    for each task; the joins back leave a busy id to adaptive skew splitting.
    """
    links = reliable_checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct()
    )
    seen = None
    while True:
        both = links.union(links.select("low", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("low")).alias("least"))
        links = both.where("low > id").join(least, "id").select(F.col("low").alias("id"), F.col("least").alias("low")).distinct()
        least = links.groupBy("id").agg(F.min("low").alias("least"))
        moved = links.join(least, "id").where("low <> least").select(F.col("low").alias("id"), F.col("least").alias("low"))
        links = reliable_checkpoint(moved.union(least).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select("id", F.col("low").alias("component_id"))
        seen = state
