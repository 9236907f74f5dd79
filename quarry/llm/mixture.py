"""Mix documents of several sources to target weights, word by word.

1. Each source has a weight and a target: its share of the mix, but at most ``most_repeats`` times its own size.
2. The mix's words go to sources by highest quotient ``target / (2k + 1)`` for the ``k``-th word (the divisor method
   of Sainte-Laguë), and each source's words to its shards of documents in the same way, by their sizes.
3. Each shard takes its quota: all its documents as often as the quota allows, and the first ones of a seeded order
   for the rest.

Shares are dealt in single words, so a source comes near its target however small a part of the mix it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

#: Shards of all documents, about; a shard's documents are ordered in one task.
SHARDS = 2_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_shares(sources: DataFrame, total: Column, most_repeats: float) -> DataFrame:
    """Add ``target``: shares of ``total`` by ``weight``, none above ``most_repeats`` times ``source_size``.

    What a capped source can't take is shared again by weight. That ends at one common rate per weight, found by
    filling sources in the order in which they reach their caps. ``sources`` has one row for each source.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    before = Window.orderBy(cap / F.col("weight"), "party").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(cap / F.col("weight"), "party").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    rate = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    filled = sources.withColumn("rate", rate).withColumn("below", F.col("rate") * F.col("weight") <= cap)
    common = F.min(F.when(F.col("below"), F.struct(cap / F.col("weight"), "party", "rate"))).over(everywhere)["rate"]
    return filled.withColumn("target", F.coalesce(F.least(cap, common * F.col("weight")), cap)).drop("rate", "below")


def apportion(parties: DataFrame, group: list[str], party: str, claim: str, seats: str) -> DataFrame:
    """Add ``quota``: how many of its group's ``seats`` each party wins by highest quotient ``claim / (2k + 1)``.

    Rounding moves the winning quotient by half a seat for each party at most. So most seats are certain, and only
    the few of each party that may go either way are ranked, however many there are in all.
    """
    together = Window.partitionBy(*group)
    part = F.coalesce(F.try_divide(F.col(claim), F.sum(claim).over(together)), F.lit(0.0))
    slack = F.count("*").over(together) / 2
    bounds = parties.withColumn("sure", F.floor(part * F.greatest(F.col(seats) - slack, F.lit(0.0)))).withColumn(
        "most", F.floor(part * (F.col(seats) + slack)) + 1
    )
    ranked = (
        bounds.withColumn("open", F.col(seats) - F.sum("sure").over(together))
        .withColumn("k", F.explode(F.sequence("sure", "most")))
        .withColumn("rank", F.row_number().over(together.orderBy(F.desc(F.col(claim) / (2 * F.col("k") + 1)), party, "k")))
    )
    won = F.sum(F.when(F.col("rank") <= F.col("open"), 1).otherwise(0))
    return ranked.groupBy(*parties.columns, "sure").agg(won.alias("won")).withColumn("quota", F.col("sure") + F.col("won")).drop("sure", "won")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How many words of each document a weighted mix takes.

    Args:
        docs: one row for each document, with or without an id; further columns are ignored. A null source is a source like others.
        weights: weights of the sources in the order of their names by code point, null last; repeated as needed.
        share: words of the mix, as a multiple of all words.
        most_repeats: no document is taken more often, and no target exceeds so many times its source.
        seed: another one chooses other documents; the same one always chooses the same.

    Returns:
        One row for each row of ``docs``: the id, ``size`` (its words), ``source_size``, ``target`` (of its source) and
        ``taken`` (words the mix takes, repeats counted).
    """
    sized = reliable_checkpoint(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"))
    )
    # From here to the quotas, tables have one row for each source or shard, or a few, never for each document.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("party", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[F.col("party") % len(weights)])
        .withColumn("total", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
    )
    targets = (
        capped_shares(sources, F.col("total"), most_repeats)
        .withColumn("words", F.round(F.sum("target").over(Window.partitionBy())).cast("long"))
        .withColumn("part", F.coalesce(F.try_divide("source_size", F.sum("source_size").over(Window.partitionBy())), F.lit(0.0)))
        .withColumn("shards", F.greatest(F.lit(1), F.round(F.col("part") * SHARDS)).cast("long"))
    )
    sources = reliable_checkpoint(apportion(targets, [], "party", "target", "words"))
    order = F.xxhash64(F.lit(seed), "id")
    dealt = sized.join(sources.select("source", "party", "shards", "source_size", "target"), sized.source.eqNullSafe(sources.source)).select(
        "id", "size", "party", "source_size", "target", order.alias("order"), F.pmod(F.xxhash64(F.lit(seed + 1), "id"), "shards").alias("shard")
    )
    shards = (
        dealt.groupBy("party", "shard")
        .agg(F.sum("size").alias("shard_size"))
        .where("shard_size > 0")
        .join(sources.select("party", F.least("quota", F.col("source_size") * most_repeats).alias("words")), "party")
    )
    quota = F.least("quota", F.col("shard_size") * most_repeats)
    quotas = apportion(shards, ["party"], "shard", "shard_size", "words").select("party", "shard", "shard_size", quota.alias("quota"))
    so_far = Window.partitionBy("party", "shard").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = dealt.withColumn("end", F.sum("size").over(so_far)).withColumn("start", F.col("end") - F.col("size"))
    again = F.greatest(F.lit(0), F.least("end", F.col("quota") % F.col("shard_size")) - F.col("start"))
    taken = F.col("size") * F.expr("quota div shard_size") + again
    return spans.join(quotas, ["party", "shard"], "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken")
    )
