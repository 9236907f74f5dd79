"""Graph operators over edge tables: followers, common friends, grandparents and all ancestors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint


def friend_followers(edges: DataFrame) -> DataFrame:
    """``(friend, people)``: everyone naming each friend, one entry per edge, sorted."""
    return edges.groupBy("friend").agg(F.array_sort(F.collect_list("person")).alias("people"))


def _followers_met(named: DataFrame) -> DataFrame:
    """``(person, friend, people)`` for every distinct edge, with all who name that friend, kept together by person.

    Whoever shares a friend with a person is in these lists, so pairs are made and grouped where the person's lists are,
    and only lists travel, not pairs.
    """
    followers = named.groupBy("friend").agg(F.collect_list("person").alias("people"))
    return named.join(followers, "friend").select("person", "friend", "people")


def common_friends(edges: DataFrame) -> DataFrame:
    """``(a, b, friends, n)`` for every pair ``a < b`` naming at least one common friend.

    Every pair is made once for each shared friend, from the lists of those who name them, and grouped with a sorted list
    of the shared friends.
    """
    met = _followers_met(edges.select("person", "friend").distinct())
    later = met.select(F.col("person").alias("a"), "friend", F.filter("people", lambda b: b > F.col("person")).alias("people"))
    pairs = later.where(F.size("people") > 0).repartition("a").select("a", "friend", F.explode("people").alias("b"))
    return (
        pairs.groupBy("a", "b")
        .agg(F.array_sort(F.collect_list("friend")).alias("friends"))
        .select("a", "b", "friends", F.size("friends").alias("n"))
    )


def grandparents(edges: DataFrame) -> DataFrame:
    """``(grandchild, grandparent)`` for every pair of edges ``e1.parent = e2.child``, repeats multiplying."""
    e1 = edges.select(F.col("child").alias("grandchild"), F.col("parent").alias("_mid"))
    e2 = edges.select(F.col("child").alias("_mid2"), F.col("parent").alias("grandparent"))
    return e1.join(e2, F.col("_mid") == F.col("_mid2")).select("grandchild", "grandparent")


def ancestors(edges: DataFrame, max_generations: int | None = None) -> DataFrame:
    """``(person, ancestor, generations)`` with the fewest child-to-parent steps.

    Each round doubles the distance that is covered: a shortest path longer than ``reach`` starts with one of exactly
    ``reach`` steps, so only those pairs are extended, by all pairs found so far. Pairs already known are dropped, which
    also ends the search in cycles. Rounds grow with the logarithm of the longest distance, and each is checkpointed.
    """
    parents = edges.select(F.col("child").alias("person"), F.col("parent").alias("ancestor")).distinct()
    found = reliable_checkpoint(parents.withColumn("generations", F.lit(1)))
    reach = 1
    while max_generations is None or reach < max_generations:
        farthest = found.where(F.col("generations") == reach).select("person", F.col("ancestor").alias("via"))
        onward = found.select(F.col("person").alias("via"), "ancestor", "generations")
        longer = farthest.join(onward, "via").groupBy("person", "ancestor").agg((F.min("generations") + reach).alias("generations"))
        fresh = reliable_checkpoint(longer.join(found, ["person", "ancestor"], "left_anti"))
        if fresh.isEmpty():
            break
        found = found.unionByName(fresh)
        reach *= 2
    return found if max_generations is None else found.where(F.col("generations") <= max_generations)


def recommendations(edges: DataFrame) -> DataFrame:
    """``(person, candidate, shared)``: of the people who name a friend of ``person`` and whom ``person`` does not
    name, those with the most distinct friends in common, ties included.

    Candidates are counted where a person's lists are, together with the people whom the person names, who drop out. A
    friend whom many name makes many pairs, as the definition asks.
    """
    named = edges.select("person", "friend").distinct()
    met = _followers_met(named).select("person", "people", F.lit(1).alias("shares"))
    known = named.select("person", F.array("friend"), F.lit(0))
    seen = met.union(known).repartition("person").select("person", F.explode("people").alias("candidate"), "shares")
    counts = seen.where("person <> candidate").groupBy("person", "candidate")
    open_to = counts.agg(F.sum("shares").alias("shared"), F.min("shares").alias("open")).where("open = 1")
    best = open_to.groupBy("person").agg(F.max("shared").alias("most"))
    return open_to.join(best.hint("shuffle_hash"), "person").where("shared = most").select("person", "candidate", "shared")


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, steps: int = 5) -> DataFrame:
    """``(person, influence)``: the share of a random walk's time spent at each person.

    The walk follows one of the distinct people that someone names, all alike; with a chance of ``1 - damping``, or where
    someone names nobody, it goes on from anyone. Influences add up to 1 and are within ``tolerance`` of the exact
    solution, relative to each.

    Going on from anyone gives the same to all, so it is left out at first: scores solve ``score = 1 + damping * (what
    those who name a person pass on)``, and are scaled to 1 at the end. People whom nobody names keep the score 1, and only
    the others' scores travel between steps. Scores grow with every step, and each step adds at most ``damping`` times
    what the one before added in all, which tells when to stop. Every ``steps`` steps the scores are checkpointed.
    """
    named = edges.select("person", "friend").distinct()
    passed_on = F.lit(damping) / F.count("*").over(Window.partitionBy("person"))
    links = reliable_checkpoint(named.select("person", "friend", passed_on.alias("share")))
    scores = links.select(F.col("friend").alias("person"), F.lit(1.0).alias("score")).distinct()
    while True:
        for _ in range(steps):
            before = scores
            received = links.join(scores, "person", "left").groupBy("friend").agg(F.sum(F.col("share") * F.coalesce("score", F.lit(1.0))).alias("received"))
            scores = received.select(F.col("friend").alias("person"), (F.col("received") + 1).alias("score"))
        compared = reliable_checkpoint(scores.join(before.withColumnRenamed("score", "earlier"), "person"))
        scores = compared.select("person", "score")
        grown = compared.agg(F.max((F.col("score") - F.col("earlier")) / F.col("score"))).first()[0]
        if grown is None or grown * damping / (1 - damping) <= tolerance / 2:
            break
    people = named.select("person").union(named.select("friend")).distinct()
    all_scores = people.join(scores, "person", "left").select("person", F.coalesce("score", F.lit(1.0)).alias("score"))
    return all_scores.select("person", (F.col("score") / all_scores.agg(F.sum("score")).scalar()).alias("influence"))
