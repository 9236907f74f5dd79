"""Social and registry jobs: friend lists, family trees, the factory registry and the JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import feed, graph, ingest
from quarry.plans.ingest import (
    CLASSIFY_REGISTRY_RECORDS_SQL,
    INGEST_FAMILY_EDGES_SQL,
    INGEST_FEED_SQL,
    INGEST_FRIEND_LISTS_SQL,
    lines_of,
)
from quarry.sources import sinks


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.friend_edges(ingest.parse_friend_lists(lines_of(spark, tables_dir, "friend_lines")))


def family_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.accepted(ingest.parse_family(lines_of(spark, tables_dir, "family_lines")), "child", "parent")


def friend_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every named friend, everyone naming them (one entry per edge)."""
    return graph.friend_followers(friend_edges(spark, tables_dir))


def common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of people, the friends both name."""
    return graph.common_friends(friend_edges(spark, tables_dir))


def grandchild_grandparent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grandchild and grandparent pairs of the family edges."""
    return graph.grandparents(family_edges(spark, tables_dir))


def ancestors_all_generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ancestor of every person with the shortest generation distance."""
    return graph.ancestors(family_edges(spark, tables_dir))


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.accepted(ingest.parse_registry(lines_of(spark, tables_dir, "registry_lines")), "kind", "id", "name")


def factory_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factories joined to addresses on the address id (exact text), many-to-many.

    Adaptive execution picks the join strategy at run time from the measured size of the address side,
    so a small address table is broadcast and a large one is joined by shuffle, with skewed ids split.
    """
    rec = registry(spark, tables_dir)
    factories = rec.where(F.col("kind") == "factory").select(F.col("name").alias("factoryname"), F.col("id").alias("_fid"))
    addresses = rec.where(F.col("kind") == "address").select(F.col("id").alias("_aid"), F.col("name").alias("addressname"))
    return factories.join(addresses, F.col("_fid") == F.col("_aid")).select("factoryname", "addressname")


def registry_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factory rows whose address id has no address, and address rows that no factory uses, as written."""
    rec = registry(spark, tables_dir)
    factories, addresses = (rec.where(F.col("kind") == kind) for kind in ("factory", "address"))
    return factories.join(addresses.select("id"), "id", "left_anti").unionByName(
        addresses.join(factories.select("id"), "id", "left_anti")
    ).select("kind", "id", "name")


def friend_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each person, those they do not name who share the most friends with them, ties included."""
    return graph.recommendations(friend_edges(spark, tables_dir))


def friend_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person's influence, by who names them and how influential those people are."""
    return graph.influence(friend_edges(spark, tables_dir))


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.accepted(ingest.parse_feed(lines_of(spark, tables_dir, "feed_lines")), *ingest.FEED_COLUMNS)


def posts_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user id: the profile name and the number of posts."""
    return feed.posts_per_user(feed_records(spark, tables_dir))


def user_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users ranked by posts, with explicit positions."""
    return feed.user_leaderboard(posts_per_user(spark, tables_dir))


def monthly_user_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users of each calendar month ranked by posts."""
    return feed.monthly_leaderboard(feed_records(spark, tables_dir))


def trending_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words on the rise in each day's posts, compared with the week before."""
    return feed.trending_words(feed_records(spark, tables_dir), k)


def run_grandchild_grandparent(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write ``grandchild TAB grandparent`` text under a header line, replacing earlier output."""
    sinks.write_with_header(grandchild_grandparent(spark, tables_dir), out)


def run_factory_addresses(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write ``factoryname TAB addressname`` text under a header line, replacing earlier output."""
    sinks.write_with_header(factory_addresses(spark, tables_dir), out)


def run_classify_registry(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write ``out/table=factory``, ``out/table=address`` and the malformed lines to ``out/table=quarantine``.

    One pass over the registry lines: the writer routes every row by its ``table`` column. Header lines
    and lines of other files are left out.
    """
    parsed = ingest.parse_registry(lines_of(spark, tables_dir, "registry_lines"))
    ok = F.col("reason").isNull()
    routed = parsed.where(ok | (F.col("reason") != ingest.SKIP_HEADER)).select(
        F.when(ok, F.col("kind")).otherwise(F.lit("quarantine")).alias("table"),
        "path",
        "id",
        "name",
        F.when(~ok, F.col("line")).alias("line"),
        "reason",
    )
    routed.write.mode("overwrite").partitionBy("table").parquet(out)


def run_ingest_feed(spark: SparkSession, tables_dir: str, out: str) -> int:
    """Write ``out/table=profile`` and ``out/table=post``; return the number of dropped lines.

    Dropped lines (junk, arrays, ``null``, truncated JSON, blank lines) are not written; a second scan of
    the lines, a plain count, reports how many there were.
    """
    parsed = ingest.parse_feed(lines_of(spark, tables_dir, "feed_lines"))
    kept = ingest.accepted(parsed, *ingest.FEED_COLUMNS)
    kept.withColumn("table", F.col("kind")).write.mode("overwrite").partitionBy("table").parquet(out)
    return parsed.where(F.col("reason").isNotNull()).count()


FRIEND_FOLLOWERS_SQL = f"""
SELECT friend, list(person ORDER BY person) AS people FROM ({INGEST_FRIEND_LISTS_SQL}) GROUP BY friend
"""

COMMON_FRIENDS_SQL = f"""
WITH e AS (SELECT DISTINCT person, friend FROM ({INGEST_FRIEND_LISTS_SQL}))
SELECT x.person AS a, y.person AS b, list(x.friend ORDER BY x.friend) AS friends, CAST(count(*) AS INTEGER) AS n
FROM e x JOIN e y ON x.friend = y.friend AND x.person < y.person
GROUP BY x.person, y.person
"""

REGISTRY_UNMATCHED_SQL = f"""
WITH r AS ({CLASSIFY_REGISTRY_RECORDS_SQL})
SELECT kind, id, name FROM r WHERE id NOT IN (SELECT id FROM r other WHERE other.kind <> r.kind)
"""

FRIEND_RECOMMENDATIONS_SQL = f"""
WITH e AS (SELECT DISTINCT person, friend FROM ({INGEST_FRIEND_LISTS_SQL})),
pairs AS (SELECT x.person, y.person AS candidate, count(*) AS shared FROM e x JOIN e y USING (friend)
          WHERE x.person <> y.person GROUP BY ALL)
SELECT person, candidate, shared FROM pairs WHERE (person, candidate) NOT IN (SELECT (person, friend) FROM e)
QUALIFY shared = max(shared) OVER (PARTITION BY person)
"""

GRANDCHILD_GRANDPARENT_SQL = f"""
WITH e AS ({INGEST_FAMILY_EDGES_SQL})
SELECT e1.child AS grandchild, e2.parent AS grandparent FROM e e1 JOIN e e2 ON e1.parent = e2.child
"""

ANCESTORS_ALL_GENERATIONS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT child, parent FROM ({INGEST_FAMILY_EDGES_SQL})),
walk(person, ancestor, generations) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT w.person, e.parent, w.generations + 1 FROM walk w JOIN e ON e.child = w.ancestor
  WHERE w.generations < 64)
SELECT person, ancestor, CAST(min(generations) AS INTEGER) AS generations FROM walk GROUP BY person, ancestor
"""

FACTORY_ADDRESSES_SQL = f"""
WITH r AS ({CLASSIFY_REGISTRY_RECORDS_SQL})
SELECT f.name AS factoryname, a.name AS addressname
FROM r f JOIN r a ON f.kind = 'factory' AND a.kind = 'address' AND f.id = a.id
"""

POSTS_PER_USER_SQL = f"""
WITH r AS ({INGEST_FEED_SQL}),
p AS (SELECT user_id, count(*) AS n FROM r WHERE kind = 'post' AND user_id IS NOT NULL AND user_id <> ''
      GROUP BY user_id),
u AS (SELECT id AS user_id, max(name) AS name FROM r WHERE kind = 'profile' AND id IS NOT NULL GROUP BY id)
SELECT coalesce(u.user_id, p.user_id) AS user_id, coalesce(u.name, '') AS name, coalesce(p.n, 0) AS n_posts
FROM u FULL OUTER JOIN p ON u.user_id = p.user_id
"""

USER_LEADERBOARD_SQL = f"""
SELECT row_number() OVER (ORDER BY n_posts DESC, name, user_id) AS position, user_id, name, n_posts
FROM ({POSTS_PER_USER_SQL})
"""

MONTHLY_USER_LEADERBOARD_SQL = f"""
WITH p AS (
  SELECT user_id, CASE WHEN regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                        AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN substr(created_at, 1, 7) END AS month
  FROM ({INGEST_FEED_SQL}) WHERE kind = 'post' AND user_id <> ''),
c AS (SELECT month, user_id, count(*) AS n_posts FROM p GROUP BY month, user_id)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY c.n_posts DESC, name, user_id) AS position, user_id, name, c.n_posts
FROM c JOIN ({POSTS_PER_USER_SQL}) u USING (user_id)
"""

TRENDING_WORDS_SQL = f"""
WITH p AS (
  SELECT user_id, text, CASE WHEN regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                             THEN CAST(try_strptime(created_at, '%Y-%m-%d %H:%M:%S') AS DATE) END AS day
  FROM ({INGEST_FEED_SQL}) WHERE kind = 'post' AND user_id <> ''),
w AS (SELECT day, user_id, unnest(regexp_split_to_array(text, '[ \\t\\r\\n\\f\\v]+')) AS word FROM p WHERE day IS NOT NULL),
u AS (SELECT day, word, count(DISTINCT user_id) AS users FROM w WHERE word <> '' GROUP BY day, word),
b AS (SELECT a.day, a.word, a.users, CAST(coalesce(sum(e.users), 0) AS BIGINT) AS users_before
      FROM u a LEFT JOIN u e ON e.word = a.word AND e.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY a.day, a.word, a.users)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * users - users_before DESC, word) AS INTEGER) AS rank,
       word, users, users_before
FROM b WHERE 7 * users > users_before
QUALIFY rank <= 10
"""
