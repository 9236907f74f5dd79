"""Feed operators over parsed profiles and posts: posts per user and the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parse import REPORT_TIME, strict_timestamp
from quarry.operators.ordering import positions


def post_counts(posts: DataFrame) -> DataFrame:
    """``(user_id, n_posts)`` for posts with a non-empty author."""
    return (
        posts.where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .groupBy("user_id")
        .agg(F.count("*").alias("n_posts"))
    )


def profile_names(profiles: DataFrame) -> DataFrame:
    """``(user_id, name)``: the largest non-null name per profile id (null when the id has none)."""
    return profiles.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("user_id")).agg(F.max("name").alias("name"))


def posts_per_user(parsed: DataFrame) -> DataFrame:
    """``(user_id, name, n_posts)`` for every profile id and every post author.

    One aggregation does it: every post is keyed by its author and every profile by its id, and each
    group counts its posts and keeps the largest profile name. Users without posts get 0 and authors
    without a profile get the name ``''``. The feed is parsed once and there is no join.
    """
    is_post = (F.col("kind") == "post") & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    is_profile = (F.col("kind") == "profile") & F.col("id").isNotNull()
    key = F.when(is_post, F.col("user_id")).when(is_profile, F.col("id"))
    return (
        parsed.select(key.alias("user_id"), is_post.alias("_post"), F.when(is_profile, F.col("name")).alias("_name"))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("_name").alias("name"), F.count_if("_post").alias("n_posts"))
        .select("user_id", F.coalesce("name", F.lit("")).alias("name"), F.col("n_posts").cast("bigint"))
    )


def user_leaderboard(counts: DataFrame) -> DataFrame:
    """Users numbered 1..n by posts descending, then name and user id ascending."""
    order = [F.col("n_posts").desc(), F.col("name").asc(), F.col("user_id").asc()]
    return positions(counts, order).select("position", "user_id", "name", "n_posts")


def monthly_leaderboard(parsed: DataFrame) -> DataFrame:
    """``(month, position, user_id, name, n_posts)``: the users of each month, ordered as in :func:`user_leaderboard`.

    The month is the ``yyyy-MM`` of the time as written. Posts without a readable time share the month null.
    """
    readable = strict_timestamp(F.col("created_at"), *REPORT_TIME).isNotNull()
    month = F.when(readable, F.substring("created_at", 1, 7)).otherwise("").alias("month")
    posts = parsed.where("kind = 'post' and user_id <> ''").groupBy(month, "user_id").agg(F.count("*").alias("n_posts"))
    named = posts.join(profile_names(parsed.where("kind = 'profile'")), "user_id", "left").fillna("", ["name"])
    ranked = positions(named, [F.col("n_posts").desc(), F.col("name").asc(), F.col("user_id").asc()], keys=["month"])
    return ranked.select(F.nullif("month", F.lit("")).alias("month"), "position", "user_id", "name", "n_posts")


def trending_words(parsed: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, word, users, users_before)``: the ``k`` words of each day that rise most against the week before.

    ``users`` counts the authors who use the word that day, ``users_before`` adds up those of the seven days before. A
    word rises by ``7 * users - users_before``; only words that rise are listed, ties by word.
    """
    day = F.to_date(strict_timestamp(F.col("created_at"), *REPORT_TIME)).alias("day")
    posts = parsed.where("kind = 'post' and user_id <> ''").select(day, "user_id", "text").where("day is not null")
    said = posts.select("day", "user_id", F.explode(F.split("text", r"[ \t\r\n\f\x0B]+")).alias("word")).where("word <> ''")
    users = said.groupBy("day", "word").agg(F.count_distinct("user_id").alias("users"))
    week_before = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    compared = users.withColumn("users_before", F.coalesce(F.sum("users").over(week_before), F.lit(0)))
    rise = 7 * F.col("users") - F.col("users_before")
    place = F.row_number().over(Window.partitionBy("day").orderBy(rise.desc(), F.col("word").asc()))
    ranked = compared.where(rise > 0).withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "word", "users", "users_before")
