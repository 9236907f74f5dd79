"""Documents with identical texts, found without sorting or joining whole texts.

A text is cut into chunks at places that its content defines. Each distinct chunk gets an identifier, and a
text becomes its recipe: the ordered identifiers of its chunks. Texts are equal exactly when recipes are, and a
recipe of a long document is a few numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

#: A chunk ends at the first line or sentence end after 512 characters, at 8,192 characters or with the text.
CHUNK = r"(?s).{512,8191}?(?:[\n.!?]|\z)|.{1,8192}"


def identical_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose texts are the same, character by character; the largest id of a group stays.

    Args:
        docs: one row for each document; further columns are ignored. A null text counts as empty.

    Returns:
        One row for each row of ``docs``: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Repeats
        of a row count in ``group_size`` and are kept or not together. A row without an id is kept only if no row
        of its group has one.

    Chunks are looked up by SHA-256. The dictionary keeps the chunks' texts beside it, and the job stops if two
    different ones ever share a digest, so an identifier always stands for one text.
    """
    text = F.coalesce(text_column, F.lit(""))
    chunks = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("version"),  # tells apart texts that share an id or have none
        F.sha2(text, 256).alias("text_sha256"),
        F.posexplode(F.when(text == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)))).alias("place", "chunk"),
    ).withColumn("digest", F.unhex(F.sha2("chunk", 256)))
    texts = chunks.select("digest", "chunk").distinct().groupBy("digest").agg(F.count("*").alias("texts"))
    dictionary = reliable_checkpoint(
        texts.select(
            "digest",
            F.when(F.col("texts") == 1, F.monotonically_increasing_id())
            .otherwise(F.raise_error(F.lit("two different chunks share one SHA-256 digest")).cast("long"))
            .alias("chunk_id"),
        )
    )
    recipes = reliable_checkpoint(
        chunks.select("id", "version", "place", "digest", F.when(F.col("place") == 0, F.col("text_sha256")).alias("text_sha256"))
        .join(dictionary, "digest")
        .groupBy("id", "version")
        .agg(
            F.array_sort(F.collect_set(F.struct("place", "chunk_id"))).alias("parts"),
            F.max("text_sha256").alias("text_sha256"),
            F.count("text_sha256").alias("rows"),
        )
        .select("id", "text_sha256", "rows", F.col("parts.chunk_id").alias("recipe"))
    )
    groups = recipes.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.sum("rows").alias("group_size"))
    kept = F.col("id").eqNullSafe(F.col("keep_id"))
    found = recipes.join(groups, "recipe").withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return found.select(F.col("id").alias(id_column), "keep_id", "group_size", kept.alias("kept"), "text_sha256")
