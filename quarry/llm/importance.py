"""Resample documents towards a target: those that read like the target's texts are likelier to be drawn.

1. Each text's word n-grams are hashed into buckets. How often a document hits each bucket is kept as bit planes:
   plane ``b`` has one bit for each bucket, set where bit ``b`` of the bucket's count is set.
2. Bucket totals over all documents and over the target's texts give each bucket a gain, the logarithm of how much
   likelier the target hits it. Gains are whole numbers, cut into bit planes as well, positive and negative apart.
3. A document's sum of gains is a sum of powers of two, each times the number of bits that a count plane and a gain
   plane share. No count is ever multiplied, and the sum is exact.
4. Seeded Gumbel noise is added to the mean gain. The highest scores are a draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import positions
from quarry.session import work_dir

#: Turns A to Z into lower case, and what is ASCII but no letter or digit into a space. Bytes of other characters stay.
WORD_BYTES = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else ord(" ") for c in range(256))
#: Features of the documents whose counts are laid out side by side.
ROWS = 128


def buckets_of(text: str | None, size: int, longest: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    runs = (b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1))
    return len(words), np.fromiter(map(crc32, chain(words, runs)), np.uint32) % size


def hash_features(batches: Iterator[pa.RecordBatch], size: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Each document's id, number of words and buckets, repeats included."""
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            found = [buckets_of(text.as_py(), size, longest) for text in part.column(1)]
            columns = [part.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([b.tobytes() for _, b in found], pa.binary())]
            yield pa.record_batch(columns, names=["id", "n_words", "buckets"])


def bucket_totals(features: DataFrame, size: int) -> np.ndarray:
    """How often all documents hit each bucket. Each task adds up its own first, so ``size`` numbers arrive here."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_py(), np.uint32), minlength=size)
        hit = np.flatnonzero(total)
        yield pa.record_batch([pa.array(hit), pa.array(total[hit])], names=["bucket", "n"])

    total = np.zeros(size, np.int64)
    for row in features.select("buckets").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target hits a bucket, rounded down; add-one smoothed."""
    size, total, sought = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [floor(1000 * log((t + 1.0) * (total + size) / ((s + 1.0) * (sought + size)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64
    )


def planes_of(values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bit planes of rows of non-negative numbers: the bit's place, the rows that have it, and their planes as 64-bit words."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))  # most counts fit into a byte
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 64)))
    largest = values.max(axis=1)
    for place in range(int(largest.max(initial=0)).bit_length()):
        rows = np.flatnonzero(largest >> place)
        yield place, rows, np.packbits(values[rows] >> place & 1, axis=1).view(np.uint64)


def gain_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """For each row of bucket counts, the sum of gains over all hits, from shared bits alone."""
    signed = [(sign, place, plane[0]) for sign in (1, -1) for place, _, plane in planes_of(np.maximum(sign * gains, 0)[None, :])]
    total = np.zeros(len(counts), np.int64)
    for place, rows, plane in planes_of(counts):
        for sign, gain_place, gain_plane in signed:
            total[rows] += sign * (np.bitwise_count(plane & gain_plane).sum(axis=1, dtype=np.int64) << (place + gain_place))
    return total


def noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a standard Gumbel variate that the seed and the id fix, rounded down."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 4294967296)))


def weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray, seed: int) -> Iterator[pa.RecordBatch]:
    size = len(gains)
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            found = [np.frombuffer(b.as_py(), np.uint32) for b in part.column(2)]
            features = np.array([len(b) for b in found])
            cells = np.concatenate([b + np.int64(i * size) for i, b in enumerate(found)])
            counts = np.bincount(cells, minlength=len(found) * size).reshape(len(found), size)
            weights = np.where(features > 0, gain_sums(counts, gains) // np.maximum(features, 1), 0)
            scores = weights + np.array([noise(seed, i) for i in part.column(0).to_pylist()])
            yield pa.record_batch(
                [part.column(0), part.column(1), pa.array(features), pa.array(weights), pa.array(scores)],
                names=["id", "n_words", "n_features", "weight", "score"],
            )


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw documents whose words are distributed like those of the target's texts.

    Args:
        docs: one row for each document; further columns are ignored. Repeats of a row are drawn singly.
        target: texts in the column ``text_column``, of any number.
        longest: features are all runs of 1 to so many words. Words are runs of letters, digits and characters beyond
            ASCII, with A to Z in lower case.
        percent: share to draw of the documents of at least ``least_words`` words, rounded down.
        seed: another one draws other documents; the same one always draws the same.

    Returns:
        One row for each row of ``docs``: the id, ``n_features``, ``weight`` (mean gain in thousandths, 0 without
        features), ``score`` and ``rank`` among the drawn, from 1, ties to the smaller id; null if not drawn. Null and
        empty texts have no words. Documents without an id are weighed, and come last among equal scores.
    """
    spark = docs.sparkSession
    hashed = partial(hash_features, size=buckets, longest=longest)
    schema = "id long, n_words long, buckets binary"
    folder = work_dir(spark, "importance")
    docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(hashed, schema).write.parquet(folder)
    features = spark.read.parquet(folder)
    sought = target.select(F.lit(None).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(hashed, schema)
    gains = bucket_gains(bucket_totals(features, buckets), bucket_totals(sought, buckets))
    weighed = features.mapInArrow(
        partial(weigh, gains=gains, seed=seed), "id long, n_words long, n_features long, weight long, score long"
    )
    path = f"{folder}-weighed"
    weighed.write.parquet(path)
    weighed = spark.read.parquet(path)

    eligible = F.col("n_words") >= least_words
    # One row for each score, of which there are some ten thousand whatever the number of documents.
    by_score = weighed.where(eligible).groupBy("score").count().orderBy(F.desc("score")).collect()
    drawn = percent * sum(r["count"] for r in by_score) // 100
    lowest, above = None, 0
    for row in by_score:
        if above >= drawn:
            break
        lowest, above = row.score, above + row["count"]
    reached = F.coalesce(eligible & (F.col("score") >= lowest), F.lit(False)) if lowest is not None else F.lit(False)
    ranked = positions(weighed.where(reached), [F.desc("score"), F.asc_nulls_last("id")], name="rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    rest = weighed.where(~reached).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).unionByName(rest).select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
