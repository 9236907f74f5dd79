"""A text classifier: logistic regression on hashed word n-grams, trained with follow-the-regularised-leader
updates and scored as a sparse dot product."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quarry.llm.shingles import GOLDEN, mixed

WORD = re.compile(r"\w+|[^\w\s]+")
#: Stands for a word that one of its two predecessors repeats, whatever the word is.
REPEAT = mixed(np.array([7], np.uint64))


@dataclass(frozen=True)
class Training:
    """Settings of the classifier.

    ``sample`` bounds the labelled rows it learns from, so training is one small task at any input size.
    ``rate``, ``beta``, ``l1`` and ``l2`` are those of the per-coordinate update. N-grams are hashed to
    ``2**bits`` weights and weigh ``gain`` together, so that long and short texts score alike.
    """

    sample: int = 10_000
    bits: int = 18
    gain: float = 20.0
    rate: float = 0.5
    beta: float = 1.0
    l1: float = 1e-3
    l2: float = 1e-3


def features(text: str | None, bits: int) -> np.ndarray:
    """Weight indexes of a text's words, word pairs and repeats; none for a text without words."""
    words = WORD.findall(text or "")
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = mixed(single[:-1] * GOLDEN + single[1:])
    repeats = np.full((single[1:] == single[:-1]).sum() + (single[2:] == single[:-2]).sum(), REPEAT, np.uint64)
    return (np.concatenate([single, pairs, repeats]) >> np.uint64(64 - bits)).astype(np.int64)


def learn(batches: Iterator[pa.RecordBatch], s: Training) -> Iterator[pa.RecordBatch]:
    """One pass over ``(text, label)`` rows; returns the weights, the last of which is the bias."""
    size = (1 << s.bits) + 1
    gradients, squares = np.zeros(size), np.zeros(size)

    def weights(at) -> np.ndarray:
        z = gradients[at]
        return np.where(np.abs(z) <= s.l1, 0.0, -(z - np.sign(z) * s.l1) / ((s.beta + np.sqrt(squares[at])) / s.rate + s.l2))

    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = features(text, s.bits)
            at, counts = np.unique(found, return_counts=True)
            at, x = np.append(at, size - 1), np.append(counts * (s.gain / max(1, len(found))), 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            gradients[at] += g - (np.sqrt(squares[at] + g * g) - np.sqrt(squares[at])) / s.rate * w
            squares[at] += g * g
    yield pa.record_batch([pa.array([weights(slice(None)).tobytes()], pa.binary())], names=["weights"])


def train(docs: DataFrame, labels: DataFrame, settings: Training = Training()) -> bytes:
    """Learn weights from labelled documents.

    Args:
        docs: ``doc_id`` and ``text``; further columns are never read.
        labels: ``doc_id`` and ``label`` (0 or 1); rows with a null label are skipped. Of more rows than
            ``settings.sample``, those with the smallest hashed id are used.

    Returns:
        The weights as bytes of doubles; without any labelled row all are 0 and every score is 0.5.
    """
    chosen = (
        labels.where("label is not null")
        .select("doc_id", F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(settings.sample)
    )
    # At most `sample` ids, so every task can hold them.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id").select("text", "label")
    learned = ordered.mapInArrow(partial(learn, s=settings), "weights binary").first()
    return bytes(learned[0]) if learned else np.zeros((1 << settings.bits) + 1).tobytes()


def score(docs: DataFrame, text: Column, weights: bytes, settings: Training = Training()) -> Column:
    """The chance, from 0 to 1, that ``text`` has label 1. A null or empty text is scored by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        w = np.frombuffer(shared.value)
        sums = []
        for t in texts.to_pylist():
            found = features(t, settings.bits)
            sums.append(w[-1] + w[found].sum() * (settings.gain / max(1, len(found))))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -35, 35))))

    return scores(text)
