"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are trained by alternating assignment and averaging, in whole numbers, so every run gives the same codes.
Assignment walks two trees at once. One holds a block of vector parts, the other the codebook's entries; their nodes
are boxes with the sum of what is in them.

1. A pair of nodes is dropped where even the least distance between the two boxes is too far for any part in it.
2. A node of parts for which a single entry is left joins it whole, by the node's cached sum.
3. Parts in leaves with several entries left are compared with those one by one.

The trees of the parts are built once and stored; only sums travel between rounds, as many as codebooks have numbers.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

#: Vectors of one tree, and parts that a leaf holds at least.
BLOCK, LEAF = 4096, 16


@dataclass
class Tree:
    """A balanced tree over rows of whole numbers: node ``i`` of level ``l`` holds the sorted rows from
    ``i * n >> l`` to ``(i + 1) * n >> l``. ``low``, ``high`` and ``total`` have an array for each level."""

    rows: np.ndarray
    order: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]

    @classmethod
    def over(cls, rows: np.ndarray, leaf: int) -> Tree:
        n, order, low, high, total = len(rows), np.arange(len(rows), dtype=np.int32), [], [], []
        for level in range(max(1, (n // leaf).bit_length())):
            edges = edges_of(n, level)
            if level:  # halve each node of the level above across its widest side
                node = np.repeat(np.arange(1 << level - 1), np.diff(edges_of(n, level - 1)))
                side = (high[-1] - low[-1]).argmax(1)[node]
                order = order[np.lexsort((rows[order, side], node))]
            for found, join in ((low, np.minimum), (high, np.maximum), (total, np.add)):
                found.append(join.reduceat(rows[order], edges[:-1]))
        return cls(rows[order], order, low, high, total)

    @property
    def depth(self) -> int:
        return len(self.low) - 1


def edges_of(n: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * n >> level


def squares(x: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=-1)


def near_pairs(parts: Tree, level: int, node: np.ndarray, entries: Tree, depth: int, other: np.ndarray) -> np.ndarray:
    """Which pairs of a node of parts and a node of entries may hold a part and its nearest entry."""
    low, high = parts.low[level][node], parts.high[level][node]
    other_low, other_high = entries.low[depth][other], entries.high[depth][other]
    least = squares(np.maximum(np.maximum(low - other_high, other_low - high), 0))
    most = squares(np.maximum(high - other_low, other_high - low))
    bound = np.full(1 << level, np.iinfo(np.int64).max)
    np.minimum.at(bound, node, most)
    kept = least <= bound[node]
    if depth < entries.depth:
        return kept
    # Single entries: the one with the least bound beats others that are farther, or as far and later, in all corners.
    ranked = np.lexsort((most, node))
    first = ranked[np.unique(node[ranked], return_index=True)[1]]
    favourite = np.zeros(1 << level, np.int64)
    favourite[node[first]] = other[first]
    best = favourite[node]
    a, b = entries.rows[best], entries.rows[other]
    ahead = np.maximum((low - a) ** 2 - (low - b) ** 2, (high - a) ** 2 - (high - b) ** 2).sum(axis=1)
    return kept & ((best == other) | (ahead > 0) | ((ahead == 0) & (entries.order[best] > entries.order[other])))


def nearest(parts: Tree, codebook: np.ndarray) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the first: whole nodes as ``(level, nodes, entries)``, then single
    parts and their entries."""
    size = len(codebook)
    # Repeats of the last entry fill the tree; they are never nearer than the entry itself.
    entries = Tree.over(np.concatenate([codebook, codebook[-1:].repeat((1 << (size - 1).bit_length()) - size, axis=0)]), 1)
    level = depth = 0
    node = other = np.zeros(1, np.int64)
    whole = []
    while len(node):
        kept = near_pairs(parts, level, node, entries, depth, other)
        node, other = node[kept], other[kept]
        if depth == entries.depth:
            alone = np.bincount(node, minlength=1 << level)[node] == 1
            whole.append((level, node[alone], entries.order[other[alone]]))
            node, other = node[~alone], other[~alone]
            if level == parts.depth:
                break
        if level < parts.depth:
            level, node, other = level + 1, np.concatenate([2 * node, 2 * node + 1]), np.concatenate([other, other])
        if depth < entries.depth:
            depth, node, other = depth + 1, np.concatenate([node, node]), np.concatenate([2 * other, 2 * other + 1])
    open_pairs = np.zeros((1 << parts.depth, len(entries.rows)), bool)
    open_pairs[node, entries.order[other]] = True
    leaf = np.repeat(np.arange(1 << parts.depth), np.diff(edges_of(len(parts.rows), parts.depth)))
    best, owner = np.full(len(leaf), np.iinfo(np.int64).max), np.zeros(len(leaf), np.int64)
    for entry in range(size):
        at = np.flatnonzero(open_pairs[leaf, entry])
        distance = squares(parts.rows[at] - codebook[entry])
        closer = distance < best[at]
        best[at[closer]], owner[at[closer]] = distance[closer], entry
    single = np.flatnonzero(open_pairs.any(axis=1)[leaf])
    return whole, single, owner[single]


def whole_numbers(vectors: list, scale: int, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, zeros added so that they can be cut into equal parts."""
    x = np.floor(np.array(vectors, np.float64).reshape(len(vectors), -1) * scale).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts if x.shape[1] else parts)))


def plant(batches: Iterator[pa.RecordBatch], scale: int, parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each block of vectors of one length: their ids and labels, and a tree for each part."""
    for batch in batches:
        lengths = np.array([len(v) for v in batch.column(2)], np.int64)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for start in range(0, len(same), BLOCK):
                block = batch.take(pa.array(same[start : start + BLOCK]))
                x = whole_numbers(block.column(2).to_pylist(), scale, parts)
                trees = pickle.dumps([Tree.over(part, LEAF) for part in np.split(x, parts, axis=1)])
                listed = [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block.column(i)) for i in (0, 1)]
                yield pa.record_batch([*listed, pa.array([length], pa.int32()), pa.array([trees], pa.binary())], names=["ids", "labels", "length", "trees"])


def add_up(batches: Iterator[pa.RecordBatch], codebooks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each length, part and entry: how many parts of this task are nearest to it, and their sum."""
    totals = {length: np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64) for length, books in codebooks.items()}
    for batch in batches:
        for length, trees in zip(batch.column(0).to_pylist(), batch.column(1)):
            for total, tree, codebook in zip(totals[length], pickle.loads(trees.as_py()), codebooks[length]):
                whole, single, owner = nearest(tree, codebook)
                for level, nodes, entries in whole:
                    np.add.at(total, entries, np.column_stack([np.diff(edges_of(len(tree.rows), level))[nodes], tree.total[level][nodes]]))
                np.add.at(total, owner, np.column_stack([np.ones(len(single), np.int64), tree.rows[single]]))
    for length, total in totals.items():
        yield pa.record_batch([pa.array(np.full(total.size, length, np.int32)), pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["length", "place", "n"])


def encode(batches: Iterator[pa.RecordBatch], codebooks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each vector's id, label, length, code and squared distance from what the code stands for."""
    for batch in batches:
        for ids, labels, length, trees in zip(*batch.columns):
            codes, error = [], np.zeros(len(ids), np.int64)
            for tree, codebook in zip(pickle.loads(trees.as_py()), codebooks[length.as_py()]):
                whole, single, owner = nearest(tree, codebook)
                found = np.zeros(len(ids), np.int64)
                found[single] = owner
                for level, nodes, entries in whole:
                    edges = edges_of(len(found), level)
                    for node, entry in zip(nodes, entries):
                        found[edges[node] : edges[node + 1]] = entry
                code = np.empty(len(ids), np.uint8)
                code[tree.order] = found
                error[tree.order] += squares(tree.rows - codebook[found])
                codes.append(code)
            text = np.stack(codes, axis=1)
            yield pa.record_batch(
                [ids.values, labels.values, pa.array(np.full(len(ids), length.as_py(), np.int32)), pa.array([c.tobytes().hex() for c in text]), pa.array(error)],
                names=["id", "label", "length", "code", "error"],
            )


def codable(vector: Column) -> Column:
    """No null and no non-finite component, nor one so large that squared distances would exceed 64 bits."""
    largest = F.lit(262_144.0) / F.sqrt(F.greatest(F.size(vector), F.lit(1)))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest)), F.lit(False))


def compress(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    scale: int = 4096,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Train codebooks on all vectors and encode every one.

    Args:
        vectors: one row for each vector; further columns are ignored. Rows whose vector is null or holds null or
            non-finite components are left out, and so are vectors with components of many thousands (see `codable`).
        scale: components are multiplied by it and rounded down.
        parts: equal consecutive parts of a vector, each with a codebook. Zeros fill up lengths that it doesn't divide.
        entries: size of a codebook, 256 at most. It starts as the parts of the vectors with the smallest ids.
        rounds: of assigning every part to its nearest entry and moving each entry to its parts' mean, rounded down.

    Returns:
        A row for each vector kept (id, label, ``length``, ``code`` of two hex digits a part, ``error``), and the
        codebooks by vector length, as arrays of part, entry and position. Vectors of different lengths have
        different codebooks. Repeated rows each count. An empty table has no codebooks.
    """
    vector = F.col(vector_column)
    kept = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.cast("array<double>").alias("vector")).where(codable(vector))
    kinds = {f.name: f.dataType.simpleString() for f in kept.schema.fields}
    trees = reliable_checkpoint(
        kept.mapInArrow(partial(plant, scale=scale, parts=parts), f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, length int, trees binary")
    )
    codebooks = {}
    for row in trees.select("length").distinct().collect():
        first = kept.where(F.size("vector") == row.length).orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
        start = whole_numbers([r.vector for r in first], scale, parts)
        codebooks[row.length] = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds if codebooks else 0):
        added = trees.select("length", "trees").mapInArrow(partial(add_up, codebooks=codebooks), "length int, place long, n long")
        totals = {length: np.zeros(books.shape[0] * books.shape[1] * (books.shape[2] + 1), np.int64) for length, books in codebooks.items()}
        for row in added.groupBy("length", "place").agg(F.sum("n").alias("n")).collect():  # as many rows as codebooks have numbers
            totals[row.length][row.place] = row.n
        for length, books in codebooks.items():
            total = totals[length].reshape(*books.shape[:2], -1)
            counts = total[:, :, :1]
            codebooks[length] = np.where(counts > 0, total[:, :, 1:] // np.maximum(counts, 1), books)
    coded = trees.mapInArrow(partial(encode, codebooks=codebooks), f"id {kinds['id']}, label {kinds['label']}, length int, code string, error long")
    return coded.withColumnsRenamed({"id": id_column, "label": label_column}), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers of a set of codebooks, by part, entry and position, joined by commas."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
