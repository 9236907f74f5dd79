"""Vectors that point almost the same way, by an inverted-list index with product-quantised residuals.

1. A bounded sample trains coarse centroids, one for each inverted list, and codebooks for slices of the residuals.
2. Every vector joins the list of its nearest centroid as a short code, with the length of its coding error.
3. Every vector looks through the lists of its ``probes`` nearest centroids. Distances to codes come from tables;
   a code is passed over only where its error can't bring the vector within reach. The rest are compared exactly.
   A link counts for both its ends, whether one of them finds it or both do.

Groups of one list hold a bounded number of members and seekers and return counts and one link for each vector.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import reliable_checkpoint

#: Numbers in the vectors of the members, and of the seekers, of one list that one task compares.
MEMBERS, SEEKERS = 4_000 * 64, 16_000 * 64
#: Numbers in the vectors that the index is trained on, and in a table of distances: 64 and 32 MB.
SAMPLE, TABLE = 1 << 24, 1 << 23


@dataclass(frozen=True)
class Settings:
    """``list_size`` vectors share a list on average; the index is trained on ``sample`` vectors for each list. Where
    that would be more than one task can hold, it is trained on fewer, then lists get longer: from 8 million vectors of
    64 dimensions on. Residuals are coded in slices of ``slice_width`` dimensions by 256 words each."""

    probes: int = 16
    list_size: int = 256
    sample: int = 32
    slice_width: int = 4


@dataclass
class Index:
    centroids: np.ndarray
    codebooks: list[np.ndarray]

    def slices(self, x: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([book.shape[1] for book in self.codebooks])[:-1]
        return np.split(x, ends, axis=1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)[None, :], 0)


def nearest(x: np.ndarray, centroids: np.ndarray, count: int = 1) -> np.ndarray:
    """The ``count`` nearest centroids of each row, nearest first. Distances are taken a slice of rows at a time."""
    rows, count, found = max(1, TABLE // len(centroids)), min(count, len(centroids)), []
    for start in range(0, len(x), rows):
        far = squared_distances(x[start : start + rows], centroids)
        few = np.argpartition(far, count - 1, axis=1)[:, :count] if count > 1 else far.argmin(1)[:, None]
        found.append(np.take_along_axis(few, np.take_along_axis(far, few, 1).argsort(1, kind="stable"), 1))
    return np.concatenate(found)


def cluster(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` centroids (fewer for fewer rows) by alternating assignment and averaging."""
    centroids = x[np.random.default_rng(0).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        owner = nearest(x, centroids)[:, 0]
        order = np.argsort(owner, kind="stable")
        used, first, counts = np.unique(owner[order], return_index=True, return_counts=True)
        centroids[used] = np.add.reduceat(x[order], first) / counts[:, None]
    return centroids


def unit(vectors) -> np.ndarray:
    x = np.stack(vectors).astype(np.float64)
    scale = np.abs(x).max(1, keepdims=True)
    x = x / scale
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def vectors_of(column: pa.Array) -> np.ndarray:
    return unit(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 0))


def fit(batches: Iterator[pa.RecordBatch], lists: int, slice_width: int) -> Iterator[pa.RecordBatch]:
    x = np.concatenate([vectors_of(b.column(0)).astype(np.float32) for b in batches if len(b)])
    centroids = cluster(x, lists)
    residuals = x - centroids[nearest(x, centroids)[:, 0]]
    parts = np.split(residuals, range(slice_width, x.shape[1], slice_width), axis=1)
    index = Index(centroids, [cluster(part[:20_000], 256) for part in parts])
    yield pa.record_batch([pa.array([pickle.dumps(index)], pa.binary())], names=["index"])


def assign(batches: Iterator[pa.RecordBatch], index, probes: int) -> Iterator[pa.RecordBatch]:
    """Each vector's nearest lists, its residual's code in the first of them, and the code's error."""
    index = pickle.loads(index.value)
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch.slice(start, 2000)
            x = vectors_of(part.column(1)).astype(np.float32)
            lists = nearest(x, index.centroids, probes).astype(np.int32)
            pieces = index.slices(x - index.centroids[lists[:, 0]])
            codes = np.stack([squared_distances(p, book).argmin(1) for p, book in zip(pieces, index.codebooks)], 1)
            errors = sum(((p - book[code]) ** 2).sum(1) for p, book, code in zip(pieces, index.codebooks, codes.T))
            yield pa.record_batch(
                [
                    part.column(0),
                    part.column(1),
                    part.column(2),
                    pa.array(list(lists), pa.list_(pa.int32())),
                    pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                    pa.array(np.sqrt(errors), pa.float32()),
                ],
                names=["id", "vector", "copies", "lists", "code", "error"],
            )


def join(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of ``a`` and ``b``; ``low`` holds the smallest member of each one's group."""
    while True:
        a, b = low[a], low[b]
        apart = a != b
        a, b = a[apart], b[apart]
        if not len(a):
            return low
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]


def compare(group: pd.DataFrame, index, similarity: float) -> pd.DataFrame:
    """Links between the members of one list and those who seek there: for each seeker their number, copies
    counted, and for everyone linked the smallest id that the links reach.

    ``lists`` holds a member's lists to seek in, and a seeker's own list. Where a member doesn't seek in the seeker's
    list, it can't find the link itself, so the link is counted for the member here.
    """
    index = pickle.loads(index.value)
    members, seekers = group[group["member"]], group[~group["member"]]
    if members.empty or seekers.empty:
        return pd.DataFrame({"id": [], "links": [], "low": []})
    known, sought = unit(members["vector"]), unit(seekers["vector"])
    known_ids, sought_ids = members["id"].to_numpy(), seekers["id"].to_numpy()
    codes = np.stack([np.frombuffer(c, np.uint8) for c in members["code"]])
    reach = (np.sqrt(2 - 2 * similarity) + members["error"].to_numpy() + 1e-3) ** 2
    pieces = index.slices(sought.astype(np.float32) - index.centroids[group["list"].iloc[0]])
    looked_in, homes = np.stack(members["lists"]), np.concatenate(seekers["lists"].to_numpy())
    copies, sought_copies = members["copies"].to_numpy(), seekers["copies"].to_numpy()
    links, returned = np.zeros(len(sought)), np.zeros(len(known))
    ids, place = np.unique(np.concatenate([sought_ids, known_ids]), return_inverse=True)
    low = np.arange(len(ids))
    for start in range(0, len(sought), 512):
        distance = np.zeros((len(sought[start : start + 512]), len(known)), np.float32)
        for piece, book, code in zip(pieces, index.codebooks, codes.T):
            distance += squared_distances(piece[start : start + 512], book)[:, code]
        a, b = np.nonzero(distance <= reach)
        a += start
        for at in range(0, len(a), 100_000):
            i, j = a[at : at + 100_000], b[at : at + 100_000]
            linked = (np.einsum("ij,ij->i", sought[i], known[j]) >= similarity) & (sought_ids[i] != known_ids[j])
            i, j = i[linked], j[linked]
            links += np.bincount(i, copies[j], len(sought))
            low = join(low, place[i], place[len(sought) + j])
            unseen = (looked_in[j] != homes[i, None]).all(1)
            returned += np.bincount(j[unseen], sought_copies[i[unseen]], len(known))
    ends = np.flatnonzero(np.bincount(low, minlength=len(ids))[low] > 1)
    return pd.concat(
        [
            pd.DataFrame({"id": sought_ids, "links": links.astype(np.int64), "low": sought_ids})[links > 0],
            pd.DataFrame({"id": known_ids, "links": returned.astype(np.int64), "low": known_ids})[returned > 0],
            pd.DataFrame({"id": ids[ends], "links": 0, "low": ids[low[ends]]}),
        ]
    )


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def linked_classes(classes: DataFrame, total: int, width: int, similarity: float, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """The links of ``total`` distinct vectors of one length: their number by id, and pairs that tie each group together."""
    sample = min(max(5_000, settings.sample * (total // settings.list_size + 1)), SAMPLE // width + 1)
    lists = max(1, min(total // settings.list_size + 1, sample // 8))
    order = F.xxhash64("id")
    # About twice the sample passes the first filter, so no task sends more than its share.
    likely = classes.where(F.abs(order / 2.0**63) <= 2 * sample / total) if 2 * sample < total else classes
    chosen = likely.orderBy(order, "id").limit(sample).select("vector")
    trained = chosen.coalesce(1).mapInArrow(partial(fit, lists=lists, slice_width=settings.slice_width), "index binary").first()
    index = classes.sparkSession.sparkContext.broadcast(bytes(trained[0]))
    placed = reliable_checkpoint(
        classes.select("id", "vector", "copies").mapInArrow(
            partial(assign, index=index, probes=settings.probes),
            "id long, vector array<float>, copies long, lists array<int>, code binary, error float",
        )
    )
    members = placed.select(F.col("lists")[0].alias("list"), F.lit(True).alias("member"), "id", "vector", "copies", "code", "error", "lists")
    seekers = placed.select(
        F.explode("lists").alias("list"), F.lit(False).alias("member"), "id", "vector",
        "copies", F.lit(None).cast("binary").alias("code"), F.lit(0).cast("float").alias("error"), F.slice("lists", 1, 1).alias("lists"),
    )
    blocks = members.groupBy("list").agg(F.ceil(F.count("*") * width / MEMBERS).alias("member_blocks")).join(
        seekers.groupBy("list").agg(F.ceil(F.count("*") * width / SEEKERS).alias("seeker_blocks")), "list"
    )
    one_of = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)))
    all_of = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    compared = reliable_checkpoint(
        members.union(seekers)
        .join(F.broadcast(blocks), "list")  # one row for each list, of which the index in memory has as many
        .withColumn("member_block", F.explode(F.when(F.col("member"), one_of("member_blocks")).otherwise(all_of("member_blocks"))))
        .withColumn("seeker_block", F.explode(F.when(F.col("member"), all_of("seeker_blocks")).otherwise(one_of("seeker_blocks"))))
        .groupBy("list", "member_block", "seeker_block")
        .applyInPandas(lambda group: compare(group, index, similarity), "id long, links long, low long")
    )
    return compared.groupBy("id").agg(F.sum("links").alias("links")), compared.select(F.col("id").alias("a"), F.col("low").alias("b"))


def similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    similarity: float = 0.95,
    settings: Settings = Settings(),
) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``similarity``.

    Args:
        vectors: one row for each id (long); further columns are ignored.

    Returns:
        One row for each row of ``vectors``: the id, ``n_links`` (other vectors linked directly, copies
        included), ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (whether
        that is its own). Vectors without a direction or an id link with nothing and are kept; vectors link with those
        of their own length only. Repeats of a row count as copies of it.

    Every link reported is exact. A link is missed only if its two ends are far apart among the centroids, beyond
    ``settings.probes`` lists.
    """
    vector = F.when(F.col(id_column).isNotNull(), F.col(vector_column))
    source = vectors.select(F.col(id_column).alias("id"), vector.alias("vector"))
    directed = source.where(usable(F.col("vector")))
    classes = reliable_checkpoint(
        directed.groupBy("vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .select(F.col("first_id").alias("id"), "vector", "copies", F.size("vector").alias("width"))
    )
    sizes = classes.groupBy("width").count().collect()
    if not sizes:
        return source.select(
            F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    # Vectors of each length have an index of their own; an id stands for one vector of one length.
    found = [linked_classes(classes.where(F.col("width") == r.width), r["count"], r.width, similarity, settings) for r in sizes]
    links, pairs = (reduce(DataFrame.union, tables) for tables in zip(*found))
    links = links.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(pairs)
    found = (
        classes.join(links, "id", "left")
        .join(reached, "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return source.join(found, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
