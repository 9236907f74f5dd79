"""Documents that share most of their word n-grams: a similarity self-join by min-hash banding.

1. Documents with the same set of n-grams become one class, so copies cost one row from here on.
2. Classes that share a band of min-hashes are candidates. They are strung together through the smallest id of
   each bucket, never as pairs, and the connected candidates form clusters.
3. Pairs are compared on their full n-gram sets, those of a small cluster all at once. In a large cluster most documents
   share no band, so it is taken apart: a document's home is the smallest id within two steps from band to band, and only
   documents of one home, or of two homes that meet in a band, come together. Groups that are still large are cut into
   blocks, and each pair of blocks is compared by itself. Groups return counts and one link for each document, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from quarry.llm.components import connected_components
from quarry.llm.shingles import shingles, signatures
from quarry.session import reliable_checkpoint

#: Texts, and n-grams in them, of one side of a comparison.
BLOCK, BLOCK_GRAMS = 500, 1 << 20
#: N-grams compared at once.
COLUMNS = 4096


def bands_for(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """The banding ``(bands, rows)`` with the most rows a band that still reaches the target recall.

    Two sets of similarity ``s`` share a band of ``r`` min-hashes with probability ``s**r``, and at least one of
    ``b`` bands with ``1 - (1 - s**r)**b``. More rows mean fewer false candidates.
    """
    for rows in range(hashes, 0, -1):
        if 1 - (1 - similarity**rows) ** (hashes // rows) >= recall:
            return hashes // rows, rows
    raise ValueError(f"{hashes} hashes cannot reach recall {recall} at similarity {similarity}")


def band_hashes(signature: np.ndarray, bands: int, rows: int) -> list[int]:
    return [xxh3_64_intdigest(signature[b * rows : (b + 1) * rows].tobytes(), b) - 2**63 for b in range(bands)]


def sign(batches: Iterator[pa.RecordBatch], n: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    """Each document's n-gram set as a fingerprint and one hash for each band; null without words."""
    for batch in batches:
        for start in range(0, len(batch), 200):
            part = batch.slice(start, 200)
            sets = [shingles(text, n) for text in part.column(1).to_pylist()]
            full = [s for s in sets if len(s)]
            hashes = iter(signatures(full, bands * rows) if full else ())
            signed = [band_hashes(next(hashes), bands, rows) if len(s) else None for s in sets]
            prints = [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.record_batch(
                [part.column(0), pa.array(prints, pa.binary()), pa.array(signed, pa.list_(pa.int64())), pa.array([len(s) for s in sets], pa.int64())],
                names=["id", "fingerprint", "bands", "grams"],
            )


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets share, as exact counts."""
    size = len(sets)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(size), [len(s) for s in sets])
    shared = uses[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((size, size), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        present = np.zeros((size, COLUMNS), np.float32)
        present[row[part], column[part] - start] = 1
        total += present @ present.T
    return total


def compare(group: pd.DataFrame, n: int, similarity: float) -> pd.DataFrame:
    """Links within each meeting of a group: for each document their number, copies counted, and the smallest
    id that it reaches. Where two homes or two blocks meet, only links between them count."""
    found = []
    for (one, other), docs in group.drop_duplicates(["one", "other", "id"]).groupby(["one", "other"], sort=False):
        sets = [shingles(text, n) for text in docs["text"]]
        sizes = np.array([len(s) for s in sets], np.float64)
        both = overlaps(sets)
        linked = both * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-6
        np.fill_diagonal(linked, False)
        if one != other:
            home = docs["home"].to_numpy()
            linked &= home[:, None] != home[None, :]
        if docs["crossing"].iloc[0]:
            block = docs["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        ids, lowest = docs["id"].to_numpy(), docs["id"].to_numpy().copy()
        while True:
            reached = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (reached == lowest).all():
                break
            lowest = reached
        found.append(pd.DataFrame({"id": ids, "links": (linked @ docs["copies"].to_numpy()).astype(np.int64), "low": lowest}))
    return pd.concat(found)


def meetings(buckets: DataFrame, clusters: DataFrame) -> DataFrame:
    """Who is compared with whom: ``(id, home, one, other)``, where documents with the same ``one`` and ``other`` meet.

    Args:
        buckets: ``(id, bucket, leader)`` for each band that a document shares, with the smallest id that has it.
        clusters: ``(id, cluster)`` of all candidates.

    Every two documents that share a band meet once: in their cluster if it is small, or else where their homes meet.
    """
    homes = buckets
    for _ in range(2):  # the smallest id within two steps, so that groups of near copies have one home, or few
        nearest = homes.groupBy("id").agg(F.min("leader").alias("home"))
        homes = buckets.select("id", "bucket").join(nearest, "id")
        lowest = homes.groupBy("bucket").agg(F.min("home").alias("leader"), F.max("home").alias("highest"))
        homes = homes.join(lowest, "bucket")
    homes = reliable_checkpoint(homes.select("id", "bucket", "home", (F.col("leader") < F.col("highest")).alias("mixed")))

    large = clusters.groupBy("cluster").count().where(F.col("count") > BLOCK).select("cluster")
    whole = F.col("cluster")
    small = clusters.join(large, "cluster", "left_anti").select("id", whole.alias("home"), whole.alias("one"), whole.alias("other"))
    home = F.col("home")
    spread = clusters.join(large, "cluster", "left_semi").join(homes.groupBy("id").agg(F.min("home").alias("home")), "id")
    at_home = spread.select("id", "home", home.alias("one"), home.alias("other"))
    # Only bands that documents of several homes share bring homes together.
    crossing = homes.where("mixed").join(spread.select("id"), "id", "left_semi")
    met = crossing.select("bucket", home.alias("met")).distinct()
    away = crossing.join(met, "bucket").where("home <> met").select("id", "home", F.least("home", "met").alias("one"), F.greatest("home", "met").alias("other"))
    return small.unionByName(at_home).unionByName(away.distinct())


def similar_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.9999,
    hashes: int = 125,
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of word n-grams of at least ``similarity``.

    Args:
        docs: one row for each id (long); further columns are ignored. Repeats of a row count as copies of it.
        words: length of the n-grams, of lower-case words between white space. A shorter text is one n-gram.
        recall: chance that a pair exactly at ``similarity`` becomes a candidate; more similar ones near 1.
        hashes: min-hashes to spend on it.

    Returns:
        One row for each row of ``docs``: the id, ``class_id`` (smallest id reachable by links, itself
        included), ``n_links`` (other documents linked directly, copies included) and ``kept``
        (whether it is its class's smallest id). Null and blank texts, and rows without an id, link with nothing
        and are kept.
    """
    bands, rows = bands_for(similarity, recall, hashes)
    text = F.when(F.col(id_column).isNotNull(), F.col(text_column))
    source = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    signed = reliable_checkpoint(
        source.mapInArrow(partial(sign, n=words, bands=bands, rows=rows), "id long, fingerprint binary, bands array<long>, grams long")
    )
    classes = reliable_checkpoint(
        signed.where("fingerprint is not null")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("grams").alias("grams"))
    )
    buckets = classes.select("first_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("first_id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    buckets = reliable_checkpoint(buckets.join(shared, "bucket").select(F.col("first_id").alias("id"), "bucket", "leader"))
    candidates = connected_components(buckets.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    clusters = reliable_checkpoint(
        candidates.select("id", F.col("component_id").alias("cluster")).union(candidates.select("component_id", "component_id").distinct())
    )
    met = reliable_checkpoint(meetings(buckets, clusters).join(classes.select(F.col("first_id").alias("id"), "copies", "grams"), "id"))
    load = F.greatest(F.count("*") / BLOCK, F.sum("grams") / BLOCK_GRAMS)
    sizes = met.groupBy("one", "other").agg(F.ceil(load).cast("int").alias("blocks"))
    packs = int(2 * (met.agg(load).first()[0] or 0)) + 1
    # Small meetings share a pack; a large one has groups of its own.
    alone = F.col("blocks") > 1
    compared = (
        source.join(met.join(sizes, ["one", "other"]), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("crossing", F.col("partner") != F.col("block"))
        .withColumn("pack", F.when(~alone, F.pmod(F.xxhash64("one", "other"), F.lit(packs))))
        .groupBy("pack", F.when(alone, F.col("one")), F.when(alone, F.col("other")), F.least("block", "partner"), F.greatest("block", "partner"))
        .applyInPandas(lambda group: compare(group, words, similarity), "id long, links long, low long")
    )
    compared = reliable_checkpoint(compared)
    reached = connected_components(compared.select(F.col("id").alias("a"), F.col("low").alias("b")))
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        classes.select("fingerprint", "copies", F.col("first_id").alias("id"))
        .join(links, "id", "left")
        .join(reached, "id", "left")
        .select(
            "fingerprint",
            F.coalesce("component_id", "id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    class_id = F.coalesce("class_id", "id")
    return signed.join(found, "fingerprint", "left").select(
        F.col("id").alias(id_column),
        class_id.alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        class_id.eqNullSafe(F.col("id")).alias("kept"),
    )
