"""Passages that documents share, taken out everywhere but in the first document that holds them.

A passage repeats if it is a deep internal node of the suffix tree over all texts: one reached by as many words as a
window has, below which several suffixes hang. No machine can hold that tree, so it is built in pieces.

1. Documents are dealt into parts of bounded size. Parts tell each other the hashes of the anchors of their windows. A
   window's anchor is the least hash of the shorter runs in it, the same wherever the window stands, and neighbouring
   windows mostly share it. A suffix whose anchor no other part knows is a leaf by itself there, and never travels.
2. The other suffixes travel as a path: the names of the nodes after 1, 2, 4 and 8 words, then that of the whole window.
   Each part sends a window once, with the smallest document that holds it.
3. Paths are split into ranges of about equal size. A range is what lies below some prefixes, short ones where suffixes
   are rare and long ones where many start alike. Sorted paths are the leaves of a range's subtree from left to right, so
   one walk finds its deep nodes and the first document below each.
4. Each part learns which of its windows an earlier document holds elsewhere, and takes out the words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quarry.llm.shingles import GOLDEN, mixed, ngram_hashes

#: Bytes of text that one task handles at once, about.
PART_BYTES = 16 << 20
#: Parts whose anchors one task compares, in their number of anchors, about.
SLOT_PARTS = 8
#: Numbers of words after which a path names the node it has reached, 16 bits each.
DEPTHS = (1, 2, 4, 8)
LOW_BITS = np.uint64(32)
#: Words whose runs are hashed at once.
BLOCK = 1 << 14
#: Bytes of text hashed at once.
PIECE = 1 << 15
#: Texts whose words are found at once.
TEXTS = 256
#: White space, and a random number for each byte.
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
NAMES = mixed(mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN))


@cache
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses, for every place in two pieces of text."""
    base = int(GOLDEN)
    factors = (np.full(2 * PIECE, f, np.uint64) for f in (base, pow(base, -1, 1 << 64)))
    return tuple(np.cumprod(f) for f in factors)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and a 64-bit hash of every word, straight from the texts' bytes.

    A hash sums the word's bytes, each under a random name and weighted by its place. Running sums over a piece of text
    give all of its words at once.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~BLANK[data]
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    starts = np.flatnonzero(solid & (bounds[:-1] | np.append(True, ~solid[:-1])[: len(data)]))
    ends = np.flatnonzero(solid & (bounds[1:] | np.append(~solid[1:], True)[: len(data)])) + 1
    found = np.empty(len(starts), np.uint64)
    up, down = powers()
    short = np.flatnonzero(ends - starts <= PIECE)
    for words in np.split(short, np.flatnonzero(np.diff(starts[short] // PIECE)) + 1):
        if len(words):
            low = starts[words[0]]
            piece = data[low : ends[words[-1]]]
            sums = np.append(np.uint64(0), np.cumsum(NAMES[piece] * up[: len(piece)]))
            found[words] = (sums[ends[words] - low] - sums[starts[words] - low]) * down[starts[words] - low]
    for word in np.flatnonzero(ends - starts > PIECE):
        found[word] = xxh3_64_intdigest(data[starts[word] : ends[word]].tobytes())
    return np.diff(np.searchsorted(starts, offsets)), mixed(found)


class Part:
    """The words of some documents in a row, and all their windows of ``length`` words."""

    def __init__(self, docs: pa.Table, length: int):
        self.length = length
        chunks = docs.column("text").cast(pa.string()).chunks
        found = [word_hashes(chunk[at : at + TEXTS]) for chunk in chunks for at in range(0, len(chunk), TEXTS)]
        self.sizes, self.words = map(np.concatenate, zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64))
        del found
        self.ids = docs.column("id")
        #: Whether a window starts at a word: not at the last words of a document, nor in one without an id.
        self.opens = np.repeat(self.ids.is_valid().to_numpy(), self.sizes)
        ends, sizes = np.cumsum(self.sizes)[self.sizes > 0], self.sizes[self.sizes > 0]
        for back in range(1, length):
            self.opens[ends - np.minimum(back, sizes)] = False

    def docs(self) -> np.ndarray:
        """The document of each window."""
        return np.repeat(self.ids.fill_null(0).to_numpy(), self.sizes)[self.opens]

    def of_windows(self, runs: np.ndarray) -> np.ndarray:
        """What stands where windows start."""
        return runs[self.opens[: len(runs)]]

    def runs(self, n: int) -> np.ndarray:
        """A hash for each run of ``n`` words, in blocks that fit a processor's cache."""
        count = len(self.words) - n + 1
        blocks = [ngram_hashes(self.words[at : min(at + BLOCK, count) + n - 1], n) for at in range(0, count, BLOCK)]
        return np.concatenate(blocks) if blocks else np.empty(0, np.uint64)

    def anchors(self) -> np.ndarray:
        """The anchor of each window."""
        run = self.length - self.length * 3 // 8
        least = grams = self.runs(run)
        for shift in range(1, self.length - run + 1):
            least = np.minimum(least[:-1], grams[shift:], out=None if shift == 1 else least[:-1])
        return self.of_windows(least)

    def windows(self) -> np.ndarray:
        """The name of the node at the end of each window."""
        return self.of_windows(self.runs(self.length))

    def paths(self) -> np.ndarray:
        """The names of the nodes on each window's way down the tree."""
        nodes = np.zeros(np.count_nonzero(self.opens), np.uint64)
        for depth in DEPTHS:
            nodes <<= np.uint64(16)
            nodes |= self.of_windows(self.runs(min(depth, self.length))) >> np.uint64(48)
        return nodes


def runs_of_equals(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal neighbours starts, and its length."""
    opens = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return opens, np.diff(np.append(opens, len(values)))


def slot_keys(anchors: np.ndarray, slots: int) -> np.ndarray:
    """The slot that compares an anchor, in the upper 32 bits, and what is sent of it, in the lower."""
    return (anchors % np.uint64(slots)) << LOW_BITS | anchors >> LOW_BITS


def send_anchors(key: tuple, docs: pa.Table, length: int, slots: int) -> pa.Table:
    """The part's distinct anchors, packed for each slot."""
    anchors = Part(docs, length).anchors()
    found = np.unique(slot_keys(anchors[runs_of_equals(anchors)[0]], slots))
    used, first = np.unique(found >> LOW_BITS, return_index=True)
    packed = [keys.astype(np.uint32).tobytes() for keys in np.split(found, first[1:])] if len(found) else []
    return pa.table({"slot": pa.array(used.astype(np.int64)), "part": pa.array([key[0].as_py()] * len(packed), pa.int64()), "keys": pa.array(packed, pa.binary())})


def shared_anchors(sent: pa.Table) -> pa.Table:
    """For each part, those of its anchors that other parts have as well."""
    keys = [np.frombuffer(k.as_py(), np.uint32) for k in sent.column("keys")]
    _, place, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    several = np.split(count[place] > 1, np.cumsum([len(k) for k in keys])[:-1])
    return sent.set_column(sent.column_names.index("keys"), "keys", pa.array([k[s].tobytes() for k, s in zip(keys, several)], pa.binary()))


def first_documents(ends: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal windows together, where each distinct one opens in it, and its smallest document."""
    order = np.argsort(ends)
    ordered = ends[order]
    opens = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(order)])
    return order, opens, np.minimum.reduceat(docs[order], opens) if len(order) else docs


def send_paths(key: tuple, docs: pa.Table, shared: pa.Table, length: int, slots: int) -> pa.Table:
    """The paths of windows that other parts may hold, each with the part's first document that has it."""
    part = Part(docs, length)
    keys = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(s) << LOW_BITS for s, k in zip(*(shared.column(c).to_pylist() for c in ("slot", "keys")))]
    anchors = part.anchors()
    opens, sizes = runs_of_equals(anchors)
    travels = np.repeat(np.isin(slot_keys(anchors[opens], slots), np.concatenate(keys or [anchors[:0]])), sizes)
    del anchors
    part.opens[part.opens] = travels
    ends = part.windows()
    order, opens, docs_first = first_documents(ends, part.docs())
    one = order[opens]
    del order
    nodes = part.paths()
    return pa.table(
        {
            "nodes": pa.array(nodes[one].view(np.int64)),
            "window": pa.array(ends[one].view(np.int64)),
            "doc": pa.array(docs_first),
            "part": pa.array(np.full(len(one), key[0].as_py(), np.int64)),
        }
    )


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows, by part, that an earlier document of another part holds; from sorted paths, the smallest document first."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        nodes, window, doc = (batch.column(i).to_numpy() for i in range(3))
        opens = np.ones(len(batch), bool)
        opens[1:] = (nodes[1:] != nodes[:-1]) | (window[1:] != window[:-1])
        first = doc[opens][np.cumsum(opens) - 1]
        if last and last[:2] == (nodes[0], window[0]):  # the last batch ended below the same node
            first[: int(np.append(np.flatnonzero(opens)[1:], len(batch))[0])] = last[2]
        last = nodes[-1], window[-1], first[-1]
        later = pa.array(doc > first)
        yield pa.record_batch([batch.column(3).filter(later), batch.column(1).filter(later)], names=["part", "window"])


def take_out(docs: pa.Table, later: pa.Table, length: int) -> pa.Table:
    """Each document's words without those that a window of an earlier document covers."""
    part = Part(docs, length)
    ends = part.windows()
    ids = part.docs()
    order, opens, first = first_documents(ends, ids)
    gone = np.isin(ends[order[opens]], later.column("window").to_numpy().view(np.uint64))
    runs = np.diff(np.append(opens, len(order)))
    repeats = np.empty(len(order), bool)
    repeats[order] = np.repeat(gone, runs) | (ids[order] > np.repeat(first, runs))
    del ends, ids, order, opens, first, runs
    starts = np.flatnonzero(part.opens)[repeats]
    edges = np.zeros(len(part.words) + 1, np.int8)
    edges[starts] += 1
    edges[starts + length] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int32) == 0
    texts, removed, end = [], [], 0
    for text, size in zip(docs.column("text"), part.sizes.tolist()):
        here, end = stays[end : end + size], end + size
        words = text.as_buffer().to_pybytes().split() if size else []
        removed.append(size - int(here.sum()))
        texts.append(b" ".join(compress(words, here.tolist()) if removed[-1] else words))
    return pa.table({"id": docs.column("id"), "n_words": pa.array(part.sizes), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.string())})


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 13) -> DataFrame:
    """Take out every word covered by ``length`` consecutive words that a document with a smaller id holds as well.

    Args:
        docs: one row for each id (long); further columns are ignored. Rows that repeat an id share its fate, as no
            document loses words to itself.
        length: words, between ASCII white space and compared as they are, of the shortest repeat; 2 at least.

    Returns:
        One row for each row of ``docs``: the id, ``n_words`` (before), ``n_removed`` and the text column with the words
        that stay, joined by one space. Null, empty and blank texts have no words; texts of fewer than ``length`` words,
        and rows without an id, lose none, and no other row loses words to them. Texts may have any length.

    Windows are compared by 64-bit hashes, and judged on the texts as given, not on what is left of them.
    """
    text = F.col(text_column)
    parts = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES + 1
    slots = parts // SLOT_PARTS + 1
    dealt = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.pmod(F.xxhash64(id_column, text), F.lit(parts)).alias("part"))
    sent = dealt.groupBy("part").applyInArrow(lambda key, docs: send_anchors(key, docs, length, slots), "slot long, part long, keys binary")
    shared = sent.groupBy("slot").applyInArrow(lambda sent: shared_anchors(sent), "slot long, part long, keys binary")
    paths = (
        dealt.groupBy("part")
        .cogroup(shared.groupBy("part"))
        .applyInArrow(lambda key, docs, shared: send_paths(key, docs, shared, length, slots), "nodes long, window long, doc long, part long")
    )
    later = paths.repartitionByRange("nodes", "window").sortWithinPartitions("nodes", "window", "doc").mapInArrow(walk, "part long, window long")
    left = dealt.groupBy("part").cogroup(later.groupBy("part")).applyInArrow(lambda docs, later: take_out(docs, later, length), "id long, n_words long, n_removed long, text string")
    return left.withColumnsRenamed({"id": id_column, "text": text_column})
