"""Token counts of texts under a SentencePiece BPE vocabulary, by merging pairs on a heap.

A text's count is its number of symbols less the number of merges, so no identifier is ever looked up. No
piece of such a vocabulary spans certain neighbouring characters (a letter and the space after it, say).
No merge can cross such a place, so texts are cut there and each distinct fragment is merged once per task.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
#: Stretches, and fragments, remembered by one Python worker, about 150 bytes each; then the memory starts afresh.
#: Those of more than so many characters are not remembered, as they hardly come again.
MEMO_ENTRIES, MEMO_LENGTH = 500_000, 40
#: A run of letters and digits or of other signs (the underscore and the square among them), with the spaces
#: before it.
FRAGMENT = re.compile(f"{SPACE}*(?:[^\\W_²]+|(?:[^\\w{SPACE}]|[_²])+)|{SPACE}+")
PROBE = " Ab  the, 12\né▁x\U0001f9ea "


class PieceCounter(dict):
    """Maps a stretch of text that follows a single space, up to the next one, to its number of tokens."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.fragments: dict[str, int] = {}
        model = SentencePieceProcessor(model_file=model_file)
        self.ranks = {
            model.id_to_piece(i): -model.get_score(i)
            for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
        }
        if any(len(FRAGMENT.findall(piece)) > 1 for piece in self.ranks):
            raise ValueError(f"{model_file} has pieces that mix words and other signs")
        if self.count(PROBE) != len(model.encode(PROBE)):
            raise ValueError(f"{model_file} is not a plain BPE model with byte fallback and no text normalisation")

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; a null or empty text has none."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            return self.count_fragments(text)
        if len(self) > MEMO_ENTRIES:
            self.clear()
        return sum(map(self.__getitem__, text.split(" ")))

    def __missing__(self, stretch: str) -> int:
        n = self.count_fragments(stretch)
        if len(stretch) <= MEMO_LENGTH:
            self[stretch] = n
        return n

    def count_fragments(self, text: str) -> int:
        """Tokens of a text that follows a space."""
        known, total = self.fragments, 0
        if len(known) > MEMO_ENTRIES:
            known.clear()
        for fragment in FRAGMENT.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(fragment)
            if n is None:
                n = self.merge(fragment)
                if len(fragment) <= MEMO_LENGTH:
                    known[fragment] = n
            total += n
        return total

    def merge(self, text: str) -> int:
        """Symbols less merges: pop the adjacent pair of lowest rank, leftmost first, until none can merge.

        ``after`` and ``before`` link the starts of the symbols. A pair on the heap is stale once either of
        its symbols has grown or gone. A character outside the vocabulary counts as its UTF-8 bytes.
        """
        ranks, n = self.ranks, len(text)
        count = sum(1 if c in ranks else len(c.encode("utf-8", "surrogatepass")) for c in text)
        if n == 1:
            return count
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(ranks[text[i : i + 2]], i, i + 2) for i in range(n - 1) if text[i : i + 2] in ranks]
        heapify(heap)
        while heap:
            _, left, end = heappop(heap)
            right = after[left]
            if right == 0 or right >= n or after[right] != end:
                continue
            after[left], after[right] = end, 0
            count -= 1
            if end < n:
                before[end] = left
                rank = ranks.get(text[left : after[end]])
                if rank is not None:
                    heappush(heap, (rank, left, after[end]))
            previous = before[left]
            if previous >= 0:
                rank = ranks.get(text[previous:end])
                if rank is not None:
                    heappush(heap, (rank, previous, end))
        return count


@lru_cache(maxsize=1)
def piece_counter(model_file: str) -> PieceCounter:
    """One counter per Python worker, kept between tasks."""
    return PieceCounter(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Number of tokens of ``text`` (long; null counts as empty) without begin or end markers.

    Args:
        text: a string column of any length.
        model_file: a SentencePiece BPE model, at a path that every executor can read.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = piece_counter(model_file)
        return pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())

    return count(text)
