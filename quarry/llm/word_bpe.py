"""Encode texts with a word-ending BPE vocabulary and decode them, sharing work between words by prefix.

The distinct words of a batch go into a trie, which is walked depth first. Each node needs only the last token
of its prefix's encoding: the one token ending there that can follow the last token of the prefix before it.
So a prefix that many words share is encoded once, and a word's tokens are read back from its last node.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words remembered by one Python worker, about 200 bytes each; beyond it the memory starts afresh.
MEMO_WORDS = 500_000
END = "</w>"
#: Marks a special token among the stretches of a text.
SPECIAL = "\0"
#: Anything but line breaks, tabs and printable Latin letters and signs, less the dotted capital I.
NOT_PLAIN = regex.compile(r"[^\t\n\r\x20-\x7e\xa0-\u012f\u0131-\u02af]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordEncoder:
    """Encodes whole texts; ``words`` and ``stretches`` (words with signs attached) map to
    token ids, as bytes of 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if model["end_of_word_suffix"] != END or split["behavior"] != "Removed" or spec["decoder"]:
            raise ValueError(f"{tokenizer_file} is not a BPE vocabulary with word ends")
        library = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.vocabulary = model["vocab"]
        self.texts = [t for t, _ in sorted(chain(self.vocabulary.items(), self.special.items()), key=itemgetter(1))]
        self.letters = dict(enumerate(byte_letters()))
        self.bytes_of = {ord(c): b for b, c in self.letters.items()}
        self.longest = max(len(t.removesuffix(END)) for t in self.vocabulary)
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = self.vocabulary[a], self.vocabulary[b]
            self.merges[pair] = rank
            self.parts[self.vocabulary[a + b]] = (*pair, rank)
        self.edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self.follows: dict[int, bool] = {}
        unreachable = {t for t, (a, b, rank) in self.parts.items() if not self.stay_apart(a, b, rank)}
        usable = {t: i for t, i in self.vocabulary.items() if i not in unreachable}
        self.inner = {t: i for t, i in usable.items() if not t.endswith(END)}
        self.final = {t.removesuffix(END): i for t, i in usable.items() if t.endswith(END)}
        self.words: dict[str, bytes] = {}
        self.stretches: dict[str, bytes] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stood at the token's right (1) or left (0) end while it was merged, each with the
        rank at which it was merged away; the token itself never is."""
        found = self.edges.get((token, side))
        if found is None:
            found, symbol = [(token, float("inf"))], token
            while symbol in self.parts:
                rank, symbol = self.parts[symbol][2], self.parts[symbol][side]
                found.append((symbol, rank))
            self.edges[token, side] = found
        return found

    def stay_apart(self, a: int, b: int, until: float = float("inf")) -> bool:
        """Whether no merge joins the end of ``a`` and the start of ``b`` before rank ``until``.

        Merges run by rank, and from left to right within a rank. So a joining merge comes first if its rank
        is below that of the next merge inside ``a`` and not above that of the next merge inside ``b``.
        """
        return not any(
            rank < min(gone_left, until) and rank <= gone_right
            for left, gone_left in self.edge(a, 1)
            for right, gone_right in self.edge(b, 0)
            if (rank := self.merges.get((left, right))) is not None
        )

    def learn(self, words: set[str]) -> None:
        """Encode new words by a depth-first walk of their trie.

        Sorted words are that walk: consecutive ones share the nodes of their common prefix. ``last`` and
        ``start`` hold the last token of each prefix of the word at hand, and where that token starts.
        """
        follows = self.follows
        spelled = sorted((w if w.isascii() and w.isprintable() else self.spell(w), w) for w in words)
        longest = max((len(spelling) for spelling, _ in spelled), default=0)
        last, start, path = [0] * (longest + 1), [0] * (longest + 1), ""
        for spelling, word in spelled:
            size, shared = len(spelling), 0
            for a, b in zip(path, spelling[:-1]):
                if a != b:
                    break
                shared += 1
            path = spelling[:-1]
            for end in range(shared + 1, size + 1):
                tokens = self.inner if end < size else self.final
                for at in range(end - 1, max(0, end - self.longest) - 1, -1):
                    token = tokens.get(spelling[at:end])
                    if token is None:
                        continue
                    if at:
                        pair = last[at] << 32 | token
                        apart = follows.get(pair)
                        if apart is None:
                            apart = follows[pair] = self.stay_apart(last[at], token)
                        if not apart:
                            continue
                    break
                last[end], start[end] = token, at
            ids, at = [token], start[size]
            while at:
                ids.append(last[at])
                at = start[at]
            ids.reverse()
            self.words[word] = array("i", ids).tobytes()

    def spell(self, word: str) -> str:
        return word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)

    def split(self, text: str) -> list[str]:
        """The text's stretches without white space, in lower case; special strings stand alone."""
        if "<|" in text and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [w for part in parts for w in ([SPECIAL + part] if part in self.special else self.split_plain(part))]
        return self.split_plain(text)

    def split_plain(self, text: str) -> list[str]:
        """Lower case is all that normalisation changes in plain Latin text."""
        if not NOT_PLAIN.search(text):
            return text.lower().split()
        words = self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))
        return [word.translate(self.bytes_of).encode("latin-1").decode("utf-8") for word, _ in words]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.words) > MEMO_WORDS:
            self.words.clear()
        if len(self.follows) > MEMO_WORDS:
            self.follows.clear()
        if len(self.stretches) > MEMO_WORDS or not self.stretches:
            self.stretches.clear()
            self.stretches.update({SPECIAL + text: array("i", [i]).tobytes() for text, i in self.special.items()})
        split = [self.split(text) if text else [] for text in texts]
        found = set(chain.from_iterable(split)).difference(self.stretches)
        new = {s: [s] if NOT_PLAIN.search(s) else self.pattern.findall(s) for s in found}
        self.learn(set(chain.from_iterable(new.values())).difference(self.words))
        words = self.words
        for stretch, parts in new.items():
            self.stretches[stretch] = b"".join(map(words.__getitem__, parts))
        return [np.frombuffer(b"".join(map(self.stretches.__getitem__, s)), np.int32) for s in split]

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.texts.__getitem__, ids))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(tokenizer_file)


def lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays) if arrays else np.empty(0, np.int32))


#: Texts encoded together; bounds the memory of a batch of long texts.
BATCH = 500


def encode(text: Column, tokenizer_file: str) -> Column:
    """Token ids of ``text`` (``array<int>``); null and empty texts have none.

    Strings of special tokens inside a text become those tokens; none is added.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_file)
        starts = [*range(0, len(texts), BATCH), len(texts)]
        return lists([x for a, b in pairwise(starts) for x in encoder.encode(texts[a : b].to_pylist())])

    return ids(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of token ids: the tokens' own strings, joined by spaces; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        encoder = word_encoder(tokenizer_file)
        return pa.array([encoder.decode(x or ()) for x in arrays.to_pylist()], pa.string())

    return texts(ids)


def digests(text: Column, tokenizer_file: str) -> Column:
    """What to compare two encoders by: ``struct<n_tokens, ids_sha256, decoded_sha256>``, in one pass.

    The digests are of the ids as little-endian unsigned 32-bit integers and of the decoded text in UTF-8, both in
    lower-case hex.
    """

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def found(texts: pa.Array) -> pa.Array:
        encoder, rows = word_encoder(tokenizer_file), []
        for start in range(0, len(texts), BATCH):
            for ids in encoder.encode(texts[start : start + BATCH].to_pylist()):
                decoded = encoder.decode(ids.tolist()).encode()
                rows.append((len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(decoded).hexdigest()))
        columns = list(zip(*rows)) or [(), (), ()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.string(), pa.string()))]
        return pa.StructArray.from_arrays(arrays, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return found(text)
