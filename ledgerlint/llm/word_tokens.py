"""Token ids of whole texts for tokenizers that drop white space and close each word with an end token.

Such a tokenizer never joins what stands on two sides of white space, nor a plain letter or digit
with a full stop or comma behind it.  Texts are cut there.  The pieces of many texts are
found, named by 64-bit hashes and put together again as arrays; only pieces not met before
reach the tokenizer, plain words of them many at a time.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlint.llm.words import IS_SPACE, hash_bytes, text_slices

# Pieces remembered by a process, about 130 bytes each.
KNOWN_PIECES = 600_000
STEP_BYTES = 1 << 20
WORDS_AT_ONCE = 500

PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
WORD_END = "</w>"

IS_STOP = np.zeros(256, bool)
IS_STOP[[ord("."), ord(",")]] = True
IS_PLAIN = np.zeros(256, bool)
for first, last in ("09", "AZ", "az"):
    IS_PLAIN[ord(first) : ord(last) + 1] = True


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of some texts begin and end in their bytes."""
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    cut = IS_STOP[data[1:]] & IS_PLAIN[data[:-1]]
    begins[1:] &= ~inside[:-1] | cut
    ends[:-1] &= ~inside[1:] | cut
    edge = offsets[offsets < len(data)]
    begins[edge] = inside[edge]
    edge = offsets[offsets > 0] - 1
    ends[edge] = inside[edge]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class WordEncoder:
    """Ids of texts, remembering the ids of pieces."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.is_end = np.zeros(tokenizer.get_vocab_size(), bool)
        self.is_end[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.closes = bool(self.is_end.any())
        self.forget()

    def forget(self) -> None:
        """Starts over with no piece known."""
        self.number: dict[int, int] = {}
        self.ids, self.edges = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def keep_first(self, count: int) -> None:
        """Forgets all but the pieces met first, which are the common ones."""
        self.number = {name: n for name, n in self.number.items() if n < count}
        self.edges = self.edges[: count + 1].copy()
        self.ids = self.ids[: self.edges[-1]].copy()

    def pieces_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        plain = np.array([self.closes and PLAIN_WORD.fullmatch(p) is not None for p in pieces], bool)
        words = [p for p, one in zip(pieces, plain.tolist(), strict=True) if one]
        others = [p for p, one in zip(pieces, plain.tolist(), strict=True) if not one]
        joined = [" ".join(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        parts = []
        for texts in (joined, others):
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = [np.array(x.ids, "<u4") for x in found]
            parts.append((np.concatenate([np.zeros(0, "<u4"), *ids]), np.array([len(i) for i in ids], np.int64)))
        word_ids, other_ids = parts[0][0], parts[1][0]
        sizes = np.zeros(len(pieces), np.int64)
        sizes[plain] = np.diff(np.flatnonzero(self.is_end[word_ids]), prepend=-1)
        sizes[~plain] = parts[1][1]
        out, own = np.zeros(sizes.sum(), "<u4"), np.repeat(plain, sizes)
        out[own], out[~own] = word_ids, other_ids
        return out, sizes

    def numbers(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The number of each piece among those remembered, after learning the new ones."""
        hashes, first, which = np.unique(hash_bytes(data, starts, stops), return_index=True, return_inverse=True)
        if len(self.number) + len(hashes) > KNOWN_PIECES:
            self.keep_first(KNOWN_PIECES // 2)
        names = hashes.tolist()
        numbers = np.fromiter(map(self.number.get, names, [-1] * len(names)), np.int64, len(names))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            raw, at = data.tobytes(), first[new]
            spans = zip(starts[at].tolist(), stops[at].tolist(), strict=True)
            ids, sizes = self.pieces_ids([raw[a:b].decode() for a, b in spans])
            numbers[new] = np.arange(len(new)) + len(self.number)
            self.number.update(zip(hashes[new].tolist(), numbers[new].tolist(), strict=True))
            self.edges = np.append(self.edges, self.edges[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, ids)
        return numbers[which]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers; NULL counts as empty."""
        out: list[bytes] = []
        for _, data, offsets in text_slices(texts, STEP_BYTES):
            starts, stops = piece_spans(data, offsets)
            numbers = self.numbers(data, starts, stops)
            begin = self.edges[numbers]
            sizes = self.edges[numbers + 1] - begin
            raw = self.ids[ranges(begin, sizes)].tobytes()
            until = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)] * 4
            out += [raw[a:b] for a, b in zip(until[:-1].tolist(), until[1:].tolist(), strict=True)]
        return out
