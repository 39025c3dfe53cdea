"""Encoding texts piece by piece, so that each distinct piece is tokenized once.

The split patterns of the tokenizers used here never match across the start of
white space, nor across a full stop or comma behind a plain letter or digit.
Texts are cut there, and the ids of each piece are remembered.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# The characters that \s stands for in the split patterns.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"
PLAIN = "A-Za-z0-9À-ÖØ-öø-ÿ"
MORE = rf"(?:(?<![{PLAIN}])[.,][^{WHITE_SPACE}.,]*)*"
WORD_PIECE = rf"[^{WHITE_SPACE}.,]+{MORE}|[.,][^{WHITE_SPACE}.,]*{MORE}"
SPACED_PIECES = re.compile(rf"[{WHITE_SPACE}]*(?:{WORD_PIECE})|[{WHITE_SPACE}]+")

CACHED_PIECES = 400_000
STEP_CHARS = 1 << 21


class PieceEncoder:
    """Token ids of texts, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, pieces: re.Pattern):
        self.tokenizer, self.pieces, self.known = tokenizer, pieces, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            step, size = [], 0
            while at < len(texts) and (not step or size + len(texts[at]) <= STEP_CHARS):
                step.append(self.pieces.findall(texts[at]))
                size += len(texts[at])
                at += 1
            if len(self.known) > CACHED_PIECES:
                self.known = {}
            new = list({p for pieces in step for p in pieces if p not in self.known})
            for low in range(0, len(new), 10_000):
                part = new[low : low + 10_000]
                found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
                self.known.update((p, np.array(x.ids, "<u4").tobytes()) for p, x in zip(part, found, strict=True))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in step]
        return out


def strings(column: pa.Array) -> list[str]:
    """A text column as Python strings; NULL is empty."""
    return column.fill_null("").to_pylist()
