"""Byte-level BPE: texts to token ids and back, with the tokenizers library.

A rank file lists byte sequences in order of merging.  The tokenizers library
works on characters, so every byte is written as one printable character; the
same table, read backwards, turns tokens into bytes again.  A token may hold
only a part of a character: offsets then name the whole character, and decoding
joins the bytes of all tokens before it reads characters.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ledgerlint.llm.pieces import SPACED_PIECES, PieceEncoder, strings
from ledgerlint.llm.tables import documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

def byte_characters() -> list[str]:
    """One printable character for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The byte sequence of every token id, from a rank file."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def build_tokenizer(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    """A tokenizer that merges the parts of the lowest-ranked token first, however it is split."""
    char = byte_characters()
    spell = {token: "".join(char[b] for b in token) for token in tokens}
    merges = [
        (spell[token[:i]], spell[token[i:]])
        for token in tokens
        for i in range(1, len(token))
        if token[:i] in spell and token[i:] in spell
    ]
    vocab = {spell[token]: rank for rank, token in enumerate(tokens)}
    made = Tokenizer(models.BPE(vocab=vocab, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(pattern), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return made


class ByteCodec:
    """Encodes and decodes with the tokens of one rank file."""

    made: dict[int, ByteCodec] = {}

    def __init__(self, tokens: list[bytes]):
        self.tokenizer = build_tokenizer(tokens)
        self.encoder = PieceEncoder(self.tokenizer, SPACED_PIECES)
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        names = [self.tokenizer.id_to_token(i) for i in range(len(tokens))]
        self.bytes_of = [bytes(byte_of[c] for c in name) for name in names]

    @classmethod
    def of(cls, tokens: list[bytes]) -> ByteCodec:
        """One codec for each process and token list."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process on every core
        key = hash(tuple(tokens))
        if key not in cls.made:
            cls.made[key] = cls(tokens)
        return cls.made[key]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Each token's characters; parts of one character all name the whole of it."""
        return self.tokenizer.encode(text, add_special_tokens=False).offsets


def encode_texts(docs: DataFrame, rank_path: str, text_col: str = "text", offsets: bool = False) -> DataFrame:
    """Adds ``token_ids``, the ids of each whole text as packed little-endian unsigned 32-bit integers.

    With ``offsets``, adds ``token_offsets`` too: the first character of each
    token and the one behind it.  Columns of these names are replaced.  A NULL
    or empty text has no tokens.  No special tokens are added or recognised.
    """
    tokens = read_ranks(rank_path)

    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(ByteCodec.of(tokens).encoder.encode(strings(texts)), pa.binary())

    def locate(texts: pa.Array) -> pa.Array:
        spans = [[{"start": a, "stop": b} for a, b in ByteCodec.of(tokens).offsets(t)] for t in strings(texts)]
        return pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))

    done = docs.withColumn("token_ids", arrow_udf(encode, "binary")(text_col))
    if offsets:
        done = done.withColumn("token_offsets", arrow_udf(locate, "array<struct<start: int, stop: int>>")(text_col))
    return done


def decode_tokens(tokens: DataFrame, rank_path: str, ids_col: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the exact bytes that packed ids stand for, and ``decoded_text``.

    Ids cut off within a character leave a replacement character in the text.
    NULL ids give NULL.
    """
    known = read_ranks(rank_path)

    def decode(column: pa.Array) -> pa.Array:
        codec = ByteCodec.of(known)
        decoded = [None if ids is None else codec.decode(ids) for ids in column.to_pylist()]
        return pa.StructArray.from_arrays([column, pa.array(decoded, pa.binary())], ["ids", "decoded"])

    # Ids come back beside their bytes.  Taken from the column itself, ids just made by
    # encode_texts would be made twice: Spark runs that function again for every use.
    both = arrow_udf(decode, "struct<ids: binary, decoded: binary>")(ids_col)
    same_ids = {ids_col: both["ids"]} if ids_col in tokens.columns else {}
    done = tokens.withColumns(same_ids | {"decoded": both["decoded"]})
    return done.withColumn("decoded_text", F.make_valid_utf8(F.col("decoded").cast("string")))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, rank_path: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the ids and of the bytes decoded from them."""
    rank_path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_texts(documents(spark, tables_dir).select("doc_id", "text"), rank_path)
    return decode_tokens(encoded, rank_path).select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
