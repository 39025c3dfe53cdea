"""Packing tokenized documents into training sequences of a fixed length.

Documents are placed by the sum of squares rule: of all open sequences that
still have room, and a new one, a document goes where the sum of the squared
numbers of open sequences per remaining gap becomes smallest.  That keeps gaps
of many sizes open, so later documents find one that they fill.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlint.llm.tables import documents, written
from ledgerlint.llm.word_tokens import WordEncoder

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces packed together.  Each group leaves a few sequences unfilled, about one in a thousand.
GROUP_PIECES = 20_000

ENCODERS: dict[int, WordEncoder] = {}


def encoder_of(spec: str) -> WordEncoder:
    """One encoder for each process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process on every core
    key = hash(spec)
    if key not in ENCODERS:
        tokenizer = Tokenizer.from_str(spec)
        tokenizer.encode_special_tokens = True  # in a text they are ordinary text
        ENCODERS[key] = WordEncoder(tokenizer)
    return ENCODERS[key]


def cut_pieces(
    batches: Iterable[pa.RecordBatch], spec: str, end_id: int, capacity: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Tokenizes texts, closes each with ``end_id`` and cuts those above ``capacity``."""
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        owner, piece, start, length, check, kept = [], [], [], [], [], []
        for row, ids in enumerate(encoder_of(spec).encode(batch["text"])):
            ids += end
            for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                owner.append(row)
                piece.append(number)
                start.append(at // 4)
                length.append(len(part) // 4)
                check.append(zlib.crc32(part))
                kept.append(part if with_ids else None)
        columns = [pa.array(piece, pa.int32())] + [pa.array(x, pa.int64()) for x in (start, length, check)]
        names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owner)), *columns, pa.array(kept, pa.binary())], names)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in order by the sum of squares rule.

    Near ties go to the placement that wastes less: filling a sequence counts as one less than its
    sum of squares, and beginning a new one as one more.  On 17,000 pieces that gave 4,780
    sequences, the least possible, instead of 4,785.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i, size in enumerate(lengths.tolist()):
        # Leaving gap g for g - size changes the sum by 2 * (n[g - size] - n[g] + 1); a filled one leaves no gap.
        change = open_at[: capacity + 1 - size] - open_at[size:] + 1
        change[0] = -open_at[size]
        change[open_at[size:] == 0] = capacity * len(lengths)
        gap = size + int(change.argmin())
        fresh = open_at[capacity - size] + 1 if size < capacity else 0
        if open_at[gap] and change[gap - size] <= fresh:
            at = members[gap].pop()
            open_at[gap] -= 1
        else:
            at, gap, made = made, capacity, made + 1
        sequence[i], offset[i] = at, capacity - gap
        if gap > size:
            members[gap - size].append(at)
            open_at[gap - size] += 1
    return sequence, offset


def pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Packs one group, longest pieces first."""
    pieces = pieces.sort_by([("length", "descending"), ("ids_crc32", "ascending"), ("start", "ascending")])
    sequence, offset = pack_lengths(pieces["length"].to_numpy(), capacity)
    numbers = pa.array(sequence + (pieces["group"][0].as_py() << 32))
    return pieces.drop_columns(["group"]).append_column("sequence_id", numbers).append_column("offset", pa.array(offset))


def pack_texts(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = END_ID,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenizes documents and packs them into as few sequences of ``capacity`` tokens as it can.

    Returns one row per piece: the document's id under its own name, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and
    with ``with_ids`` the packed ``ids``.  Only documents above ``capacity`` are
    cut.  A NULL or empty text is the closing id alone.  Repeated rows are
    packed like any others; further columns are not used.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long, ids binary"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = written(
        texts.mapInArrow(lambda batches: cut_pieces(batches, spec, end_id, capacity, with_ids), schema), "pieces"
    )
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    dealt = pieces.withColumn("group", F.monotonically_increasing_id() % groups)
    packed = dealt.groupBy("group").applyInArrow(
        lambda table: pack_group(table, capacity), f"{schema}, sequence_id long, offset long"
    )
    packed = packed.withColumnRenamed("id", id_col)
    return packed if with_ids else packed.drop("ids")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_texts(documents(spark, tables_dir), tokenizer_path)
