"""Tokens against the libraries that define them, and packing without gaps."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlint.llm import byte_tokens, packing
from tests.llm.texts import corpus, frame

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, byte_tokens.RANK_FILE)


def test_byte_tokens_equal_library_and_decode_exactly(spark):
    rows = corpus()
    ranks = {token: i for i, token in enumerate(byte_tokens.read_ranks(RANKS))}
    exact = tiktoken.Encoding("x", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    done = byte_tokens.decode_tokens(byte_tokens.encode_texts(frame(spark, rows), RANKS), RANKS)
    texts = {r[0]: r[1] or "" for r in rows}
    for row in done.collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == exact.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == row.decoded_text == texts[row.doc_id]


def test_offsets_and_cut_characters(spark):
    one = frame(spark, [(1, "a😀b", None, None, None)])
    row = byte_tokens.encode_texts(one, RANKS, offsets=True).first()
    assert {(s.start, s.stop) for s in row.token_offsets} == {(0, 1), (1, 2), (2, 3)}
    cut = spark.createDataFrame([(bytes(row.token_ids[:8]),), (None,)], "token_ids binary")
    assert [r.decoded_text for r in byte_tokens.decode_tokens(cut, RANKS).collect()] == ["a�", None]


def test_texts_are_encoded_once_when_ids_are_also_decoded(spark):
    encoded = byte_tokens.encode_texts(frame(spark, corpus()), RANKS)
    done = byte_tokens.decode_tokens(encoded, RANKS).select("doc_id", "token_ids", "decoded")
    assert done._jdf.queryExecution().optimizedPlan().toString().count("encode(text") == 1


def test_decoding_keeps_ids_and_missing_ones(spark):
    rows = [(bytes([65, 0, 0, 0]),), (b"",), (None,)]
    ids = spark.createDataFrame(rows, "token_ids binary")
    done = byte_tokens.decode_tokens(ids, RANKS)
    assert done.columns == ["token_ids", "decoded", "decoded_text"]
    got = {row.token_ids and bytes(row.token_ids): row.decoded for row in done.collect()}
    assert got.keys() == {ids for ids, in rows} and got[b""] == b"" and got[None] is None
    nested = byte_tokens.decode_tokens(ids.select(F.struct("token_ids").alias("own")), RANKS, "own.token_ids")
    assert nested.columns == ["own", "decoded", "decoded_text"]
    assert {row.decoded for row in nested.collect()} == set(got.values())


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - length)
    return len(gaps)


def test_packing_fills_sequences_without_gaps(spark):
    rows = corpus()
    path = os.path.join(FOLDER, packing.TOKENIZER_FILE)
    exact = Tokenizer.from_file(path)
    got = packing.pack_texts(frame(spark, rows), path, capacity=512, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(got, key=lambda r: (repr(r.doc_id), r.piece)):
        by_doc.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text, *_ in rows[:-2]:
        if doc_id != 3:  # stored twice
            assert by_doc[doc_id] == [*exact.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert len(by_sequence) <= 1.02 * best_fit_decreasing([r.length for r in got], 512)


def test_every_piece_goes_where_the_squares_are_smallest():
    rng = np.random.default_rng(7)
    for capacity in (12, 40):
        sizes = rng.integers(1, capacity + 1, 300)
        sequence, offset = packing.pack_lengths(sizes, capacity)
        filled: dict[int, int] = {}

        def squares(number, size):
            """Sum of squares after placing ``size`` there, with the preference among near ties."""
            after = {**filled, number: filled.get(number, 0) + size}
            gaps = Counter(capacity - f for f in after.values() if f < capacity)
            return sum(n * n for n in gaps.values()) - (after[number] == capacity and number in filled) + (number not in filled and size < capacity)

        for size, number, at in zip(sizes.tolist(), sequence.tolist(), offset.tolist()):
            assert at == filled.get(number, 0)
            options = [n for n, f in filled.items() if f + size <= capacity] + [len(filled)]
            assert squares(number, size) == min(squares(n, size) for n in options)
            filled[number] = at + size


def test_word_ids_of_random_texts_equal_the_tokenizer():
    rng = np.random.default_rng(8)
    signs = [*"aZ9éß.,'- \n\t", "\u00a0", "\u3000", "中", "e\u0301", "'s", "😀", "<|endoftext|>", "Σ", "İ", "\x1c", "½"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 30))) for _ in range(4000)] + [None, "", "a.b,c" * 3000]
    with open(os.path.join(FOLDER, packing.TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = packing.encoder_of(file.read())
    for _ in range(2):
        got = encoder.encode(pa.array(texts))
        want = encoder.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [w.ids for w in want]
    encoder.forget()
    assert encoder.encode(pa.array([], pa.string())) == []
