"""Removing passages that repeat anywhere in a corpus.

A passage counts as repeated when ``window`` consecutive words of it also start
at any other place, in another text or the same one.  The search seeds and
extends:

1. Of the seeds (short word sequences) in every window the smallest by hash is
   its anchor.  Equal windows have equal anchors, so only texts joined by an
   anchor can share a window.
2. An anchor is extended both ways over all windows that it anchors.  Places
   whose whole extension is equal repeat as a whole.
3. Where the places of an anchor differ, as at the ends of a shared passage,
   one place of each kind is compared window by window.
4. Overlapping repeated windows merge into maximal repeats, which are cut out:
   everywhere, or everywhere but at one place.

Places are counted by grouped sums and never paired with each other, so a
passage held by a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlint.llm.tables import documents, joined_words, row_keys, written
from ledgerlint.llm.words import Sequences, Words, leftmost_minimum, text_slices

WINDOW_WORDS = 35
SEED_WORDS = 12

RUNS = "_key long, _check int, start int, windows int, anchor long, context long"
OPEN_WINDOWS = "_key long, _check int, start int, window long, places int"
CUT = "text string, n_words long, n_removed long"


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def find_runs(batches: Iterable[pa.RecordBatch], window: int, seed: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with one anchor, over texts in (_key, _check, text)."""
    for batch in batches:
        for row, data, offsets in text_slices(batch["text"]):
            words = Words(data, offsets)
            if len(words) < window:
                continue
            sequences, grams = Sequences(words.hashes), Sequences(words.hashes).grams(seed)
            anchors = leftmost_minimum(grams, window - seed + 1)
            text = words.text_of_word()[: len(anchors)]
            whole = np.flatnonzero(np.arange(len(anchors)) + window <= words.first[1:][text])
            if not len(whole):
                continue
            anchors = anchors[whole]
            heads = np.flatnonzero(np.diff(anchors, prepend=-1))
            counts = np.diff(heads, append=len(anchors))
            starts, anchors = whole[heads], anchors[heads]
            context = sequences.of(starts, starts + counts - 1 + window) + (anchors - starts).astype(np.uint64)
            text = text[starts]
            rows = pa.array(text + row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_key"].take(rows),
                    batch["_check"].take(rows),
                    pa.array((starts - words.first[text]).astype(np.int32)),
                    pa.array(counts.astype(np.int32)),
                    signed(grams[anchors]),
                    signed(context),
                ],
                names=["_key", "_check", "start", "windows", "anchor", "context"],
            )


def list_items(lists: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """The items of a list column and the row that each belongs to; NULL has none."""
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def whole_numbers(items: pa.StructArray, name: str) -> np.ndarray:
    return items.field(name).to_numpy(zero_copy_only=False).astype(np.int64)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers each."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def hash_windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Every window of the runs listed in ``runs``, with its hash."""
    for batch in batches:
        owner, runs = list_items(batch["runs"])
        start, count, places = (whole_numbers(runs, name) for name in ("start", "windows", "places"))
        for row, data, offsets in text_slices(batch["text"]):
            words = Words(data, offsets)
            own = slice(*np.searchsorted(owner, [row, row + len(words.counts)]))
            at = spread(start[own], count[own])
            text = np.repeat(owner[own] - row, count[own])
            begin = words.first[text] + at
            rows = pa.array(text + row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["_key"].take(rows),
                    batch["_check"].take(rows),
                    pa.array(at.astype(np.int32)),
                    signed(Sequences(words.hashes).of(begin, begin + window)),
                    pa.array(np.repeat(places[own], count[own]).astype(np.int32)),
                ],
                names=["_key", "_check", "start", "window", "places"],
            )


def repeated_spans(
    docs: DataFrame, id_col: str, text_col: str, window: int, seed: int, keep_one: bool = False
) -> DataFrame:
    """(_key, _check, _spans) of each text with repeated passages; spans are word ranges that may overlap.

    With ``keep_one`` no span comes from the first place of a window, by text and start.
    """
    texts = docs.select(*row_keys(id_col, text_col), F.col(text_col).alias("text"))
    runs = texts.mapInArrow(lambda batches: find_runs(batches, window, seed), RUNS)
    # Written first, so that the join can split an anchor that very many texts share.
    common = written(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "common-anchors")
    shared = written(runs.join(common, "anchor"), "shared-anchors")

    place = F.struct("_key", "_check", "start", "windows")
    kinds = shared.groupBy("anchor", "context").agg(F.count("*").alias("places"), F.min(place).alias("place"))
    kinds = written(kinds, "anchor-contexts")
    here = F.struct("_key", "_check", "start")
    several = kinds.where("places > 1").select("anchor", "context", F.struct("place._key", "place._check", "place.start").alias("first"))
    alike = shared.join(several, ["anchor", "context"])

    differing = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    listed = (
        kinds.join(differing, "anchor")
        .select("place.*", F.least("places", F.lit(2)).alias("places"))
        .groupBy("_key", "_check")
        .agg(F.collect_list(F.struct("start", "windows", "places")).alias("runs"))
    )
    windows = written(
        texts.join(listed, ["_key", "_check"]).mapInArrow(lambda batches: hash_windows(batches, window), OPEN_WINDOWS),
        "open-windows",
    )
    again = windows.groupBy("window").agg(F.sum("places").alias("n"), F.min(here).alias("first")).where("n > 1")
    if keep_one:
        alike = alike.where(here != F.col("first"))
        single = windows.join(again, "window").where(here != F.col("first"))
    else:
        single = windows.where("places = 1").join(again, "window")

    spans = alike.select("_key", "_check", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop"))
    spans = spans.union(single.select("_key", "_check", "start", (F.col("start") + window).alias("stop")))
    return spans.groupBy("_key", "_check").agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))


def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Cuts word ranges out of texts, each word with the white space behind it."""
    owner, ranges = list_items(spans)
    start, stop = whole_numbers(ranges, "start"), whole_numbers(ranges, "stop")
    parts = []
    for row, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        own = slice(*np.searchsorted(owner, [row, row + len(words.counts)]))
        first = words.first[owner[own] - row]
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, first + start[own], 1)
        np.add.at(depth, first + stop[own], -1)
        gone = np.flatnonzero(np.cumsum(depth[:-1]) > 0)
        text = words.text_of_word()
        ends = np.minimum(np.append(words.starts, len(data))[1:], offsets[1:][text])
        cut = np.zeros(len(data) + 1, np.int64)
        np.add.at(cut, words.starts[gone], 1)
        np.add.at(cut, ends[gone], -1)
        keep = np.cumsum(cut[:-1]) == 0
        lengths = np.append(0, np.cumsum(keep))[offsets].astype(np.int32)
        kept = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(lengths.tobytes()), pa.py_buffer(data[keep].tobytes())
        )
        removed = np.bincount(text[gone], minlength=len(words.counts))
        parts.append(
            pa.StructArray.from_arrays(
                [kept, pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64))],
                names=["text", "n_words", "n_removed"],
            )
        )
    return pa.concat_arrays(parts)


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    seed: int = SEED_WORDS,
    keep_one: bool = False,
) -> DataFrame:
    """Cuts out of every text the passages that repeat anywhere in the corpus.

    With ``keep_one`` each passage stays at one of its places, so that nothing leaves
    the corpus altogether; rows repeated whole then count as one place.

    Returns the rows and columns of ``docs`` with the text shortened, and
    ``n_words`` and ``n_removed``, which replace columns of these names.  White
    space between kept words stays.  A NULL text stays NULL and has no words.
    Texts shorter than ``window`` words lose nothing.  Rows that are repeated
    whole are copies like any others: each loses all its windows.
    """
    cut = arrow_udf(cut_words, CUT)
    spans = repeated_spans(docs, id_col, text_col, window, seed, keep_one)
    # The row stays in one column meanwhile, so that its names cannot clash with others.
    rows = docs.select(F.struct("*").alias("_row"), *row_keys(id_col, text_col)).join(spans, ["_key", "_check"], "left")
    old = F.col("_row").getField(text_col)
    done = rows.select("_row", cut(old, F.col("_spans")).alias("_cut"))
    kept = [F.col("_row").getField(c).alias(c) for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    return done.select(*kept, F.when(old.isNotNull(), F.col("_cut.text")).alias(text_col), "_cut.n_words", "_cut.n_removed")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many repeat elsewhere in the corpus, and a digest of the rest."""
    cut = remove_repeats(documents(spark, tables_dir))
    return cut.select(
        "doc_id", "n_words", "n_removed", F.sha2(joined_words(F.col("text")).cast("binary"), 256).alias("kept_sha256")
    )
