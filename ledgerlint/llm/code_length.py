"""How well a language model predicts each document: prediction by partial matching.

The model is a trie of byte contexts, learned from all training documents.  A
text is coded byte by byte from the longest known context.  A byte not seen
there costs an escape to the next shorter context, which no longer reckons with
the bytes seen in the longer one (symbol exclusion).  The logarithms of these
chances add up to the document's code length.

The model grows with the training texts and stays a table.  Each distinct context
and byte of the texts is looked up once, among the contexts that end alike.

For comparison each document is scored by plain word counts too.  The commonest
contexts and words are sent to all tasks as tables of fixed size; only the others
are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.similar import nested
from ledgerlint.llm.tables import documents, written_last
from ledgerlint.llm.words import IS_SPACE, Words, text_slices

CONTEXT_BYTES = 5
# Text read by one task, at least and at most, and rows of the model that are searched together.
SMALL_PART_BYTES, PART_BYTES = 1 << 23, 1 << 26
GROUP_ROWS = 1 << 17
COMMON_WORDS = 1 << 17
COMMON_GRAMS = 1 << 20
# Equal words or contexts among so many are counted at once.
STEP_ITEMS = 1 << 22

# A document ends with this token; no word holds white space.
END = b"\n"
SPACE_BYTE, END_BYTE = ord(" "), ord(END)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
FOLDED = np.where(IS_SPACE, SPACE_BYTE, LOWER).astype(np.uint8)
SPREAD = 0x9E3779B97F4A7C15

COUNTS = "key long, n long, times long"
SUMS = "at long, words long, known long, base double, score double, other_words array<long>, other_grams array<long>"
SUM_NAMES = [column.split()[0] for column in SUMS.split(", ")]


def ended(texts: pa.Array) -> pa.Array:
    """Each text with a space and END behind it."""
    end, nothing = (pa.scalar(x, pa.large_string()) for x in (" \n", ""))
    return pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), end, nothing)


def text_grams(data: np.ndarray, offsets: np.ndarray, context: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to predict, each with the ``context`` bytes before it as one number, and where each text begins.

    Coded are the words of each :func:`ended` text with a space behind each, then
    END.  Contexts reach back to the END in front of their text at most.
    """
    data, last = FOLDED[data], offsets[1:] - 1
    inside = data != SPACE_BYTE
    coded = inside.copy()
    coded[1:] |= inside[:-1]
    coded[last], data[last] = True, END_BYTE
    data = np.concatenate([np.array([0] * 6 + [END_BYTE], np.uint8), data[coded]])
    eights = np.lib.stride_tricks.sliding_window_view(data, 8).view(">u8")[:, 0]
    grams = eights & np.uint64((1 << (8 * context + 8)) - 1)
    stops = np.flatnonzero(data[7:] == END_BYTE)
    starts = np.append(0, stops[:-1] + 1)
    for behind in range(context - 1):
        at = starts[starts + behind <= stops] + behind
        grams[at] &= np.uint64((1 << (8 * behind + 16)) - 1)
    return grams, starts


def context_bytes(grams: np.ndarray, context: int) -> np.ndarray:
    """How many bytes each context has: fewer than ``context`` only where it begins with END, which no word holds."""
    order = np.full(len(grams), context, np.int32)
    for k in range(1, context):
        order[grams >> np.uint64(8 * k) == END_BYTE] = k
    return order


def counted(kept: list[np.ndarray], learned: bool) -> pa.RecordBatch:
    """Distinct keys with their number in training texts and in all texts."""
    keys, times = np.unique(np.concatenate(kept), return_counts=True)
    columns = [pa.array(keys.view(np.int64)), pa.array(times * learned), pa.array(times)]
    return pa.RecordBatch.from_arrays(columns, names=["key", "n", "times"])


def count_keys(
    batches: Iterable[pa.RecordBatch], keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Counts the keys that ``keys_of`` finds in the bytes and offsets of :func:`ended` texts."""
    kept: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for batch in batches:
        for learned, keys in kept.items():
            texts = batch["text"].filter(pc.equal(batch["learn"], learned))
            for _, data, offsets in text_slices(ended(texts)):
                keys.append(keys_of(data, offsets))
                if sum(map(len, keys)) >= STEP_ITEMS:
                    yield counted(keys, learned)
                    keys.clear()
    for learned, keys in kept.items():
        if keys:
            yield counted(keys, learned)


def grams_at(data: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """The byte at each place and ``order`` bytes before it, as one number."""
    out = np.zeros(len(at), np.uint64)
    for back in range(order, -1, -1):
        out = (out << np.uint64(8)) | data[at - back].astype(np.uint64)
    return out


def shorten_grams(batches: Iterable[pa.RecordBatch], context: int) -> Iterator[pa.RecordBatch]:
    """Adds each gram up under all its shorter contexts as well; ``times`` stays with the given ones."""
    names = ["context", "gram", "n", "times"]
    for batch in batches:
        keys, n = batch["key"].to_numpy().view(np.uint64), batch["n"].to_numpy()
        held = context_bytes(keys, context)
        yield pa.RecordBatch.from_arrays([pa.array(held), batch["key"], batch["n"], batch["times"]], names=names)
        for order in range(context):
            own = (held > order) & (n > 0)
            grams, which = np.unique(keys[own] & np.uint64((1 << (8 * order + 8)) - 1), return_inverse=True)
            count = np.bincount(which, weights=n[own], minlength=len(grams)).astype(np.int64)
            columns = [np.full(len(grams), order, np.int32), grams.view(np.int64), count, np.zeros(len(grams), np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=names)


ESCAPE_CLASSES = (16, 64)


def escape_class(seen: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts with about as many different bytes and as many counts share one escape estimate."""
    size = np.minimum(2 * np.log2(np.maximum(total, 1)), 63)
    return np.clip(seen, 0, 15).astype(int), size.astype(int)


def escape_events(seen: np.ndarray, total: np.ndarray, once: np.ndarray) -> np.ndarray:
    """Leaving out each count in turn: how many would have been new to their context, and of how many."""
    escapes, events = np.zeros((2, *ESCAPE_CLASSES))
    new, old = escape_class(seen - 1, total - 1), escape_class(seen, total - 1)
    np.add.at(escapes, new, once)
    np.add.at(events, new, once)
    np.add.at(events, old, total - once)
    return np.stack([escapes, events])


def sum_escapes(batches: Iterable[pa.RecordBatch], context: int) -> Iterator[pa.RecordBatch]:
    """The escape events of many contexts, added up for each context length and class."""
    sums = np.zeros((context + 1, 2, *ESCAPE_CLASSES))
    for batch in batches:
        order, seen, total, once = (batch[c].to_numpy() for c in ("context", "seen", "total", "once"))
        for k in np.unique(order):
            own = order == k
            sums[k] += escape_events(seen[own], total[own], once[own])
    cell = np.flatnonzero(sums)
    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(sums.ravel()[cell].astype(np.int64))], names=["cell", "n"])


class Trie:
    """Byte contexts with what followed them.  Sorted arrays for each context length.

    ``events`` holds the escape events of each length when these contexts are
    only some of a model's.
    """

    def __init__(
        self, order: np.ndarray, gram: np.ndarray, count: np.ndarray, context: int, events: np.ndarray | None = None
    ):
        self.levels = []
        for k in range(context + 1):
            own = np.flatnonzero(order == k)
            grams, counts = gram[own].view(np.uint64), count[own].astype(np.float64)
            by = np.argsort(grams)
            grams, counts = grams[by], counts[by]
            contexts, which = np.unique(grams >> np.uint64(8), return_inverse=True)
            seen = np.bincount(which, minlength=len(contexts)).astype(np.float64)
            total = np.bincount(which, weights=counts, minlength=len(contexts))
            once = np.bincount(which, weights=counts == 1, minlength=len(contexts))
            escapes, tried = escape_events(seen, total, once) if events is None else events[k]
            hidden = np.zeros(len(contexts))
            if k:  # what the next shorter context holds of the bytes seen here
                below = self.find(self.levels[-1][0], grams & np.uint64((1 << (8 * k)) - 1))[0]
                hidden = np.bincount(which, weights=self.levels[-1][1][below], minlength=len(contexts))
            self.levels.append((grams, counts, contexts, seen, total, hidden, (escapes + 0.5) / (tried + 1)))

    @staticmethod
    def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(known):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        return at, known[at] == wanted

    def chances(self, data: np.ndarray, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """log10 of the chance of the byte at each place, given up to ``depth`` bytes before it."""
        chance = np.zeros(len(at))
        hidden, seen = np.zeros(len(at)), np.zeros(len(at))
        open_ = np.arange(len(at))
        for k in range(len(self.levels) - 1, -1, -1):
            grams, counts, contexts, seen_k, total, hidden_k, escape = self.levels[k]
            now = open_[depth[open_] >= k]
            gram = grams_at(data, at[now], k)
            node, known = self.find(contexts, gram >> np.uint64(8))
            now, gram, node = now[known], gram[known], node[known]
            fresh = seen_k[node] - seen[now]
            mass = total[node] - hidden[now]
            place, hit = self.find(grams, gram)
            left = escape[escape_class(fresh, mass)]
            part = np.where(hit, (1 - left) * counts[place] if len(counts) else 0.0, left * mass)
            usable = mass > 0  # else every byte seen here was seen in the longer context
            chance[now[usable]] += np.log10(part[usable] / mass[usable])
            hidden[now], seen[now] = hidden_k[node], seen_k[node]
            done = np.zeros(len(at), bool)
            done[now[hit]] = True
            open_ = open_[~done[open_]]
        chance[open_] -= np.log10(256 - seen[open_])
        return chance


class Common:
    """Finds the places of common keys.  One look is enough for most: the keys given first have the first table."""

    def __init__(self, keys: np.ndarray):
        self.places, self.tables, left, size = np.empty(len(keys), np.int64), [], np.arange(len(keys)), 0
        factor = SPREAD
        while len(left):
            bits = len(left).bit_length()
            slots = self.slots(keys[left], factor, bits)
            owner = np.zeros(1 << bits, np.int64)  # a key in others' slots is never met there
            owner[slots[::-1]] = np.arange(len(left))[::-1]
            self.tables.append((keys[left][owner], factor, bits, size))
            self.places[left] = size + slots
            left = left[owner[slots] != np.arange(len(left))]
            size, factor = size + len(owner), factor * SPREAD % (1 << 64)
        self.size = max(size, 1)

    @staticmethod
    def slots(keys: np.ndarray, factor: int, bits: int) -> np.ndarray:
        return ((keys * np.uint64(factor)) >> np.uint64(64 - bits)).view(np.int64)

    def placed(self, values: np.ndarray) -> np.ndarray:
        """The values of the keys, for use with the places found."""
        out = np.zeros(self.size, values.dtype)
        out[self.places] = values
        return out

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, and whether it is known."""
        at, hit = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        for i, (keys, factor, bits, start) in enumerate(self.tables):
            if not i:  # all keys are looked for here, so none are picked out
                at = self.slots(wanted, factor, bits)
                hit = keys[at] == wanted
                open_ = np.flatnonzero(~hit)
                continue
            slots = self.slots(wanted[open_], factor, bits)
            found = keys[slots] == wanted[open_]
            at[open_[found]], hit[open_[found]] = start + slots[found], True
            open_ = open_[~found]
        return at, hit


def gram_chances(rows: pa.Table, short: pa.Table, events: np.ndarray, context: int) -> pa.Table:
    """The chances of the grams in ``rows`` that texts hold, from all longer contexts that end like theirs."""
    order, gram, n, times = (rows[c].to_numpy() for c in ("context", "gram", "n", "times"))
    held = (n > 0) & (order > 1)
    model = [np.append(x[held], short[c].to_numpy()) for c, x in (("context", order), ("gram", gram), ("n", n))]
    trie = Trie(*model, context, events)
    asked = times > 0
    order, gram = order[asked], gram[asked]
    shifts = np.arange(8 * context, -1, -8, dtype=np.uint64)
    data = (gram.view(np.uint64)[:, None] >> shifts).astype(np.uint8).ravel()
    chance = trie.chances(data, np.arange(context, len(data), context + 1), order)
    return pa.table({"key": gram, "times": times[asked], "chance": chance})


def all_chances(texts: DataFrame, context: int) -> DataFrame:
    """(key, times, chance) of all grams in the texts, by a model of all training texts."""
    spark = texts.sparkSession
    n, times = F.sum("n").alias("n"), F.sum("times").alias("times")
    found = texts.mapInArrow(
        lambda b: count_keys(b, lambda data, offsets: text_grams(data, offsets, context)[0]), COUNTS
    )
    longest = found.groupBy("key").agg(n, times)
    grams = longest.mapInArrow(lambda b: shorten_grams(b, context), "context int, gram long, n long, times long")
    grams = written_last(grams.groupBy("context", "gram").agg(n, times), "byte-contexts")

    contexts = grams.where("n > 0").groupBy("context", F.shiftrightunsigned("gram", 8).alias("before"))
    contexts = contexts.agg(F.count("*").alias("seen"), F.sum("n").alias("total"), F.count_if(F.col("n") == 1).alias("once"))
    cells = contexts.drop("before").mapInArrow(lambda b: sum_escapes(b, context), "cell long, n long")
    events = np.zeros((context + 1, 2, *ESCAPE_CLASSES))
    for row in cells.groupBy("cell").agg(n).collect():
        events.flat[row["cell"]] = row["n"]

    # Contexts of one byte or none are 65,792 rows at most; the longer ones are searched by their last two bytes.
    short = spark.sparkContext.broadcast((grams.where("context < 2 and n > 0").drop("times").toArrow(), events))
    groups = math.ceil(grams.count() / GROUP_ROWS) or 1
    ending = F.shiftrightunsigned("gram", 8).bitwiseAND(F.lit(0xFFFF))
    searched = grams.where("context > 1 or times > 0").groupBy(F.pmod(F.xxhash64(ending), F.lit(groups)).alias("group"))
    chances = searched.applyInArrow(
        lambda rows: gram_chances(rows, *short.value, context), "key long, times long, chance double"
    )
    return written_last(chances, "context-chances")


def commonest(counts: DataFrame, most: int) -> pa.Table:
    """The rows with the largest ``times``, ``most`` at most, in falling order.

    Rows that are about equally common are taken together or not at all.
    """
    level = F.floor(8 * F.log2("times"))
    least, size = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        size += row["count"]
        if size > most:
            break
        least = row["level"]
    rows = counts.where(F.lit(False) if least is None else level >= least).toArrow()
    return rows.sort_by([("times", "descending"), ("key", "ascending")])


def sum_texts(
    batches: Iterable[pa.RecordBatch], words: pa.Table, grams: pa.Table, context: int
) -> Iterator[pa.RecordBatch]:
    """Per text: its number of words, sums over common words and contexts, and the keys of the others."""
    known_words, known_grams = (Common(t["key"].to_numpy().view(np.uint64)) for t in (words, grams))
    learned, base = (known_words.placed(x) for x in (words["n"].to_numpy() > 0, words["base"].to_numpy()))
    chance = known_grams.placed(grams["chance"].to_numpy())
    for batch in batches:
        for row, data, offsets in text_slices(ended(batch["text"])):
            found = Words(LOWER[data], offsets)
            text, size = found.text_of_word(), len(found.counts)
            at, hit = known_words.find(found.hashes)
            own, at = text[hit], at[hit]
            known = np.bincount(own, weights=learned[at], minlength=size).astype(np.int64)
            sums = np.bincount(own, weights=base[at], minlength=size)
            other_words = nested(pa.array(found.hashes[~hit].view(np.int64)), np.bincount(text[~hit], minlength=size))

            keys, starts = text_grams(data, offsets, context)
            at, hit = known_grams.find(keys)
            score = np.add.reduceat(np.where(hit, chance[at], 0.0), starts)
            others = np.flatnonzero(~hit)
            number = np.diff(np.append(np.searchsorted(others, starts), len(others)))
            other_grams = nested(pa.array(keys[others].view(np.int64)), number)
            columns = [batch["at"].slice(row, size), *map(pa.array, (found.counts.astype(np.int64), known, sums, score))]
            yield pa.RecordBatch.from_arrays([*columns, other_words, other_grams], names=SUM_NAMES)


def score_texts(
    docs: DataFrame, learn: Column, text_col: str = "text", context: int = CONTEXT_BYTES
) -> DataFrame:
    """Scores every text with a model learned from the rows where ``learn`` holds.

    Texts are lower-cased (A to Z) and read as words, then one end token.
    Returns the rows and columns of ``docs`` with ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 chance by
    word counts, one added to each) and ``score`` (log10 chance by the trie);
    columns of these names are replaced.  A NULL or empty text is the end token
    alone.  Repeated rows count and are scored each.  With nothing to learn
    from, all bytes are equally likely.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in docs.columns if c not in added]
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    rows = docs.select(
        F.monotonically_increasing_id().alias("at"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
        F.col(text_col).alias("text"),
        F.struct(*[c for c in kept if c != text_col], F.lit(0).alias("_")).alias("row"),
    )
    # Every task counts the common contexts again, so there are no more than keep the cores busy.
    parts = max(min(spark.sparkContext.defaultParallelism, size // SMALL_PART_BYTES), math.ceil(size / PART_BYTES), 1)
    rows = written_last(rows.repartition(parts, "at"), "texts")
    texts = rows.select("learn", "text")

    counts = texts.mapInArrow(lambda b: count_keys(b, lambda data, offsets: Words(LOWER[data], offsets).hashes), COUNTS)
    counts = written_last(counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("times").alias("times")), "word-counts")
    ends = texts.where("learn").count()
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    every, log_all = total + ends, float(np.log10(total + ends + kinds + (ends > 0) + 1))
    counts = counts.withColumn("base", F.log10(F.col("n") + 1) - F.lit(log_all))
    chances = all_chances(texts, context)

    common = spark.sparkContext.broadcast((commonest(counts, COMMON_WORDS), commonest(chances, COMMON_GRAMS)))
    sums = rows.select("at", "text").mapInArrow(lambda b: sum_texts(b, *common.value, context), SUMS)
    sums = written_last(sums, "text-sums")
    zero = F.lit(0)
    words = sums.select("at", F.explode("other_words").alias("key")).join(counts, "key")
    words = words.select("at", (F.col("n") > 0).cast("long").alias("known"), "base", F.lit(0.0).alias("score"))
    grams = sums.select("at", F.explode("other_grams").alias("key")).join(chances, "key")
    nothing = [F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base")]
    grams = grams.select("at", *nothing, F.col("chance").alias("score"))
    rest = words.union(grams).groupBy("at").agg(*[F.sum(c).alias(f"other_{c}") for c in ("known", "base", "score")])
    return rows.join(sums, "at").join(rest, "at", "left").select(
        *[(F.col("text") if c == text_col else F.col("row").getField(c)).alias(c) for c in kept],
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("other_known", zero) + int(ends > 0)).alias("n_known"),
        F.lit(every).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("other_base", zero) + float(np.log10(ends + 1)) - log_all).alias("base_score"),
        (F.col("score") + F.coalesce("other_score", zero)).alias("score"),
    )


def document_code_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 chance by word counts and by the byte-context model.

    One document in seven, by a checksum of its id, is held out of the training.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
    return score_texts(docs, ~F.col("held_out")).drop("text")
