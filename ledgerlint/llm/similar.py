"""Near-duplicate texts: a similarity join on word shingles by chosen paths.

Texts are compared by the Jaccard similarity of their sets of five-word
shingles.  Candidates come from chosen paths: in every run a set picks a few of
its own shingles by a hash that all sets share, about one for each that a
similar partner is sure to have, and joins the buckets of those it picked.
Similar sets meet in a bucket with a known chance.  Buckets that come out large
are split again in the same way.  Small ones, and whatever is left after the
last split, are compared pair by pair, in blocks of bounded size.  The number of
runs follows from the recall asked for.

Texts with the same shingle set are compared once, as one class.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlint.llm.components import components
from ledgerlint.llm.repeats import spread
from ledgerlint.llm.tables import documents, row_keys, written
from ledgerlint.llm.words import Sequences, Words, mix, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.999
SMALL_BUCKET = 256
BLOCK = 1024
STEP_TOKENS = 1 << 18

PATHS = "set_id long, size int, nodes array<struct<path: long, deeper: array<long>>>"


def runs_needed(recall: float, depth: int = 2) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    Such a pair shares one pick on average at each level, so it survives a
    level with probability 1 - exp(-p), where p holds for the levels below.
    """
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


class ShingleSets:
    """The distinct shingles of some texts, as hashes in order of text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, words_each: int):
        words = Words(data, offsets)
        sequences = Sequences(words.hashes)
        count = np.maximum(words.counts - words_each + 1, np.minimum(words.counts, 1))
        start = spread(words.first[:-1], count)
        text = np.repeat(np.arange(len(count)), count)
        hashes = sequences.of(start, np.minimum(start + words_each, words.first[1:][text]))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.append(True, (np.diff(hashes) != 0) | (np.diff(text) != 0))[: len(hashes)]
        self.hashes, self.text = hashes[new], text[new]
        self.sizes = np.bincount(self.text, minlength=len(count))
        self.first = np.append(0, np.cumsum(self.sizes))

    def names(self) -> np.ndarray:
        """One hash for each set; equal sets have equal ones."""
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(self.hashes)))
        return mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64))


def nested(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), values)


def choose_paths(texts: pa.Array, words_each: int, similarity: float, runs: int) -> pa.Array:
    """Each text's set name, size, first picks of every run and the picks below them."""
    parts = []
    for _, data, offsets in text_slices(texts):
        sets = ShingleSets(data, offsets, words_each)
        chance = np.minimum(1 / (similarity * np.maximum(sets.sizes, 1)), 1 - 1e-9)
        limit = (chance * 2.0**64).astype(np.uint64)
        of_token = limit[sets.text]
        owner, path = [], []
        for run in range(runs):
            seed = mix(np.array([run + 1], np.uint64))
            picked = np.flatnonzero(mix(sets.hashes ^ seed) < of_token)
            owner.append(sets.text[picked])
            path.append(mix(sets.hashes[picked] + seed))
        owner, path = np.concatenate(owner), np.concatenate(path)
        order = np.argsort(owner, kind="stable")
        owner, path = owner[order], path[order]

        below, counts = [np.zeros(0, np.uint64)], np.zeros(len(path), np.int64)
        size, at = sets.sizes[owner], 0
        total = np.cumsum(size)
        while at < len(path):
            stop = max(at + 1, int(np.searchsorted(total, total[at] + STEP_TOKENS)))
            node = np.repeat(np.arange(at, stop), size[at:stop])
            token = sets.hashes[spread(sets.first[owner[at:stop]], size[at:stop])]
            picked = np.flatnonzero(mix(token ^ path[node]) < limit[owner[node]])
            below.append(mix(token[picked] + path[node[picked]] * np.uint64(3)))
            counts += np.bincount(node[picked], minlength=len(path))
            at = stop
        deeper = nested(pa.array(np.concatenate(below).view(np.int64)), counts)
        nodes = pa.StructArray.from_arrays([pa.array(path.view(np.int64)), deeper], names=["path", "deeper"])
        names = pa.array(sets.names().view(np.int64), mask=sets.sizes == 0)
        parts.append(
            pa.StructArray.from_arrays(
                [names, pa.array(sets.sizes.astype(np.int32)), nested(nodes, np.bincount(owner, minlength=len(sets.sizes)))],
                names=["set_id", "size", "nodes"],
            )
        )
    return pa.concat_arrays(parts)


def shingle_bytes(texts: pa.Array, words_each: int) -> pa.Array:
    """Each text's distinct shingles as 32-bit hashes, packed."""
    packed = []
    for _, data, offsets in text_slices(texts):
        sets = ShingleSets(data, offsets, words_each)
        short = (sets.hashes >> np.uint64(32)).astype(np.uint32)
        packed += [short[a:b].tobytes() for a, b in zip(sets.first[:-1], sets.first[1:], strict=True)]
    return pa.array(packed, pa.binary())


def overlaps(items: list[np.ndarray], split: int) -> np.ndarray:
    """How many items each of the first ``split`` sets shares with each of the others."""
    row = np.repeat(np.arange(len(items)), [len(x) for x in items])
    values, column, held = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    common = held > 1
    column = np.where(common, np.cumsum(common) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((split, len(items) - split), np.float32)
    for low in range(0, int(common.sum()), 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        grid = np.zeros((len(items), 4096), np.float32)
        grid[row[part], column[part] - low] = 1
        shared += grid[:split] @ grid[split:].T
    return shared


def smallest_connected(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that chains of ``near`` places connect with each row and column."""
    top = np.iinfo(np.int64).max
    while True:
        of_row = np.minimum(rows, np.where(near, columns, top).min(1))
        of_column = np.minimum(columns, np.where(near, of_row[:, None], top).min(0))
        if (of_row == rows).all() and (of_column == columns).all():
            return rows, columns
        rows, columns = of_row, of_column


def compare(bucket: int, left: pa.Table, right: pa.Table | None, similarity: float) -> tuple[np.ndarray, ...]:
    """Links within ``left``, or between ``left`` and ``right``: sets, linked documents of each, smallest connected set.

    A pair that meets in several buckets counts in the first of them only.
    """
    both = pa.concat_tables([left, right if right is not None else left])
    tokens = [np.frombuffer(x, np.uint32) for x in both["tokens"].to_pylist()]
    earlier = [np.array([b for b in x if b < bucket], np.int64) for x in both["buckets"].to_pylist()]
    ids, copies = both["set_id"].to_numpy(), both["copies"].to_numpy()
    split, sizes = len(left), np.array([len(x) for x in tokens])
    shared = overlaps(tokens, split)
    union = sizes[:split, None] + sizes[None, split:] - shared
    linked = (shared >= similarity * union - 1e-6) & (overlaps(earlier, split) == 0)
    same = ids[:split, None] == ids[None, split:]
    linked &= ~same
    lowest = smallest_connected(linked | same, ids[:split], ids[split:])
    out = [(ids[:split], linked @ copies[split:], lowest[0])]
    if right is not None:
        out.append((ids[split:], copies[:split] @ linked, lowest[1]))
    ids, links, lowest = (np.concatenate(x) for x in zip(*out, strict=True))
    found = links > 0
    return ids[found], links[found], lowest[found]


def compare_bucket(rows: pa.Table, similarity: float) -> pa.Table:
    """Compares the sets of one bucket, or of a pair of its blocks."""
    bucket, one, two = (rows[c][0].as_py() for c in ("bucket", "one", "two"))
    rows = rows.take(pa.array(np.unique(rows["set_id"].to_numpy(), return_index=True)[1]))  # repeated rows
    block = rows["block"].to_numpy()
    left = rows.filter(pa.array(block == one))
    right = rows.filter(pa.array(block == two)) if one != two else None
    if not len(left) or right is not None and not len(right):
        ids = links = lowest = np.zeros(0, np.int64)
    else:
        ids, links, lowest = compare(bucket, left, right, similarity)
    return pa.table({"set_id": ids, "links": links.astype(np.int64), "lowest": lowest})


def buckets_of(sets: DataFrame) -> DataFrame:
    """(bucket, set_id) of all buckets that hold two sets or more; large ones are split once more."""
    nodes = sets.select("set_id", F.explode("nodes").alias("node")).select("set_id", "node.*")
    sizes = nodes.groupBy("path").count().where("count > 1")
    first = nodes.join(sizes, "path")
    small = first.where(F.col("count") <= SMALL_BUCKET).select(F.col("path").alias("bucket"), "set_id")
    split = first.where(F.col("count") > SMALL_BUCKET).select(F.explode("deeper").alias("bucket"), "set_id")
    held = written(small.union(split).distinct(), "buckets")
    # Buckets with the same members need comparing once.
    members = held.groupBy("bucket").agg(
        F.count("*").alias("held"), F.bit_xor("set_id").alias("x"), F.bit_xor(F.xxhash64("set_id")).alias("y")
    )
    kept = members.where("held > 1").groupBy("held", "x", "y").agg(F.min("bucket").alias("bucket"))
    return held.join(kept.select("bucket", "held"), "bucket")


def linked_sets(texts: DataFrame, sets: DataFrame, words_each: int, similarity: float) -> DataFrame:
    """(set_id, links, lowest) of sets with links, from every bucket where they have any."""
    held = written(buckets_of(sets), "bucket-members")
    lists = held.groupBy("set_id").agg(F.collect_list("bucket").alias("buckets"))
    pack = arrow_udf(lambda column: shingle_bytes(column, words_each), "binary")
    wanted = lists.join(sets.select("set_id", "copies", "place.*"), "set_id")
    packed = texts.join(wanted, ["_key", "_check"]).select("set_id", "copies", "buckets", pack("text").alias("tokens"))
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    rows = held.join(packed, "set_id").withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
    others = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    rows = rows.select("*", others).withColumns(
        {"one": F.least("block", "other"), "two": F.greatest("block", "other")}
    )
    columns = ["bucket", "one", "two", "block", "set_id", "copies", "buckets", "tokens"]
    return (
        rows.select(columns)
        .groupBy("bucket", "one", "two")
        .applyInArrow(lambda table: compare_bucket(table, similarity), "set_id long, links long, lowest long")
    )


def grouped_sets(
    docs: DataFrame, id_col: str, text_col: str, words_each: int, similarity: float, recall: float
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with their shingle sets, and each set's group, smallest id of the group and links.

    A group is named by one of its sets, so groups without any id differ too.
    """
    runs = runs_needed(recall)
    choose = arrow_udf(lambda column: choose_paths(column, words_each, similarity, runs), PATHS)
    texts = docs.select(*row_keys(id_col, text_col), F.col(text_col).alias("text"))
    found = docs.select(F.col(id_col).alias("id"), *row_keys(id_col, text_col), choose(text_col).alias("set"))
    found = written(found.select("id", "_key", "_check", "set.*"), "shingle-sets")

    sets = (
        found.where("set_id is not null")
        .groupBy("set_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("id"),
            F.min(F.struct("_key", "_check")).alias("place"),
            F.first("nodes").alias("nodes"),
        )
    )
    sets = written(sets, "distinct-sets")
    links = written(linked_sets(texts, sets, words_each, similarity), "links")
    counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("set_id").alias("a"), F.col("lowest").alias("b")))
    named = groups.join(sets.select(F.col("set_id").alias("node"), "id"), "node")
    classes = named.groupBy("root").agg(F.min("id").alias("class_id"))
    linked = groups.join(classes, "root").select(F.col("node").alias("set_id"), "root", "class_id")
    of_set = (
        sets.select("set_id", "id", "copies")
        .join(linked, "set_id", "left")
        .join(counts, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("root", "set_id").alias("group"),
            F.coalesce("class_id", "id").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return found, of_set


def similar_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_each: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Groups near-duplicate texts.

    Returns the rows and columns of ``docs`` with ``class_id``, the smallest id
    among all texts that links connect, and ``n_links``, the number of other
    rows at ``similarity`` or more; columns of these names are replaced.  Rows
    repeated whole are copies of each other.  A text of fewer words than a
    shingle is one shingle.  NULL texts and texts without a word have no links
    and their own id as class.
    """
    found, of_set = grouped_sets(docs, id_col, text_col, words_each, similarity, recall)
    of_set = of_set.select("set_id", "class_id", "n_links")
    of_row = found.select("_key", "_check", "set_id").distinct().join(of_set, "set_id").drop("set_id")
    # The row stays in one column meanwhile, so that its names cannot clash with others.
    rows = docs.select(F.struct("*").alias("_row"), *row_keys(id_col, text_col)).join(of_row, ["_key", "_check"], "left")
    return rows.select(
        *[F.col("_row").getField(c).alias(c) for c in docs.columns if c not in ("class_id", "n_links")],
        F.coalesce("class_id", F.col("_row").getField(id_col)).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def one_of_each_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_each: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Keeps one row of each group of near-duplicate texts: one with the smallest id, if any has an id.

    Of rows repeated whole one stays as well.  NULL texts and texts without a
    word belong to no group and all stay.
    """
    found, of_set = grouped_sets(docs, id_col, text_col, words_each, similarity, recall)
    rows = found.join(of_set.select("set_id", "group"), "set_id").groupBy("group", "_key", "_check")
    rows = rows.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "_key", "_check", "copies")).alias("first")
    chosen = rows.groupBy("group").agg(first).select("first._key", "first._check", "first.copies")
    wordless = found.where("set_id is null").select("_key", "_check", F.lit(1).cast("long").alias("copies")).distinct()
    chosen = written(chosen.union(wordless), "chosen-rows")
    kept = docs.select(F.struct("*").alias("_row"), *row_keys(id_col, text_col)).join(chosen, ["_key", "_check"])
    # Only rows that share id and text need comparing with each other.
    repeated = kept.where("copies > 1").groupBy("_key", "_check").agg(F.first("_row").alias("_row"))
    return kept.where("copies = 1").select("_row.*").union(repeated.select("_row.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near duplicates and how many documents are at least 80% alike."""
    return similar_texts(documents(spark, tables_dir)).select("doc_id", "class_id", "n_links")
