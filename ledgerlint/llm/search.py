"""Nearest neighbours by inner product, from a forest of random-projection trees.

Each tree halves the vectors again and again by the side of a random plane that
they lie on.  A search keeps one priority queue over the branches of all trees:
the branch whose planes the query crosses by least comes first, and leaves are
read in that order until the wanted recall is likely.  How many leaves that takes
is measured on a sample.  What the leaves hold is ranked by its exact inner
product.

The trees are fitted on a bounded sample; every vector is indexed.  Leaves are
read in blocks of bounded size against blocks of queries, so neither a common
vector nor a large query set ends up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlint.llm.tables import written
from ledgerlint.sources.tables import read_table

TREES = 4
SAMPLE_VECTORS = 8192
LEAF_SAMPLES = 32
TARGET_RECALL = 0.95
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 4096
QUERY_STEP = 256


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as rows of double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Forest:
    """Planes and thresholds of all trees, each in order of level; the children of node i are 2i+1 and 2i+2."""

    planes: np.ndarray
    cuts: np.ndarray
    depth: int
    longest: float
    visited: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, neighbours: int, recall: float, seed: int = 7) -> Forest:
        random = np.random.default_rng(seed)
        depth = max(0, int(np.log2(max(1, len(sample) / LEAF_SAMPLES))))
        planes = random.normal(size=(TREES, 2**depth - 1, sample.shape[1] + 1))
        made = cls(planes, np.zeros((TREES, 2**depth - 1)), depth, longest)
        points = made.lifted(sample)
        for tree in range(TREES):
            node = np.zeros(len(points), np.int64)
            for level in range(depth):
                side = np.einsum("ij,ij->i", points, planes[tree, node])
                for n in range(2**level - 1, 2 ** (level + 1) - 1):
                    if (node == n).any():
                        made.cuts[tree, n] = np.median(side[node == n])
                node = 2 * node + 1 + (side > made.cuts[tree, node])
        made.visited = made.leaves_needed(sample, neighbours, recall)
        return made

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """One coordinate more gives all vectors one length, so that near means a large inner product."""
        rest = np.maximum(self.longest**2 - (vectors**2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree; leaves are numbered across trees."""
        points, out = self.lifted(vectors), []
        for tree in range(TREES):
            node = np.zeros(len(points), np.int64)
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", points, self.planes[tree, node])
                node = 2 * node + 1 + (side > self.cuts[tree, node])
            out.append(node - (2**self.depth - 1) + tree * 2**self.depth)
        return np.column_stack(out)

    def queue(self, queries: np.ndarray) -> np.ndarray:
        """All leaves for each query in the order in which a shared priority queue gives them out."""
        points, priority = np.column_stack([queries, np.zeros(len(queries))]), []
        for tree in range(TREES):
            margin = points @ self.planes[tree].T - self.cuts[tree]
            best = np.full((len(points), 1), np.inf)
            for level in range(self.depth):
                side = margin[:, 2**level - 1 : 2 ** (level + 1) - 1]
                best = np.stack([np.minimum(best, -side), np.minimum(best, side)], 2).reshape(len(points), -1)
            priority.append(best)
        return np.argsort(-np.concatenate(priority, 1), axis=1, kind="stable")

    def leaves_needed(self, sample: np.ndarray, neighbours: int, recall: float) -> int:
        """Leaves to read so that this share of the sample's true neighbours is found."""
        queries = sample[:QUERY_STEP]
        scores = queries @ sample.T
        np.fill_diagonal(scores, -np.inf)
        near = np.argsort(-scores, axis=1)[:, : min(neighbours, max(1, len(sample) - 1))]
        place = np.argsort(self.queue(queries), axis=1)
        found = np.take_along_axis(place, self.leaves(sample)[near].reshape(len(queries), -1), 1)
        return int(np.quantile(found.reshape(*near.shape, TREES).min(2), recall)) + 1


def leaf_blocks(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each leaf's first block and number of blocks.

    Small leaves of one tree share a block; a large leaf is dealt over several.
    """
    blocks = np.maximum(1, -(-held // VECTOR_BLOCK))
    first, made = np.zeros(len(held), np.int64), 0
    for leaves in np.array_split(np.arange(len(held)), TREES):
        small, large = leaves[blocks[leaves] == 1], leaves[blocks[leaves] > 1]
        first[small] = made + np.cumsum(held[small]) // VECTOR_BLOCK
        made = first[leaves].max() + 1 if len(small) else made
        first[large] = made + np.cumsum(blocks[large]) - blocks[large]
        made += blocks[large].sum()
    return first, blocks


def best_of_block(vectors: pa.Table, queries: pa.Table, neighbours: int) -> pa.Table:
    """The best of one block of leaves for each query that reads any of them."""
    schema = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    if not len(vectors) or not len(queries):
        return pa.schema(schema).empty_table()
    vectors = vectors.sort_by("leaf")
    rows, ids, leaf = matrix(vectors["vector"]), vectors["id"].to_numpy(), vectors["leaf"].to_numpy()
    leaves, starts = np.unique(leaf, return_index=True)
    stops = np.append(starts[1:], len(leaf))
    found = []
    for low in range(0, len(queries), QUERY_STEP):
        part = queries.slice(low, QUERY_STEP)
        wanted, names = matrix(part["vector"]), part["id"].to_numpy()
        reads = [np.array(x) for x in part["leaves"].to_pylist()]
        owner = np.repeat(np.arange(len(part)), [len(x) for x in reads])
        reads = np.concatenate(reads)
        scores = np.full((len(part), len(rows)), -np.inf)
        for one, start, stop in zip(leaves, starts, stops, strict=True):
            own = owner[reads == one]
            scores[own, start:stop] = wanted[own] @ rows[start:stop].T
        scores[names[:, None] == ids[None, :]] = -np.inf
        last = max(0, len(rows) - neighbours)
        least = np.partition(scores, last, axis=1)[:, last]
        slack = 1e-9 * np.sqrt((wanted**2).sum(1) * (rows**2).sum(1).max())
        query, row = np.nonzero((scores >= (least - slack)[:, None]) & np.isfinite(scores))
        exact = np.zeros(len(query))
        for d in range(rows.shape[1]):
            exact += wanted[query, d] * rows[row, d]
        order = np.lexsort((ids[row], -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < neighbours
        found.append(pa.table([names[query[kept]], ids[row[kept]], exact[kept]], schema=pa.schema(schema)))
    return pa.concat_tables(found)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without NULL, zero or unfinished vectors; of rows with one id, the smallest vector stays."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(F.col(id_col).isNotNull() & whole & F.exists(vector_col, lambda x: x != 0))
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def nearest(
    rows: DataFrame,
    is_query: str,
    neighbours: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """The nearest other vectors of every query row, by largest inner product.

    ``is_query`` is a SQL condition on ``id``.  Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller id.  NULL and zero vectors, those
    with NULL or infinite components and those of another length than most take
    no part.  Rows with one id count once.
    """
    spark = rows.sparkSession
    vectors = written(usable_vectors(rows, id_col, vector_col), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if common is None:
        return empty
    vectors = vectors.where(F.size("vector") == common["size"])
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow()
    forest = Forest.fit(matrix(sample["vector"]), common["longest"], neighbours, recall)

    place = arrow_udf(lambda v: pa.array(list(forest.leaves(matrix(v)))), "array<long>")
    indexed = written(vectors.withColumn("leaves", place("vector")), "leaves")
    sizes = indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    held = np.zeros(TREES * 2**forest.depth, np.int64)
    held[sizes["leaf"].to_numpy()] = sizes["count"].to_numpy()
    first, blocks = leaf_blocks(held)

    def read(queries: pa.Array) -> pa.Array:
        """The leaves that each query reads, by block."""
        queue, out = forest.queue(matrix(queries)), []
        for leaves in queue:
            # Every vector lies in one leaf of each tree, so this many hold enough different ones.
            enough = np.searchsorted(np.cumsum(held[leaves]), TREES * (neighbours + 1)) + 1
            leaves = leaves[: max(forest.visited, enough)]
            by_block: dict[int, list[int]] = {}
            for leaf in leaves.tolist():
                for block in range(first[leaf], first[leaf] + blocks[leaf]):
                    by_block.setdefault(block, []).append(leaf)
            out.append([{"block": b, "leaves": x} for b, x in by_block.items()])
        return pa.array(out, pa.list_(pa.struct([("block", pa.int64()), ("leaves", pa.list_(pa.int64()))])))

    queries = indexed.where(is_query)
    parts = max(1, -(-queries.count() // QUERY_BLOCK))
    reads = F.explode(arrow_udf(read, "array<struct<block: long, leaves: array<long>>>")("vector")).alias("read")
    asked = queries.select("id", "vector", reads).select(
        F.col("read.block").alias("block"), F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), "id", "vector", "read.leaves"
    )
    starts, spans = (F.lit(x.tolist()) for x in (first, blocks))
    leaf = F.col("leaf").cast("int") + 1
    block = F.element_at(starts, leaf) + F.pmod(F.xxhash64("id"), F.element_at(spans, leaf))
    stored = indexed.select("id", "vector", F.explode("leaves").alias("leaf"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    stored = stored.select(block.alias("block"), every_part, "id", "vector", "leaf")
    found = (
        stored.groupBy("block", "part")
        .cogroup(asked.groupBy("block", "part"))
        .applyInArrow(lambda v, q: best_of_block(v, q, neighbours), "query_id long, vec_id long, score double")
    )
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = best.selectExpr("*", "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank")
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "id % 20 = 0")
