"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its one- to three-byte sequences,
hashed to a fixed number of features.  Each language has a few centroids, found
by clustering its training texts, so that one language may look different in
different kinds of text.  A text gets the language of the centroid with the
largest cosine.  Texts much farther from it than the language's own training
texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlint.llm.tables import documents, unused_name, written
from ledgerlint.llm.words import text_slices

FEATURES = 4096
GRAM_BYTES = 3
CENTROIDS = 4
# Training texts per language, at most.
SAMPLE_TEXTS = 1000
# Texts with this many different features can come as near to a centroid as any.
FULL_TEXT = 150
ROWS_AT_ONCE = 256
UNKNOWN = "und"

# Letters in lower case; everything that is no letter in ASCII counts as space.
SHAPE = np.full(256, ord(" "), np.uint8)
SHAPE[128:] = np.arange(128, 256)
for first in (ord("a"), ord("A")):
    SHAPE[first : first + 26] = np.arange(ord("a"), ord("a") + 26)


def gram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Feature counts of the texts, some rows at a time."""
    for _, raw, offsets in text_slices(texts):
        for low in range(0, len(offsets) - 1, ROWS_AT_ONCE):
            edges = offsets[low : low + ROWS_AT_ONCE + 1]
            data = SHAPE[raw[edges[0] : edges[-1]]].astype(np.uint32)
            row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            counts = np.zeros((len(edges) - 1) * FEATURES)
            code = np.zeros(len(data), np.uint32)
            for size in range(1, GRAM_BYTES + 1):
                whole = slice(0, max(0, len(data) - size + 1))
                code = code[whole] * np.uint32(257) + data[size - 1 :]
                inside = row[whole] == row[size - 1 :]
                feature = (code * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(20)
                counts += np.bincount((row[whole] * FEATURES + feature)[inside], minlength=len(counts))
            yield counts.reshape(-1, FEATURES)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def vectors(texts: pa.Array, rarity: np.ndarray) -> Iterator[np.ndarray]:
    """Normalised TF-IDF vectors."""
    for counts in gram_counts(texts):
        yield unit(np.log1p(counts) * rarity)


def texts_holding(rows: pa.Table) -> pa.Table:
    """In how many texts of one language each feature occurs."""
    held = sum((counts > 0).sum(0) for counts in gram_counts(rows["text"].combine_chunks()))
    return pa.table({"n": pa.array([len(rows)], pa.int64()), "held": pa.array([held.astype(float)])})


def cluster(rows: pa.Table, rarity: np.ndarray) -> pa.Table:
    """Centroids of one language by spherical k-means, with the smallest cosine that still belongs to it."""
    rows = rows.sort_by("order")
    points = np.concatenate(list(vectors(rows["text"].combine_chunks(), rarity))).astype(np.float32)
    centres = points[np.linspace(0, len(points) - 1, min(CENTROIDS, len(points))).astype(int)]
    for _ in range(10):
        nearest = (points @ centres.T).argmax(1)
        sums = np.stack([points[nearest == c].sum(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        centres = unit(sums)
    least = float(np.quantile((points @ centres.T).max(1), 0.01)) / 2
    lang = pa.array([rows["lang"][0].as_py()] * len(centres), pa.string())
    return pa.table({"lang": lang, "centroid": pa.array(list(centres.astype(float))), "least": [least] * len(centres)})


class Centroids:
    """All languages' centroids; predicts from whole texts alone."""

    def __init__(self, rows: pa.Table, rarity: np.ndarray):
        rows = rows.sort_by("lang")
        self.langs, self.least = rows["lang"].to_pylist(), rows["least"].to_numpy()
        self.centres = np.array(rows["centroid"].to_pylist(), np.float32).reshape(-1, FEATURES)
        self.rarity = rarity

    def predict(self, texts: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        for rows in vectors(texts, self.rarity):
            if not self.langs:
                best = cosine = np.zeros(len(rows), int)
            else:
                cosines = rows.astype(np.float32) @ self.centres.T
                best, cosine = cosines.argmax(1), cosines.max(1)
            # A short text holds few features and cannot come as near.
            near = cosine / np.sqrt(np.clip((rows > 0).sum(1) / FULL_TEXT, 0.01, 1))
            langs += [self.langs[i] if self.langs else UNKNOWN for i in best]
            scores.append(np.clip(cosine, 0, 1).astype(float))
            rejected.append(near < self.least[best] if self.langs else np.ones(len(rows), bool))
        scores, rejected = (np.concatenate(x) for x in (scores, rejected))
        columns = [pa.array(langs, pa.string()), pa.array(scores), pa.array(rejected)]
        return pa.StructArray.from_arrays(columns, names=["lang", "score", "rejected"])


def learn_languages(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> Centroids:
    """Fits centroids on up to ``SAMPLE_TEXTS`` texts per language, chosen by a hash of their ids.

    An id counts once per language, with the least of its texts, however often it is stored.
    """
    ids = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    ids = ids.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("order")).distinct()
    ranked = ids.selectExpr("*", "row_number() OVER (PARTITION BY lang ORDER BY order, id) AS place")
    chosen = ranked.where(F.col("place") <= SAMPLE_TEXTS).select("id", "lang", "order")
    texts = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sample = texts.where("text is not null").join(F.broadcast(chosen), ["id", "lang"])
    sample = written(sample.groupBy("id", "lang", "order").agg(F.min("text").alias("text")), "language-sample")
    held = sample.groupBy("lang").applyInArrow(texts_holding, "n long, held array<double>").toArrow()
    total = sum(held["n"].to_pylist())
    rarity = np.log((1 + total) / (1 + np.sum(held["held"].to_pylist() or np.zeros((1, FEATURES)), axis=0)))
    found = sample.groupBy("lang").applyInArrow(
        lambda rows: cluster(rows, rarity), "lang string, centroid array<double>, least double"
    )
    return Centroids(found.toArrow(), rarity)


def identify_languages(docs: DataFrame, model: Centroids, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``; columns of these names are replaced.

    A NULL text or one without a letter is ``und``, scores 0 and is rejected, as
    is every text when nothing was learned.  Of languages that are equally near, the first by name counts.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    predict = arrow_udf(lambda texts: known.value.predict(texts), "lang string, score double, rejected boolean")
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found, has_letter = unused_name(docs, "_found"), unused_name(docs, "_lettered")
    done = docs.withColumns({found: predict(text_col), has_letter: lettered})
    return done.withColumns(
        {
            "lang_pred": F.when(F.col(has_letter), F.col(found)["lang"]).otherwise(UNKNOWN),
            "score": F.when(F.col(has_letter), F.col(found)["score"]).otherwise(0.0),
            "rejected": ~F.col(has_letter) | F.col(found)["rejected"],
        }
    ).drop(found, has_letter)


def is_held_out(ident: Column, parts: int, part: int) -> Column:
    """A fixed share of rows, by the CRC-32 of the id as text."""
    return F.crc32(ident.cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir).withColumn("held_out", is_held_out(F.col("doc_id"), 3, 1))
    model = learn_languages(docs.where("not held_out"), "doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
