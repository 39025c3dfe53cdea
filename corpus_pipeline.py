"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept.  Between stages the
documents are written to the session's shared folder, so a stop or a lost
executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.languages import identify_languages, learn_languages
from ledgerlint.llm.packing import TOKENIZER_FILE, pack_texts
from ledgerlint.llm.private import find_private, mask_private
from ledgerlint.llm.repeats import remove_repeats
from ledgerlint.llm.similar import one_of_each_group
from ledgerlint.llm.tables import documents, written


def with_text_of(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with n_chars counted anew."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a letter and those unlike any language of the labelled ones."""
    model = learn_languages(docs, "doc_id", "text", "lang")
    return identify_languages(docs, model).where("not rejected").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, also when rows are repeated whole or have no id."""
    return one_of_each_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves passages that several documents share in one of them; documents stay even when little is left."""
    return with_text_of(docs, remove_repeats(docs, keep_one=True))


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces addresses and numbers of persons by their kind."""
    return with_text_of(docs, mask_private(find_private(docs)))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places the tokens of all documents in training sequences."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over the corpus and returns where each piece of text was packed."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
