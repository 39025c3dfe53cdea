"""Stages of the corpus pipeline: on rows that a repeated load leaves behind, and one after the other."""

import random
import tempfile

from corpus_pipeline import STAGES, one_of_each, run, without_repeats
from ledgerlint.llm.repeats import remove_repeats
from ledgerlint.llm.similar import similar_texts
from ledgerlint.llm.tables import documents, written
from tests.llm.texts import comparable, frame, sentence


def test_one_document_of_each_group_stays_whole(spark):
    rng = random.Random(6)
    twice, nameless, alone = (sentence(rng, 60, stem) for stem in "abc")
    edited = " ".join([*twice.split(" ")[:-1], "other"])
    rows = [(i, text, "xx", 0, None) for i, text in [(4, twice), (4, twice), (9, edited), (9, edited), (5, alone)]]
    rows += [(None, nameless, "xx", 0, None)] * 3 + [(None, nameless + " more", "xx", 0, None)]
    rows += [(7, None, "xx", 0, None)] * 2 + [(None, " ", "xx", 0, None)] * 2
    docs = frame(spark, rows)
    kept = one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    named = [r for r in got if r[0] is not None or r[1] == " "]
    assert comparable(named) == comparable([(4, twice), (5, alone), (7, None), (7, None), (None, " "), (None, " ")])
    assert len(got) == len(named) + 1
    texts = without_repeats(spark, kept.withColumn("n_chars", kept["doc_id"]), "").collect()
    assert comparable((r.doc_id, r.text) for r in texts) == comparable(got)


def test_every_stage_takes_effect(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    wordless = spark.sql("SELECT -1L AS doc_id, '12 34' AS text, 'en' AS lang, 'web' AS source, 5L AS n_chars")
    documents(spark, sf_small).unionByName(wordless).write.parquet(f"{folder}/documents.parquet")
    docs = documents(spark, folder)
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    kept = []
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), "stage-test")
        kept.append((name, docs))
    language, alone, unrepeated, masked, packed = (frame for _, frame in kept)

    assert language.where(~language["text"].rlike(r"\p{L}")).isEmpty() and language.count() == len(ids) - 1
    assert similar_texts(alone).where("n_links > 0").isEmpty() and alone.count() < language.count()
    assert remove_repeats(unrepeated).where("n_removed > 0").isEmpty()
    assert not remove_repeats(alone).where("n_removed > 0").isEmpty()
    address = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert not unrepeated.where(unrepeated["text"].rlike(address)).isEmpty()
    assert masked.where(masked["text"].rlike(address)).isEmpty()
    assert masked.where("n_chars <> length(text)").isEmpty()

    texts = {r.doc_id for r in masked.collect()}
    pieces = packed.collect()
    assert {r.doc_id for r in pieces} == texts < ids
    places = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == places.get(r.sequence_id, 0)
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 4096
    assert comparable(run(spark, folder).select("doc_id", "piece", "length").collect()) == comparable(
        (r.doc_id, r.piece, r.length) for r in pieces
    )
