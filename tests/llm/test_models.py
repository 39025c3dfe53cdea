"""Operators that learn: counts against plain Python, and accuracy on texts held out of training."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ledgerlint.llm import code_length, languages, private, quality, search
from tests.llm.texts import corpus, frame, sentence, words


def test_base_scores_follow_word_counts_and_model_predicts(spark):
    rows = corpus()
    got = code_length.score_texts(frame(spark, rows), F.col("doc_id") % 3 != 0).collect()
    split = [(r[0], [*words(r[1]), "\n"]) for r in rows]
    counts = Counter(w for i, ws in split if i is not None and i % 3 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    base = {i: sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in ws) for i, ws in split}
    assert len(got) == len(rows)
    for r in got:
        assert r.train_tokens == total
        assert abs(r.base_score - base[r.doc_id]) < 1e-6
        assert r.score < 0
    long = [r for r in got if r.n_tokens > 30]
    assert sum(r.score for r in long) > -1.2 * sum(r.n_tokens * 4 for r in long)


def test_chances_of_all_bytes_add_up_to_one():
    data = np.frombuffer(b"\nabab abc abd\n", np.uint8)
    at = np.arange(1, len(data))
    pairs = Counter((k, bytes(data[i - k : i + 1])) for i in at.tolist() for k in range(min(i, 2) + 1))
    rows = [(k, int.from_bytes(g, "big"), n) for (k, g), n in pairs.items()]
    trie = code_length.Trie(*(np.array(x, np.int64) for x in zip(*rows, strict=True)), 2)
    for context in (b"ab", b"b ", b"zz", b"\na"):
        tails = np.frombuffer(b"".join(context + bytes([b]) for b in range(256)), np.uint8)
        chance = 10 ** trie.chances(tails, np.arange(2, 768, 3), np.full(256, 2))
        assert abs(chance.sum() - 1) < 1e-6


def test_scores_follow_all_contexts_of_a_large_model(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=10_000)) for _ in range(130)]
    counts = [Counter() for _ in range(6)]
    split = [" ".join([*words(t), "\n"]) for t in texts]
    for text in split[10:]:
        data = f"\n{text}".encode()
        for k, held in enumerate(counts):
            held.update(data[i - k : i + 1] for i in range(max(k, 1), len(data)))
    rows = [(k, int.from_bytes(g, "big"), n) for k, held in enumerate(counts) for g, n in held.items()]
    assert len(rows) > 1 << 21
    trie = code_length.Trie(*(np.array(x, np.int64) for x in zip(*rows, strict=True)), 5)
    docs = frame(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    got = {r.doc_id: r.score for r in code_length.score_texts(docs, F.col("doc_id") >= 10).collect()}
    for i in (0, 5, 9, 10, 77):
        data = np.frombuffer(f"\n{split[i]}".encode(), np.uint8)
        at = np.arange(1, len(data))
        assert abs(got[i] - trie.chances(data, at, np.minimum(at, 5)).sum()) < 1e-6


def test_contexts_shared_by_many_tasks_are_stored_once(spark, monkeypatch):
    rng = random.Random(4)
    texts = [sentence(rng, 60, rng.choice(["lorena", "kitzuq", "ødvær"])) for _ in range(400)]
    docs = frame(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    usual = {r.doc_id: r for r in code_length.score_texts(docs, F.col("doc_id") % 5 != 0).collect()}
    contexts = set()
    for text in texts:
        data = b"\n" + " ".join([*words(text), "\n"]).lower().encode()
        contexts |= {data[max(0, i - order) : i + 1] for i in range(1, len(data)) for order in range(6)}

    rows, write = {}, code_length.written_last

    def write_and_count(table, label):
        out = write(table, label)
        rows[label] = out.count()
        return out

    monkeypatch.setattr(code_length, "written_last", write_and_count)
    monkeypatch.setattr(code_length, "PART_BYTES", 1 << 13)
    monkeypatch.setattr(code_length, "COMMON_WORDS", 40)
    monkeypatch.setattr(code_length, "COMMON_GRAMS", 300, raising=False)
    got = code_length.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_tokens, r.n_known) == (usual[r.doc_id].n_tokens, usual[r.doc_id].n_known)
        assert abs(r.base_score - usual[r.doc_id].base_score) < 1e-6
        assert abs(r.score - usual[r.doc_id].score) < 1e-6
    assert max(rows.values()) <= len(contexts), rows


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    stems = {"xa": "lorena", "xb": "kitzuq", "xc": "ødvær"}
    rows = [(i, sentence(rng, 30, stems[lang]), lang, i, None) for i, lang in enumerate(list(stems) * 30)]
    model = languages.learn_languages(frame(spark, rows[:60]), "doc_id", "text", "lang")
    odd = [(900, None, "xa", 0, None), (901, "12 34 --", "xa", 0, None), (902, "", None, 0, None)]
    got = {r.doc_id: r for r in languages.identify_languages(frame(spark, rows[60:] + odd), model).collect()}
    assert all(got[r[0]].lang_pred == r[2] and not got[r[0]].rejected for r in rows[60:])
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].rejected for i in (900, 901, 902))


def test_quality_rules_find_symbol_junk(spark):
    rng = random.Random(3)
    good = [(i, sentence(rng, 80), None, None, None) for i in range(120)]
    poor = [(i, sentence(rng, 80).replace(" ", "### "), None, None, None) for i in range(200, 260)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 200)) for r in good + poor], "doc_id long, quality int")
    docs = frame(spark, good + poor)
    rules = quality.learn_from_labels(docs, labels)
    kept = {r.doc_id: r.kept for r in quality.text_statistics(docs).select("doc_id", quality.verdict(rules).alias("kept")).collect()}
    assert sum(kept[r[0]] for r in good) >= 118
    assert sum(not kept[r[0]] for r in poor) >= 58


def test_statistics_of_odd_texts(spark):
    rows = [(1, "a b c a b c\n\na b c a b c\n#", None, None, None), (2, None, None, None, None), (3, " \n ", None, None, None)]
    got = {r.doc_id: r for r in quality.text_statistics(frame(spark, rows)).collect()}
    assert (got[1].n_words, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (13, 1, 1, 12)
    assert all(got[i].n_words == got[i].n_repeat_words == got[i].n_dup_lines == 0 for i in (2, 3))


def test_private_data_is_found_and_masked(spark):
    # Addresses and numbers are made up for this test.
    text = "é write jo.x@mail.example.com or call +1 (555) 555-0100 from 10.1.2.3, not 10.1.2.300"
    rows = [(1, text, None, None, None), (2, None, None, None, None), (3, "", None, None, None), (4, "9" * 5000, None, None, None)]
    found = private.find_private(frame(spark, rows))
    got = {r.doc_id: r for r in private.mask_private(found).collect()}
    assert [text[s.start : s.end] for s in got[1].base_spans] == ["jo.x@mail.example.com", "10.1.2.3", "+1 (555) 555-0100"]
    assert got[1].text == "é write <email> or call <phone> from <ip>, not 10.1.2.300"
    assert got[2].text is None and got[3].text == "" and got[4].text == "9" * 5000


def test_span_field_learns_phones_without_plus():
    # Made-up numbers.
    rng = random.Random(4)
    texts = [f"{sentence(rng, 6, 'x')} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} end" for _ in range(80)]
    field = private.train_field(texts)
    text = "please call (652) 555-5229 today"
    assert [(k, text[a:b]) for k, a, b in private.find_spans([text], field)[1][0]] == [(3, "(652) 555-5229")]


def test_neighbours_reach_recall_and_exact_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 16)).astype(np.float32).astype(float)
    vectors[500:520] = vectors[100]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] + [1.0] * 15), (1003, [1.0]), (20, vectors[20].tolist())]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in sorted(search.nearest(rows, "id % 20 = 0").collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 900, 20):
        scores = [sum(a * b for a, b in zip(vectors[q], v, strict=True)) for v in vectors]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert len(got[q]) == 20 and got[q] == sorted(got[q], key=lambda i: (-scores[i], i))
        hits += len(set(best) & set(got[q]))
    assert set(got) == set(range(0, 900, 20)) and hits >= 0.9 * 900
    assert search.nearest(rows.where("vec_id = 1000"), "true").count() == 0
