"""Statistics, patterns and archived pages against plain Python, on random texts that the tests make up."""

import base64
import hashlib
import random
import re
from collections import Counter

from ledgerlint.llm import archive, languages, private, quality
from ledgerlint.session import new_work_dir
from tests.llm.texts import sentence, words

CLASHING = "_words string, _windows string, _again int, _lines int, _found string, _lettered int"
OWN = ("w", "x", 1, 2, "f", 3)


def statistics(text):
    found, text = words(text), text or ""
    lines = [line for line in text.split("\n") if words(line)]
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_statistics_of_random_texts(spark):
    rng = random.Random(11)
    signs = ["a", "b", "B#", "é", "😀", " ", "  ", "\n", "\t", " ", "|", "a b"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(1500)] + [None, ""]
    texts += [" ".join(rng.choices("abcdefgh", k=300_000)), " ".join(map(str, range(200_000)))]
    frame = spark.createDataFrame([(i, t, *OWN) for i, t in enumerate(texts)], f"doc_id int, text string, {CLASHING}")
    done = quality.text_statistics(frame.repartition(8))
    for r in done.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(texts[r.doc_id])
        assert tuple(r)[2 : 2 + len(OWN)] == OWN


def test_repeated_rows_teach_once(spark):
    rng = random.Random(12)
    rows = [(i, sentence(rng, 60, "ab"[i % 2]), "xy"[i % 2], *OWN) for i in range(40)]
    schema = f"doc_id int, text string, lang string, {CLASHING}"
    once, often = (spark.createDataFrame(rows + more, schema) for more in ([], rows[:1] * 400))
    models = [languages.learn_languages(f, "doc_id", "text", "lang") for f in (once, often)]
    assert all((a == b).all() for a, b in [(models[0].centres, models[1].centres), (models[0].rarity, models[1].rarity)])
    done = languages.identify_languages(often, models[0]).collect()
    assert len(done) == 440 and all(r.lang_pred == r.lang and tuple(r)[3 : 3 + len(OWN)] == OWN for r in done)

    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id int, quality int")
    seen = []
    learn, quality.learn_rules = quality.learn_rules, lambda labelled: seen.append(labelled.count()) or []
    try:
        quality.learn_from_labels(often, labels.union(labels).union(labels))
    finally:
        quality.learn_rules = learn
    assert seen == [40]


KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_real(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in text.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_patterns_find_the_same_spans(spark):
    rng = random.Random(13)
    parts = ["1", "25", "255", "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", ".", "-", " ", "a@b.cd", "@", "é", "+", "x.y@z", "10.0.0.1"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)] + [None, ""]
    frame = spark.createDataFrame([(i, t, *OWN) for i, t in enumerate(texts)] * 2, f"doc_id int, text string, {CLASHING}")
    done = private.find_private(frame).collect()
    assert len(done) == 2 * len(texts)
    for r in done:
        text = texts[r.doc_id] or ""
        want = [(k, m.start(), m.end()) for k, p in KINDS.items() for m in re.finditer(p, text) if is_real(k, m[0])]
        assert [tuple(s) for s in r.base_spans] == want
        assert set(want) <= {tuple(s) for s in r.spans} and tuple(r)[2 : 2 + len(OWN)] == OWN


def test_archived_pages_match_their_payloads(spark):
    rng = random.Random(14)
    pages = [(i, f"http://x/{i}", rng.choice([None, "", "a", "é", "long " * 500, f"only {i}"])) for i in range(200)]
    folder = new_work_dir(spark, "archive-python")
    spark.createDataFrame(pages + pages[:1], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    first = {}
    for i, _, text in pages:
        first.setdefault((text or "").encode(), i)
    for r in archive.archived_pages(spark, folder).collect():
        payload = (pages[r.page_id][2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest)
        assert r.refers_to in (None, first[payload]) and (r.record_type == "revisit") == (r.refers_to is not None)
        assert r.page_id == first[payload] or r.record_type == "revisit"
