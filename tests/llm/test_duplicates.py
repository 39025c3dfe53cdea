"""Repeated passages and near duplicates against brute force over all windows and all pairs."""

from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa

from ledgerlint.llm.repeats import remove_repeats
from ledgerlint.llm.similar import compare, runs_needed, similar_texts
from tests.llm.texts import comparable, corpus, frame, words

WINDOW = 35


def test_repeats_equal_all_windows_compared(spark):
    rows = corpus()
    split = [words(r[1]) for r in rows]
    seen = Counter(tuple(w[i : i + WINDOW]) for w in split for i in range(len(w) - WINDOW + 1))
    want = []
    for row, w in zip(rows, split, strict=True):
        gone = {k for i in range(len(w) - WINDOW + 1) if seen[tuple(w[i : i + WINDOW])] > 1 for k in range(i, i + WINDOW)}
        want.append((row[0], row[4], len(w), len(gone), tuple(x for k, x in enumerate(w) if k not in gone)))
    cut = remove_repeats(frame(spark, rows))
    got = [(r.doc_id, r._spans, r.n_words, r.n_removed, tuple(words(r.text))) for r in cut.collect()]
    assert comparable(got) == comparable(want)
    assert any(0 < r[3] < r[2] for r in want)


def test_one_copy_of_each_repeat_can_stay(spark):
    rows = [r for r in corpus() if r[0] is not None]
    docs = frame(spark, rows).distinct()
    whole = {r.doc_id: words(r.text) for r in docs.collect()}
    left = {r.doc_id: words(r.text) for r in remove_repeats(docs, keep_one=True).collect()}
    none_left = {r.doc_id: words(r.text) for r in remove_repeats(docs).collect()}
    shared = [i for i, w in whole.items() if sum(x.startswith("s") for x in w) == 50]  # all hold one passage
    assert len(shared) == 12 and sorted(sum(x.startswith("s") for x in left[i]) for i in shared) == [0] * 11 + [50]
    assert {x for w in left.values() for x in w} == {x for w in whole.values() for x in w}
    assert all(len(none_left[i]) <= len(left[i]) <= len(whole[i]) for i in whole)
    seen = Counter(tuple(w[i : i + WINDOW]) for w in whole.values() for i in range(len(w) - WINDOW + 1))
    again = Counter(tuple(w[i : i + WINDOW]) for w in left.values() for i in range(len(w) - WINDOW + 1))
    assert max(seen.values()) > 2 and max(again.values()) == 1


def test_repeats_keep_white_space_and_nulls(spark):
    got = remove_repeats(frame(spark, [(1, "a\n\tb  c", None, None, None), (2, None, None, None, None)])).collect()
    assert {r.doc_id: r.text for r in got} == {1: "a\n\tb  c", 2: None}


def test_similar_texts_equal_all_pairs_compared(spark):
    rows = corpus()
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r[1])) else set() for r in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and 5 * len(a & b) >= 4 * len(a | b):
                links[i] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], r[3], ids[g], n) for r, g, n in zip(rows, group, links, strict=True)]
    got = similar_texts(frame(spark, rows)).select("doc_id", "start", "class_id", "n_links").collect()
    assert comparable(got) == comparable(want)


def test_chains_of_links_stay_connected_in_any_order_of_ids():
    tokens = [np.arange(i * 10, i * 10 + 100, dtype=np.uint32).tobytes() for i in range(4)]  # only neighbours reach 0.8
    for ids in permutations((1, 2, 5, 6)):
        table = pa.table({"set_id": ids, "copies": [1] * 4, "buckets": [[7]] * 4, "tokens": tokens})
        for left, right in ((table, None), (table.take([0, 3]), table.take([1, 2])), (table.take([0, 2]), table.take([1, 3]))):
            groups = [{i} for i in ids]
            found, links, lowest = compare(7, left, right, 0.8)
            for a, b in zip(found.tolist(), lowest.tolist(), strict=True):
                joined = set().union(*(g for g in groups if a in g or b in g))
                groups = [g for g in groups if not g & joined] + [joined]
            inner = right is not None and left["set_id"].to_pylist() == [ids[0], ids[3]]
            assert len(groups) == (2 if inner else 1)
            assert links.sum() == (4 if inner else 6)


def test_empty_tables(spark):
    none = frame(spark, corpus()).where("false")
    assert remove_repeats(none).count() == 0
    assert similar_texts(none).count() == 0


def test_more_recall_takes_more_runs():
    assert runs_needed(0.9) < runs_needed(0.999)
