"""Conversation repair against a plain search over all edits, on made-up turns."""

import hashlib
import itertools
import random
from functools import lru_cache

from ledgerlint.llm.turns import cheapest_edits, conversation_structure

NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
NAMES = {"u": "user", "a": "assistant"}


def searched(turns):
    """Cost, edits and roles of the first cheapest repair: every edit tried at every place, two inserts in a row at most."""

    @lru_cache(maxsize=None)
    def best(at, last, inserts):
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        if inserts < 2:
            ways.append(extended(3, "I", NEXT[last], best(at, NEXT[last], inserts + 1)))
        if at < len(turns):
            initial, fault = turns[at]
            ways.append(extended(4, "D", None, best(at + 1, last, 0)))
            if fault in ("sound", "truncated"):
                more = 3 * (fault == "truncated")
                ways.append(extended(3 + more, "R", NEXT[last], best(at + 1, NEXT[last], 0)))
                if initial == NEXT[last] or (initial, last) == ("s", ""):
                    ways.append(extended(more, "K", initial, best(at + 1, initial, 0)))
        return min((w for w in ways if w), default=None)

    return best(0, "", 0)


def extended(cost, letter, role, rest):
    return rest and (cost + rest[0], letter + rest[1], (role, *rest[2]))


def test_cheapest_edits_of_all_short_conversations():
    kinds = [("s", "sound"), ("u", "sound"), ("a", "sound"), ("a", "truncated"), ("t", "sound"), ("u", "blank")]
    for size in range(5):
        for turns in itertools.product(kinds, repeat=size):
            assert cheapest_edits(list(turns)) == searched(turns)[:2], turns
    rng = random.Random(3)
    for _ in range(50):
        turns = tuple(rng.choice(kinds) for _ in range(40))
        assert cheapest_edits(list(turns)) == searched(turns)[:2]


def expected(rows):
    """All columns of one conversation from its (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        copy = (role, text) in seen
        seen.add((role, text))
        ended = "sound" if body[-1:] in (".", "!", "?") else "truncated"
        faults.append("blank" if not body else "duplicate" if copy else ended)
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, roles = searched(tuple(zip(initials, faults)))
    lines, left = [], iter(rows)
    for letter, role in zip(audit, roles):
        _, old, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            lines.append(f"{old if letter == 'K' else NAMES[role]}:{text}")
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *[faults.count(k) for k in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)


def test_conversations_with_odd_rows(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "and then", "", " \n", None, "é?\x0b", "Yes. ", "x" * 40 + "a.", "x" * 40 + "b."]
    roles = ["user", "assistant", "system", "tool", None, ""]
    groups = {}
    for conv in range(60):
        numbers = [rng.choice([None, 1, 2, 3, 5, 9]) for _ in range(rng.randrange(1, 9))]
        groups[conv] = [(n, rng.choices(roles, [6, 6, 2, 1, 1, 1])[0], rng.choice(texts)) for n in numbers]
    groups[None] = [(i, ("user", "assistant")[i % 2], f"{i % 1500}.") for i in range(3000)]
    rows = [(conv, *row, "own", 1) for conv, turns in groups.items() for row in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, value string, fault int")
    others = spark.createDataFrame([(5,), (777,), (777,)], "conv_id int")
    got = {r[0]: tuple(r)[1:] for r in conversation_structure(frame.repartition(5), others).collect()}
    assert len(got) == len(groups) + 1
    assert got.pop(777) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    hot = got.pop(None)
    assert hot[2] == 1500 and hot[5] == 6000 and hot[6] == "K" * 1500 + "D" * 1500
    assert got == {conv: expected(turns) for conv, turns in groups.items() if conv is not None}


def test_no_turns_at_all(spark):
    frame = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert conversation_structure(frame).count() == 0
