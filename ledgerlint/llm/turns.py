"""Repairing the structure of chat conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Blank and repeated
turns have to go.  The cheapest repair is a shortest path through a lattice with
one column per turn and one node per place in that pattern.

The path comes from the auction algorithm: nodes carry prices; a path grows along
an arc that its last node's price pays for exactly, and otherwise raises that price
and steps back.  Columns are settled from the last one to the first, so a path ends
as soon as it reaches the next column.  At the end an arc is tight, that is, its cost
is the difference of its nodes' prices, exactly when it lies on a cheapest path.
Following tight arcs by the least letter gives the first of all cheapest repairs.

Texts are read in order and never gathered.  What one task keeps of a conversation
is a few bytes a turn, like the conversation's own list of edits.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlint.llm.tables import small_batches, written

# What an edit of one turn costs.
REROLE, INSERT, DELETE, UNFINISHED = 3, 3, 4, 3

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

# Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEPT_AT = {"s": (SYSTEM, (START,)), "u": (USER, (START, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}

# The column behind the last turn may be left where a sound conversation may end.
FINISH, NEVER = ("", "finish"), 1 << 30
ENDINGS = (0, NEVER, NEVER, 0)

SOUND, BLANK, DUPLICATE, TRUNCATED = "sound", "blank", "duplicate", "truncated"

STRUCTURE = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def following(place: int) -> int:
    """The place after the next user or assistant turn."""
    return ASSISTANT if place == USER else USER


@lru_cache(maxsize=None)
def arcs(turn: tuple[str, str], place: int) -> list[tuple[str, int, int, bool]]:
    """Ways on from a node: letter, cost, next place, and whether it uses up the turn (its initial and fault)."""
    initial, fault = turn
    ways = [("I", INSERT, following(place), False)]
    if turn == FINISH:
        return [("", 0, place, True), *ways]
    ways.append(("D", DELETE, place, True))
    if fault in (SOUND, TRUNCATED):
        extra = UNFINISHED if fault == TRUNCATED else 0
        ways.append(("R", REROLE + extra, following(place), True))
        to, places = KEPT_AT.get(initial, (None, ()))
        if place in places:
            ways.append(("K", extra, to, True))
    return ways


@lru_cache(maxsize=65536)
def settle(turn: tuple[str, str], after: tuple[int, ...]) -> tuple[int, ...]:
    """Prices of a column by auction, given those of the next one: the cost from each node to the end."""
    prices = [min(after)] * 4
    for origin in range(4):
        path = [origin]
        while True:
            node = path[-1]
            bids = [(cost + (after if on else prices)[to], to, on) for _, cost, to, on in arcs(turn, node)]
            least, to, on = min(bids)
            if prices[node] < least:
                prices[node] = least
                if len(path) > 1:
                    path.pop()
            elif on:
                break
            else:
                path.append(to)
    return tuple(prices)


@lru_cache(maxsize=65536)
def tight_arc(turn: tuple[str, str], after: tuple[int, ...], place: int) -> tuple[str, int, int, bool]:
    """The arc with the least letter among those that lie on a cheapest path."""
    prices = settle(turn, after)
    return min(way for way in arcs(turn, place) if prices[place] == way[1] + (after if way[3] else prices)[way[2]])


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost of repairing turns (initial of the role, fault) and the first of all cheapest edits.

    Edits are K(eep), R(erole), D(elete) and I(nsert).
    """
    known: dict[tuple[int, ...], int] = {}
    columns, seen = array("H"), []
    after = ENDINGS
    for turn in [FINISH, *reversed(turns)]:
        if after not in known:
            known[after] = len(seen)
            seen.append(after)
        columns.append(known[after])
        prices = settle(turn, after)
        after = tuple(p - min(prices) for p in prices)
    total, place, edits = 0, START, []
    for turn in [*turns, FINISH]:
        after, used = seen[columns.pop()], False
        while not used:
            letter, cost, place, used = tight_arc(turn, after, place)
            total += cost
            edits.append(letter)
    return total, "".join(edits)


def structure(turns: Iterable[tuple]) -> tuple:
    """Faults and the cheapest repair of one conversation.

    Takes its turns in order: turn number, initial, fault, and a value that only copies share.
    """
    found, kinds, numbers, illegal, gaps = [], {}, None, 0, 0
    last_initial, last_value = None, None
    for number, initial, fault, value in turns:
        if value is None:
            continue
        if number is not None:
            gaps += 0 if numbers is None else max(0, number - numbers - 1)
            numbers = number
        if fault in (SOUND, TRUNCATED) and value == last_value:
            fault = DUPLICATE
        illegal += last_initial is not None and last_initial + initial not in ("su", "ua", "au")
        last_initial, last_value = initial, value
        found.append(kinds.setdefault((initial, fault), (initial, fault)))
    faults = [fault for _, fault in found]
    counts = [faults.count(kind) for kind in (BLANK, DUPLICATE, TRUNCATED)]
    return (gaps, *counts, illegal, *cheapest_edits(found))


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches, as Python values."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def as_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows given as tuples."""
    block: list[tuple] = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block = []
    if block:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def repaired_digest(edits: str, turns: Iterable[tuple[str, str]]) -> str:
    """SHA-256 of the repaired ``role:text`` lines, reading the turns (role, text) one by one."""
    digest, place, lines, left = hashlib.sha256(), START, 0, iter(turns)
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter == "K":
            place = KEPT_AT[role[0]][0]
        else:
            place = following(place)
            role = NAMES[place]
        digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode("utf-8", "replace"))
        lines += 1
    for _ in left:
        pass
    return digest.hexdigest()


def conversation_structure(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` may name further conv_ids to report: one without turns has no
    faults, no edits and the digest of nothing.

    A NULL role or text counts as one space, and NULL turn numbers come first.
    Turns of one number are taken by role, then by text.  NULL conv_ids are one
    conversation.  A turn has one fault at most: blank, or else equal in role and text to
    an earlier one, or else not ending like a sentence.
    """
    small_batches(turns.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("value", F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256))
    rows = rows.withColumn("order", F.struct("role", F.substring("text", 1, 16).alias("start"), "value"))
    body = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    ended = F.right(body, F.lit(1)).isin(*SENTENCE_ENDS)
    fault = F.when(body == "", BLANK).when(ended, SOUND).otherwise(TRUNCATED)
    short = rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "value", "order")

    # Where a text first occurs, for texts that occur again; a common text is one row per task.
    met = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    again = short.groupBy("conv_id", "value").agg(F.count("*").alias("times"), F.min(met).alias("first"))
    again = written(again.where("times > 1").drop("times"), "repeated-turns")
    same = short["conv_id"].eqNullSafe(again["conv_id"]) & (short["value"] == again["value"])
    later = again["first"].isNotNull() & (met > again["first"])
    short = short.join(again, same, "left").select(
        short["conv_id"],
        "turn",
        "initial",
        F.when(later & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")).alias("fault"),
        short["value"],
        "order",
    )
    if conversations is not None:
        short = short.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)

    key_type = turns.schema["conv_id"].dataType.simpleString()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = groupby(rows_of(batches), itemgetter(0))
        yield from as_batches(((key, *structure(row[1:] for row in group)) for key, group in found), solved_schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for_each = groupby(rows_of(batches), itemgetter(0))

        def lines() -> Iterator[tuple]:
            for key, group in for_each:
                *_, solved = next(group)
                values = tuple(solved.values())
                yield (key, *values, repaired_digest(solved["audit"], (row[1:3] for row in group)))

        yield from as_batches(lines(), digest_schema)

    solved_type = T.StructType.fromDDL(f"conv_id {key_type}, {STRUCTURE}")
    digest_type = T.StructType.fromDDL(f"conv_id {key_type}, {STRUCTURE}, repaired_sha256 string")
    solved_schema, digest_schema = to_arrow_schema(solved_type), to_arrow_schema(digest_type)

    short = short.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "order")
    solved = written(short.select("conv_id", "turn", "initial", "fault", "value").mapInArrow(solve, solved_type), "edits")
    heads = solved.select("conv_id", F.struct(*solved.columns[1:]).alias("solved"))
    texts = rows.unionByName(heads, allowMissingColumns=True).repartition("conv_id")
    texts = texts.sortWithinPartitions("conv_id", F.col("solved").isNull(), "turn", "order")
    return texts.select("conv_id", "role", "text", "solved").mapInArrow(digest, digest_type)
