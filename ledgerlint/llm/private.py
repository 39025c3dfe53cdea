"""Finding and masking personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the common forms.  A semi-Markov conditional random field
adds what they miss, such as a phone number without its plus sign or an address
with a written-out at sign.  It cuts the surroundings of digits and at signs into
atoms (runs of letters or digits, single other characters) and scores whole
spans of up to ``LONGEST`` atoms by what they hold and what stands beside them.
Dynamic programming picks boundaries and kinds together.

The field is trained on surroundings from a bounded sample of documents.  What
the patterns find there is taken as labelled, also rewritten in the forms that
they would miss.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerlint.llm.pieces import strings
from ledgerlint.llm.tables import documents, unused_name

KINDS = ("email", "ip", "card", "phone")
LONGEST = 16
SAMPLE_DOCUMENTS = 20_000
SAMPLE_WINDOWS = 600
MARGIN = 24
ROUNDS = 40

Span = tuple[int, int, int]  # kind, start, end

# A part that fits only up to its end is written so that it is tried once, from its start.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterable[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and place."""
    found: list[Span] = [(0, *span) for span in emails(text)] if "@" in text else []
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def surroundings(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and at signs, cut at white space where there is some near."""
    out: list[tuple[int, int]] = []
    for m in TRIGGER.finditer(text):
        if out and m.start() < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], m.end() + MARGIN))
        else:
            out.append((max(0, m.start() - MARGIN, out[-1][1] if out else 0), m.end() + MARGIN))
    return [(a, min(b, len(text))) for a, b in out]


class Atoms:
    """The atoms of several stretches of text in a row, and the features of all spans over them."""

    MARKS = "@.-+() \n"

    def __init__(self, stretches: list[str]):
        atoms = [[m.span() for m in ATOM.finditer(s)] for s in stretches]
        self.text = "".join(stretches)
        self.stretch = np.repeat(np.arange(len(atoms)), [len(a) for a in atoms])
        base = np.cumsum([0, *map(len, stretches)])[:-1]
        self.spans = np.array([x for a in atoms for x in a], np.int64).reshape(-1, 2)
        self.offset = self.spans + base[self.stretch][:, None]
        self.pieces = [self.text[a:b] for a, b in self.offset.tolist()]

    def features(self) -> np.ndarray:
        """Per first atom and number of atoms: what the span holds and what stands beside it."""
        n = len(self.pieces)
        head = [{"[": "(", "]": ")"}.get(p[0], p[0]) for p in self.pieces]
        digit = np.array([c.isascii() and c.isdigit() for c in head], float)
        letter = np.array([c.isalpha() for c in head], float)
        size = np.array([len(p) for p in self.pieces], float)
        mark = np.array([[c == m for m in self.MARKS] for c in head], float).reshape(n, len(self.MARKS))
        other = 1 - np.minimum(1, digit + letter + mark.sum(1))
        octet = np.array([d and len(p) <= 3 and int(p) <= 255 for p, d in zip(self.pieces, digit, strict=True)], float)
        written = np.array([p == "at" for p in self.pieces], float)
        columns = np.column_stack([digit * size, digit, letter, other, octet, written, mark])
        sums = np.vstack([np.zeros(columns.shape[1]), np.cumsum(columns, 0)])
        first = np.arange(n)[:, None]
        stop = np.minimum(first + np.arange(1, LONGEST + 1), n)
        held = sums[stop] - sums[first]
        digits, groups, letters, others, octets, at_word = (held[..., i] for i in range(6))
        at, dot, dash, plus, opened, closed, space, line = (held[..., 6 + i] for i in range(len(self.MARKS)))
        edges = np.pad(np.column_stack([digit, letter, mark]), ((1, 1), (0, 0)))
        new = np.append(True, np.diff(self.stretch) != 0)[:n]
        left = np.where(new, 0, edges[:-2, :2].sum(1) > 0)[:, None] * np.ones(LONGEST)
        ends = np.append(new[1:], True)
        right = np.where(ends, 0, edges[2:, :2].sum(1) > 0)[stop - 1]
        plain = (letters == 0) & (others == 0) & (line == 0) & (at == 0)
        quad = plain & (groups == 4) & (dot == 3) & (octets == 4) & (dash + space + plus + opened == 0)
        starts, finish = edges[1:-1][first.repeat(LONGEST, 1)], edges[1:-1][stop - 1]
        name = ((at == 1) | (at_word == 1) & (opened == 1) & (closed == 1)) & (dot >= 1) & (letters >= 2) & (space == 0)
        checked = np.zeros(held.shape[:2], bool)
        for i, j in zip(*np.nonzero(plain & (digits >= 13) & (digits <= 19) & (dot + plus + opened == 0)), strict=True):
            checked[i, j] = luhn("".join(p for p in self.pieces[i : i + j + 1] if p.isdigit()))
        bounds = (1, 4, 7, 9, 10, 11, 12, 13, 16, 17, 20)
        bins = [(digits >= a) & (digits < b) for a, b in zip(bounds, (*bounds[1:], np.inf), strict=True)]
        lists = [
            np.ones(held.shape[:2]), *bins, plain, quad, name, checked, left, right, line > 0, others > 0, space > 1,
            starts[..., 0], starts[..., 1], starts[..., 2 + 3], starts[..., 2 + 4], starts[..., 2 + 6],
            finish[..., 0], finish[..., 1], finish[..., 2 + 6], finish[..., 2 + 1],
            plain & (groups >= 3) & (groups <= 5) & (dash + space >= 1) & (digits >= 10) & (digits <= 12) & (dot == 0),
            plain & (opened == closed) & (opened == 1), (letters > 0) & (space > 0), (letters > 0) & (at + at_word == 0),
        ]
        return np.stack([np.asarray(x, float) for x in lists], -1)

    def possible(self) -> np.ndarray:
        """Spans that stay within their stretch."""
        last = np.arange(len(self.pieces))[:, None] + np.arange(LONGEST)
        inside = last < len(self.pieces)
        return inside & (self.stretch[np.minimum(last, len(self.pieces) - 1)] == self.stretch[:, None])


class SpanField:
    """Weights of the span features for each kind.  An atom outside all spans scores 0."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = weights

    def scores(self, atoms: Atoms) -> np.ndarray:
        scores = atoms.features() @ self.weights
        scores[~atoms.possible()] = -np.inf
        return scores

    def train(self, atoms: Atoms, truth: list[tuple[int, int, int]]) -> None:
        """Raises the likelihood of the true spans (first atom, atoms, kind) by gradient steps."""
        features, possible = atoms.features(), atoms.possible()
        self.weights = np.zeros((features.shape[-1], len(KINDS)))
        wanted = np.zeros((*features.shape[:2], len(KINDS)))
        for first, size, kind in truth:
            wanted[first, size - 1, kind] = 1
        squares = np.full_like(self.weights, 1e-6)
        n = len(features)
        at, size = np.nonzero(possible)
        rows = features[at, size]
        goal = rows.T @ wanted[at, size]
        for _ in range(ROUNDS):
            scores = np.full(features.shape[:2] + (len(KINDS),), -np.inf)
            scores[at, size] = rows @ self.weights
            over_kinds = np.logaddexp.reduce(scores, axis=2)
            ahead, behind = np.zeros(n + LONGEST + 1), np.zeros(n + LONGEST + 1)
            ahead[n + 1 :] = -np.inf
            for i in range(n - 1, -1, -1):
                ahead[i] = np.logaddexp(ahead[i + 1], np.logaddexp.reduce(over_kinds[i] + ahead[i + 1 : i + 1 + LONGEST]))
            ending = np.full((n + 1, LONGEST), -np.inf)  # by end and size
            ending[at + size + 1, size] = over_kinds[at, size]
            for i in range(1, n + 1):
                back = min(i, LONGEST)
                spans = ending[i, :back] + behind[i - back : i][::-1]
                behind[i] = np.logaddexp(behind[i - 1], np.logaddexp.reduce(spans))
            chance = np.exp(scores[at, size] + (behind[at] + ahead[at + size + 1] - ahead[0])[:, None])
            step = goal - rows.T @ chance - 0.05 * self.weights
            squares += step**2
            self.weights += 0.5 * step / np.sqrt(squares)

    def best(self, atoms: Atoms) -> list[tuple[int, int, int]]:
        """The best set of spans (first atom, atoms, kind)."""
        scores = self.scores(atoms)
        kind, score = scores.argmax(2), scores.max(2)
        worth = np.flatnonzero((score > 0).any(1))
        best, choice = np.zeros(len(score) + LONGEST + 1), {}
        # Only atoms where some span scores above 0 can begin one; between them nothing changes.
        filled = len(score)
        for i in worth[::-1].tolist():
            best[i + 1 : filled] = best[filled] if filled > i else 0
            options = score[i] + best[i + 1 : i + 1 + LONGEST]
            size = int(options.argmax())
            best[i] = best[i + 1]
            if options[size] > best[i]:
                best[i], choice[i] = options[size], size + 1
            filled = i
        out, at = [], 0
        for i in sorted(choice):
            if i >= at:
                out.append((i, choice[i], int(kind[i, choice[i] - 1])))
                at = i + choice[i]
        return out


def rewritten(text: str, span: Span) -> tuple[str, Span] | None:
    """The same surroundings with the span in a form that the patterns miss."""
    kind, start, end = span
    old = text[start:end]
    if kind == 0:
        new = old.replace("@", "[at]" if len(old) % 2 else "(at)")
    elif kind == 3:
        new = re.sub(r"^\+[0-9]{1,2} ?", "", old) if len(old) % 3 else old[1:]
    else:
        return None
    return text[:start] + new + text[end:], (kind, start, start + len(new))


def train_field(texts: list[str]) -> SpanField:
    """A field trained on the surroundings of digits and at signs in some texts."""
    examples: list[tuple[str, list[Span]]] = []
    for text in texts:
        for a, b in surroundings(text):
            spans = pattern_spans(text[a:b])
            apart = [s for i, s in enumerate(spans) if not any(s[1] < o[2] and o[1] < s[2] for o in spans[:i])]
            examples.append((text[a:b], apart))
            changed = rewritten(text[a:b], apart[0]) if len(apart) == 1 else None
            if changed:
                examples.append((changed[0], [changed[1]]))
        if len(examples) >= SAMPLE_WINDOWS:
            break
    field = SpanField()
    if not any(spans for _, spans in examples):
        return field
    atoms = Atoms([text for text, _ in examples])
    starts = {(s, a): i for i, (s, (a, _)) in enumerate(zip(atoms.stretch.tolist(), atoms.spans.tolist(), strict=True))}
    stops = {(s, b): i for i, (s, (_, b)) in enumerate(zip(atoms.stretch.tolist(), atoms.spans.tolist(), strict=True))}
    truth = []
    for number, (_, spans) in enumerate(examples):
        for kind, a, b in spans:
            first, last = starts.get((number, a)), stops.get((number, b))
            if first is not None and last is not None and last - first < LONGEST:
                truth.append((first, last - first + 1, kind))
    field.train(atoms, truth)
    return field


def find_spans(texts: list[str], field: SpanField) -> tuple[list[list[Span]], list[list[Span]]]:
    """Per text the spans of the patterns, and those with what the field adds to them."""
    base = [pattern_spans(text) if TRIGGER.search(text) else [] for text in texts]
    every = [list(spans) for spans in base]
    if field.weights is None:
        return base, every
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in surroundings(text)]
    for low in range(0, len(places), 400):
        part = places[low : low + 400]
        atoms = Atoms([texts[i][a:b] for i, a, b in part])
        for first, size, kind in field.best(atoms):
            i, start, _ = part[atoms.stretch[first]]
            a, b = start + int(atoms.spans[first, 0]), start + int(atoms.spans[first + size - 1, 1])
            if not any(a < end and begin < b for _, begin, end in every[i]):
                every[i].append((kind, a, b))
    return base, [sorted(spans) for spans in every]


SPANS = "array<struct<kind: string, start: int, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def kinds_nearby(texts: pa.Array) -> pa.Array:
    """The surroundings of digits and at signs in each text, with the kind of the first span there or -1."""
    found = []
    for text in strings(texts):
        stretches = [text[a:b] for a, b in surroundings(text)]
        found.append([{"kind": next((s[0] for s in pattern_spans(near)), -1), "near": near} for near in stretches])
    return pa.array(found, pa.list_(pa.struct([("kind", pa.int32()), ("near", pa.string())])))


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds ``base_spans``, found by the patterns, and ``spans``, which has the field's as well.

    Places count characters from 0, the end exclusive; spans are in order of
    kind and place.  Columns of these names are replaced.  A NULL or empty text
    has none.  The field learns from equally many stretches of text with each kind and with none,
    ``SAMPLE_WINDOWS`` at most, so that rare kinds have examples too.  Without any
    example, both columns are equal.
    """
    ids = docs.select(F.col(id_col).alias("id")).where("id is not null").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike("[0-9]{2}|@"))
    near = arrow_udf(kinds_nearby, "array<struct<kind: int, near: string>>")
    rows = sample.join(F.broadcast(ids.distinct()), "id").select(F.explode(near("text")).alias("at")).select("at.*").distinct()
    ranked = rows.selectExpr("*", "row_number() OVER (PARTITION BY kind ORDER BY xxhash64(near), near) AS place")
    rows = ranked.where(F.col("place") <= SAMPLE_WINDOWS // (len(KINDS) + 1)).orderBy("place", "kind").collect()
    field = docs.sparkSession.sparkContext.broadcast(train_field([r["near"] for r in rows]))

    def find(texts: pa.Array) -> pa.Array:
        named = [
            pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in found], SPAN_TYPE)
            for found in find_spans(strings(texts), field.value)
        ]
        return pa.StructArray.from_arrays(named, names=["base", "every"])

    name = unused_name(docs, "_found")
    found = docs.withColumn(name, arrow_udf(find, f"struct<base: {SPANS}, every: {SPANS}>")(text_col))
    return found.withColumns({"base_spans": F.col(name)["base"], "spans": F.col(name)["every"]}).drop(name)


def mask_private(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Replaces every span of ``spans`` in the text by its kind in angle brackets.

    Of overlapping spans the first is named and the others go with it.
    """
    text = f"`{text_col}`"
    masked = f"""aggregate(
        array_sort(transform(spans, s -> struct(s.start AS start, -s.end AS back, s.kind AS kind))),
        struct('' AS done, 0 AS at),
        (kept, s) -> if(s.start >= kept.at,
            struct(concat(kept.done, substring({text}, kept.at + 1, s.start - kept.at), '<', s.kind, '>') AS done, -s.back AS at),
            struct(kept.done AS done, greatest(kept.at, -s.back) AS at)),
        kept -> concat(kept.done, substring({text}, kept.at + 1)))"""
    return found.withColumn(text_col, F.expr(f"if(size(spans) > 0, {masked}, {text})"))


def span_list(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: personal data found by the patterns, counted by kind, and all spans."""
    found = find_private(documents(spark, tables_dir).select("doc_id", "text"))
    counts = [F.expr(f"bigint(size(filter(base_spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(span_list("base_spans"), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
    )
