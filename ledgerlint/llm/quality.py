"""Quality rules for texts: a decision list learned from labelled documents.

Statistics of each text are plain SQL expressions.  Rules that mark poor texts
are learned one after the other (sequential covering): a rule grows by the
threshold condition that best parts poor from good texts, is pruned on texts
that it did not grow on, and stays only if it hardly ever hits good ones.  The
next rule learns from the texts that no rule has marked.  The finished list is
one ordered conditional expression, so that filtering runs as generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.tables import documents, unused_name, written
from ledgerlint.sources.tables import read_table

# Labelled documents to learn from, at most; chosen by a hash of their ids.
SAMPLE_LABELS = 20_000
CUTS = 24
MOST_RULES = 8
MOST_CONDITIONS = 3
LEAST_PRECISION = 0.97
LEAST_COVERED = 10

SPACES = r"[\x09-\x0D\x20]+"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")
FEATURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the statistics of each whole text; columns of these names are replaced.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word windows found more than once),
    ``n_capitals`` (A to Z) and ``n_lines`` (lines with a word).  A NULL text has
    none of them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    words, windows, again = (unused_name(docs, name) for name in ("_words", "_windows", "_again"))
    kept_lines = unused_name(docs, "_lines")
    first = docs.withColumns(
        {
            words: F.array_remove(F.split(text, SPACES), ""),
            kept_lines: lines,
            "word_chars": count(SPACES),
            "n_symbols": count(r"[^#*$%&|<>]+"),
            "n_capitals": count("[^A-Z]+"),
        }
    )
    # Windows in order of their hash: repeated ones stand side by side, each with its place in the text.
    window = f"""transform(slice({words}, 1, greatest(size({words}) - 2, 0)), (word, i) ->
        struct(xxhash64(word, get({words}, i + 1), get({words}, i + 2)) AS hash, i AS place))"""
    second = first.withColumn(windows, F.expr(f"sort_array({window})"))
    same = f"x.hash = get({windows}, i - 1).hash OR x.hash = get({windows}, i + 1).hash"
    places = f"transform(filter({windows}, (x, i) -> {same}), x -> bigint(x.place))"
    third = second.withColumn(again, F.expr(f"sort_array({places})"))
    covered = f"""aggregate(zip_with({again}, slice({again}, 2, greatest(size({again}), 1)),
        (a, b) -> coalesce(least(b - a, 3L), 3L)), 0L, (total, x) -> total + x)"""
    return third.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "n_lines": F.size(kept_lines).cast("long"),
            "n_dup_lines": (F.size(kept_lines) - F.size(F.array_distinct(kept_lines))).cast("long"),
            "n_repeat_words": F.expr(covered),
        }
    ).drop(words, kept_lines, windows, again)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.cut!r}D"


Rule = tuple[Condition, ...]


def rule_sql(rule: Rule) -> str:
    return " AND ".join(c.sql() for c in rule) or "true"


def tallies(rows: DataFrame, rule: Rule, cuts: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """Poor and good rows that the rule would cover with each further condition."""
    places = [
        F.struct(F.lit(name).alias("feature"), F.expr(" + ".join(f"int({FEATURES[name]} > {c!r}D)" for c in own)).alias("bin"))
        for name, own in cuts.items()
        if own
    ]
    if not places:
        return {}
    binned = rows.where(rule_sql(rule)).select("poor", F.explode(F.array(*places)).alias("at"))
    found: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in cuts}
    for r in binned.groupBy("at").agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect():
        found[r["at"]["feature"]][r["at"]["bin"]] = (r["poor"], r["good"])
    out = {}
    for name, own in cuts.items():
        for i, cut in enumerate(own):
            for above in (True, False):
                held = [n for b, n in found[name].items() if (b > i) == above]
                out[Condition(name, above, cut)] = (sum(p for p, _ in held), sum(g for _, g in held))
    return out


def gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Poor rows still covered, each times the rise of its information."""
    if not after[0]:
        return 0.0
    share = lambda n: math.log2(n[0] / (n[0] + n[1]))
    return after[0] * (share(after) - share(before))


def covered(rows: DataFrame, rules: list[Rule]) -> list[tuple[int, int]]:
    """Poor and good rows under each of the rules."""
    sums = [F.count_if(F.expr(f"{want} AND {rule_sql(rule)}")) for rule in rules for want in ("poor", "NOT poor")]
    found = rows.agg(*[s.alias(f"n{i}") for i, s in enumerate(sums)]).first()
    return [(found[i], found[i + 1]) for i in range(0, len(found), 2)]


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules for poor texts from rows with the statistics, ``poor`` and ``prune`` (rows kept for pruning)."""
    probes = [i / CUTS for i in range(1, CUTS)]
    quantiles = labelled.agg(*[F.expr(f"percentile({sql}, array({', '.join(map(str, probes))}))").alias(n) for n, sql in FEATURES.items()])
    cuts = {name: sorted(set(values or [])) for name, values in quantiles.first().asDict().items()}
    rules: list[Rule] = []
    left = labelled
    while len(rules) < MOST_RULES:
        grow, prune = left.where("NOT prune"), left.where("prune")
        rule: Rule = ()
        (now,) = covered(grow, [rule])
        while now[0] and now[1] and len(rule) < MOST_CONDITIONS:
            options = tallies(grow, rule, cuts)
            best = max(options, key=lambda c: gain(now, options[c]), default=None)
            if best is None or gain(now, options[best]) <= 0:
                break
            rule, now = (*rule, best), options[best]
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        worth = lambda n: (n[0] - n[1]) / max(1, n[0] + n[1])
        kept, hits = max(zip(shorter, covered(prune, shorter), strict=True), key=lambda x: worth(x[1]))
        if sum(hits) < LEAST_COVERED or hits[0] < LEAST_PRECISION * sum(hits):
            break
        rules.append(kept)
        left = left.where(f"NOT ({rule_sql(kept)})")
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False for a text under any of the rules, tried in order; else true."""
    whens = " ".join(f"WHEN {rule_sql(rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {whens} ELSE true END") if rules else F.lit(True)


def learn_from_labels(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learns from documents labelled with ``quality`` 0 (poor) or 1, joined by ``doc_id``.

    An id counts once, however often it is labelled or stored: as poor if any label says so,
    and with the least of its texts.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
    sample = known.agg((F.min("quality") == 0).alias("poor")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_LABELS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    known = text_statistics(texts.groupBy("doc_id", "poor").agg(F.min("text").alias("text")))
    prune = (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).alias("prune")
    return learn_rules(written(known.select("poor", prune, *STATISTICS), "labelled-statistics"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it passes the fixed limits and the learned rules."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    rules = learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = text_statistics(docs).withColumn("base_failed", failed)
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & verdict(rules)).alias("kept"),
    )
