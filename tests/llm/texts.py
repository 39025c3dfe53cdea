"""Small made-up corpora with odd rows, for comparing operators with plain Python."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, start int, _spans string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(rng: random.Random, size: int, stem: str = "w") -> str:
    return " ".join(f"{stem}{rng.randrange(400)}" for _ in range(size))


def corpus() -> list[tuple]:
    """Copies, near copies, a passage shared by many texts, and NULL, empty, short and long texts."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(40, 160)) for _ in range(30)]
    shared = sentence(rng, 50, "s")
    texts += [f"{sentence(rng, 20)} {shared}\n{sentence(rng, 30)}" for _ in range(12)]
    for text in texts[:8]:
        changed = text.split(" ")
        changed[7] = "other"
        texts += [text, " ".join(changed)]
    texts += [None, None, "", " \n\t ", "one", "two words", "one", "a b a b " * 60, "é ñ 😀 中文　ok", sentence(rng, 9000)]
    rows = [(i, text, "xx", i, "own column") for i, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[0], None, None, None)]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def comparable(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
