"""Small corpora for testing the text operators. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\tTHREE\n",
    "one two three",
    "no break　wide line\x1cfile\x85next",
    "É é ß İ ǅ 🙂🙂 漢字 é ́mark",
    "nul\x00inside nul\x00",
    "12345 !!! ...",
    "x" * 5000,
]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra si to"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts, lang: str = "en") -> DataFrame:
    """Build a DataFrame of documents with IDs starting at 0, spread across three sources."""
    rows = [
        (doc_id, text, lang, f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output and temporary columns."""
    return rows.withColumns({name: F.lit("mine") for name in (*names, "a.b")})


def by_id(rows: DataFrame, key: str = "doc_id") -> dict:
    collected_rows = rows.collect()
    assert len({row[key] for row in collected_rows}) == len(collected_rows)
    return {row[key]: row for row in collected_rows}
