"""Synthetic text and small tables for the corpus tests."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ka lo mi nu ra te so vi an el or um da pe".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "label",
    "score",
    "document",
    "salt",
    "block",
    "content",
    "leaks",
    "removed",
    "lines",
    "site",
    "doc_key",
    "component",
    "merit",
    "partition",
    "payload",
    "original",
    "count",
    "start",
)


def prose(seed: int, words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    generated_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in generated_words)


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, with extra conflicting columns."""
    full_rows = [
        (doc_id, text, None, *(source or [None]), len(text or ""))
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(2)
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def labels(spark, rows, label_type="int"):
    return spark.createDataFrame(
        list(rows), f"doc_id bigint, label {label_type}"
    ).coalesce(1)


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
