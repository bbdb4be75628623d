"""Helpers for building small synthetic test corpora."""

import random

from pointframe.plans.execution import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": ["ka", "ti", "mo", "ru", "sa", "ne", "lo"],
    "bb": ["sch", "ür", "ein", "gel", "zwi", "ach", "ung"],
    "cc": ["да", "ни", "пре", "сто", "вы", "жи"],
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_docs(spark, texts, n_partitions=3):
    """Build a DataFrame of ``doc_id`` and ``text``, with IDs starting at 0."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(n_partitions)


def collect_by_id(df, id_col="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
