"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row word bits size kept failures quality label host path fingerprint component_id count key"
    " slot shard group length offset epoch target tree n_words found paths record turns vector"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of random pronounceable words."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeioué"]
    separators = [" "] * 9 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    "TWO ÉÉ",
    "a\u00a0b\u2003c \x1c d\x00e 種苗 🌱🌱 it's <|endoftext|>  x\n\n\ny ",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "la " * 40,
    "# * $ % & | < > ! " * 3 + generate_text(1, 12),
    "x" * 20_000,
    generate_text(2, 60_000),
    generate_text(3, 80),
    generate_text(3, 80),
]

# Edge-case texts, followed by a duplicate row, a duplicate id, two null ids and an all-null row.
EDGE_CASE_ROWS = [
    *(
        (n, t, [None, "en"][n % 2], [None, "", "b"][n % 3], None)
        for n, t in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(-5, generate_text(4, 50), "en", "a", 1)] * 2,
    (-5, generate_text(5, 50), "en", "a", 1),
    (None, generate_text(6, 50), "de", "b", 1),
    (None, generate_text(3, 80), "de", "b", 1),
    (None, None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with ``DOCUMENT_SCHEMA`` plus the conflicting columns."""
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def create_documents_df(spark: SparkSession, texts) -> DataFrame:
    """Create a single-source documents DataFrame with sequential ids starting at 0."""
    return documents(
        spark, [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    )


def reference_connected_components(node_ids, edges) -> dict:
    """Compute connected components in pure Python using minimum-label propagation."""
    labels, changed = {i: i for i in node_ids}, True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
