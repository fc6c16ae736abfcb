"""Helpers for building small test corpora. All text is synthetic."""

import random

from understory.functions.batches import small_frame

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "tag",
    "row",
    "spans",
    "rank",
    "node",
    "score",
    "count",
    "a.b",
]


def make_documents_df(spark, rows, num_partitions=3):
    return small_frame(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def rows_of(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in rows_of(df)}


def random_text(seed, num_words):
    """Generate deterministic nonsense words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ció",
        "do",
        "eß",
        "fi",
        "gu",
        "ha",
        "ing",
        "jé",
        "ko",
        "lu",
        "me",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
