"""Helpers for building small test corpora. All text, including any PII and toxic language, is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sliceworks.llm.documents import DOCUMENTS_SCHEMA
from tests.support import make_df

SYLLABLES = (
    "ba",
    "den",
    "fi",
    "gol",
    "hu",
    "ka",
    "lim",
    "mo",
    "nes",
    "pa",
    "ri",
    "sun",
    "ta",
    "vo",
    "wex",
    "zu",
)

# The operators' output and intermediate column names, including one that differs in case, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row spans masked Score features label fold hash digest kept keep_id fingerprint node component_id n_words "
    "failed_rules lang_pred share rank ids start length offset sequence_id data size shard slot point count a.b c`d"
).split()


def generate_text(seed: int, n_words: int, syllables: Iterable[str] = SYLLABLES) -> str:
    rng, syllables = random.Random(seed), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Ünï çödé 漢字 😀 end\x00",
    "two words",
    "a" * 3000,
]
# Longer than a task processes in a single batch.
LONG_TEXT = generate_text(0, 170_000)


def documents(
    texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> DataFrame:
    texts = list(texts)
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return make_df(DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_docs_with_edge_case_ids(first_text: str, second_text: str) -> DataFrame:
    """Build documents 1 and 2 from the given texts, plus a duplicate row, a duplicate ID and a null ID."""
    return with_conflicting_columns(
        documents(
            [first_text, first_text, second_text, None, second_text], [1, 1, 2, 2, None]
        )
    )
