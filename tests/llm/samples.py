"""Small test corpora. All texts, including the low-quality ones, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm.corpus import SCHEMAS
from tests.support import make_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "_range _serial bits block bucket count digest domain epoch key kept n n_tokens node offset part parts position "
    "row score serial shard size slot start term word"
).split()

_SYLLABLES = "ka lo mi ren tu sha vel or é ün".split()


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words from a seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


LONG_TEXT = prose(0, 40_000)

# Rows of doc_id, text, lang and source.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "en", None),
    (4, "Word", "en", "a"),
    (5, "wORD\n", "de", "b"),
    (6, LONG_TEXT, "en", "b"),
    (7, prose(1, 30), "en", "a"),
    (7, prose(1, 30), "en", "a"),
    (8, "a lesser text of the same id", "en", "a"),
    (8, "the greater text of the same id", "en", "a"),
    (None, prose(2, 30), "en", "a"),
    (
        -(2**63),
        "Ünïcode \U0001f600 \x00 İstanbul é\xa0x <|endoftext|> 漢字",
        "fr",
        "c",
    ),
    (2**63 - 1, prose(1, 30), "fr", "c"),
]
# The texts that operators keyed on doc_id see after dropping null IDs and deduplicating.
EDGE_CASE_TEXTS = {
    doc_id: text or "" for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
}


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own. They must not affect the results."""
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from rows of doc_id and text, and optionally lang and source."""
    full_rows = [
        (*(*row, "en", "a")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return with_conflicting_columns(make_df(spark, SCHEMAS["documents"], full_rows))
