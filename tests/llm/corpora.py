"""Small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollmark.session import create_local_df

# Names that could collide with the operators' internal columns.
CLASHING_NAMES = (
    "row",
    "row_key",
    "node",
    "label",
    "score",
    "words",
    "length",
    "count",
    "position",
    "tokens",
    "a.b",
)


def words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("bcdfghklmnprstvzaeiouaeioué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, n_words))


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy of `original` with random word substitutions, deletions and insertions."""
    result = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(result) + 1)
        n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        result[index : index + n_removed] = words(rng, n_added)
    return result


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns to test for name collisions with an operator's internal columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, with the `CLASHING_NAMES` columns added."""
    return with_clashing_columns(
        create_local_df(spark, list(rows), "doc_id long, text string").coalesce(2)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \t\r\n",
        "\0",
        "\U0001f600 Ü\xa0x",
        "x" * 50_000,
        "again " * 5_000,
        random_text(rng, 20_000),
    ]
    duplicate_row = (first_id + 20, random_text(rng, 70))
    null_id_row = (None, random_text(rng, 70))
    duplicate_id_rows = [(first_id + 21, random_text(rng, 70)) for _ in range(2)]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        null_id_row,
        null_id_row,
        (None, None),
    ]
