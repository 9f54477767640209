"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymark.frames import create_small_dataframe

# Column names the operators use internally, plus two that need quoting.
COLLIDING_COLUMN_NAMES = "row row_key body node score kept features found hash words keeper component start a.b a`b".split()


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    """Generate random words. Texts from different seeds are unlikely to share word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


LONG_TEXT = random_text(900, 60_000)

# Covers null, empty and very long texts, duplicate rows, and null or duplicate IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "Ünïcode İ 漢字 🙂 a b \x00 nul"),
    (6, random_text(901, 80)),
    (6, random_text(901, 80)),
    (7, random_text(902, 80)),
    (7, random_text(903, 80)),
    (None, random_text(902, 80)),
    (None, random_text(904, 80)),
    (None, None),
    (-8, LONG_TEXT),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that expose name collisions."""
    extra_columns = [lit(f"my {name}").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return (
        create_small_dataframe(spark, rows, schema)
        .coalesce(3)
        .select("*", *extra_columns)
    )


def shingles(words: Sequence[str], size: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def run_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run DuckDB SQL against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
