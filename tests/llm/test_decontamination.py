"""Test decontamination against brute-force containment of every benchmark item in every document."""

import random

import pytest
import regex

from tallymark.llm import queries, sql
from tallymark.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    run_duckdb,
    replace_random_words,
    random_text,
    shingles,
)
from tests.support import assert_same_rows, rows_of

BENCHMARK_ITEMS = [
    (item_id, random_text(item_id, size))
    for item_id, size in enumerate([5, 6, 9, 14, 20, 21, 36, 60, 130, 700] * 3)
]
EDGE_CASE_ITEMS = [
    (50, None),
    (51, ""),
    (52, "One!"),
    (53, BENCHMARK_ITEMS[4][1]),
    BENCHMARK_ITEMS[5],
    (None, random_text(904, 30)),
]


def benchmark(spark, items):
    return documents(spark, items, "item_id long, text string")


def generate_contaminated_docs():
    rng = random.Random(0)
    for i in range(300):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()
        passage = rng.choice(
            [
                " ".join(words),
                f"“{', '.join(words).upper()}”",
                " ".join(words[: round(len(words) * rng.uniform(0.6, 1))]),
                replace_random_words(" ".join(words), i, len(words) // 22),
                " ".join(
                    [
                        *words[: len(words) // 2],
                        random_text(-i - 5000, 300),
                        *words[len(words) // 2 :],
                    ]
                ),
            ]
        )
        prefix = random_text(1000 + i, rng.randint(0, 400))
        suffix = random_text(2000 + i, i % 40)
        yield 100 + i, f"{prefix} {passage} {suffix}"
    yield 99, f"{LONG_TEXT} {BENCHMARK_ITEMS[3][1]}"


def brute_force_contamination(rows, items):
    def to_shingle_set(text):
        return frozenset(
            shingles(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
        )

    id_by_shingles = {}
    for item_id, text in items:
        id_by_shingles.setdefault(to_shingle_set(text), item_id)
    for doc_id, text in rows:
        doc_set = to_shingle_set(text)
        scores = {
            item_id: score
            for item_set, item_id in id_by_shingles.items()
            if item_set and (score := len(item_set & doc_set) / len(item_set)) >= 0.75
        }
        item_ids = tuple(sorted(scores.keys() - {None}))
        max_score = max(scores.values(), default=0)
        yield {
            "doc_id": doc_id,
            "contaminated": bool(scores),
            "item_ids": item_ids,
            "containment": max_score,
        }


@pytest.mark.parametrize(
    ("rows", "items", "search"),
    [
        (
            [*generate_contaminated_docs(), *EDGE_CASE_ROWS],
            BENCHMARK_ITEMS + EDGE_CASE_ITEMS,
            ContaminationConfig(),
        ),
        (
            [*generate_contaminated_docs()],
            BENCHMARK_ITEMS,
            ContaminationConfig(index_bytes=30_000),
        ),
        (EDGE_CASE_ROWS, [], ContaminationConfig()),
        ([(1, None), (2, "")], BENCHMARK_ITEMS, ContaminationConfig()),
        ([], BENCHMARK_ITEMS, ContaminationConfig()),
    ],
    ids=["odd", "several passes", "no items", "no words", "no documents"],
)
def test_contamination_matches_brute_force(spark, rows, items, search):
    actual = rows_of(
        find_contamination(documents(spark, rows), benchmark(spark, items), search)
    )
    assert_same_rows(
        [row | {"item_ids": tuple(row["item_ids"])} for row in actual],
        brute_force_contamination(rows, items),
    )


def test_drop_contaminated_preserves_clean_rows_sharing_a_contaminated_id(spark):
    clean_rows = [
        (1, random_text(70, 50)),
        (2, None),
        (2, None),
        (None, random_text(71, 50)),
    ]
    docs = documents(
        spark, [*clean_rows, (1, BENCHMARK_ITEMS[6][1]), (None, BENCHMARK_ITEMS[7][1])]
    )
    assert_same_rows(
        rows_of(drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))),
        rows_of(documents(spark, clean_rows)),
    )


def test_query_matches_duckdb_on_sample_data(spark, sample_dir):
    actual = rows_of(queries.benchmark_decontamination(spark, sample_dir))
    assert any(row["contaminated"] for row in actual)
    assert_same_rows(actual, run_duckdb(sample_dir, sql.BENCHMARK_CONTAINMENT))
