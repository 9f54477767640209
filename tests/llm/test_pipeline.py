"""Test the corpus pipeline from raw documents to tokens."""

import hashlib

import pytest

import corpus_pipeline
from tallymark.frames import create_small_dataframe
from tallymark.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
BENCHMARK_TEXT = random_text(99, 30)
CLEAN_ROWS = [(doc_id, random_text(doc_id, 120), "one") for doc_id in range(100, 110)]
# Rows that each of the first four stages must drop, in stage order.
BAD_ROW_GROUPS = [
    [(200, "12 34", "one"), (201, None, None)],
    [(202, CLEAN_ROWS[0][1].replace(" ", "\n"), None), CLEAN_ROWS[1]],
    [(203, replace_random_words(CLEAN_ROWS[2][1], 1, 2), "one")],
    [(204, f"{random_text(50, 200)} {BENCHMARK_TEXT}", "one")],
]


def write_corpus(spark, tmp_path, rows):
    documents(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, sum(BAD_ROW_GROUPS, CLEAN_ROWS))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for stage_number, (_, stage) in enumerate(filters, start=1):
        docs = materialize(stage(spark, docs, data_dir))
        expected = documents(
            spark, sum(BAD_ROW_GROUPS[stage_number:], CLEAN_ROWS), DOCUMENT_SCHEMA
        )
        assert docs.dtypes == expected.dtypes
        assert sorted(docs.collect()) == sorted(expected.collect())
    digests = dict(
        tokenize(spark, docs, data_dir).select("doc_id", "decoded_sha256").collect()
    )
    assert digests == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text, _ in CLEAN_ROWS
    }


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(EDGE_CASE_ROWS, "-8 4 5 6 7 7 None"), ([], "")],
    ids=["odd", "none"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows, kept):
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [(*row, "one") for row in rows])
    ).collect()
    assert sorted(str(row.doc_id) for row in result) == kept.split()
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)
