"""Pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. Every stage except the last is a filter that leaves the columns unchanged.

The stages read only ``doc_id``, ``text`` and ``lang``, so additional columns may have any name. Text is never
truncated, null text is treated as empty, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tallymark.llm import language
from tallymark.llm.byte_pairs import round_trip
from tallymark.llm.decontamination import drop_contaminated
from tallymark.llm.exact_duplicates import drop_exact_duplicates
from tallymark.llm.near_duplicates import drop_near_duplicates
from tallymark.llm.queries import read, load_standard_vocabulary
from tallymark.storage import run_with_cleanup


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the rows labelled with ``lang`` and drop documents that match no known language.

    Text that is null, empty or has no letters is dropped, and duplicate rows are kept or dropped together. If no row
    has a ``lang``, all rows are kept.
    """
    return language.filter_identified_language(docs, language.train(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep only the first row per group, even if rows are identical."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first row per near-duplicate group, even if rows are identical. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Empty texts and clean duplicates are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (empty for empty text), token count and the SHA-256 of the decoded text."""
    return round_trip(docs, load_standard_vocabulary()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("minhash_near_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output stays in shared storage until the next is written."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        return run_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
