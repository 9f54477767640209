"""Predefined corpus queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from tallymark.llm import language
from tallymark.llm.byte_pairs import Vocabulary, round_trip
from tallymark.llm.decontamination import find_contamination
from tallymark.llm.exact_duplicates import exact_duplicate_groups
from tallymark.llm.licenses import scan_licenses, standard_templates
from tallymark.llm.main_text import extract_main_text
from tallymark.llm.near_duplicates import near_duplicate_groups
from tallymark.llm.quality import score_quality
from tallymark.llm.repeated_passages import remove_repeated_passages

RANK_FILE = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a table from ``data_dir``: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_standard_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the 50,000-token vocabulary from ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_file(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the fold. Null ids evaluate to null, so they are never used for training."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _held_out_flag(in_fold: Column) -> Column:
    return coalesce(in_fold, lit(False)).alias("held_out")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 200 bytes or more, returning per-document counts and a hash of the remaining bytes."""
    return remove_repeated_passages(read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of a benchmark item's five-word shingles, and list the matching items."""
    contamination = find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(item_ids)) AS n_items",
        "array_join(item_ids, ',') AS items",
        "containment",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training."""
    docs = read(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    predictions = docs.select(
        "doc_id", language.train(docs.filter(~is_held_out)).identify().alias("found")
    )
    return predictions.select(
        "doc_id",
        _held_out_flag(is_held_out),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = read(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return near_duplicate_groups(read(spark, data_dir))


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded bytes."""
    return round_trip(read(spark, data_dir), load_standard_vocabulary()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a fifth of the documents are held out of training."""
    is_held_out = _in_fold(0, 5)
    scored = score_quality(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return scored.select("doc_id", _held_out_flag(is_held_out), "score", "predicted")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license phrases and notices in each document."""
    return scan_licenses(read(spark, data_dir), standard_templates(spark))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return exact_duplicate_groups(read(spark, data_dir))
