"""Detect license text in documents by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to an index of template n-grams. Each hit votes for a diagonal:
its position in the document minus its position in the template. A verbatim copy puts all its votes on one diagonal,
and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged into a
span, which is verified against the actual words rather than their hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    explode,
    expr,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from tallymark.frames import create_small_dataframe
from tallymark.llm.corpus import select_keyed_texts, text_or_empty
from tallymark.llm.license_notices import LICENSE_NOTICES, LICENSE_PHRASES
from tallymark.scale.skew import lookup_join
from tallymark.storage import run_with_cleanup, materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TEMPLATE_COLUMNS = ["template", "label", "is_phrase", "length", "width", "is_literal"]


@dataclass(frozen=True)
class AlignmentConfig:
    """Settings that control how closely a span must match its template.

    ``gram_words`` is the n-gram size, capped at the template length. Diagonals at most ``drift`` apart are merged.
    Templates with fewer than ``literal_words`` words must match exactly, since short notices can differ by one word.
    """

    gram_words: int = 3
    drift: int = 8
    threshold: float = 0.75
    literal_words: int = 12


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in phrases and notices with columns ``label``, ``text`` and ``is_phrase``."""
    rows = [
        *((*phrase, True) for phrase in LICENSE_PHRASES),
        *((*notice, False) for notice in LICENSE_NOTICES),
    ]
    return create_small_dataframe(
        spark, rows, "label string, text string, is_phrase boolean"
    )


def _tokenize() -> Column:
    uppercase = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return regexp_extract_all(
        translate(text_or_empty(), uppercase, uppercase.lower()), lit(_WORD_PATTERN), 0
    ).alias("words")


def _explode_ngrams(
    tokenized: DataFrame, width: Column, config: AlignmentConfig
) -> DataFrame:
    """Explode ``words`` into one row per position (``place``), with its ``width``-word ``gram`` and ``hash``.

    N-grams that extend past the last word are padded with nulls.
    """
    names = [f"word_{offset}" for offset in range(config.gram_words)]
    shifted = (
        F.slice("words", offset + 1, size("words")).alias(name)
        for offset, name in enumerate(names)
    )
    passthrough_columns = tokenized.drop("words").columns
    exploded = tokenized.select(
        *passthrough_columns, posexplode(arrays_zip(*shifted)).alias("place", "ahead")
    )
    ngram = [
        when(col("width") > offset, col("ahead")[name]).alias(name)
        for offset, name in enumerate(names)
    ]
    return exploded.select("*", width.alias("width")).select(
        *passthrough_columns,
        "place",
        "width",
        struct(*ngram).alias("gram"),
        xxhash64("width", *ngram).alias("hash"),
    )


def _template_ngrams(templates: DataFrame, config: AlignmentConfig) -> DataFrame:
    tokenized = templates.filter("label IS NOT NULL").select(
        "label", expr("is_phrase IS TRUE AS is_phrase"), _tokenize()
    )
    annotated = tokenized.distinct().selectExpr(
        "*",
        "xxhash64(label, is_phrase, words) AS template",
        "size(words) AS length",
        f"is_phrase OR size(words) < {config.literal_words} AS is_literal",
    )
    ngrams = _explode_ngrams(
        annotated, least("length", lit(config.gram_words)), config
    ).filter("place + width <= length")
    return ngrams.withColumnsRenamed(
        {"place": "template_place", "gram": "template_gram"}
    )


# Scan a span's hits in document order, counting the words that extend the match in both the document and the template.
_ALIGNMENT_SQL = """
    aggregate(
        hits,
        named_struct('words', 0, 'place', 0, 'template_place', 0),
        (upto, hit) -> if(
            hit.place + width > upto.place AND hit.template_place + width > upto.template_place,
            named_struct(
                'words',
                upto.words + width + least(0, hit.place - upto.place, hit.template_place - upto.template_place),
                'place', hit.place + width,
                'template_place', hit.template_place + width),
            upto))
"""


def _match_templates(
    docs: DataFrame, templates: DataFrame, config: AlignmentConfig
) -> DataFrame:
    index = materialize(_template_ngrams(templates, config))
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        config.gram_words
    ]
    ngrams = _explode_ngrams(
        select_keyed_texts(docs).select("row_key", "doc_id", _tokenize()),
        explode(lit(widths)),
        config,
    )
    votes = lookup_join(ngrams.drop("width"), index, ["hash"], "inner")

    group_keys = ["row_key", "doc_id", *_TEMPLATE_COLUMNS]
    diagonals = votes.groupBy(
        *group_keys, expr("place - template_place AS diagonal")
    ).agg(
        expr(
            "collect_set(struct(place, template_place)) FILTER (WHERE gram = template_gram) AS hits"
        )
    )
    # Each window partition holds the diagonals of one (document, template) pair.
    window = Window.partitionBy("row_key", "template").orderBy("diagonal")
    is_new_span = col("is_literal") | (
        col("diagonal") - lag("diagonal").over(window) > config.drift
    )
    spans = (
        diagonals.withColumn("is_apart", is_new_span)
        .withColumn("span", count_if("is_apart").over(window))
        .groupBy(*group_keys, "span")
        .agg(expr("sort_array(flatten(collect_list(hits))) AS hits"))
        .selectExpr(
            *group_keys,
            "bigint(get(hits, 0).place) AS start_word",
            f"{_ALIGNMENT_SQL} AS aligned",
        )
        .selectExpr(
            *group_keys,
            "start_word",
            "bigint(aligned.place) AS end_word",
            "aligned.words / greatest(length, aligned.place - start_word) AS similarity",
        )
    )
    verified = spans.filter(
        col("similarity") >= when(col("is_literal"), 1.0).otherwise(config.threshold)
    )
    return verified.select(
        "row_key",
        "doc_id",
        "label",
        "is_phrase",
        "start_word",
        "end_word",
        "similarity",
    )


def find_license_spans(
    docs: DataFrame, templates: DataFrame, config: AlignmentConfig = AlignmentConfig()
) -> DataFrame:
    """Return one row per match: ``doc_id``, ``label``, ``is_phrase``, ``start_word``, ``end_word``, ``similarity``.

    Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. Word positions are zero-based
    and end-exclusive. Similarity is the number of words matched in order, divided by the length of the template or the
    span, whichever is longer. Templates with a null label or no words are ignored. Duplicate templates and rows are
    counted once.
    """
    return _match_templates(docs, templates, config).drop("row_key")


def scan_licenses(
    docs: DataFrame, templates: DataFrame, config: AlignmentConfig = AlignmentConfig()
) -> DataFrame:
    """Summarize license matches per row: ``n_words``, all matched ``labels``, and the highest similarity as ``score``.

    Phrase matches are also reported separately: their count (``n_base``), their first and last start positions
    (``first_word``, ``last_word``) and their labels (``base_labels``). Labels are sorted and comma-separated.

    Null text is treated as empty. A row with no matches has null positions, empty labels and score 0. Rows are scored
    independently, so duplicate rows and null or duplicate ids are allowed. Other columns are ignored. Empty input
    produces empty output.
    """
    summary = run_with_cleanup(
        docs.sparkSession,
        lambda: _match_templates(docs, templates, config)
        .groupBy("row_key")
        .agg(
            expr("count_if(is_phrase) AS n_base"),
            expr("min(start_word) FILTER (WHERE is_phrase) AS first_word"),
            expr("max(start_word) FILTER (WHERE is_phrase) AS last_word"),
            expr(
                "sort_array(collect_set(label) FILTER (WHERE is_phrase)) AS base_labels"
            ),
            expr("sort_array(collect_set(label)) AS labels"),
            expr("max(similarity) AS score"),
        ),
    )
    word_counts = select_keyed_texts(docs).withColumn(
        "n_words", regexp_count("text", lit(_MIXED_CASE_WORD_PATTERN))
    )
    return word_counts.join(summary, "row_key", "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', base_labels) AS base_labels",
        "concat_ws(',', labels) AS labels",
        "coalesce(score, 0) AS score",
    )
