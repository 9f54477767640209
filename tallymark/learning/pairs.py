"""Train a match classifier for (posting, statement line) pairs on analyst decisions, and suggest likely matches."""

import datetime as dt

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tallymark.functions.text import normalized_reference, words
from tallymark.learning.training import (
    area_under_roc,
    with_probability,
    fit_logistic_model,
    is_before,
    report_model_quality,
    save_model,
)
from tallymark.model import GL, IS_GL, IS_OPEN, IS_SWIFT, SWIFT
from tallymark.operators.decisions import get_latest_decisions
from tallymark.operators.items import (
    ITEM_KEY,
    PAIR_KEY,
    REFERENCES,
    join_pair_items,
    with_references,
)
from tallymark.operators.proposals import FEE_TOLERANCE
from tallymark.scale.groups import GroupStrategy, apply_per_group
from tallymark.scale.skew import lookup_join, materialize_if_large
from tallymark.storage import run_concurrently, materialize, replace_table

_AMOUNT_DIFF = "double(abs(posting.amount - line.amount))"
_DAYS_APART = "abs(datediff(posting.value_date, line.value_date))"
_SHARED_WORD_COUNT = "size(array_intersect(posting.words, line.words))"

# Features are derived from content only, never from ids. A feature that evaluates to null is imputed as 0.
PAIR_FEATURES = {
    "same_account": "posting.account = line.account",
    "same_amount": "posting.amount = line.amount",
    "same_size": "abs(posting.amount) = abs(line.amount)",
    "within_fee": f"{_AMOUNT_DIFF} <= {FEE_TOLERANCE}",
    "whole_fee": f"{_AMOUNT_DIFF} <= {FEE_TOLERANCE} AND (posting.amount - line.amount) % 0.5 = 0",
    "relative_gap": f"{_AMOUNT_DIFF} / (double(abs(posting.amount)) + double(abs(line.amount)) + 1)",
    "amount_unknown": "posting.amount IS NULL OR line.amount IS NULL",
    "same_day": f"{_DAYS_APART} = 0",
    "line_first": "line.value_date < posting.value_date",
    "days_apart": f"log1p({_DAYS_APART}) / 3",
    "same_reference": " OR ".join(
        f"posting.{reference} = line.{reference}" for reference in REFERENCES
    ),
    "near_reference": "levenshtein(posting.ref_1, line.ref_1, 2) >= 0",
    "quoted_reference": "array_contains(line.words, posting.ref_1) OR array_contains(line.words, posting.ref_2)",
    "line_without_reference": "line.ref_1 IS NULL",
    "words_in_common": f"{_SHARED_WORD_COUNT} / greatest(size(array_union(posting.words, line.words)), 1)",
    "words_contained": f"{_SHARED_WORD_COUNT} / greatest(least(size(posting.words), size(line.words)), 1)",
    "text_unknown": "size(posting.words) = 0 OR size(line.words) = 0",
}


def _filter_reviewed_items(
    items: DataFrame, reviews: DataFrame, include_condition: str = "false"
) -> DataFrame:
    """Keep items that were reviewed or match ``include_condition``, so only this small subset needs tokenizing."""
    reviewed_keys = reviews.selectExpr(
        f"stack(2, '{GL}', gl_id, '{SWIFT}', swift_id) AS (side, row_id)"
    ).distinct()
    flagged = lookup_join(
        items, reviewed_keys.withColumn("is_reviewed", lit(True)), ITEM_KEY
    )
    return flagged.filter(f"is_reviewed OR {include_condition}").drop("is_reviewed")


def _prepare_item_attributes(items: DataFrame, *extra_cols: str) -> DataFrame:
    item_attrs = with_references(items, normalized_reference).withColumn(
        "words", words("narrative")
    )
    return item_attrs.select(
        *ITEM_KEY, "account", "amount", "value_date", *REFERENCES, "words", *extra_cols
    )


def _with_pair_features(pairs: DataFrame, item_attrs: DataFrame) -> DataFrame:
    features_sql = ", ".join(
        f"coalesce(double({feature}), 0)" for feature in PAIR_FEATURES.values()
    )
    return join_pair_items(pairs, item_attrs).selectExpr(
        *pairs.columns, f"array({features_sql}) AS features"
    )


def _vectorise_features(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("features", array_to_vector("features"))


def _train(examples: DataFrame, output: str) -> LogisticRegressionModel:
    """Fit, save and reload the model, so that scoring uses exactly the persisted version."""
    train_df = _vectorise_features(examples).selectExpr(
        "features", "accepted AS label", "1 AS weight"
    )
    model = fit_logistic_model(train_df, len(PAIR_FEATURES), penalty=0.001)
    return LogisticRegressionModel.load(
        save_model(model, examples.sparkSession, output)
    )


def score_holdout_pairs(
    items: DataFrame, reviews: DataFrame, cutoff: dt.date, output: str
) -> DataFrame:
    """Train on decisions before the cutoff and score the later ones. ``items`` must have a ``narrative`` column."""
    examples = materialize(
        _with_pair_features(
            get_latest_decisions(reviews),
            _prepare_item_attributes(_filter_reviewed_items(items, reviews)),
        )
    )
    is_history = is_before("reviewed_at", cutoff)
    model = _train(examples.filter(is_history), output)
    scored = with_probability(
        model, _vectorise_features(examples.filter(f"NOT {is_history}")), "score"
    ).select(*PAIR_KEY, "accepted", "score")
    report_model_quality(
        items.sparkSession,
        output,
        "area_under_roc",
        *area_under_roc(scored, "accepted", "score"),
    )
    return scored


def generate_candidate_pairs(item_attrs: DataFrame) -> DataFrame:
    """Generate candidates by sorted-neighbourhood blocking: pair each posting with its adjacent lines in each block.

    Blocking keys (the ``clue`` column) are scoped to an account: each reference or narrative token containing a digit,
    the value date, and the account itself. Blocks are sorted by amount, then date, so each posting gets only a few
    candidates regardless of block size.
    """
    reference_tokens = f"concat(array({', '.join(REFERENCES)}), filter(words, word -> word RLIKE '[0-9]'))"
    blocking_keys = f"explode(array_distinct(array_compact(concat({reference_tokens}, array(string(value_date), ''))))) AS clue"
    partition_cols = ["account", "clue"]
    order_cols = ["amount", "value_date", "side", "row_id"]
    line_struct = f"if({IS_SWIFT}, struct(amount, value_date, row_id), NULL)"

    def find_neighbours(df: DataFrame, strategy: GroupStrategy) -> DataFrame:
        df = strategy.preceding(
            df, partition_cols, order_cols, below=("max", line_struct)
        )
        return strategy.preceding(
            df, partition_cols, list(map(desc, order_cols)), above=("min", line_struct)
        ).filter(IS_GL)

    neighbours = apply_per_group(
        item_attrs.filter("account IS NOT NULL").selectExpr(
            "account", *order_cols, blocking_keys
        ),
        partition_cols,
        find_neighbours,
    )
    pairs = neighbours.selectExpr(
        "row_id AS gl_id", "explode(array(below.row_id, above.row_id)) AS swift_id"
    )
    return pairs.filter("swift_id IS NOT NULL").distinct()


def suggest_matches(
    labelled: DataFrame,
    reviews: DataFrame,
    cutoff: dt.date,
    output: str,
    top_k: int = 3,
) -> DataFrame:
    """Write and return a ``work_list`` table with the ``top_k`` open lines for each open posting, ranked by score."""
    reviews = reviews.filter(is_before("reviewed_at", cutoff))
    item_attrs = materialize(
        _prepare_item_attributes(
            _filter_reviewed_items(materialize_if_large(labelled), reviews, IS_OPEN),
            "matching_rule",
        )
    )
    open_items = item_attrs.filter(IS_OPEN)
    decisions = get_latest_decisions(reviews)
    model, candidates = run_concurrently(
        labelled.sparkSession,
        lambda: _train(materialize(_with_pair_features(decisions, item_attrs)), output),
        lambda: materialize(
            _with_pair_features(generate_candidate_pairs(open_items), open_items)
        ),
    )
    rank_expr = "row_number() OVER (PARTITION BY gl_id ORDER BY score DESC, swift_id) AS place_no"
    ranked = with_probability(
        model, _vectorise_features(candidates), "score"
    ).selectExpr("gl_id", rank_expr, "swift_id", "score")
    return replace_table(ranked.filter(col("place_no") <= top_k), output, "work_list")
