"""Score incoming postings for break risk and anomalous amounts based on historical postings."""

import datetime as dt
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp

from tallymark.functions.money import count_where
from tallymark.functions.parsing import to_number
from tallymark.functions.text import word_shapes
from tallymark.learning.training import (
    area_under_roc,
    with_probability,
    fit_logistic_model,
    is_before,
    report_model_quality,
    save_model,
)
from tallymark.model import IS_GL, IS_OPEN, PLACEHOLDER_REFERENCE
from tallymark.scale.skew import lookup_join, materialize_if_large
from tallymark.storage import run_concurrently, materialize

_NUM_HASH_FEATURES = 1 << 14

# Risk model features, used in addition to the narrative tokens. None of them is derived from statement lines.
POSTING_FEATURES = {
    "booked_by": "trade_verify",
    "entity": "account_key",
    "account_currency": "currency",
    "currency_differs": "entity_currency <> currency",
    "amount_sign": "signum(amount)",
    "has_own_reference": f"trans_num NOT IN ('', '{PLACEHOLDER_REFERENCE}')",
    "outside_reference_style": "regexp_extract(external_tx_num, '^[A-Za-z]*', 0)",
}
RISK_COLUMNS = (
    "trade_verify",
    "account_key",
    "entity_currency",
    "narrative",
    "loaded_at",
)


def predict_break_risk(labelled: DataFrame, cutoff: dt.date, output: str) -> DataFrame:
    """Train on postings loaded before the cutoff and predict the probability that each later posting stays open."""
    spark = labelled.sparkSession
    feature_terms = ", ".join(
        f"concat('{name}=', coalesce(string({expr}), '?'))"
        for name, expr in POSTING_FEATURES.items()
    )
    tokenized = labelled.filter(IS_GL).withColumn("words", word_shapes("narrative"))
    postings = materialize(
        tokenized.selectExpr(
            "row_id AS gl_id",
            f"{IS_OPEN} AS is_open",
            f"{is_before('loaded_at', cutoff)} AS is_history",
            f"concat(array({feature_terms}), sort_array(words)) AS terms",
        )
    )
    hasher = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="terms", outputCol="features"
    )
    # Collapse postings with the same terms and label into one weighted example, so training cost grows sublinearly.
    train_groups = postings.filter("is_history").groupBy(
        "terms", col("is_open").alias("label")
    )
    model = fit_logistic_model(
        hasher.transform(train_groups.agg(count_where().alias("weight"))),
        _NUM_HASH_FEATURES,
        penalty=0.001,
    )
    holdout_df = hasher.transform(postings.filter("NOT is_history"))
    scored = with_probability(model, holdout_df, "risk").select(
        "gl_id", "is_open", "risk"
    )
    run_concurrently(
        spark,
        partial(save_model, PipelineModel([hasher, model]), spark, output),
        lambda: report_model_quality(
            spark, output, "area_under_roc", *area_under_roc(scored, "is_open", "risk")
        ),
    )
    return scored


def score_posting_anomalies(
    gl: DataFrame, cutoff: dt.date, min_history: int = 20, z_threshold: float = 3.0
) -> DataFrame:
    """Compute the z-score of each post-cutoff posting's log absolute amount against its entity's history."""
    postings = (
        gl.withColumn("amount", to_number("cash_amt"))
        .filter("entity_id IS NOT NULL AND amount <> 0")
        .selectExpr(
            "gl_id", "entity_id", "amount", "loaded_at", "ln(abs(amount)) AS size"
        )
    )
    is_history = is_before("loaded_at", cutoff)
    entity_stats = (
        postings.filter(is_history)
        .groupBy("entity_id")
        .agg(
            count_where().alias("history_count"),
            avg("size").alias("usual_size"),
            stddev_samp("size").alias("spread"),
            F.expr("min(abs(amount)) < max(abs(amount)) AS varies"),
        )
        .filter(f"history_count >= {min_history} AND varies")
    )
    joined = lookup_join(
        postings.filter(f"NOT {is_history}"),
        materialize_if_large(entity_stats),
        ["entity_id"],
        "inner",
    )
    z_score = "try_divide(size - usual_size, spread)"
    return joined.selectExpr(
        "gl_id",
        "entity_id",
        "amount",
        "history_count",
        f"{z_score} AS score",
        f"{z_score} > {z_threshold} AS is_unusual",
    )
