"""Classify statement lines by type and forecast their daily volume."""

import calendar
import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    map_from_arrays,
    xxhash64,
)

from tallymark.functions.money import count_where
from tallymark.functions.parsing import to_day, to_number
from tallymark.functions.text import word_shapes
from tallymark.learning.training import is_before, next_model_path, report_model_quality
from tallymark.model import SWIFT_FEED
from tallymark.operators.enrich import join_first_mapping
from tallymark.scale.skew import lookup_join, salted_join
from tallymark.storage import materialize, replace_table, working_tables

_SMOOTHING = 0.3

_MONTH_END_DAYS = 3
_WEEKDAYS = range(5)


def _fit_type_model(train_df: DataFrame) -> DataFrame:
    """Fit naive Bayes as a sparse table of observed (term, code) pairs, so it scales to any number of terms or codes.

    A code's score for a line is its ``prior``, plus ``unseen`` for each in-vocabulary term, plus the ``gain`` of each
    term that occurred with that code in training.
    """
    term_counts = materialize(
        train_df.selectExpr("code", "explode(terms) AS term")
        .groupBy("code", "term")
        .count()
    )
    smoothing_mass = _SMOOTHING * term_counts.select("term").distinct().count()
    code_stats = train_df.groupBy("code").agg(
        expr("ln(count(1)) AS prior"),
        expr(f"ln({_SMOOTHING}D / (sum(size(terms)) + {smoothing_mass}D)) AS unseen"),
    )
    gains = term_counts.selectExpr(
        "term", "code", f"log1p(count / {_SMOOTHING}D) AS gain"
    )
    return lookup_join(gains, materialize(code_stats), ["code"])


def _predict_best_codes(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Return the top-scoring code per ``wording``, considering only codes that share a term with it.

    Wordings with no in-vocabulary term are omitted.
    """
    distinct_terms = lines.selectExpr("wording", "explode(terms) AS term").distinct()
    known_terms = lookup_join(
        materialize(distinct_terms),
        model.select("term").distinct(),
        ["term"],
        "left_semi",
    )
    terms_with_counts = materialize(
        known_terms.selectExpr(
            "*", "count(1) OVER (PARTITION BY wording) AS known_terms"
        )
    )
    return (
        lookup_join(terms_with_counts, model, ["term"], "inner")
        .groupBy("wording", "code")
        .agg(expr("round(max(prior + known_terms * unseen) + sum(gain), 8) AS score"))
        .groupBy("wording")
        .agg(expr("max(struct(score, code)).code AS predicted_type"))
    )


def predict_types(swift: DataFrame, cutoff: dt.date, output: str) -> DataFrame:
    """Predict type codes for post-cutoff and unlabelled lines using naive Bayes on description tokens and amount.

    Any code in the training data can be predicted. Lines with no in-vocabulary term default to the most frequent code.
    """
    spark = swift.sparkSession
    magnitude_term = "concat('amount ', coalesce(concat(signum(amount), ' ', floor(log10(abs(amount)))), '?'))"
    lines = swift.withColumns(
        {"amount": to_number("amount"), "words": word_shapes("description")}
    ).selectExpr(
        "swift_id",
        "transaction_id",
        f"transaction_id IS NOT NULL AND {is_before('loaded_at', cutoff)} AS is_history",
        f"array_append(words, {magnitude_term}) AS terms",
    )
    inference_df = lines.filter("NOT is_history").withColumn(
        "wording", xxhash64("terms")
    )
    model_path = next_model_path(spark, output)
    with working_tables():
        _fit_type_model(
            lines.filter("is_history").selectExpr("transaction_id AS code", "terms")
        ).write.parquet(model_path)
        model = spark.read.parquet(model_path)
        majority_code = lit(
            model.selectExpr("max(struct(prior, code)).code").first()[0]
        )
        classified = salted_join(
            inference_df.drop("terms"),
            _predict_best_codes(inference_df, model),
            ["wording"],
            "left",
        )
        classified = classified.withColumn(
            "predicted_type", coalesce("predicted_type", majority_code)
        )
        predictions = replace_table(
            classified.select("swift_id", "transaction_id", "predicted_type"),
            output,
            "predictions",
        )
    num_correct, num_labelled = predictions.agg(
        count_where("predicted_type = transaction_id"), count("transaction_id")
    ).first()
    report_model_quality(
        spark,
        output,
        "accuracy",
        num_correct / num_labelled if num_labelled else None,
        num_labelled,
    )
    return predictions


def business_days(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return the weekdays (Monday to Friday) from ``start`` (inclusive) to ``end`` (exclusive)."""
    days = (start + dt.timedelta(offset) for offset in range((end - start).days))
    return [day for day in days if day.weekday() in _WEEKDAYS]


def _is_month_end(day: dt.date) -> bool:
    return day.day > calendar.monthrange(day.year, day.month)[1] - _MONTH_END_DAYS


def _fit_seasonality(
    volumes: Mapping[dt.date, int], weights: Mapping[dt.date, float]
) -> Callable[[dt.date], float]:
    """Fit a weighted mean per weekday and a month-end multiplier to daily totals by iterative proportional fitting.

    Days with no lines are treated as holidays or feed gaps and are excluded from the fit.
    """
    days = [day for day in volumes if day.weekday() in _WEEKDAYS] or list(volumes)
    month_ends = list(filter(_is_month_end, days))
    weekday_means, month_end_factor = {}, 1.0
    for _ in range(10):
        for weekday in range(7):
            sample_days = [day for day in days if day.weekday() == weekday] or days
            exposure = sum(
                weights[day] * (month_end_factor if _is_month_end(day) else 1)
                for day in sample_days
            )
            weekday_means[weekday] = (
                sum(weights[day] * volumes[day] for day in sample_days) / exposure
                if exposure
                else 0.0
            )
        expected = sum(
            weights[day] * weekday_means[day.weekday()] for day in month_ends
        )
        month_end_factor = (
            sum(weights[day] * volumes[day] for day in month_ends) / expected
            if expected
            else 1.0
        )
    return lambda day: weekday_means[day.weekday()] * (
        month_end_factor if _is_month_end(day) else 1.0
    )


def forecast_volumes(
    swift: DataFrame,
    mapping: DataFrame,
    cutoff: dt.date,
    last_day: dt.date,
    half_weight_days: int = 91,
) -> DataFrame:
    """Forecast line counts per currency and business day from the cutoff on, alongside actuals where available.

    Weekly and month-end seasonality is pooled across currencies, which stabilizes low-volume ones, and then scaled by
    each currency's share. The full history is used: a day's weight is 0.5 at an age of ``half_weight_days`` and then
    decays with the inverse square of its age.
    """
    mapped = join_first_mapping(
        swift,
        mapping,
        SWIFT_FEED.account_key,
        SWIFT_FEED.mapping_key,
        ["account_currency"],
    )
    counts = materialize(
        mapped.groupBy(
            col("account_currency").alias("currency"),
            to_day("entry_date").alias("business_day"),
        )
        .agg(count_where().alias("actual_count"))
        .dropna()
    )
    weight = 1 / (1 + (datediff(lit(cutoff), "business_day") / half_weight_days) ** 2)
    history = counts.filter(col("business_day") < cutoff).withColumn("weight", weight)
    daily_totals = sorted(
        history.groupBy("business_day", "weight").agg(F.sum("actual_count")).collect()
    )
    seasonality = _fit_seasonality(
        {day: volume for day, _, volume in daily_totals},
        {day: weight for day, weight, _ in daily_totals},
    )
    weighted_total = sum(weight * volume for _, weight, volume in daily_totals) or 1
    forecast_days = business_days(cutoff, last_day + dt.timedelta(1))
    daily_factors = map_from_arrays(
        lit(forecast_days),
        lit([seasonality(day) / weighted_total for day in forecast_days]),
    )
    forecasts = (
        history.groupBy("currency")
        .agg(expr("sum(weight * actual_count) AS own_lines"))
        .select(
            "currency",
            "own_lines",
            explode(daily_factors).alias("business_day", "per_line"),
        )
    )
    return forecasts.join(counts, ["currency", "business_day"], "left").selectExpr(
        "currency",
        "business_day",
        "coalesce(actual_count, 0) AS actual_count",
        "own_lines * per_line AS forecast_count",
    )
