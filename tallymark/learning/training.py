"""Shared training utilities: time-based splits, model fitting, model versioning and evaluation metrics."""

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, expr, floor, get, lit

from tallymark.frames import create_small_dataframe
from tallymark.functions.money import count_where
from tallymark.storage import children, replace_table

log = logging.getLogger(__name__)

_SCORE_STEPS = 10_000


def is_before(time_col: str, cutoff: dt.date) -> str:
    """Return a SQL predicate that tests whether a date or timestamp is before the cutoff date."""
    return f"{time_col} < TIMESTAMP_NTZ '{cutoff}'"


def fit_logistic_model(
    examples: DataFrame, num_features: int, penalty: float
) -> LogisticRegressionModel:
    """Fit a logistic regression on the ``features``, boolean ``label`` and ``weight`` columns.

    One all-zero example per class is added, so that empty or single-class training data still produces a model.
    """
    zero_vector = array_to_vector(array_repeat(lit(0.0), num_features))
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        zero_vector, expr("double(id)"), lit(1.0)
    )
    train_df = examples.selectExpr(
        "features", "double(label) AS label", "double(weight) AS weight"
    ).union(pseudo_examples)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=15,
        tol=1e-3,
    )
    return estimator.fit(train_df)


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, name: str
) -> DataFrame:
    """Add the positive-class probability as column ``name``, rounded because the last digits vary with task order."""
    scored = model.transform(df).withColumn(
        name, F.round(get(vector_to_array("probability"), 1), 8)
    )
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def next_model_path(spark: SparkSession, output: str) -> str:
    """Return the path for the next model version under ``<output>/models``. Earlier versions are retained."""
    return f"{output}/models/{len(children(spark, f'{output}/models')) + 1:04d}"


def save_model(model, spark: SparkSession, output: str) -> str:
    """Save a model as a new version and return its path."""
    path = next_model_path(spark, output)
    model.save(path)
    return path


def area_under_roc(
    scored: DataFrame, label_col: str, score_col: str
) -> tuple[float | None, int]:
    """Return the ROC AUC, approximated from a fixed-size score histogram, and the row count."""
    histogram = scored.groupBy(floor(col(score_col) * _SCORE_STEPS)).agg(
        count_where(label_col), count_where(f"NOT {label_col}")
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    ), positives + negatives


def report_model_quality(
    spark: SparkSession, output: str, metric: str, value: float | None, row_count: int
) -> None:
    """Log a holdout evaluation metric and write it to the ``quality`` table."""
    log.info("%s on %d later rows: %s", metric, row_count, value)
    quality_df = create_small_dataframe(
        spark,
        [(metric, value, row_count)],
        "measure string, value double, row_count bigint",
    )
    replace_table(quality_df, output, "quality")
