"""Cluster accounts by reconciliation behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from tallymark.functions.money import count_where
from tallymark.model import HAS_STATUS
from tallymark.operators.ageing import LONG_OUTSTANDING
from tallymark.storage import materialize

SHARE_FEATURES = {
    "unmatched_share": HAS_STATUS["unmatched"],
    "reversal_share": HAS_STATUS["reversal"],
    "aged_share": f"{HAS_STATUS['unmatched']} AND {LONG_OUTSTANDING.holds()}",
}

_KMEANS_RESTARTS = 20


def segment_accounts(ledger: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster accounts with k-means on their shares of unmatched, reversed and long-outstanding items."""
    share_cols = [
        (count_where(condition) / count_where()).alias(name)
        for name, condition in SHARE_FEATURES.items()
    ]
    accounts = (
        ledger.filter("gl_number IS NOT NULL")
        .groupBy("gl_number")
        .agg(count_where().alias("item_count"), *share_cols)
    )
    accounts = materialize(accounts)
    num_segments = (
        accounts.select(*SHARE_FEATURES).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return accounts.withColumn("segment_no", lit(1))

    features_df = accounts.withColumn(
        "features", array_to_vector(array(*SHARE_FEATURES))
    )
    for seed in range(_KMEANS_RESTARTS):
        model = KMeans(k=num_segments, seed=seed, maxIter=200, tol=1e-4).fit(
            features_df
        )
        if len(model.clusterCenters()) == num_segments and all(
            model.summary.clusterSizes
        ):
            return model.transform(features_df).selectExpr(
                *accounts.columns, "prediction + 1 AS segment_no"
            )
    raise RuntimeError(f"No start gave {num_segments} segments that all have accounts")
