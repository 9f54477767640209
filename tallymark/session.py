"""SparkSession builder with recommended settings. The jobs also run on any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs reuse the same plan fragments, so a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tallymark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, memory and ``spark.checkpoint.dir`` come from the cluster config."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
