"""Default period, currency and output folder for the built-in queries. The underlying jobs accept any values."""

import datetime as dt

from pyspark.sql import SparkSession

from tallymark.operators.ledger import Period
from tallymark.storage import new_scratch_path

PERIOD = Period(start=dt.date(2024, 4, 1), report_date=dt.date(2024, 4, 30))
MONTH_ENDS = (
    dt.date(2024, 1, 31),
    dt.date(2024, 2, 29),
    dt.date(2024, 3, 31),
    dt.date(2024, 4, 30),
)
CURRENCY = "USD"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new path in the cluster's shared scratch storage."""
    return output or new_scratch_path(spark, "output")
