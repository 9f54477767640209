"""Spark configuration for the corpus tests."""

from collections.abc import Iterator

import pytest

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Reduce shuffle partitions. The operators run many stages over few rows, so task startup dominates runtime."""
    original_value = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, "2")
    yield
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_value)
