"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymark.queries import (
    estimates,
    files,
    matching,
    proposals,
    quality,
    reports,
    steps,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        matching,
        proposals,
        reports,
        quality,
        files,
        upkeep,
        streams,
        estimates,
        steps,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
