"""Registry of named queries. Each takes a session and a snapshot folder and returns a DataFrame."""

import inspect
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.dates import as_utc
from candlewick.operators.signals import DEFAULT_LENGTHS, Lengths

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "streaming",
    "analytics",
    "audits",
    "models",
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"candlewick.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run(
    name: str, spark: SparkSession, folder: str, *, now: datetime, lengths: Lengths
) -> DataFrame:
    """Run a named query with the given run timestamp and moving average lengths.

    Raises ``ValueError`` if non-default lengths are given for a query that does not accept them.
    """
    query = queries()[name]
    settings = {
        "now": now,
        "today": as_utc(now).date(),
        "lengths": lengths,
        **asdict(lengths),
    }
    query_params = inspect.signature(query).parameters
    if lengths != DEFAULT_LENGTHS and not {"lengths", "fast"} & query_params.keys():
        raise ValueError(f"{name} takes no average lengths")
    return query(
        spark, folder, **{key: settings[key] for key in settings if key in query_params}
    )
