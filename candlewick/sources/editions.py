"""Versioned outputs that are replaced atomically, such as exports and download requests.

Each run writes a new numbered folder (an edition) and adds a commit marker once it is complete.
Readers use the latest committed edition, so they never see partial output, and an interrupted run
leaves the previous edition current. Cleanup of old editions is left to storage retention policies.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlewick.files import Location

_EDITION_PATTERN = re.compile(r"edition-(\d{8})")
_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the folder for the next edition and commit it if the block succeeds."""
    folder = _folder(path, max(_numbers(spark, path), default=0) + 1)
    yield folder
    Location(spark, f"{folder}/{_PUBLISHED_MARKER}").touch()


def get_current_edition_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed edition under ``path``."""
    for version in reversed(_numbers(spark, path)):
        folder = _folder(path, version)
        if Location(spark, f"{folder}/{_PUBLISHED_MARKER}").exists():
            return folder
    raise FileNotFoundError(f"Nothing has been published at {path}")


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next edition under ``path`` and read it back."""
    spark = df.sparkSession
    with new_edition(spark, path) as folder:
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest committed edition under ``path``, or return ``None`` if there is none."""
    try:
        return spark.read.parquet(get_current_edition_path(spark, path))
    except FileNotFoundError:
        return None


def publish_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Read the current edition under ``path``, publishing ``df`` first if there is none."""
    current = read_current(df.sparkSession, path)
    return publish(df, path) if current is None else current


def append_to_current(df: DataFrame, path: str) -> None:
    """Append ``df`` to the latest committed edition under ``path``, or publish it as the first."""
    try:
        folder = get_current_edition_path(df.sparkSession, path)
    except FileNotFoundError:
        publish(df, path)
    else:
        df.write.mode("append").parquet(folder)


def _numbers(spark: SparkSession, path: str) -> list[int]:
    matches = map(_EDITION_PATTERN.fullmatch, Location(spark, path).children())
    return [int(match[1]) for match in matches if match]


def _folder(path: str, version: int) -> str:
    return f"{path}/edition-{version:08d}"
