"""Landed feed responses: one row per HTTP response, written by an external downloader.

A *fetch* is one attempt to get a symbol's bars, falling back across feeds as needed. A *read* is
one attempt against a single feed within a fetch, and may be paginated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, upper

from candlewick import schemas

FETCH_KEY = ("symbol", "fetched_at", "request_id")
READ_KEY = (*FETCH_KEY, "feed", "attempt")

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

_READER_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST", "timeZone": "UTC"}}


def read_payloads(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read responses landed as ``"parquet"`` or as ``"json"`` lines."""
    return spark.read.load(
        path, file_format, schemas.PAYLOADS, **_get_reader_options(file_format)
    )


def stream_payloads(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read landed responses as a stream. All responses for a fetch must land in the same file."""
    options = _get_reader_options(file_format)
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return spark.readStream.load(path, file_format, schemas.PAYLOADS, **options)


def is_usable() -> Column:
    """Return whether a response succeeded and has a body. Never null: a timeout is a failure."""
    return expr(f"status <=> {HTTP_OK} AND body IS NOT NULL AND body != ''")


def filter_scheduled(payloads: DataFrame) -> DataFrame:
    """Keep the responses to scheduled daily fetches, excluding backfill requests."""
    return payloads.filter(col("request_id").isNull())


def with_upper_symbol(payloads: DataFrame) -> DataFrame:
    """Normalize ``symbol`` to uppercase to match the stored tables."""
    return payloads.withColumn("symbol", upper("symbol"))


def deduplicate_responses(payloads: DataFrame) -> DataFrame:
    """Deduplicate responses by ``payload_id``. The shuffle also reduces skew from hot symbols."""
    return payloads.dropDuplicates(["payload_id"])


def _get_reader_options(file_format: str) -> dict[str, str]:
    if file_format not in _READER_OPTIONS:
        raise ValueError(f"Responses land as parquet or json, not as {file_format!r}")
    return dict(_READER_OPTIONS[file_format])
