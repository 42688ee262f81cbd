"""Schemas for the datasets that the library reads or writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_VALUES = (*PRICE_COLUMNS, "volume")
SIGNAL_VALUES = ("fast_ma", "slow_ma", "signal", "next_day_signal", "model_version")

BAR_KEY = ("symbol", "date")
SIGNAL_KEY = ("symbol", "as_of")

# Deduplication keeps the latest load per key. Value columns break ties, so it is deterministic.
BAR_PRECEDENCE = ("load_ts", *BAR_VALUES)
SIGNAL_PRECEDENCE = ("load_ts", *SIGNAL_VALUES)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PRICE_TYPES = dict.fromkeys(PRICE_COLUMNS, DOUBLE)

PRICES = build_schema(
    symbol=STRING, date=DATE, **_PRICE_TYPES, volume=LONG, load_ts=TIMESTAMP
)

SIGNALS = build_schema(
    symbol=STRING,
    as_of=DATE,
    fast_ma=DOUBLE,
    slow_ma=DOUBLE,
    signal=STRING,
    next_day_signal=STRING,
    model_version=STRING,
    load_ts=TIMESTAMP,
)

STAGED_BARS = build_schema(
    batch_id=LONG,
    symbol=STRING,
    feed=STRING,
    date=DATE,
    **_PRICE_TYPES,
    volume=STRING,
    load_ts=TIMESTAMP,
)

PAYLOADS = build_schema(
    payload_id=LONG,
    symbol=STRING,
    fetched_at=TIMESTAMP,
    request_id=LONG,
    feed=STRING,
    attempt=INT,
    page=INT,
    status=INT,
    body=STRING,
)

WATCHLISTS = build_schema(
    watchlist_id=LONG, symbols=STRING, fast_len=STRING, slow_len=STRING
)

BACKFILL_REQUESTS = build_schema(
    request_id=LONG,
    symbol=STRING,
    start_text=STRING,
    end_text=STRING,
    requested_at=TIMESTAMP,
)

FEED_ROUTES = build_schema(
    asset_class=STRING, feed=STRING, priority=INT, enabled=BOOLEAN
)


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if ``df`` is missing any column in ``schema``."""
    present = set(df.columns)
    missing = [name for name in schema.names if name not in present]
    if missing:
        raise ValueError(f"Input lacks the columns: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` to exactly the columns, order and types of ``schema``."""
    require_columns(df, schema)
    return df.to(schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))
