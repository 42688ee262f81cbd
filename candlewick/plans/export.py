"""Export one price dataset and one signal dataset per symbol, for tools that read a single symbol."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    pmod,
    sha2,
    translate,
    upper,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlewick import schemas
from candlewick.files import Location
from candlewick.functions.symbols import slug
from candlewick.operators.bars import deduplicate_bars
from candlewick.operators.signals import deduplicate_signals
from candlewick.scratch import checkpoint, create_work_folder
from candlewick.session import setting
from candlewick.sources.editions import get_current_edition_path, new_edition

_MAX_NAME_LENGTH = 200
_SHARD_COUNT_MARKER_PREFIX = "_shelves-"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class DatasetSpec:
    """The export folder, name prefix, schema and date column for one type of dataset."""

    folder: str
    prefix: str
    schema: StructType
    date_column: str

    def name(self, symbol: Column) -> Column:
        """Return the dataset name for a symbol."""
        return concat(lit(self.prefix), slug(symbol))

    def partition(self, symbol: Column) -> Column:
        """Return the dataset name as a filesystem-safe partition value; ordinary names are unchanged."""
        escaped = translate(url_encode(self.name(symbol)), "%*", "~!")
        return when(length(escaped) <= _MAX_NAME_LENGTH, escaped).otherwise(
            sha2(escaped, 256)
        )


PRICE_DATASET_SPEC = DatasetSpec("prices", "prices_", schemas.PRICES, "date")
SIGNAL_DATASET_SPEC = DatasetSpec(
    "signals", "pred_ma_crossover_", schemas.SIGNALS, "as_of"
)


def build_symbol_slugs(*tables: DataFrame) -> DataFrame:
    """Return each distinct symbol with its ``slug`` and a ``clash`` flag for slug collisions."""
    symbols = reduce(DataFrame.union, (df.select("symbol") for df in tables)).distinct()
    slugs = symbols.withColumn("slug", slug(col("symbol")))
    return slugs.join(
        slugs.groupBy("slug").agg((count("*") > 1).alias("clash")), "slug"
    )


def export_by_symbol(
    prices: DataFrame, signals: DataFrame, path: str, sets_per_shelf: int = 20_000
) -> DataFrame:
    """Publish all datasets under ``path``, replacing the previous export, and return a catalog.

    Symbols with colliding slugs would share a dataset, so they are flagged ``clash`` and skipped.
    The rest are hash-partitioned into shards (``shelf`` folders) of about ``sets_per_shelf``
    datasets. Row counts are read from the written files one shard at a time, so the size of each
    file listing stays bounded as the number of symbols grows.
    """
    spark = prices.sparkSession
    symbol = col("symbol")
    catalog = checkpoint(build_symbol_slugs(prices, signals))
    colliding_symbols = catalog.filter("clash")
    num_shards = catalog.count() // sets_per_shelf + 1
    with new_edition(spark, path) as edition_path:
        _write_datasets(
            deduplicate_bars(prices),
            colliding_symbols,
            edition_path,
            PRICE_DATASET_SPEC,
            num_shards,
        )
        _write_datasets(
            deduplicate_signals(signals),
            colliding_symbols,
            edition_path,
            SIGNAL_DATASET_SPEC,
            num_shards,
        )
        Location(
            spark, f"{edition_path}/{_SHARD_COUNT_MARKER_PREFIX}{num_shards}"
        ).touch()

    for spec, count_column in (
        (PRICE_DATASET_SPEC, "price_rows"),
        (SIGNAL_DATASET_SPEC, "signal_rows"),
    ):
        row_count = when(~col("clash"), coalesce("count", lit(0)))
        catalog = catalog.join(
            _read_row_counts(spark, edition_path, spec), "symbol", "left"
        )
        catalog = catalog.withColumn(count_column, row_count).drop("count")
    return catalog.select(
        "symbol",
        "slug",
        PRICE_DATASET_SPEC.name(symbol).alias("price_set"),
        SIGNAL_DATASET_SPEC.name(symbol).alias("signal_set"),
        "clash",
        "price_rows",
        "signal_rows",
    )


def read_exported(
    spark: SparkSession, path: str, spec: DatasetSpec, symbol: str
) -> DataFrame:
    """Read one symbol's dataset from the current export, without listing or opening any others."""
    edition_path = get_current_edition_path(spark, path)
    partition_expr = spec.partition(lit(symbol))
    (marker,) = (
        name
        for name in Location(spark, edition_path).children()
        if name.startswith(_SHARD_COUNT_MARKER_PREFIX)
    )
    num_shards = int(marker.removeprefix(_SHARD_COUNT_MARKER_PREFIX))
    shard, partition = (
        spark.range(1)
        .select(_shard_id(partition_expr, num_shards), partition_expr)
        .first()
    )
    folder = f"{edition_path}/{spec.folder}/shelf={shard}/data_set={partition}"
    if not Location(spark, folder).exists():
        return schemas.empty_dataframe(spark, spec.schema)
    df = spark.read.schema(spec.schema).parquet(folder)
    return df.filter(upper("symbol") == symbol.upper())


def _shard_id(name: Column, num_shards: int) -> Column:
    return pmod(xxhash64(name), lit(num_shards))


def _read_row_counts(
    spark: SparkSession, edition_path: str, spec: DatasetSpec
) -> DataFrame:
    counts_path = create_work_folder(spark, "export-counts")
    folder = f"{edition_path}/{spec.folder}"
    reader = spark.read.schema(spec.schema).option("recursiveFileLookup", True)
    # Cap listing parallelism; otherwise Spark launches one listing task per dataset.
    with setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        for shard_folder in (
            name for name in Location(spark, folder).children() if "=" in name
        ):
            row_counts = (
                reader.parquet(f"{folder}/{shard_folder}").groupBy("symbol").count()
            )
            row_counts.write.mode("append").parquet(counts_path)
    return spark.read.schema("symbol string, count long").parquet(counts_path)


def _write_datasets(
    df: DataFrame,
    excluded_symbols: DataFrame,
    edition_path: str,
    spec: DatasetSpec,
    num_shards: int,
) -> None:
    export_df = df.join(excluded_symbols, "symbol", "left_anti")
    # Write cost scales with file count, not data size, so small partitions must not be coalesced.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        export_df.repartition(num_partitions, "symbol")
        .withColumn("data_set", spec.partition(col("symbol")))
        .withColumn("shelf", _shard_id(col("data_set"), num_shards))
        .sortWithinPartitions("shelf", "data_set", spec.date_column)
        .write.partitionBy("shelf", "data_set")
        .parquet(f"{edition_path}/{spec.folder}")
    )
