"""Partitioned Parquet tables with one row per key, maintained by idempotent upserts.

Tables are partitioned by time and by a hash bucket of the first key column. A merge uses Spark's
dynamic partition overwrite to rewrite only the affected partitions. Old files stay in place until
every task has succeeded, so a lost executor or a failed job leaves the table unchanged. If the
application crashes during the partition swap, reads fail until the next writer completes the swap.
Plain Parquet has no transactions, so run only one writer per table.
"""

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from candlewick import schemas
from candlewick.files import Location
from candlewick.frames import (
    broadcast_if_small,
    keep_greatest,
    deduplicate_hot_keys,
    estimate_num_partitions,
)
from candlewick.scratch import temporary_folder

BUCKET_COLUMN = "bucket"

# An empty marker file with this prefix records the bucket count when it is greater than one.
_BUCKET_COUNT_MARKER_PREFIX = "_buckets-"

# Spark stages an overwrite in a directory with this prefix and adds a marker once it is complete.
_SWAP_PREFIX = ".spark-staging-"
_SWAP_READY_MARKER = "_SUCCESS"
_SWAP_FINISHED_MARKER = "_FINISHED"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLayout:
    """The schema, key and partitioning of a keyed table.

    ``period`` is the optional time partition column. ``period_sql`` computes its value and must
    return the same integer for all versions of a key. The number of ``buckets`` cannot change once
    the table has been created.
    """

    schema: StructType
    key: tuple[str, ...]
    period: str | None = None
    period_sql: str = "0"
    buckets: int = 1

    def __post_init__(self) -> None:
        if self.buckets < 1:
            raise ValueError(f"A table needs at least one bucket, not {self.buckets}")

    @property
    def precedence(self) -> tuple[str, ...]:
        """Deduplication ordering: ``load_ts`` if present, then the other non-key columns."""
        value_columns = [name for name in self.schema.names if name not in self.key]
        return tuple(sorted(value_columns, key=lambda name: name != "load_ts"))

    @property
    def levels(self) -> list[str]:
        """The partition columns, outermost first."""
        time_columns = [self.period] if self.period else []
        return (
            [*time_columns, BUCKET_COLUMN]
            if self.buckets > 1 or not time_columns
            else time_columns
        )

    def bucket(self) -> Column:
        """Return an expression for a row's hash bucket."""
        return pmod(xxhash64(self.key[0]), lit(self.buckets)).cast("int")


@dataclass(frozen=True)
class StagedBatch:
    """A materialized, deduplicated batch, its (period, bucket) partitions and input row count."""

    rows: DataFrame
    partitions: list[tuple[int, int]]
    submitted: int

    @property
    def periods(self) -> set[int]:
        """The periods affected by the batch."""
        return {period for period, _ in self.partitions}

    @property
    def buckets(self) -> set[int]:
        """The buckets affected by the batch."""
        return {bucket for _, bucket in self.partitions}


@dataclass(frozen=True)
class KeyedTable:
    """A table with the given layout at ``path``, which may not exist yet.

    The ``before_write`` hook is called with the incoming rows before each merge or rewrite.
    """

    spark: SparkSession
    path: str
    layout: TableLayout
    before_write: Callable[[DataFrame], None] = lambda _: None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return Location(self.spark, self.path).exists()

    def has_rows(self) -> bool:
        """Return whether the table has rows. Recovers interrupted writes, so counts as a writer."""
        self._finish_stopped_swaps()
        return bool(self._entries()) and not self._scan().isEmpty()

    def create(self) -> None:
        """Prepare the table for a job, creating it if needed and preserving any existing rows.

        A new table gets one empty Parquet file so that any reader can infer its schema.
        """
        self._prepare()
        if not self._entries():
            partition_path = "/".join(f"{level}=0" for level in self.layout.levels)
            schemas.empty_dataframe(self.spark, self.layout.schema).write.parquet(
                f"{self.path}/{partition_path}"
            )

    def read(
        self,
        *,
        periods: Collection[int] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruned to some partitions. Re-read after every write."""
        check_no_interrupted_swaps(self.spark, self.path)
        df = self._scan()
        for level, values in ((self.layout.period, periods), (BUCKET_COLUMN, buckets)):
            if values is not None:
                df = df.filter(self._folder(level).isin(*values))
        return df.select(*self.layout.schema.names)

    def read_since(self, lower_bounds: DataFrame) -> DataFrame:
        """Read each series from its lower bound onward, joined to its row in ``lower_bounds``.

        ``lower_bounds`` contains the first key column and ``since``, an inclusive bound on the last
        key column (null for the full history). Only the buckets of these series are scanned, each
        from the earliest period required.
        """
        check_no_interrupted_swaps(self.spark, self.path)
        layout, since = self.layout, col("since")
        series_column = layout.key[0]
        time_column = layout.key[-1]
        min_period = F.min(coalesce(expr(layout.period_sql), lit(-(2**31))))
        bucket_bounds = (
            lower_bounds.withColumn(time_column, since)
            .groupBy(layout.bucket())
            .agg(min_period)
            .collect()
        )
        period_by_bucket = expr(
            f"map({', '.join(str(n) for pair in bucket_bounds for n in pair)})"
        )
        start_period = period_by_bucket.cast("map<int, int>")[
            self._folder(BUCKET_COLUMN)
        ]
        df = (
            self._scan()
            .filter(self._folder(layout.period) >= start_period)
            .select(layout.schema.names)
        )
        joined = df.join(broadcast_if_small(lower_bounds), series_column)
        return joined.filter(since.isNull() | (col(time_column) >= since))

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the affected partitions with ``rows``, deduplicated and sorted by key."""
        self._prepare()
        layout = self.layout
        versions = schemas.conform_to_schema(rows, layout.schema).dropna(
            subset=layout.key
        )
        self.before_write(versions)
        reduced = deduplicate_hot_keys(versions, layout.key, layout.precedence)
        self._overwrite(reduced, layout.precedence)

    def upsert(
        self, batch: DataFrame, *, batch_wins: bool = True, unique: bool = False
    ) -> int:
        """Stage and merge a batch, and return its input row count."""
        with self.stage(batch, unique=unique) as staged:
            self.merge(staged, batch_wins=batch_wins)
        return staged.submitted

    @contextmanager
    def stage(self, batch: DataFrame, *, unique: bool = False) -> Iterator[StagedBatch]:
        """Materialize a batch in a temporary directory that is deleted on context exit.

        A batch is often derived from its target table, and staging breaks that lineage. Rows with
        a null key column count as submitted but are never merged. Set ``unique`` when the keys are
        known to be unique to skip the deduplication shuffle and sort.
        """
        layout = self.layout
        rows = schemas.conform_to_schema(batch, layout.schema)
        if unique:
            deduplicated = rows.withColumn("submitted", lit(1))
        else:
            deduplicated = keep_greatest(
                rows, layout.key, layout.precedence, submitted=count("*")
            )
        has_valid_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in layout.key))
        partition = when(
            has_valid_key, struct(expr(layout.period_sql), layout.bucket())
        )
        with temporary_folder(self.spark, "staging") as folder:
            deduplicated.write.parquet(f"{folder}/batch")
            staged = self.spark.read.schema(deduplicated.schema).parquet(
                f"{folder}/batch"
            )
            partitions, submitted = staged.agg(
                collect_set(partition), F.sum("submitted")
            ).first()
            yield StagedBatch(
                rows=staged.filter(has_valid_key).select(*layout.schema.names),
                partitions=sorted(map(tuple, partitions)),
                submitted=submitted or 0,
            )

    def merge(self, staged: StagedBatch, *, batch_wins: bool = True) -> None:
        """Insert rows with new keys and replace matching rows, even with null values.

        With ``batch_wins=False`` a stored row is replaced only by a row with higher precedence, so
        the result does not depend on batch arrival order. An empty batch writes no rows.
        """
        if not staged.partitions:
            self.create()
            return
        self._prepare()
        self.before_write(staged.rows)
        layout = self.layout
        partition_id = self._folder(layout.period).cast(
            "long"
        ) * layout.buckets + self._folder(BUCKET_COLUMN)
        affected_ids = [
            period * layout.buckets + bucket for period, bucket in staged.partitions
        ]
        affected_rows = (
            self._scan()
            .filter(partition_id.isin(affected_ids))
            .select(*layout.schema.names)
        )
        stored = affected_rows.withColumn("preferred", lit(False))
        incoming = staged.rows.withColumn("preferred", lit(batch_wins))
        self._overwrite(stored.union(incoming), ("preferred", *layout.precedence))

    def _prepare(self) -> None:
        """Validate or initialize the on-disk layout, then recover any interrupted writes."""
        layout, entries = self.layout, self._entries()
        for name in entries:
            if not name.startswith(f"{layout.levels[0]}="):
                raise ValueError(
                    f"{self.path} is not partitioned by {layout.levels[0]}: {name}"
                )
        buckets = read_bucket_count(self.spark, self.path)
        if buckets not in (None, layout.buckets):
            raise ValueError(f"{self.path} has {buckets} buckets, not {layout.buckets}")
        if buckets is None and layout.buckets > 1:
            Location(
                self.spark, f"{self.path}/{_BUCKET_COUNT_MARKER_PREFIX}{layout.buckets}"
            ).touch()
        self._finish_stopped_swaps()

    def _finish_stopped_swaps(self) -> None:
        """Write the remaining partitions of any fully staged but partially committed overwrite."""
        layout = self.layout
        for folder in _find_interrupted_swaps(self.spark, self.path):
            _log.warning("Finishing a stopped write from %s", folder)
            names = Location(self.spark, folder).children()
            partitions = [f"{folder}/{name}" for name in names if "=" in name]
            reader = self.spark.read.schema(layout.schema).option(
                "recursiveFileLookup", True
            )
            self._overwrite(reader.parquet(*partitions), layout.precedence)
            Location(self.spark, f"{folder}/{_SWAP_FINISHED_MARKER}").touch()

    def _entries(self) -> list[str]:
        names = Location(self.spark, self.path).children()
        return [name for name in names if not name.startswith(("_", "."))]

    def _scan(self) -> DataFrame:
        partition_fields = [
            StructField(level, schemas.INT) for level in self.layout.levels
        ]
        schema = StructType([*self.layout.schema, *partition_fields])
        if not self.exists():
            return schemas.empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def _folder(self, level: str | None) -> Column:
        """Return the partition column ``level``, or 0 if the table is not partitioned by it."""
        return col(level) if level in self.layout.levels else lit(0)

    def _overwrite(self, versions: DataFrame, precedence: tuple[str, ...]) -> None:
        """Overwrite the affected partitions with the highest-precedence version of each key.

        One shuffle serves both deduplication and file layout. Range partitioning in the table's
        sort order balances rows across tasks, so a large partition (often the latest period) is
        split over many tasks while a small one still produces few files.
        """
        layout = self.layout
        key = self.layout.key
        levels = self.layout.levels
        partition_exprs = {
            layout.period: expr(layout.period_sql),
            BUCKET_COLUMN: layout.bucket(),
        }
        with_partition_columns = versions.withColumns(
            {level: partition_exprs[level] for level in levels}
        )
        clustered = with_partition_columns.repartitionByRange(
            estimate_num_partitions(versions), *levels, *key
        )
        (
            keep_greatest(clustered, (*levels, *key), precedence)
            .select(*layout.schema.names, *levels)
            .sortWithinPartitions(*levels, *key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*levels)
            .parquet(self.path)
        )


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count of the table at ``path``, or ``None`` if it has not been created."""
    names = Location(spark, path).children()
    for name in names:
        if name.startswith(_BUCKET_COUNT_MARKER_PREFIX):
            return int(name.removeprefix(_BUCKET_COUNT_MARKER_PREFIX))
    return 1 if any("=" in name for name in names) else None


def check_no_interrupted_swaps(spark: SparkSession, path: str) -> None:
    """Raise if an interrupted partition swap may have left the table with missing partitions."""
    if _find_interrupted_swaps(spark, path):
        raise RuntimeError(
            f"A write to {path} was cut short. The next writer will finish it"
        )


def _find_interrupted_swaps(spark: SparkSession, path: str) -> list[str]:
    names = Location(spark, path).children()
    staging_folders = [
        f"{path}/{name}" for name in names if name.startswith(_SWAP_PREFIX)
    ]
    markers = {_SWAP_READY_MARKER, _SWAP_FINISHED_MARKER}
    return [
        folder
        for folder in staging_folders
        if markers & {*Location(spark, folder).children()} == {_SWAP_READY_MARKER}
    ]
