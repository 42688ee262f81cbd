"""Small per-symbol Parquet tables, read and written directly on the executors.

Spark's reader would list every table through a single file index, and its writer cannot produce an
empty per-symbol table. A symbol has at most 366 rows per year, so each table is a single file that
a task replaces with a rename. The location must be accessible to PyArrow on the executors.
"""

import os
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DATA_FILE_NAME = "rows.parquet"


@dataclass(frozen=True)
class SymbolTables:
    """Tables sharing a ``schema`` under ``location``; ``name`` yields each symbol's directory."""

    location: str
    name: Column
    schema: StructType

    def missing(self, symbols: DataFrame) -> DataFrame:
        """Return the symbols that do not have a table yet."""
        return self._named(symbols).mapInArrow(
            partial(_find_missing_tables, self.location), "symbol string"
        )

    def read(self, symbols: DataFrame) -> DataFrame:
        """Read the tables for the given symbols without listing or opening any others."""
        read_tables = partial(_read, self.location, to_arrow_schema(self.schema))
        return self._named(symbols).mapInArrow(read_tables, self.schema)

    def write(self, symbols: DataFrame, df: DataFrame) -> int:
        """Overwrite each symbol's table with its rows in ``df`` and return the number of tables.

        A symbol with no rows gets an empty table.
        """
        location = self.location
        sort_column = self.schema.names[1]

        def write_group(targets: pa.Table, symbol_rows: pa.Table) -> pa.Table:
            for name in targets["name"].to_pylist():
                _write_symbol_table(
                    f"{location}/{name}", symbol_rows.sort_by(sort_column)
                )
            return targets

        tables = self._named(symbols)
        by_symbol = df.select(*self.schema.names).groupBy("symbol")
        written = (
            tables.groupBy("symbol")
            .cogroup(by_symbol)
            .applyInArrow(write_group, tables.schema)
        )
        return written.count()

    def _named(self, symbols: DataFrame) -> DataFrame:
        # Cost scales with file count rather than bytes, so small partitions must not be coalesced.
        num_partitions = int(
            symbols.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return symbols.select("symbol", self.name.alias("name")).repartition(
            num_partitions, "symbol"
        )


def _find_missing_tables(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open(location)
    for batch in batches:
        file_infos = fs.get_file_info(
            [f"{root}/{name}/{_DATA_FILE_NAME}" for name in batch["name"]]
        )
        yield batch.select(["symbol"]).filter(
            [info.type == FileType.NotFound for info in file_infos]
        )


def _read(
    location: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _open(location)
    for name in (name for batch in batches for name in batch["name"]):
        with pq.ParquetFile(
            f"{root}/{name}/{_DATA_FILE_NAME}", filesystem=fs
        ) as parquet_file:
            yield from parquet_file.read(schema.names, use_threads=False).cast(
                schema
            ).to_batches()


def _write_symbol_table(location: str, table: pa.Table) -> None:
    fs, folder = _open(location)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    pq.write_table(table, temp_path, filesystem=fs)
    fs.move(temp_path, f"{folder}/{_DATA_FILE_NAME}")


def _open(location: str) -> tuple[FileSystem, str]:
    if urlparse(location).scheme:
        return FileSystem.from_uri(location)
    return LocalFileSystem(), os.path.abspath(location)
