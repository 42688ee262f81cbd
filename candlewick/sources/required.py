"""Validate that every Parquet file contains the required columns.

With an explicit schema, a missing column is read as nulls, which a merge would write over valid
prices, and schema inference only reflects one file. Each required column therefore defaults to a
sentinel value that never occurs in real data, and the executors check for that value.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, raise_error, when
from pyspark.sql.types import StructField, StructType
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from candlewick.functions.conditions import any_of
from candlewick.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP

# Extreme values, so that Parquet min/max statistics can skip valid files without scanning rows.
_MISSING_COLUMN_SENTINELS = {
    DATE: "DATE '9876-05-04'",
    DOUBLE: "-1.7654321E308D",
    LONG: "-9123456789012345678L",
    STRING: "'\uffff(absent)'",
    TIMESTAMP: "TIMESTAMP '9876-05-04 03:02:01Z'",
}


def read_with_required_columns(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    required: Collection[str],
) -> DataFrame:
    """Read Parquet files, failing if any file is missing one of the ``required`` columns.

    Batch reads are validated eagerly and raise ``ValueError``. Streaming reads fail when they
    reach an invalid file.
    """
    sentinels = {
        name: _MISSING_COLUMN_SENTINELS[schema[name].dataType] for name in required
    }
    fields = [
        (
            StructField(
                field.name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": sentinels[field.name]},
            )
            if field.name in sentinels
            else field
        )
        for field in schema
    ]
    df = reader.schema(StructType(fields)).parquet(path)
    missing_flags = {
        name: col(name) == expr(value) for name, value in sentinels.items()
    }
    is_invalid = any_of(*missing_flags.values())
    error_message = _missing_columns_message(missing_flags)
    if df.isStreaming:
        df = df.filter(when(is_invalid, raise_error(error_message)).otherwise(True))
    elif first_error := df.filter(is_invalid).agg(F.min(error_message)).first()[0]:
        raise ValueError(first_error)
    return df.select(*(col(name).alias(name, metadata={}) for name in schema.names))


def _missing_columns_message(missing_flags: dict[str, Column]) -> Column:
    names = concat_ws(
        ", ", *(when(is_missing, name) for name, is_missing in missing_flags.items())
    )
    return concat("_metadata.file_path", lit(" lacks the columns: "), names)
