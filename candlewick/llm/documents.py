"""Helpers for identifying documents and attaching operator results to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64


def identity() -> Column:
    """Return a non-null document key that sorts by ``doc_id``, with null IDs last.

    The key includes a hash of the text, so different texts with the same ID or a null ID remain
    distinct documents. Rows with the same ID and text are treated as one document.
    """
    is_id_null = isnull("doc_id").alias("unnamed")
    text_hash = xxhash64("text").alias("digest")
    return struct(is_id_null, "doc_id", text_hash).alias("identity")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct next to its identity key to avoid name collisions."""
    return docs.select(struct("*").alias("document"), identity())


def unwrap_documents(df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the ``document`` struct into columns, adding or replacing those in ``updates``."""
    document = col("document")
    for name, value in updates.items():
        document = document.withField(name, value)
    return df.select(document.alias("document")).select("document.*")
