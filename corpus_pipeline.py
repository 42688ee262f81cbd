"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a Spark session, the previous stage's output, and the directory of input tables.
All but the last preserve the input columns, regardless of their names. Null or empty text fails
the quality rules; later stages treat it as an empty string. Rows with the same id and text are
collapsed during near-duplicate removal, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from candlewick.llm.bpe import encode_texts
from candlewick.llm.decontamination import drop_contaminated
from candlewick.llm.documents import unwrap_documents, wrap_documents
from candlewick.llm.lines import drop_duplicate_lines
from candlewick.llm.quality import filter_by_quality
from candlewick.llm.queries import load_bpe, read_table
from candlewick.llm.simhash import drop_near_duplicates
from candlewick.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a blocked host."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents left empty."""
    deduplicated = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, replacing existing columns with those names."""
    encoded = encode_texts(wrap_documents(docs), load_bpe(), "document.text")
    ids = col("tokens.ids")
    return unwrap_documents(encoded, token_ids=ids, n_tokens=size(ids).cast("long"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
