"""Queries that run each operator with its production settings on the full tables in a folder.

Large outputs, such as token ids, are returned as counts and SHA-256 digests.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from candlewick.llm.bpe import ByteLevelBpe, encode_and_decode
from candlewick.llm.chat import format_conversations, decode_conversations
from candlewick.llm.decontamination import find_contamination
from candlewick.llm.language_model import score_documents, train_model
from candlewick.llm.licenses import scan_licenses
from candlewick.llm.lines import dedup_lines
from candlewick.llm.passages import remove_repeated_passages
from candlewick.llm.quality import evaluate_quality
from candlewick.llm.simhash import near_duplicate_groups
from candlewick.llm.urls import filter_urls, mine_rules, create_rules_df
from candlewick.scratch import create_work_folder

RANK_FILE = "byte_bpe_50k.tiktoken"

# Explicit URL rules as (verdict, host, path). These take precedence over mined rules.
LISTED_URLS = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

_CHAT_DIGEST_COLUMNS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_bpe(tokenizer_dir: str | None = None) -> ByteLevelBpe:
    """Load the production BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return ByteLevelBpe.from_rank_file(Path(folder, RANK_FILE))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, failed rules, host status and whether it is kept."""
    base_rules = array(lit("too_short"), lit("repetitive"))
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_rate",
        "host_blocked",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = read_table(spark, folder, "documents")
    bpe = load_bpe(tokenizer_dir)
    tokens = encode_and_decode(docs, bpe).select("doc_id", "tokens.*")
    return tokens.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's URL verdict, using rules mined from pages labelled toxic or low quality."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    is_bad = (col("toxic") == 1) | (col("quality") == 0)
    labels = (
        read_table(spark, folder, "labels")
        .select("doc_id", is_bad)
        .toDF("page_id", "bad")
    )
    mined_rules = mine_rules(pages.join(labels, "page_id"))
    verdicts = filter_urls(pages, create_rules_df(spark, LISTED_URLS), mined_rules)
    pattern = array_join("pattern", " ").alias("pattern")
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", pattern, "confidence"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained with 10% of the documents held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_model(
        docs.filter(~is_held_out), create_work_folder(spark, "language-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lm.n_tokens",
        "lm.n_known",
        lit(model.words.total).cast("long").alias("train_tokens"),
        col("lm.unigram_score").alias("base_score"),
        "lm.score",
        "lm.perplexity",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize, per document, the removal of 50-byte substrings found in an earlier document."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format and decode conversations, then compute digests of each one's turns and loss text.

    Digests are order-dependent, so each conversation's parts are sorted and hashed incrementally.
    """
    bpe = load_bpe(tokenizer_dir)
    decoded = decode_conversations(format_conversations(turns, bpe), bpe)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts = decoded.select(
        col("conv_id").cast("long"),
        "block",
        "part",
        size("turns").alias("n_turns"),
        concat_ws("", lines).alias("transcript"),
        "loss_text",
        length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return sorted_parts.mapInArrow(
        _compute_chat_digests, ", ".join(map(" ".join, _CHAT_DIGEST_COLUMNS.items()))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per document, how many words overlap with benchmark items and which items match."""
    docs = read_table(spark, folder, "documents")
    items = read_table(spark, folder, "benchmark")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's best license match and its position, if any, and all its licenses."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    license_names = array_join(sort_array(array_distinct("licenses.license")), ",")
    best_matches = scanned.select(
        "doc_id", get("licenses", 0).alias("best"), license_names.alias("licenses")
    )
    return best_matches.select("doc_id", "best.*", "licenses")


def _compute_chat_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            transcript_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        return (
            conv_id,
            n_turns,
            transcript_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        digest_conversation(*group) for group in groupby(rows, itemgetter("conv_id"))
    )
    for digest_batch in batched(digests, 10_000):
        conv_ids, *other_columns = zip(*digest_batch)
        yield pa.record_batch(
            [pa.array(conv_ids, pa.int64()), *other_columns], list(_CHAT_DIGEST_COLUMNS)
        )
