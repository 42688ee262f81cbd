"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998) for perplexity scoring.

Texts are tokenized on ASCII whitespace, with A-Z lower-cased. Each text is padded with BOS tokens
and ends with an EOS token, which is predicted like a word. Spark counts the highest-order n-grams
and derives each lower-order table from the one above. Counts are keyed by the full n-gram and
pre-aggregated before the shuffle, so frequent words and contexts do not cause skew. Nothing is
pruned. The tables are stored as :mod:`~candlewick.llm.hash_arrays`, so scoring needs no shuffle.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length
from xxhash import xxh64_intdigest

from candlewick.llm.buffers import (
    lengths_to_offsets,
    mix,
    offsets_to_row_indices,
    run_starts,
    sliced_udf,
    split_into_slices,
    split_words,
    window_starts,
    build_translation_table,
)
from candlewick.llm.hash_arrays import ShardedHashIndex, write_shard
from candlewick.llm.packets import (
    Records,
    estimate_num_buckets,
    shuffle_records,
    serialize_records,
    read_shuffled_records,
    deserialize_records,
)
from candlewick.llm.shipping import broadcast
from candlewick.scratch import materialize, temporary_folder

# Discounts for counts of 1, 2, and 3 or more, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_TRANSLATION_TABLE = build_translation_table(
    bytes(range(256)).translate(None, b" \t\n\v\f\r")
)
_EOS_TOKEN = b"\n"
# Word IDs start at 1, which is reserved for out-of-vocabulary words.
_BOS_ID = 0
# Statistics for an n-gram used as a context: the sum of its successors' counts, and the number of
# successors with a count of 1, 2, and 3 or more.
_SUCCESSOR_COUNT_COLUMNS = ("total", "once", "twice", "often")
_SCORES_SCHEMA = (
    "struct<n_tokens: long, n_known: long, unigram_score: double, score: double>"
)
_TEXT_SLICE_BYTES = 4 << 20
_NGRAM_BATCH_SIZE = 400_000


@dataclass(frozen=True)
class CountTable:
    """Stored counts with their sum, number of nonzero entries, and counts of counts for 1 to 4."""

    arrays: ShardedHashIndex
    total: int
    distinct: int
    spectrum: list[int]

    @property
    def discounts(self) -> list[float]:
        """The Kneser-Ney discounts for counts of 1, 2, and 3 or more."""
        n = self.spectrum
        if not all(n):
            return FALLBACK_DISCOUNTS
        scale = n[0] / (n[0] + 2 * n[1])
        estimates = [
            count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
        ]
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNeyModel:
    """A model with raw word counts in ``words`` and n-gram tables in ``grams``, lowest order first."""

    words: CountTable
    grams: list[CountTable]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by :func:`train_model`."""
        summaries = json.loads(spark.read.text(f"{folder}/summary").first()[0])
        words, *ngrams = (
            _open_table(f"{folder}/{name}", **summary)
            for name, summary in summaries.items()
        )
        return cls(words, ngrams)

    def score(self, texts: pa.Array, pseudo_count: float) -> pa.Array:
        """Compute the ``lm`` fields described in :func:`score_documents`, except perplexity."""
        order, words = len(self.grams), self.words
        hashes, tokens, offsets = _tokenize(texts)
        token_ids, word_counts = _lookup_token_ids(hashes, words.arrays)
        padded, starts = _pad_tokens(tokens, offsets, order)
        ends = starts + order - 1
        ngram_columns = [token_ids[padded]]

        unigrams = self.grams[0]
        n1, n2 = unigrams.spectrum[:2]
        n3_plus = unigrams.distinct - n1 - n2
        context_stats = np.array([[unigrams.total], [n1], [n2], [n3_plus]])
        context_rows = 0
        probs = np.full(len(ends), 1 / (words.distinct + 1))
        for length, table in enumerate(self.grams, 1):
            if length == 1:
                records, rows = table.arrays.look_up(mix(token_ids))
                rows = rows[padded]
            else:
                ngram_columns.insert(0, np.roll(ngram_columns[0], 1))
                records, rows = table.arrays.look_up(mix(*ngram_columns))
            count = records["count"]
            discounted = (count - np.take([0, *table.discounts], count, mode="clip"))[
                rows[ends]
            ]
            total, *successor_counts = context_stats
            backoff_mass = sum(
                discount * n for discount, n in zip(table.discounts, successor_counts)
            )
            total = total[context_rows]
            backoff_mass = backoff_mass[context_rows]
            probs = np.where(
                total > 0,
                (discounted + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
            if length < order:
                context_stats = [records[name] for name in _SUCCESSOR_COUNT_COLUMNS]
                context_rows = rows[ends - 1]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(offsets_to_row_indices(offsets), values)

        unigram_probs = (word_counts + pseudo_count) / (
            words.total + pseudo_count * (words.distinct + 1)
        )
        fields = {
            "n_tokens": np.diff(offsets),
            "n_known": sum_per_text(word_counts[tokens] > 0).astype(np.int64),
            "unigram_score": sum_per_text(np.log10(unigram_probs)[tokens]),
            "score": sum_per_text(np.log10(probs)),
        }
        return pa.record_batch(fields).to_struct_array()


def train_model(docs: DataFrame, folder: str, order: int = 3) -> KneserNeyModel:
    """Train an n-gram model and write it to ``folder``, which must be shared by all executors.

    A null or empty text contributes only an EOS token, and duplicate rows are each counted. A model
    trained on no texts has an empty vocabulary and assigns probability 1 to every token.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    spark = docs.sparkSession
    texts = docs.select("text")
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    with temporary_folder(spark, "counts") as scratch:
        num_buckets = estimate_num_buckets(total_bytes // 16)
        counts_df = materialize(
            _count_ngrams(texts, _build_unigram_records, 1, num_buckets), scratch
        )
        summaries = {"words": _store(counts_df, f"{folder}/words", 1, num_buckets)}
    words = _open_table(f"{folder}/words", **summaries["words"])

    def build_ngram_tables(df: DataFrame, to_records: Callable, length: int) -> None:
        num_buckets = (
            estimate_num_buckets(words.total) if length > 1 else words.arrays.shards
        )
        with temporary_folder(spark, "counts") as scratch:
            counts_df = materialize(
                _count_ngrams(df, to_records, length, num_buckets), scratch
            )
            if length > 1:
                build_ngram_tables(
                    counts_df, partial(_build_lower_order_records, length), length - 1
                )
            name = f"{length}-grams"
            extra_columns = _SUCCESSOR_COUNT_COLUMNS if length < order else ()
            summaries[name] = _store(
                counts_df, f"{folder}/{name}", length, num_buckets, extra_columns
            )

    build_ngram_tables(
        texts, partial(_build_highest_order_records, words.arrays, order), order
    )
    summary_df = spark.range(1, numPartitions=1).select(lit(json.dumps(summaries)))
    summary_df.write.text(f"{folder}/summary")
    return KneserNeyModel.load(spark, folder)


def score_documents(
    docs: DataFrame, model: KneserNeyModel, pseudo_count: float = 0.1
) -> DataFrame:
    """Add an ``lm`` struct column of model scores, replacing any existing column of that name.

    ``score`` is the log10 probability of the text, and ``perplexity`` is per token. ``n_tokens``
    includes the EOS token, which is the only token in a null or empty text; ``n_known`` counts the
    tokens seen in training. As a baseline, ``unigram_score`` is the log10 probability under raw
    word counts with additive smoothing of ``pseudo_count``. Rows are scored independently.
    """
    # Only the model's summary is broadcast. Workers cache it, which keeps their shards mapped.
    model_broadcast = broadcast(docs.sparkSession, model)
    score_udf = sliced_udf(
        lambda texts: model_broadcast.value.score(texts, pseudo_count),
        _SCORES_SCHEMA,
        _TEXT_SLICE_BYTES,
    )
    perplexity = F.pow(10.0, -col("lm.score") / col("lm.n_tokens"))
    scored_df = docs.withColumn("lm", score_udf("text"))
    return scored_df.withColumn("lm", col("lm").withField("perplexity", perplexity))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the per-text offsets."""
    words, offsets = split_words(texts, _TRANSLATION_TABLE)
    words = words.dictionary_encode()
    vocabulary = [*words.dictionary.to_numpy(zero_copy_only=False), _EOS_TOKEN]
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)
    indices = np.insert(words.indices.to_numpy(), offsets[1:], len(hashes) - 1)
    return hashes, indices, offsets + np.arange(len(offsets))


def _lookup_token_ids(
    hashes: np.ndarray, words: ShardedHashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct tokens' IDs with the BOS ID appended, and their training counts."""
    records, rows = words.look_up(mix(hashes))
    return (
        _downcast_to_int32(np.append(records["slot"][rows] + 1, _BOS_ID)),
        records["count"][rows],
    )


def _pad_tokens(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens padded with BOS (index -1), and the start of each token's n-gram."""
    padded = np.insert(tokens, np.repeat(offsets[:-1], order - 1), -1)
    return padded, window_starts(offsets + np.arange(len(offsets)) * (order - 1), order)


def _ngram_key_columns(length: int) -> list[str]:
    return [f"word{position}" for position in range(length)]


def _build_unigram_records(batch: pa.RecordBatch) -> Iterator[Records]:
    for rows in split_into_slices(batch["text"], _TEXT_SLICE_BYTES):
        hashes, indices, _ = _tokenize(batch["text"][rows])
        yield {"word0": hashes, "count": np.bincount(indices)}


def _build_highest_order_records(
    words: ShardedHashIndex, order: int, batch: pa.RecordBatch
) -> Iterator[Records]:
    for rows in split_into_slices(batch["text"], _TEXT_SLICE_BYTES):
        hashes, tokens, offsets = _tokenize(batch["text"][rows])
        padded, starts = _pad_tokens(tokens, offsets, order)
        token_ids = _lookup_token_ids(hashes, words)[0][padded]
        ngrams = {
            name: token_ids[starts + position]
            for position, name in enumerate(_ngram_key_columns(order))
        }
        yield {**ngrams, "count": np.ones(len(starts), bool)}


def _build_lower_order_records(length: int, batch: pa.RecordBatch) -> Iterator[Records]:
    """Emit a continuation count for each n-gram's suffix and successor counts for its prefix."""
    for payload in batch["payload"]:
        ngrams = deserialize_records(payload.as_py())
        nonzero_rows = np.flatnonzero(ngrams["count"])
        for chunk in np.array_split(
            nonzero_rows, len(nonzero_rows) // _NGRAM_BATCH_SIZE + 1
        ):
            *words, count = (
                ngrams[name][chunk] for name in (*_ngram_key_columns(length), "count")
            )
            zeros = np.zeros(len(count), bool)
            suffix_columns = [*words[1:], ~zeros, zeros, zeros, zeros, zeros]
            prefix_columns = [
                *words[:-1],
                zeros,
                count,
                count == 1,
                count == 2,
                count > 2,
            ]
            names = [
                *_ngram_key_columns(length - 1),
                "count",
                *_SUCCESSOR_COUNT_COLUMNS,
            ]
            yield {
                name: np.concatenate(arrays)
                for name, *arrays in zip(names, suffix_columns, prefix_columns)
            }


def _sum_by_ngram(length: int, records: Records) -> Records:
    """Group records by n-gram and sum the remaining columns, returning them sorted by n-gram."""
    sort_key, *other_keys = (records[name] for name in _ngram_key_columns(length))
    for words in other_keys:
        bit_width = int(words.max(initial=0)).bit_length()
        if int(sort_key.max(initial=0)).bit_length() + bit_width > 63:
            sort_key = np.unique(sort_key, return_inverse=True)[1]
        sort_key = sort_key.astype(np.int64) << bit_width | words
    order = np.argsort(sort_key)
    offsets = np.append(np.flatnonzero(run_starts(sort_key[order])), len(order))
    first_rows = order[offsets[:-1]]
    ngrams = {name: records[name][first_rows] for name in _ngram_key_columns(length)}
    prefix_sums = (
        (name, lengths_to_offsets(records[name][order]))
        for name in records
        if name not in ngrams
    )
    return ngrams | {
        name: _downcast_to_int32(np.diff(sums[offsets])) for name, sums in prefix_sums
    }


def _downcast_to_int32(values: np.ndarray) -> np.ndarray:
    return values.astype(np.int32) if values.max(initial=0) < 2**31 else values


def _count_ngrams(
    df: DataFrame,
    to_records: Callable[[pa.RecordBatch], Iterable[Records]],
    length: int,
    num_buckets: int,
) -> DataFrame:
    """Return one row per bucket, with its aggregated records and :class:`CountTable` statistics."""

    def aggregate_bucket(group: pa.Table) -> pa.Table:
        records = _sum_by_ngram(length, read_shuffled_records(group))
        counts = records["count"]
        bucket_row = {
            "bucket": group["bucket"][0].as_py(),
            "payload": serialize_records(records),
            "total": counts.sum(),
            "distinct": np.count_nonzero(counts),
            "spectrum": [np.count_nonzero(counts == count) for count in (1, 2, 3, 4)],
        }
        return pa.Table.from_pylist([bucket_row])

    grouped = shuffle_records(
        df,
        to_records,
        _ngram_key_columns(length),
        num_buckets,
        partial(_sum_by_ngram, length),
    )
    schema = (
        "bucket long, payload binary, total long, distinct long, spectrum array<long>"
    )
    return grouped.applyInArrow(aggregate_bucket, schema)


def _store(
    counts_df: DataFrame,
    folder: str,
    length: int,
    shards: int,
    extra_columns: tuple = (),
) -> dict:
    """Write one shard per bucket and return the metadata required by :func:`_open_table`."""

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, payload in zip(batch["bucket"], batch["payload"]):
                records = deserialize_records(payload.as_py())
                hashes = mix(
                    *(records.pop(name) for name in _ngram_key_columns(length))
                )
                write_shard(folder, bucket.as_py(), hashes, records)
            yield batch.drop_columns("payload")

    shard_stats = counts_df.mapInArrow(
        write_shards, counts_df.drop("payload").schema
    ).collect()
    return {
        "shards": shards,
        "absent": sorted(set(range(shards)) - {shard.bucket for shard in shard_stats}),
        "columns": ["count", *extra_columns],
        "total": sum(shard.total for shard in shard_stats),
        "distinct": sum(shard.distinct for shard in shard_stats),
        "spectrum": [
            sum(shard.spectrum[index] for shard in shard_stats) for index in range(4)
        ],
    }


def _open_table(
    folder: str, shards: int, absent: list, columns: list, **stats
) -> CountTable:
    return CountTable(ShardedHashIndex(folder, shards, absent, columns), **stats)
