"""Find pairs of symbols that rise and fall on the same days using MinHash LSH.

Only symbols that collide in a band are compared, and each candidate pair is verified exactly.
There are no false positives, and false negatives have a small, known probability.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sha1,
    size,
    sort_array,
    to_json,
    unhex,
    unix_date,
)

from candlewick.frames import salted_join
from candlewick.functions.kernels import minhash_bands
from candlewick.operators.bars import with_price_ratio
from candlewick.scratch import checkpoint


def similar_symbols(
    bars: DataFrame,
    threshold: float = 0.8,
    min_moves: int = 60,
    bands: int = 186,
    band_size: int = 16,
) -> DataFrame:
    """Return symbol pairs whose (date, direction) sets have Jaccard ``similarity >= threshold``.

    The false negative probability is ``(1 - similarity ** band_size) ** bands``, independent of
    other symbols: 0.5% at 0.8 with the defaults. Unrelated symbols score about 0.4, and one in
    12,000 such pairs becomes a candidate. Symbols with identical moves share a ``pattern`` hash
    and are deduplicated before the search.
    """
    ratio = col("ratio")
    encoded_move = unix_date("date").cast("long") * 2 + (ratio > 1).cast("long")
    move_sets = checkpoint(
        with_price_ratio(bars)
        .filter(ratio != 1)
        .groupBy("symbol")
        .agg(sort_array(collect_list(encoded_move)).alias("moves"))
        .filter(size("moves") >= min_moves)
        .withColumn("pattern", unhex(sha1(to_json("moves"))))
    )
    patterns = move_sets.select("pattern", "moves").dropDuplicates(["pattern"])
    candidates = _find_candidate_pairs(patterns, threshold, bands, band_size)
    self_pairs = patterns.select("pattern", col("pattern").alias("other"), lit(1.0))
    similar_pairs = _with_similarity(candidates, patterns).filter(
        col("similarity") >= threshold
    )
    return _expand_to_symbol_pairs(
        similar_pairs.union(self_pairs), move_sets.select("pattern", "symbol")
    )


def _find_candidate_pairs(
    patterns: DataFrame, threshold: float, bands: int, band_size: int
) -> DataFrame:
    """Return distinct pattern pairs that share an LSH bucket and pass the size ratio filter."""

    @arrow_udf("array<long>")
    def compute_buckets(moves: pa.Array) -> pa.Array:
        return minhash_bands(moves, bands, band_size)

    bucket = explode(compute_buckets("moves")).alias("bucket")
    entries = checkpoint(
        patterns.select("pattern", size("moves").alias("size"), bucket)
    )
    other_entries = entries.withColumnsRenamed(
        {"pattern": "other", "size": "other_size"}
    )
    size_columns = "size", "other_size"
    return (
        salted_join(entries, other_entries, "bucket")
        .filter(col("pattern") < col("other"))
        .filter(least(*size_columns) / greatest(*size_columns) >= threshold)
        .select("pattern", "other")
        .distinct()
    )


def _with_similarity(candidates: DataFrame, patterns: DataFrame) -> DataFrame:
    other_patterns = patterns.toDF("other", "other_moves")
    intersection_size = size(array_intersect("moves", "other_moves"))
    similarity = intersection_size / (
        size("moves") + size("other_moves") - intersection_size
    )
    joined = candidates.join(patterns, "pattern").join(other_patterns, "other")
    return joined.select("pattern", "other", similarity.alias("similarity"))


def _expand_to_symbol_pairs(
    pattern_pairs: DataFrame, pattern_symbols: DataFrame
) -> DataFrame:
    left_expanded = pattern_pairs.join(pattern_symbols, "pattern")
    pairs = salted_join(
        pattern_symbols.toDF("other", "partner"), left_expanded, "other"
    )
    is_canonical_pair = (col("pattern") != col("other")) | (
        col("symbol") < col("partner")
    )
    return pairs.filter(is_canonical_pair).select(
        least("symbol", "partner").alias("symbol_a"),
        greatest("symbol", "partner").alias("symbol_b"),
        "similarity",
    )
