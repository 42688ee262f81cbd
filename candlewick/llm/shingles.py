"""Character shingling, MinHash LSH and bitmap sketches for finding similar lines.

Input rows have an integer key, ``line``, and its ``content``. Everything here runs in the JVM.
Lines are shingled as UTF-16, which allows random access by position. As a result, an emoji or any
other character outside the Basic Multilingual Plane counts as two characters.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_union,
    bit_count,
    bit_xor,
    ceil,
    col,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from candlewick.frames import broadcast_if_small
from candlewick.scratch import materialize

SKETCH_COLUMNS = ("size", *(f"bits{word}" for word in range(16)))

_ENCODING, _CHARACTER = "UTF-16LE", 2
_DRAWS_PER_BIN = 3
# Twice the expected fraction of empty bins, given _DRAWS_PER_BIN distinct draws per bin.
_EMPTY_SHARE = 0.1
_BANDS_PER_GROUP = 2
# Space group ids far apart so that they distribute well in the aggregate's hash table.
_GROUP_STEP = 0x9E3779B1
# A draw stores its bin in the bits above its value, so XOR with a bin index sorts that bin's draws first.
_BIN_SHIFT = 48


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard similarity of lines, based on shingles of ``shingle_chars`` characters.

    Two lines match if their similarity is at least ``threshold``. A pair with similarity ``s``
    shares one of the LSH ``bands`` with probability about ``1 - (1 - s ** rows) ** bands``: by
    default over 99% at the threshold, and 99.99% at 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4

    def buckets(self, lines: DataFrame, folder: str | None = None) -> DataFrame:
        """Return one row per line and LSH ``bucket`` (a signature band), without the content.

        The signature is the fast MinHash sketch of Dahlgaard, Knudsen and Thorup (2017). Each round
        hashes every shingle once to a bin and a value, and each bin keeps the minimum value from
        its earliest round. A few draws per bin are almost always enough, so a short line takes
        several rounds, while a long one only needs the small values from the first. A band with
        two or more empty bins has a null bucket. If the lines are already partitioned by key, no
        draws are shuffled.

        Counting distinct shingles costs more than computing the signature, so the first pass
        assumes that all shingles are distinct. Lines left with too many empty bins are recomputed
        using their true distinct count. Signatures are materialized eagerly in ``folder``.
        """
        first_pass = materialize(self._signatures(lines, self._shingle_count), folder)
        sparse_lines = broadcast_if_small(first_pass.filter("is_sparse").select("line"))
        recomputed = self._signatures(
            lines.join(sparse_lines, "line", "semi"), self._set_size
        )
        signatures = first_pass.filter("NOT is_sparse").unionByName(
            materialize(recomputed, folder)
        )
        keys = lines.drop("content").columns
        bands = array(*signatures.drop(*keys, "is_sparse").columns)
        return signatures.select(*keys, explode(bands).alias("bucket"))

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Return each ``line`` with its shingle set ``size`` and a bitmap; each shingle flips a bit."""
        size_column, *word_columns = SKETCH_COLUMNS
        word_index = shiftright("hash", 6).bitwiseAND(len(word_columns) - 1)
        bit_mask = expr("shiftleft(1L, int(hash & 63))")
        bitmap = [
            zeroifnull(bit_xor(when(word_index == i, bit_mask)))
            for i in range(len(word_columns))
        ]
        hashes = self._hashes(encode("content", _ENCODING))
        # Use a separate select: inside the generator, the set would be built and exploded without codegen.
        shingle_sets = lines.select("line", array_distinct(hashes).alias("hashes"))
        shingles = shingle_sets.select("line", explode_outer("hashes").alias("hash"))
        return (
            shingles.groupBy("line")
            .agg(count("*"), *bitmap)
            .toDF("line", size_column, *word_columns)
        )

    def may_be_alike(self, other_prefix: str) -> Column:
        """Return a prefilter on two :meth:`sketches` that is false only if the lines cannot match.

        The second sketch's column names start with ``other_prefix``. Every bit in which the bitmaps
        differ implies a shingle that occurs in only one of the lines.
        """
        sizes, *word_pairs = (
            (col(name), col(other_prefix + name)) for name in SKETCH_COLUMNS
        )
        hamming_distance = reduce(
            operator.add,
            (bit_count(left.bitwiseXOR(right)) for left, right in word_pairs),
        )
        max_distance = operator.add(*sizes) * (
            (1 - self.threshold) / (1 + self.threshold)
        )
        return hamming_distance <= ceil(max_distance)

    def verify(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Replace the two text columns with ``is_alike``, based on exact Jaccard similarity.

        The union is only computed if the lower bound obtained by treating each line's shingles as
        distinct does not already reach the threshold.
        """
        shingle_hashes = {
            name: self._hashes(encode(name, _ENCODING))
            for name in (left_col, right_col)
        }
        intersection_size = col("shared")
        union_sizes = size(left_col) + size(right_col) - intersection_size, size(
            array_union(left_col, right_col)
        )
        passes_lower_bound, passes_exact = (
            intersection_size / union_size >= self.threshold
            for union_size in union_sizes
        )
        hashed = pairs.withColumns(shingle_hashes)
        compared = hashed.withColumn(
            "shared", size(array_intersect(left_col, right_col))
        )
        return compared.withColumn("is_alike", passes_lower_bound | passes_exact).drop(
            left_col, right_col, "shared"
        )

    def _signatures(
        self, lines: DataFrame, size_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Compute ``is_sparse`` and one column per band, using ``size_fn`` as the shingle set size."""
        keys = lines.drop("content").columns
        encoded = col("wide")
        shingle_hash = col("hash")
        num_groups = math.ceil(self.bands / _BANDS_PER_GROUP)
        num_bins = _BANDS_PER_GROUP * self.rows
        limit = (
            2**32 * _DRAWS_PER_BIN * num_groups * num_bins / size_fn(encoded)
        ).cast("long")

        def hash_to_index(shift: int, num_choices: int) -> Column:
            return shiftright(
                shiftright(shingle_hash, shift).bitwiseAND(0xFFFF) * num_choices, 16
            )

        value = shiftleft("round", 32) + shiftrightunsigned(shingle_hash, 32)
        # Wrap the hash in a generator (explode) so that the filter does not recompute it. The first
        # shingle always passes the filter, so that no line is dropped.
        draws = (
            lines.select(*keys, encode("content", _ENCODING).alias("wide"))
            .withColumn("limit", limit)
            .withColumn("round", explode(sequence(lit(0), shiftright("limit", 32))))
            .withColumn("start", explode(self._starts(encoded)))
            .withColumn("hash", xxhash64("round", self._shingle(encoded, col("start"))))
            .select(
                *keys, "limit", "round", "start", explode(array("hash")).alias("hash")
            )
            .filter((value < col("limit")) | (col("start") == 1))
            .withColumn("group", hash_to_index(0, num_groups) * _GROUP_STEP)
            .withColumn(
                "draw",
                shiftleft(hash_to_index(16, num_bins), _BIN_SHIFT).bitwiseOR(value),
            )
        )
        min_hashes = [
            F.min(col("draw").bitwiseXOR(bin_index << _BIN_SHIFT))
            for bin_index in range(num_bins)
        ]

        def count_filled(bins: Sequence[Column]) -> Column:
            return reduce(
                operator.add,
                ((min_hash < 1 << _BIN_SHIFT).cast("int") for min_hash in bins),
            )

        bands = {
            f"band{n}": when(
                count_filled(band) > self.rows - 2, xxhash64("group", lit(n), *band)
            )
            for n, band in enumerate(batched(min_hashes, self.rows))
        }
        grouped = draws.groupBy(*keys, "group").agg(
            count_filled(min_hashes).alias("filled"),
            *(band.alias(name) for name, band in bands.items()),
        )
        buckets = (
            F.max(when(col("group") == group_index * _GROUP_STEP, col(name))).alias(
                f"{name}_{group_index}"
            )
            for group_index in range(num_groups)
            for name in bands
        )
        is_sparse = (
            num_groups * num_bins - F.sum("filled")
            > num_groups * num_bins * _EMPTY_SHARE
        )
        return grouped.groupBy(*keys).agg(is_sparse.alias("is_sparse"), *buckets)

    def _shingle_count(self, encoded: Column) -> Column:
        return greatest(
            octet_length(encoded) / _CHARACTER - self.shingle_chars + 1, lit(1)
        )

    def _set_size(self, encoded: Column) -> Column:
        """Count a line's distinct shingles. Duplicate shingles hash to the same bin and value."""
        return size(array_distinct(self._hashes(encoded)))

    def _hashes(self, encoded: Column) -> Column:
        """Hash every shingle of a line.

        Aggregating over an empty array binds the bytes to a lambda variable without copying them.
        """

        def hash_shingles(line_bytes: Column) -> Column:
            return transform(
                self._starts(line_bytes),
                lambda start: xxhash64(self._shingle(line_bytes, start)),
            )

        return aggregate(array(), encoded, lambda acc, _: acc, hash_shingles)

    def _starts(self, encoded: Column) -> Column:
        last_start = octet_length(encoded) - self.shingle_chars * _CHARACTER + 1
        return sequence(lit(1), greatest(last_start, lit(1)), lit(_CHARACTER))

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return substring(encoded, start, self.shingle_chars * _CHARACTER)
