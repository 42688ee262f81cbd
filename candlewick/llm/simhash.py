"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first, so any number of identical documents needs only one search.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, to_json
from xxhash import xxh64_intdigest

from candlewick.frames import broadcast_if_small, skew_join
from candlewick.llm.buffers import sliced_udf
from candlewick.llm.documents import identity, wrap_documents
from candlewick.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from candlewick.llm.union_find import find_roots, union_find
from candlewick.scratch import materialize

SEED = 42


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Keep only the leader's row, unmodified, from each group of :func:`near_duplicate_groups`.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, distance)
    leaders = groups.filter("is_leader").select("identity").distinct()
    tie_breaker = to_json(col("document").dropFields("text"))
    unique_docs = (
        wrap_documents(docs)
        .groupBy("identity")
        .agg(min_by("document", tie_breaker).alias("row"))
    )
    return unique_docs.join(leaders, "identity", "semi").select("row.*")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``identity``, ``fingerprint``, ``component_id`` and ``is_leader`` per row.

    Documents are linked if the Hamming distance between their fingerprints is at most ``distance``.
    Each group is a connected component. Its leader is the document with the smallest id, which
    becomes the ``component_id``. All texts with no words fall into one group. Null ids sort last,
    a hash of the text breaks ties between equal ids, and duplicate rows get identical output rows.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select(identity(), fingerprint_col))
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    forest = broadcast_if_small(
        union_find(find_hamming_edges(distinct_fingerprints, distance))
    )
    with_roots = find_roots(
        distinct_fingerprints.withColumn("group", col("fingerprint")), "group", forest
    )
    leaders = with_roots.groupBy("group").agg(F.min("first").alias("leader"))
    with_leaders = skew_join(with_roots.drop("first"), leaders, ["group"])
    return skew_join(fingerprinted, with_leaders, ["fingerprint"]).select(
        "identity.doc_id",
        "identity",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("identity") == col("leader")).alias("is_leader"),
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. The words of a shingle are joined by
    a space, and shingles are weighted by frequency. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_simhash(text_bytes, shingle_words) for text_bytes in encoded], pa.int64()
        )

    return sliced_udf(compute_fingerprints, "long")(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])
