"""Remove exact and near-duplicate lines across the whole corpus.

Exact duplicates are collapsed first. Distinct lines that share a MinHash LSH bucket are compared
by exact Jaccard similarity, the verified edges are merged into connected components with
union-find, and each component keeps its first line.

To avoid enumerating all pairs in a bucket, each line is compared with the bucket's most frequent
line, its *pivot*, which resolves most buckets. Only lines outside their pivot's component are then
compared with the rest of the bucket, after a prefilter that has no false negatives. The resulting
components are the same as those from an all-pairs comparison within every bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from candlewick.frames import BROADCAST_ROWS, broadcast_if_small, salted_join, skew_join
from candlewick.llm.documents import identity, unwrap_documents, wrap_documents
from candlewick.llm.shingles import SKETCH_COLUMNS, LineSimilarity
from candlewick.llm.union_find import find_roots, union_find
from candlewick.scratch import materialize, temporary_folder
from candlewick.session import setting

_WHITE_SPACE = " \t\n\v\f\r"
# Computing signatures creates more groups per task than the aggregate's fast hash map holds by default.
_FAST_HASH_MAP_CONFIG = ("spark.sql.codegen.aggregate.fastHashMap.capacityBit", "19")
_POSITION_COLUMNS = ("identity", "number")


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines` and drop rows that become blank as a result.

    Rows with no removed lines are always kept, even if their text is null or empty. All other
    columns are unchanged.
    """
    deduplicated = _remove_duplicate_lines(docs, similarity).filter(
        isnull("removed") | _is_non_blank(col("text"))
    )
    return unwrap_documents(deduplicated, text=col("text"))


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Each component keeps its first line, ordered by document id and
    then line number. Blank lines are always kept, and a line shorter than a shingle only matches
    exact duplicates. Null text stays null and has zero lines. Null ids sort last, a hash of the
    text breaks ties between equal ids, and rows with the same id and text get the same result.
    """
    arrays = {"n_lines": split("document.text", "\n"), "n_removed": col("removed")}
    counts = (
        zeroifnull(array_size(array)).cast("long").alias(name)
        for name, array in arrays.items()
    )
    return _remove_duplicate_lines(docs.select("doc_id", "text"), similarity).select(
        "document.doc_id", "text", *counts
    )


def _is_non_blank(text: Column) -> Column:
    return ltrim(text, lit(_WHITE_SPACE)) != ""


def _remove_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each ``document`` with its ``removed`` line numbers and the remaining ``text``."""
    lines = col("lines")
    kept_indices = array_except(sequence(lit(0), array_size(lines) - 1), "removed")
    rebuilt_text = array_join(transform(kept_indices, lambda index: lines[index]), "\n")
    removed_lines = _find_lines_to_remove(docs, similarity)
    # For the broadcast size estimate, a line number takes about a tenth of the space of a narrow row.
    if (
        removed_lines.agg(F.sum(1 + size("removed") / 10)).first()[0] or 0
    ) <= BROADCAST_ROWS:
        removed_lines = broadcast(removed_lines)
    # Wrap the text in a generator (explode) so that a downstream filter does not recompute it.
    return (
        wrap_documents(docs)
        .join(removed_lines, "identity", "left")
        .withColumn("lines", when(isnotnull("removed"), split("document.text", "\n")))
        .withColumn("text", explode(F.array(coalesce(rebuilt_text, "document.text"))))
    )


def _find_lines_to_remove(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per ``identity``, the ``removed`` line numbers: those not first in their component."""
    exploded_lines = posexplode(split("text", "\n")).alias("number", "content")
    occurrences = (
        docs.select(identity(), "text")
        .select("identity", exploded_lines)
        .filter(_is_non_blank(col("content")))
        .withColumn("line", xxhash64("content"))
    )
    with temporary_folder(docs.sparkSession, "lines") as folder:
        aggregations = (count("*") > 1).alias("is_copied"), F.min("content").alias(
            "content"
        )
        with setting(docs.sparkSession, *_FAST_HASH_MAP_CONFIG):
            bucketed = similarity.buckets(
                occurrences.groupBy("line").agg(*aggregations), folder
            )
        bucket_entries = bucketed.select("line", "bucket").dropna()
        shared_buckets = (
            bucket_entries.groupBy("bucket")
            .count()
            .filter(col("count") > 1)
            .select("bucket")
        )
        shared_buckets = broadcast_if_small(materialize(shared_buckets, folder))
        members = materialize(
            bucket_entries.join(shared_buckets, "bucket", "semi"), folder
        )

        exact_duplicates = bucketed.filter("is_copied").select(
            "line", lit(False).alias("is_member")
        )
        flags_by_line = exact_duplicates.union(
            members.select("line", lit(True))
        ).groupBy("line")
        flagged_lines = materialize(
            flags_by_line.agg(F.max("is_member").alias("is_member")), folder
        )
        candidate_occurrences = materialize(
            _filter_candidate_occurrences(occurrences, flagged_lines), folder
        )
        first_occurrences = materialize(
            _get_first_occurrences(candidate_occurrences), folder
        )

        candidates = first_occurrences.filter(col("content").isNotNull())
        duplicate_nodes = _find_duplicate_nodes(
            candidates, _build_components(candidates, members, similarity, folder)
        )
        removed = candidate_occurrences.join(
            first_occurrences.join(duplicate_nodes, "node", "anti"),
            list(_POSITION_COLUMNS),
            "anti",
        )
        line_numbers = collect_set("number").alias("removed")
        return materialize(removed.groupBy("identity").agg(line_numbers))


def _filter_candidate_occurrences(
    occurrences: DataFrame, flagged_lines: DataFrame
) -> DataFrame:
    """Return the occurrences of flagged lines, keeping content only for members of a shared bucket.

    A second hash distinguishes the few lines whose keys collide in a large corpus.
    """
    content = when(col("is_member"), col("content")).alias("content")
    matched = occurrences.join(broadcast_if_small(flagged_lines), "line")
    return matched.select(
        *_POSITION_COLUMNS, "line", xxhash64("line", "content").alias("check"), content
    )


def _get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each distinct line's first position, content, number of ``copies`` and ``node`` id."""
    first = F.min(struct(*_POSITION_COLUMNS, "content")).alias("first")
    lines = occurrences.groupBy("line", "check").agg(first, count("*").alias("copies"))
    return lines.select(
        "line", "first.*", "copies", monotonically_increasing_id().alias("node")
    )


def _build_components(
    candidates: DataFrame, members: DataFrame, similarity: LineSimilarity, folder: str
) -> DataFrame:
    """Build the union-find forest that connects similar lines sharing a bucket."""
    contents = candidates.select("node", "content")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_pairs = pairs.join(contents, "node").join(
            contents.toDF("other", "other_content"), "other"
        )
        compared = materialize(
            similarity.verify(text_pairs, "content", "other_content"), folder
        )
        return compared.filter("is_alike").select("node", "other")

    members = members.join(candidates.select("line", "node", "copies"), "line")
    pivot = F.max(struct("copies", "line", "node")).node.alias("other")
    with_pivot = skew_join(members, members.groupBy("bucket").agg(pivot), ["bucket"])
    pivot_pairs = materialize(
        with_pivot.filter("node != other").select("bucket", "node", "other"), folder
    )
    forest = union_find(verify_pairs(pivot_pairs.select("node", "other").distinct()))

    lookup = broadcast_if_small(forest)
    with_roots = find_roots(
        find_roots(pivot_pairs.withColumn("root", col("node")), "root", lookup),
        "other",
        lookup,
    )
    with_roots = with_roots.select(
        "bucket", "node", "root", expr("root != other").alias("strays")
    )
    bucket_status = with_roots.groupBy("bucket").agg(
        (F.max("strays") & (count("*") > 1)).alias("open")
    )
    unresolved = materialize(
        skew_join(with_roots, bucket_status.filter("open"), ["bucket"]), folder
    )
    edges = verify_pairs(
        _get_remaining_candidate_pairs(unresolved, contents, similarity, folder)
    )
    return forest if edges.isEmpty() else union_find(forest.union(edges))


def _get_remaining_candidate_pairs(
    unresolved: DataFrame, contents: DataFrame, similarity: LineSimilarity, folder: str
) -> DataFrame:
    """Return the distinct same-bucket pairs that are in different components and may be similar."""
    memberships = unresolved.groupBy("node").agg(
        collect_list("bucket").alias("buckets")
    )
    lines = contents.join(unresolved, "node", "semi").withColumnRenamed("node", "line")
    sketches = (
        similarity.sketches(lines)
        .withColumnRenamed("line", "node")
        .join(memberships, "node")
    )
    columns = ["node", "root", "strays", "buckets", *SKETCH_COLUMNS]
    with_sketches = materialize(
        unresolved.join(sketches, "node").select("bucket", *columns), folder
    )

    unmatched = with_sketches.filter("strays").toDF(
        "bucket", *(f"other_{name}" for name in columns)
    )
    needs_comparison = expr("root != other_root AND (NOT strays OR node < other_node)")
    is_first_shared_bucket = array_min(
        array_intersect("buckets", "other_buckets")
    ) == col("bucket")
    is_candidate = when(
        needs_comparison & similarity.may_be_alike("other_"), is_first_shared_bucket
    ).eqNullSafe(True)
    pairs = salted_join(with_sketches, unmatched, "bucket").filter(is_candidate)
    return pairs.select("node", col("other_node").alias("other"))


def _find_duplicate_nodes(candidates: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the ``node`` of every line that is not the first in its component."""
    position = struct(*_POSITION_COLUMNS).alias("place")
    with_roots = find_roots(
        candidates.select("node", col("node").alias("root"), position), "root", forest
    )
    first_positions = with_roots.groupBy("root").agg(F.min("place").alias("first"))
    return (
        skew_join(with_roots, first_positions, ["root"])
        .filter("place != first")
        .select("node")
    )
