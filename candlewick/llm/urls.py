"""Filter URLs with a host and path allowlist/blocklist, and with rules mined from labelled data.

A mined rule is a combination of URL tokens that is frequent among bad URLs and rare among good
ones. FP-growth generates short candidate patterns, whose support and confidence are then computed
over all labelled URLs. Candidates below the confidence threshold are extended one token at a time
until none is frequent, so a rule can have any length. Rules are matched through an inverted index
keyed on each rule's rarest token, so that a common token like ``host:com`` does not turn the match
into a cross join of URLs and rules.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from candlewick.frames import skew_join
from candlewick.llm.documents import unwrap_documents
from candlewick.scratch import materialize

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
_TOKENS_PER_GROUP = 3
# FP-growth mines patterns of up to this many tokens; longer ones are built by extending those.
_SEED_TOKENS = 3


@dataclass(frozen=True)
class MiningThresholds:
    """Thresholds that a token pattern must meet to become a rule.

    The pattern must occur in at least ``min_count`` bad URLs and at least a ``min_support`` fraction
    of them, and at least a ``min_confidence`` fraction of the labelled URLs it matches must be bad.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8


def filter_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern``, ``confidence`` and ``verdict`` columns.

    ``rule`` is the longest listed rule (see :func:`create_rules_df`) that matches ``url``; ties go
    to the blocking rule. ``pattern`` holds the tokens of the highest-confidence matching rule from
    :func:`mine_rules`. The verdict comes from the listed rule if there is one; otherwise it is
    ``block`` if a pattern matches and ``allow`` if not. A null URL, or one without ``://``, has an
    empty host and path and is allowed. All rows are kept, including duplicates; existing columns
    with the names above are overwritten.
    """
    url = col("url")
    urls = pages.select("url").distinct()
    listed_matches = (
        _match_listed_rules(urls, listed_rules)
        .groupBy("url")
        .agg(F.max("entry").alias("entry"))
    )
    best_match = F.max(struct("confidence", "support", "pattern")).alias("best")
    mined_matches = (
        _match_mined_rules(urls.withColumn("tokens", url_tokens(url)), mined_rules)
        .groupBy("url")
        .agg(best_match)
    )

    documents = pages.select(struct("*").alias("document"), "url")
    joined = skew_join(
        documents, listed_matches.join(mined_matches, "url", "full"), ["url"], "left"
    )
    pattern_verdict = when(col("best").isNull(), "allow").otherwise("block")
    return unwrap_documents(
        joined,
        host=url_host(url),
        path=url_path(url),
        rule=col("entry.rule"),
        pattern=col("best.pattern"),
        confidence=col("best.confidence"),
        verdict=coalesce("entry.verdict", pattern_verdict),
    )


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``verdict``, ``host`` and ``path`` from a short list of rules.

    Read long lists from a table instead. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path.
    """
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_entries = entries.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def mine_rules(
    labelled_df: DataFrame, thresholds: MiningThresholds = MiningThresholds()
) -> DataFrame:
    """Mine blocking rules from rows of ``url`` and ``bad``.

    Returns ``pattern``, ``token`` (the pattern's rarest), ``support`` (the number of bad URLs it
    matches) and ``confidence``. A rule is dropped as redundant if a subset of its tokens is already
    a rule. URLs are deduplicated and count as bad if any of their rows is labelled bad. Rows with
    a null are ignored, and input without labels yields no rules.
    """
    urls = (
        labelled_df.select("url", "bad")
        .dropna()
        .groupBy("url")
        .agg(F.max("bad").alias("bad"))
    )
    examples = materialize(
        urls.select("url", url_tokens(col("url")).alias("tokens"), "bad")
    )
    min_count = max(
        thresholds.min_count,
        math.ceil(thresholds.min_support * examples.filter("bad").count()),
    )
    count_aggs = [count("*").alias("urls"), count_if("bad").alias("support")]
    postings = examples.select("url", "bad", explode("tokens").alias("token"))
    is_frequent = col("support") >= min_count
    frequent_tokens = materialize(
        postings.groupBy("token").agg(*count_aggs).filter(is_frequent)
    )

    bad_postings = postings.filter("bad").join(frequent_tokens, "token", "semi")
    baskets = bad_postings.groupBy("url").agg(
        sort_array(collect_list("token")).alias("tokens")
    )
    baskets = materialize(baskets.select("tokens"))

    def score_patterns(patterns: DataFrame) -> DataFrame:
        candidates = (
            patterns.withColumn("token", explode("pattern"))
            .join(frequent_tokens, "token")
            .groupBy("pattern")
            .agg(F.min(struct("urls", "token")).token.alias("token"))
        )
        match_counts = (
            _match_mined_rules(examples, materialize(candidates))
            .groupBy("pattern", "token")
            .agg(*count_aggs)
        )
        confidence = col("support") / col("urls")
        return materialize(
            match_counts.filter(is_frequent).withColumn("confidence", confidence)
        )

    is_rule = col("confidence") >= thresholds.min_confidence
    seeds = score_patterns(_mine_frequent_patterns(baskets, min_count, _SEED_TOKENS))
    rules = seeds.filter(is_rule)
    prefixes = seeds.filter(~is_rule)
    frontier = seeds.filter(size("pattern") == _SEED_TOKENS)
    while not (
        prefixes := materialize(
            _filter_extendable_patterns(frontier.filter(~is_rule), prefixes)
        )
    ).isEmpty():
        frontier = score_patterns(_extend_patterns(baskets, prefixes, min_count))
        rules = rules.union(frontier.filter(is_rule))
    rules = materialize(rules.drop("urls"))
    subset_matches = _match_mined_rules(
        rules.select(col("pattern").alias("tokens")), rules
    )
    redundant_rules = (
        subset_matches.filter(col("tokens") != col("pattern"))
        .select("tokens")
        .toDF("pattern")
    )
    return materialize(rules.join(redundant_rules, "pattern", "anti"))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens, prefixed by URL part (``path:casino``)."""

    def tokenize_part(group: int, prefix: str) -> Column:
        tokens = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(_TOKEN_PATTERN), 0
        )
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_distinct(
        concat(
            tokenize_part(1, "host:"),
            tokenize_part(2, "path:"),
            tokenize_part(3, "query:"),
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _mine_frequent_patterns(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return a superset of the patterns of up to ``max_tokens`` tokens in ``min_count`` baskets.

    FP-growth has no length limit and would enumerate every subset of a long, recurring basket. Each
    basket is therefore split into small groups and replaced by all unions of ``max_tokens`` groups.
    Every short pattern appears in at least one union, so counts can only be overestimated.
    """
    num_groups = greatest(ceil(size("tokens") / _TOKENS_PER_GROUP), lit(max_tokens))
    sub_baskets = baskets.withColumns(
        {"items": F.slice("tokens", 1, 0), "group": lit(-1)}
    )
    for remaining in range(max_tokens, 0, -1):
        next_group = explode(
            sequence(col("group") + 1, num_groups.cast("int") - remaining)
        )
        group_tokens = F.slice(
            "tokens", col("group") * _TOKENS_PER_GROUP + 1, _TOKENS_PER_GROUP
        )
        sub_baskets = sub_baskets.withColumn("group", next_group).withColumn(
            "items", concat("items", group_tokens)
        )
    sub_baskets = materialize(sub_baskets.select("items"))
    if not (num_baskets := sub_baskets.count()):
        return sub_baskets.toDF("pattern")
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / num_baskets)
        .fit(sub_baskets)
        .freqItemsets
    )
    patterns = itemsets.select(sort_array("items").alias("pattern"))
    return patterns.filter(size("pattern") <= max_tokens)


def _filter_extendable_patterns(
    patterns: DataFrame, shorter_patterns: DataFrame
) -> DataFrame:
    """Keep the patterns that could be part of a longer rule.

    A pattern qualifies if removing any one token gives one of ``shorter_patterns`` that matches
    more good URLs. A token that excludes no good URLs excludes none from a longer pattern either,
    so that pattern is at least as confident without it. This avoids combining tokens that always
    co-occur.
    """
    good_count = col("urls") - col("support")
    subpatterns = transform("pattern", lambda token: array_remove("pattern", token))
    subpattern_counts = shorter_patterns.select(
        col("pattern").alias("part"), good_count.alias("part_good")
    )
    joined = patterns.withColumn("part", explode(subpatterns)).join(
        subpattern_counts, "part"
    )
    selective_token_counts = (
        joined.filter(good_count < col("part_good")).groupBy(*patterns.columns).count()
    )
    return selective_token_counts.filter(col("count") == size("pattern")).drop("count")


def _extend_patterns(
    baskets: DataFrame, prefixes: DataFrame, min_count: int
) -> DataFrame:
    """Extend each prefix by a later-sorting token, keeping patterns in ``min_count`` or more baskets."""
    next_tokens = F.filter("tokens", lambda token: token > element_at("pattern", -1))
    extensions = _match_mined_rules(baskets, prefixes).select(
        "pattern", explode(next_tokens).alias("later")
    )
    pattern_counts = extensions.groupBy(
        array_append("pattern", col("later")).alias("pattern")
    ).count()
    return pattern_counts.filter(col("count") >= min_count).select("pattern")


def _match_mined_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``pattern`` is a subset of the row's ``tokens``."""
    candidates = df.withColumn("token", explode("tokens")).join(rules, "token")
    return candidates.filter(
        forall("pattern", lambda token: array_contains("tokens", token))
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return ``url`` and ``entry`` for each matching listed rule; the maximum entry has priority."""
    listed_rules = listed_rules.select("verdict", "host", "path").dropna()
    max_depth = listed_rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    host_suffixes = [
        substring_index("own_host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    parsed_urls = urls.withColumns(
        {"own_host": url_host(urls.url), "own_path": url_path(urls.url)}
    )
    host_suffix = explode(array_distinct(array(*host_suffixes)))
    candidates = parsed_urls.withColumn("host", host_suffix).join(listed_rules, "host")
    rule = concat("host", "path")
    entry = struct(length(rule), "verdict", rule.alias("rule")).alias("entry")
    return candidates.filter(col("own_path").startswith(col("path"))).select(
        "url", entry
    )
