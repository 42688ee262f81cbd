"""Rule-based document quality filtering, with blocking of hosts that have high failure rates.

Rule failures are counted per host (the ``source`` column). A small host's failure rate is mostly
noise, so every rate is shrunk towards a beta prior fitted to all hosts (empirical Bayes). A host
that is still an outlier is blocked with all its documents, including those that passed the rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    var_pop,
    when,
)

from candlewick.frames import broadcast_if_small, skew_join
from candlewick.llm.documents import (
    identity,
    unwrap_documents,
    text_or_empty,
    wrap_documents,
)
from candlewick.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Minimum and maximum weight of the prior, as a pseudo-count of documents.
PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A host is blocked if its smoothed failure rate is more than ``host_margin`` posterior standard
    deviations above both ``max_host_rate`` and the mean rate of all hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_repeated_line_share: float = 0.5
    max_capital_share: float = 0.5
    max_host_rate: float = 0.5
    host_margin: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the output of :func:`text_statistics`."""
        n_words = col("n_words")
        n_lines = col("n_lines")
        word_chars = col("word_chars")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": col("n_dup_lines")
            > self.max_repeated_line_share * n_lines,
            "shouting": col("n_capitals") > self.max_capital_share * word_chars,
        }


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the unmodified rows of the documents that pass :func:`evaluate_quality`.

    Duplicate rows are kept or dropped together. If they have different hosts, a single blocked
    host drops all of them.
    """
    rejected = materialize(
        evaluate_quality(docs, rules).filter(~col("kept")).select("identity")
    )
    return unwrap_documents(
        wrap_documents(docs).join(broadcast_if_small(rejected), "identity", "anti")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return row statistics with ``failed_rules``, ``host_rate``, ``host_blocked`` and ``kept``.

    A document is kept if it passes every rule and its host is not blocked. Null or empty text
    fails as too short. A null source has no host rate and is never blocked. Duplicate rows each
    produce an output row and each count towards their host. Null ids are passed through.
    """
    violations = [
        when(condition, lit(name)) for name, condition in rules.failures().items()
    ]
    failed_rules = array_compact(array(*violations))
    doc_stats = materialize(
        text_statistics(docs).withColumn("failed_rules", failed_rules)
    )
    has_failed = size("failed_rules") > 0
    hosts = evaluate_hosts(
        doc_stats.select("source", has_failed.alias("failed")), rules
    )
    with_host_stats = skew_join(
        doc_stats, hosts.drop("documents", "failures"), ["source"], "left"
    )
    is_blocked = coalesce("host_blocked", lit(False))
    return with_host_stats.withColumns(
        {"host_blocked": is_blocked, "kept": ~has_failed & ~is_blocked}
    )


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``source`` and ``failed`` into per-host counts, smoothed rate and blocked flag."""
    hosts = materialize(
        outcomes.filter(col("source").isNotNull())
        .groupBy("source")
        .agg(F.count("*").alias("documents"), count_if("failed").alias("failures"))
    )
    prior_mean, prior_weight = estimate_beta_prior(hosts)
    posterior_weight = col("documents") + prior_weight
    rate = (col("failures") + prior_mean * prior_weight) / posterior_weight
    stddev = sqrt(rate * (1 - rate) / (posterior_weight + 1))
    is_blocked = rate - rules.host_margin * stddev > max(
        rules.max_host_rate, prior_mean
    )
    return hosts.withColumns({"host_rate": rate, "host_blocked": is_blocked})


def estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and weight (alpha + beta) from host rates by the method of moments.

    Only variance in excess of sampling noise counts as a real difference between hosts.
    """
    rate = col("failures") / col("documents")
    moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / col("documents")))
    mean, variance, mean_inverse_count = (value or 0.0 for value in moments.first())
    min_weight, max_weight = PRIOR_WEIGHTS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    if excess_variance <= 0 or mean_inverse_count == 1:
        return mean, max_weight
    return mean, min(
        max(
            mean * (1 - mean) * (1 - mean_inverse_count) / excess_variance - 1,
            min_weight,
        ),
        max_weight,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's identity, source and the counts used by the rules, without a shuffle.

    Words are split on ASCII whitespace, and only lines containing a word are counted.
    ``n_repeat_words`` is the number of words covered by a trigram that repeats within the text.
    """
    tokenized = docs.select(
        identity(),
        "source",
        text_or_empty(),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    ).withColumn("windows", _sorted_trigrams(col("words")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select("identity.doc_id", "identity", "source", *count_columns)


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that equal trigrams are adjacent."""
    count = greatest(size(words) - 2, lit(0))
    shifted = [F.slice(words, start, count) for start in (1, 2, 3)]
    trigrams = arrays_zip(*shifted, F.slice(sequence(lit(0), count), 1, count))
    return sort_array(
        trigrams.cast("array<struct<a:string, b:string, c:string, at:int>>")
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        matches_previous, matches_next = (
            (trigram.c == neighbor.c)
            & (trigram.b == neighbor.b)
            & (trigram.a == neighbor.a)
            for neighbor in (get(trigrams, index - 1), get(trigrams, index + 1))
        )
        return matches_previous | matches_next

    covered_positions = transform(
        F.filter(trigrams, is_repeated).at, lambda start: sequence(start, start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))
