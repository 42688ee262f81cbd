"""Test the Kneser-Ney model against a dictionary-based implementation of the textbook formulas."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm import packets, queries
from candlewick.llm.hash_arrays import ShardedHashIndex, write_shard
from candlewick.llm.language_model import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    score_documents,
    train_model,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_corpus,
    read_sample_documents,
    split_words,
)

BEGIN, END = " ", "\n"


def tokenize(text):
    return [*split_words(lower_ascii(text)), END]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.contexts = {}
        counts = Counter(gram for text in texts for gram in self.grams(text))
        for length in range(order, 0, -1):
            n, discounts = Counter(counts.values()), FALLBACK_DISCOUNTS
            if all(n[count] for count in (1, 2, 3, 4)):
                discounts = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length - 1] = [
                0,
                *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS),
            ]
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)
        for context, word_counts in self.followers.items():
            discount_mass = sum(
                self.discounts[len(context)][min(count, 3)]
                for count in word_counts.values()
            )
            self.contexts[context] = sum(word_counts.values()), discount_mass

    def grams(self, text):
        padded = [BEGIN] * (self.order - 1) + tokenize(text)
        return zip(*(padded[start:] for start in range(self.order)))

    def chance(self, context, word):
        lower_order_prob = (
            self.chance(context[1:], word) if context else 1 / (len(self.words) + 1)
        )
        if context not in self.contexts:
            return lower_order_prob
        (total, discount_mass), count = self.contexts[context], self.followers[
            context
        ].get(word, 0)
        return (
            count
            - self.discounts[len(context)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.chance(gram[:-1], gram[-1])) for gram in self.grams(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(
    spark, sample_folder, tmp_path, monkeypatch, order
):
    # Lower the limits so that the counts span several shards and routing to them takes two hops.
    monkeypatch.setattr(packets, "RECORDS_PER_BUCKET", 12_000)
    monkeypatch.setattr(packets, "FAN_OUT", 4)
    rows = make_edge_case_corpus(
        *(text for _, text in read_sample_documents(sample_folder)[:120])
    )
    train_rows = [row for row in rows if row[0] % 4 < 3 or row[0] < 17] + rows[7:8]
    train_model(documents(spark, train_rows, clashing=True), str(tmp_path), order)

    model = KneserNeyModel.load(spark, tmp_path.as_uri())
    scored_df = score_documents(documents(spark, rows, clashing=True), model).select(
        "doc_id", "lm.*"
    )
    reference = ReferenceModel([text for _, text in train_rows], order)
    assert_same_rows(
        scored_df, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )
    assert model.grams[0].discounts != FALLBACK_DISCOUNTS
    assert model.words.arrays.shards > 1 and all(
        table.arrays.shards > 4 for table in model.grams[1:]
    )
    for gram in list(reference.grams(rows[-1][1]))[:3]:
        probabilities = (
            reference.chance(gram[:-1], word)
            for word in [*reference.words, "an unknown word"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_query_holds_out_ten_percent_and_beats_unigram_baseline(spark, sample_folder):
    rows = queries.language_model_scores(spark, sample_folder).collect()
    held_out = [row for row in rows if row.held_out]
    assert 0.07 < len(held_out) / len(rows) < 0.13
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert all(row.held_out or row.n_known == row.n_tokens for row in rows)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_model_trained_on_empty_corpus(spark, tmp_path):
    model = train_model(documents(spark, []), str(tmp_path))
    scored_df = score_documents(documents(spark, [(None, "two words")]), model)
    assert scored_df.first().lm == (3, 0, 0.0, 0.0, 1.0)
    assert score_documents(documents(spark, []), model).collect() == []


def test_shards_are_memory_mapped_without_copying(tmp_path):
    hashes = np.arange(100_000, dtype=np.uint64) * np.uint64(2)
    for _ in range(2):
        write_shard(str(tmp_path), 0, hashes, {"count": np.arange(len(hashes)) % 7})
    index = ShardedHashIndex(str(tmp_path), 2, [1], ["count"])
    bytes_before = pa.total_allocated_bytes()
    values, row_indices = index.look_up(np.array([6, 7, 2**63, 6, 10**9], np.uint64))
    assert values["count"][row_indices].tolist() == [3, 0, 0, 3, 0]
    assert (
        pa.total_allocated_bytes() - bytes_before < 10_000
        and len(list(tmp_path.iterdir())) == 1
    )
