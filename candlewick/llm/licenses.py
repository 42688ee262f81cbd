"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

Texts are normalised to lower-case ASCII alphanumeric tokens with canonical spellings, so comment
markers, quotes and line wrapping are ignored. A *passage* is any contiguous sequence of words. A
passage that starts or ends inside a sentence or line must identify its licence unambiguously;
otherwise a prefix like "This work is licensed under the" would match regardless of what follows.

A passage with ``a`` distinct bigrams and a template with ``b`` can reach a coefficient of ``t``
only if ``a`` lies between ``b * t / (2 - t)`` and ``b * (2 - t) / t``, and their overlap is at
least that lower bound. These bounds prune nearly all templates for a document, and nearly all
passages for the remaining templates, with no false negatives.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from candlewick.llm.buffers import (
    find_matching_indices,
    offsets_to_row_indices,
    sliced_udf,
    split_words,
    window_starts,
    lookup_word_ids,
    build_translation_table,
)
from candlewick.llm.license_templates import TEMPLATES, LicenseTemplate

# Maps spelling variants to their canonical form.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "https": "http",
}

_WORD_PATTERN = re.compile("[A-Za-z0-9]+")
_TRANSLATION_TABLE = build_translation_table(
    (string.digits + string.ascii_lowercase).encode()
)
_SENTENCE_PATTERN = re.compile(r"[A-Za-z0-9].*?(?:[.!?](?=\s)|$)", re.MULTILINE)
_MATCHES_SCHEMA = (
    "array<struct<license: string, kind: string, score: double, start: int, end: int>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": "string",
        "kind": "string",
        "score": "double",
        "start": "int32",
        "end": "int32",
    }
)
# Tolerance so that floating-point rounding does not exclude a size that lies exactly on a bound.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Add a ``licenses`` column of the passages whose Dice coefficient is at least ``threshold``.

    Each match has the template's ``license`` and ``kind``, the ``score``, and its ``start`` and
    exclusive ``end`` in code points. Matches are ranked by shared bigram count, then whole
    sentences before partial ones, then score, position and template. Where matches overlap, only
    the highest ranked is kept. A null or empty text has no matches. Rows are scanned independently
    and keep their other columns; an existing ``licenses`` column is replaced.
    """
    scan_udf = sliced_udf(LicenseMatcher(templates, threshold).scan, _MATCHES_SCHEMA)
    return docs.withColumn("licenses", scan_udf(make_valid_utf8("text")))


def normalised_words(text: str) -> list[str]:
    """Tokenize a text into lower-case words with canonical spellings."""
    return [
        SPELLINGS.get(word, word)
        for word in map(str.lower, _WORD_PATTERN.findall(text))
    ]


class LicenseMatcher:
    """Matches texts against template bigram sets, using an inverted index of bigram to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float) -> None:
        self._labels = [(template.license, template.kind) for template in templates]
        self._bigrams = [
            set(pairwise(normalised_words(template.text))) for template in templates
        ]
        if not (templates and all(self._bigrams) and 0 < threshold <= 1):
            raise ValueError(
                "Give templates of two words or more, and a threshold in (0, 1]"
            )
        self._threshold = threshold
        sizes = np.array([len(bigram_set) for bigram_set in self._bigrams])
        ratio = threshold / (2 - threshold)
        self._least = sizes * ratio - _EPSILON
        self._most = sizes / ratio + _EPSILON

        words = sorted(
            {
                word
                for bigram_set in self._bigrams
                for bigram in bigram_set
                for word in bigram
            }
        )
        word_ids = {word: word_id for word_id, word in enumerate(words)}
        word_ids |= {
            variant: word_ids[word]
            for variant, word in SPELLINGS.items()
            if word in word_ids
        }
        self._vocabulary = pa.array(list(word_ids), pa.binary())
        self._numbers = np.array(list(word_ids.values()))
        postings = sorted(
            (word_ids[first] * len(word_ids) + word_ids[second], template_id)
            for template_id, bigram_set in enumerate(self._bigrams)
            for first, second in bigram_set
        )
        self._codes, self._templates = np.array(postings).T

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the licence matches for each text."""
        matches = [[] for _ in range(len(texts))]
        is_candidate = self._shared_bigrams(texts) >= self._least
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            matches[row] = self._best_matches(
                texts[row].as_py(), np.flatnonzero(is_candidate[row])
            )
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _shared_bigrams(self, texts: pa.Array) -> np.ndarray:
        """Count the distinct bigrams that each full text shares with each template."""
        words, offsets = split_words(texts, _TRANSLATION_TABLE)
        vocab_indices = lookup_word_ids(words, self._vocabulary)
        starts = window_starts(offsets, 2)
        starts = starts[(vocab_indices[starts] >= 0) & (vocab_indices[starts + 1] >= 0)]
        vocab_size = len(self._numbers)
        codes = (
            self._numbers[vocab_indices[starts]] * vocab_size
            + self._numbers[vocab_indices[starts + 1]]
        )
        rows, codes = np.divmod(
            np.unique(offsets_to_row_indices(offsets)[starts] * vocab_size**2 + codes),
            vocab_size**2,
        )
        code_indices, posting_indices = find_matching_indices(codes, self._codes)
        overlaps = np.zeros((len(texts), len(self._labels)), np.int32)
        np.add.at(overlaps, (rows[code_indices], self._templates[posting_indices]), 1)
        return overlaps

    def _best_matches(self, text: str, templates: np.ndarray) -> list[tuple]:
        bigrams, (spans, sentence_offsets) = list(
            pairwise(normalised_words(text))
        ), _segment_text(text)
        ranked = sorted(
            (
                -overlap,
                not is_whole,
                -score,
                spans[first][0],
                spans[last][1],
                template_id,
            )
            for template_id in templates
            for overlap, is_whole, score, first, last in self._passages(
                bigrams, sentence_offsets, template_id
            )
        )
        covered, matches = np.zeros(len(text), bool), []
        for _, _, neg_score, start, end, template_id in ranked:
            if not covered[start:end].any():
                covered[start:end] = True
                matches.append((*self._labels[template_id], -neg_score, start, end))
        return matches

    def _passages(
        self, bigrams: list[tuple], sentence_offsets: list[int], template_id: int
    ) -> Iterator[tuple]:
        """Yield each match's overlap, whole-sentence flag, score, and first and last word index.

        Passages start and end at a shared bigram or at a boundary of its sentence. A passage is
        unambiguous if it contains the entire template, or if no template of another licence also
        contains all of the shared bigrams.
        """
        template_bigrams = self._bigrams[template_id]
        license_id = self._labels[template_id][0]
        other_templates = [
            bigram_set
            for bigram_set, label in zip(self._bigrams, self._labels)
            if label[0] != license_id
        ]
        hits = np.flatnonzero(
            list(map(template_bigrams.__contains__, bigrams))
        ).tolist()
        sentence_starts = {
            sentence_offsets[bisect_right(sentence_offsets, hit) - 1] for hit in hits
        }
        for start, positions in _iter_first_bigram_positions(
            bigrams, {*hits, *sentence_starts}, self._most[template_id]
        ):
            overlap, competing_templates = 0, other_templates
            for size, (pos, next_pos) in enumerate(
                pairwise([*positions, len(bigrams)]), 1
            ):
                if bigrams[pos] in template_bigrams:
                    overlap, competing_templates = overlap + 1, [
                        bigram_set
                        for bigram_set in competing_templates
                        if bigrams[pos] in bigram_set
                    ]
                score = 2 * overlap / (size + len(template_bigrams))
                if score < self._threshold:
                    continue
                sentence_end = (
                    sentence_offsets[bisect_right(sentence_offsets, pos + 1)] - 1
                )
                if start in sentence_starts and sentence_end <= next_pos:
                    yield overlap, True, score, start, sentence_end
                elif bigrams[pos] in template_bigrams and (
                    overlap == len(template_bigrams) or not competing_templates
                ):
                    yield overlap, False, score, start, pos + 1


def _segment_text(text: str) -> tuple[list[tuple[int, int]], list[int]]:
    """Return each word's character span and the sentence boundaries as word offsets.

    The span of a sentence's last word includes its trailing punctuation.
    """
    spans, sentence_offsets = [], [0]
    for sentence in _SENTENCE_PATTERN.finditer(text):
        spans.extend(
            word.span() for word in _WORD_PATTERN.finditer(text, *sentence.span())
        )
        spans[-1] = spans[-1][0], sentence.end()
        sentence_offsets.append(len(spans))
    return spans, sentence_offsets


def _iter_first_bigram_positions(
    bigrams: list[tuple], starts: set[int], max_distinct: float
) -> Iterator[tuple]:
    """Yield each of ``starts`` with the first position of every distinct bigram from there on.

    Each scan stops once it exceeds ``max_distinct`` bigrams. Starts are processed in reverse and
    reuse the positions found for the following start, so repetitive text is scanned only once.
    """
    next_start, positions = len(bigrams), []
    for start in sorted(starts, reverse=True):
        first_seen = {}
        for pos in chain(range(start, next_start), positions):
            first_seen.setdefault(bigrams[pos], pos)
            if len(first_seen) > max_distinct:
                break
        next_start = start
        positions = list(first_seen.values())
        yield start, positions
