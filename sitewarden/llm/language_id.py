"""Span-level language identification for mixed-language text.

Each word's script determines its candidate languages, which are scored with naive Bayes on letter,
letter trigram and whole-word features. Viterbi decoding then finds the best language sequence, with
a fixed switch penalty so that a loanword does not start its own span.

These scores only rank the known languages against each other. The ``fit`` metric detects unknown
languages by comparing a text's trigram likelihood with the expected value for its span languages.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from sitewarden.llm.arrays import (
    sizes_to_offsets,
    histograms,
    sizes_to_parent_indices,
    concat_ranges,
    runs,
    mix64,
)
from sitewarden.llm.corpus import sample_texts, text_or_empty
from sitewarden.llm.tasks import CHUNK_BYTES, Columns, add_columns, map_chunks
from sitewarden.llm.words import CharClass, Words, character_kinds, flatten_code_points
from sitewarden.workspace import staging_area

UNDETERMINED = "und"

# The main Unicode blocks of each script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
_FEATURE_HASH_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
_MIN_SCRIPT_SHARE = 0.01
_SMOOTHING = 0.02
# A word's features overlap, so naive Bayes overcounts its evidence by roughly this factor.
_OVERCOUNT_FACTOR = 3.0
_EXCLUDED_SCORE = -1e4
# Pseudocount of typical letters added to each text, so that a few outliers barely affect its fit.
_FIT_PRIOR = 20
_SPAN_TYPE = "struct<first_word: int, n_words: int, lang: string>"
_FIT_SCHEMA = "known_share double, fit double"


@dataclass(frozen=True)
class Language:
    """A language profile: its scripts and each feature's log-likelihood gain over an unseen one.

    Only hashed features seen in training are stored. ``usual_gain`` is the mean leave-one-out gain
    of the training trigrams.
    """

    name: str
    scripts: np.ndarray
    slots: np.ndarray
    gains: np.ndarray
    usual_gain: float

    @classmethod
    def of(cls, name: str, slots: np.ndarray, counts: np.ndarray) -> "Language":
        """Build a profile from feature counts. Slots past the features count words per script."""
        counts, script_counts = np.split(
            np.bincount(slots, counts, _NUM_FEATURES + _NUM_SCRIPTS), [_NUM_FEATURES]
        )
        scale = (1 - _SMOOTHING) / _SMOOTHING * _NUM_FEATURES / max(counts.sum(), 1)
        trigram_counts = counts[1::2]
        slots = np.flatnonzero(counts)
        leave_one_out_gain = (
            trigram_counts
            @ np.log1p(scale * np.maximum(trigram_counts - 1, 0))
            / max(trigram_counts.sum(), 1)
        )
        return cls(
            name,
            script_counts / max(script_counts.sum(), 1) >= _MIN_SCRIPT_SHARE,
            slots.astype(np.int32),
            (np.log1p(scale * counts[slots]) / _OVERCOUNT_FACTOR).astype(np.float32),
            leave_one_out_gain / _OVERCOUNT_FACTOR,
        )


def fit_language_profiles(
    labelled_docs: DataFrame, texts_per_language: int = 5_000
) -> list[Language]:
    """Fit one profile per language from ``text`` and ``lang``, ignoring rows where either is null.

    Up to ``texts_per_language`` distinct texts per language are sampled by hash and used in full,
    so duplicates have no effect. The number of languages is unlimited: a profile takes at most a
    megabyte, and only a few kilobytes for a rare label. Profiles are sorted by distinct text count
    descending, then by name. Empty input returns an empty list.
    """
    training_df = labelled_docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    with staging_area(labelled_docs.sparkSession, "language-sample") as stage:
        sample_df = sample_texts(
            training_df.toDF("text", "group"), texts_per_language, stage
        )
        schema = "name string, texts long, slot int, count long"
        feature_counts = (
            map_chunks(sample_df, _count_features, schema)
            .groupBy("name", "texts", "slot")
            .agg(F.sum("count").alias("count"))
            .groupBy("name", "texts")
            .agg(collect_list(struct("slot", "count")).alias("seen"))
            .select("name", "texts", "seen.slot", "seen.count")
            .toArrow()
            .sort_by([("texts", "descending"), ("name", "ascending")])
        )
    return [
        Language.of(name.as_py(), slots.values.to_numpy(), counts.values.to_numpy())
        for name, _, slots, counts in zip(*feature_counts.columns, strict=True)
    ]


def identify_languages(
    docs: DataFrame, model: Sequence[Language], switch_penalty: float = 12.0
) -> DataFrame:
    """Identify each document's languages from its full ``text`` alone, without a shuffle.

    Adds these columns, replacing any of the same name:

    - ``lang_spans``: consecutive runs of whitespace-separated words, each with its language;
    - ``lang_pred``: the language whose spans contain the most letters, ties broken by model order;
    - ``score``: the fraction of all letters that are in those spans and in a script of that
      language, multiplied by the probability that the spans are in that language;
    - ``known_share``: the fraction of all letters that are in a script of any known language;
    - ``fit``: near 1 if those letters are as likely as expected for their span languages, however
      many there are, and near 0 if those languages never use such sequences.

    Returns one row per input row, so empty input gives empty output. Texts that are null, empty or
    have no letters get ``und``, zero scores and no spans, as do all texts if the model is empty. A
    text in an unknown script gets the model's first language and a score of 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs,
        [text_or_empty()],
        lambda texts: _label(broadcast_model.value, switch_penalty, texts),
        f"lang_pred string, score double, lang_spans array<{_SPAN_TYPE}>, {_FIT_SCHEMA}",
        CHUNK_BYTES * 8 // max(len(model), 8),
    )


def filter_identified_documents(
    docs: DataFrame,
    model: Sequence[Language],
    min_share: float = 0.5,
    min_fit: float = 0.7,
) -> DataFrame:
    """Return the rows whose text is in one or more known languages, with columns unchanged.

    A row must have ``known_share >= min_share`` and ``fit >= min_fit``. An empty model cannot
    identify any language, so in that case only texts without letters are dropped.
    """
    if not model:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    nested_df = docs.select("text", struct("*").alias("document"))
    meets_thresholds = (col("known_share") >= min_share) & (col("fit") >= min_fit)
    is_identified = (col("lang_pred") != UNDETERMINED) & meets_thresholds
    return (
        identify_languages(nested_df, model).filter(is_identified).select("document.*")
    )


def viterbi(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's label on the best path, given ``scores[label, word]`` and words per text.

    Decoding is vectorised across texts, one word per step. Texts are sorted longest first, so that
    those still active at any step form a contiguous slice.
    """
    longest_first = np.argsort(-word_counts, kind="stable")
    active_counts = np.searchsorted(
        -word_counts[longest_first], -np.arange(word_counts.max(initial=0))
    )
    text_starts = sizes_to_offsets(word_counts)[longest_first]
    step_order = text_starts[
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ] + sizes_to_parent_indices(active_counts)
    widths = active_counts.tolist()

    # Store each step's scores relative to its best label, which is where any switch comes from.
    relative_scores = scores.take(step_order, axis=1)
    prev_scores = np.zeros((len(scores), len(word_counts)), scores.dtype)
    start = 0
    for width in widths:
        step_scores = relative_scores[:, start : start + width]
        step_scores += np.maximum(prev_scores[:, :width], -switch_penalty)
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores, start = step_scores, start + width

    path = relative_scores.argmax(axis=0)
    keeps_label = relative_scores >= -switch_penalty
    positions = np.arange(len(path))
    for width, prev_width in pairwise(reversed(widths)):
        start -= width
        next_labels = path[start : start + width]
        step_slice = slice(start - prev_width, start - prev_width + width)
        np.copyto(
            path[step_slice],
            next_labels,
            where=keeps_label[next_labels, positions[step_slice]],
        )
    labels = np.empty_like(path)
    labels[step_order] = path
    return labels


def _label(
    model: Sequence[Language], switch_penalty: float, texts: pa.Array
) -> Columns:
    if not model:
        zeros = np.zeros(len(texts))
        return [UNDETERMINED] * len(texts), zeros, [[]] * len(texts), zeros, zeros
    has_letters = pc.match_substring_regex(texts, r"\pL")
    words = Words.of(pc.if_else(has_letters, texts, ""))
    forms = _WordForms(words.vocabulary)
    form_scores, trigram_gains, has_known_script = _score_forms(model, forms)
    scores = form_scores.take(words.codes, axis=1)
    labels = viterbi(scores, words.counts, switch_penalty)

    shape = (len(texts), len(model))
    sum_by_text = partial(np.bincount, minlength=len(texts))
    letter_counts = histograms(
        words.owners, labels, shape, (forms.sizes * has_known_script)[words.codes]
    )
    predictions = letter_counts.argmax(axis=1)
    shares = (
        letter_counts
        / np.maximum(sum_by_text(words.owners, forms.sizes[words.codes]), 1)[:, None]
    )
    matches_prediction = labels == predictions[words.owners]
    log_likelihoods = np.array(
        [sum_by_text(words.owners, row * matches_prediction) for row in scores], float
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    confidence = likelihoods[predictions, np.arange(len(texts))] / likelihoods.sum(
        axis=0
    )

    expected_gains = np.maximum([language.usual_gain for language in model], 1e-9)
    prior_gains = _FIT_PRIOR * expected_gains[predictions]
    observed_gains = sum_by_text(
        words.owners, (trigram_gains * has_known_script)[labels, words.codes]
    )
    fit = np.minimum(
        (observed_gains + prior_gains) / (letter_counts @ expected_gains + prior_gains),
        1,
    ) * letter_counts.any(axis=1)

    names = pa.array([language.name for language in model])
    span_starts, span_sizes = runs(labels, words.owners)
    spans = pa.StructArray.from_arrays(
        [
            span_starts - words.bounds[words.owners[span_starts]],
            span_sizes,
            names.take(labels[span_starts]),
        ],
        ["first_word", "n_words", "lang"],
    )
    return (
        pc.if_else(has_letters, names.take(predictions), UNDETERMINED),
        shares.max(axis=1) * confidence,
        pa.ListArray.from_arrays(
            np.searchsorted(span_starts, words.bounds).astype(np.int32), spans
        ),
        np.minimum(shares.sum(axis=1), 1),
        fit,
    )


class _WordForms:
    """Letter counts, scripts and features of distinct words, based on their lowercased letters."""

    def __init__(self, vocabulary: pa.Array):
        code_points, lengths = flatten_code_points(pc.utf8_lower(vocabulary))
        is_letter = character_kinds()[code_points] <= CharClass.CASELESS
        self._points = code_points[is_letter].astype(np.uint64)
        self.sizes = np.diff(sizes_to_offsets(is_letter)[sizes_to_offsets(lengths)])
        self.lettered = np.flatnonzero(self.sizes)
        self.starts = sizes_to_offsets(self.sizes)[self.lettered]
        self.scripts = _build_script_table()[self._points[self.starts]]

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hash slots for each letter, the trigram centred on it, and each word with letters.

        Odd slots are reserved for trigrams, so collisions with rare words cannot skew their counts.
        """
        prev_points = np.roll(self._points, 1)
        next_points = np.roll(self._points, -1)
        prev_points[self.starts] = next_points[self.starts - 1] = 1
        trigram_hashes = mix64(
            prev_points << np.uint64(42) | next_points << np.uint64(21) | self._points
        )
        word_hashes = mix64(np.add.reduceat(trigram_hashes, self.starts))
        hashes = (mix64(self._points), trigram_hashes, word_hashes)
        slots = [
            (values >> np.uint64(64 - _FEATURE_HASH_BITS)).view(np.int64)
            for values in hashes
        ]
        return slots[0] & ~1, slots[1] | 1, slots[2] & ~1


def _score_forms(
    model: Sequence[Language], forms: _WordForms
) -> tuple[np.ndarray, ...]:
    """Return word scores relative to the best language, trigram gains and a known-script mask."""
    letter_slots, trigram_slots, word_slots = forms.features()
    trigram_gains = np.zeros((len(model), len(forms.sizes)), np.float32)
    log_likelihoods = np.empty((len(model), len(forms.lettered)), np.float32)
    for lang_index, language in enumerate(model):
        weights = np.zeros(_NUM_FEATURES, np.float32)
        weights[language.slots] = language.gains
        gains = trigram_gains[lang_index, forms.lettered] = np.add.reduceat(
            weights[trigram_slots], forms.starts
        )
        log_likelihoods[lang_index] = (
            gains
            + np.add.reduceat(weights[letter_slots], forms.starts)
            + weights[word_slots]
        )
    is_candidate = np.array([language.scripts for language in model])[:, forms.scripts]
    has_candidate = is_candidate.any(axis=0)
    best_scores = log_likelihoods.max(
        axis=0, where=is_candidate | ~has_candidate, initial=-np.inf
    )
    # Clip scores so that one outlier, such as a name or a key, cannot outweigh the words around it.
    relative_scores = np.maximum(
        log_likelihoods - best_scores, -3 * np.sqrt(forms.sizes[forms.lettered])
    )

    scores = np.zeros((len(model), len(forms.sizes)), np.float32)
    scores[:, forms.lettered] = (
        np.where(is_candidate, relative_scores, _EXCLUDED_SCORE) * has_candidate
    )
    has_known_script = np.zeros(len(forms.sizes), bool)
    has_known_script[forms.lettered] = has_candidate
    return scores, trigram_gains, has_known_script


def _count_features(
    texts: pa.Array, languages: pa.Array, text_counts: pa.Array
) -> Iterator[Columns]:
    for language, text_count in set(
        zip(languages.to_pylist(), text_counts.to_pylist(), strict=True)
    ):
        words = Words.of(texts.filter(pc.equal(languages, language)))
        forms = _WordForms(words.vocabulary)
        word_freqs = np.bincount(words.codes, minlength=len(forms.sizes))[
            forms.lettered
        ]
        letter_freqs = np.repeat(word_freqs, forms.sizes[forms.lettered])
        letter_slots, trigram_slots, word_slots = forms.features()
        counts = _sum_feature_counts(
            [
                (letter_slots, letter_freqs),
                (trigram_slots, letter_freqs),
                (word_slots, word_freqs),
            ]
            + [(_NUM_FEATURES + forms.scripts.astype(np.intp), word_freqs)]
        )
        slots = np.flatnonzero(counts)
        yield [language] * len(slots), [text_count] * len(slots), slots, counts[
            slots
        ].astype(np.int64)


def _sum_feature_counts(
    slot_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    return sum(
        np.bincount(slots, counts, _NUM_FEATURES + _NUM_SCRIPTS)
        for slots, counts in slot_counts
    )


@cache
def _build_script_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, len(SCRIPT_RANGES), np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table
