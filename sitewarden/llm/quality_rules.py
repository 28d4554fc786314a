"""Quality rules that measure how far a document's distributions are from any known language.

Each language has two reference histograms: character classes and common words. Prose is close to
both; symbol-heavy text, all-caps text, tables and keyword lists are not. Distances are base-2
Jensen-Shannon distances, from 0 for equal histograms to 1 for disjoint ones.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, nullif, sort_array

from sitewarden.llm.arrays import histograms, sizes_to_parent_indices, runs
from sitewarden.llm.corpus import text_or_empty
from sitewarden.llm.tasks import Columns, add_columns, map_chunks
from sitewarden.llm.words import CharClass, Words, count_char_classes
from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import staging_area

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

_WHITE_SPACE = " \t\n\v\f\r"
_WORD_PUNCTUATION = ".,;:!?\"'()"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " reference_lang string, char_distance double, word_distance double, divergent boolean"
)


@dataclass(frozen=True)
class ReferenceDistribution:
    """A language's character class and common word distributions; the last word bin is "other"."""

    language: str
    kind_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds at which a document fails the quality rules.

    Histograms of small samples are unreliable, so each test requires a minimum length. Above it,
    the threshold is raised by ``noise_allowance`` times the expected sampling noise.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.2
    min_chars_to_compare: int = 100
    max_word_distance: float = 0.25
    min_words_to_compare: int = 50
    noise_allowance: float = 1.5


def fit_references(
    docs: DataFrame, min_word_share: float = 0.003
) -> list[ReferenceDistribution]:
    """Compute exact reference histograms for each non-null ``lang`` from the full ``text``.

    A word is common if it makes up at least ``min_word_share`` of its language's words. One pass
    selects at most ``2 / min_word_share`` candidates per language and a second counts them, so the
    long tail of the vocabulary is never shuffled. Any number of languages is supported. Languages
    with no words are skipped, and empty input returns an empty list.
    """
    labelled_docs = docs.select(
        col("text").cast("string"), col("lang").cast("string")
    ).dropna()
    candidates = _find_common_word_candidates(labelled_docs, min_word_share / 2)
    partial_counts = map_chunks(
        labelled_docs,
        partial(_compute_language_histograms, candidates),
        "lang string, bin int, count long",
    )
    counts = {
        lang: np.zeros(len(CharClass) + len(words) + 1)
        for lang, words in candidates.items()
    }
    for language, index, count in (
        partial_counts.groupBy("lang", "bin").sum("count").collect()
    ):
        counts[language][index] = count

    references = []
    for language, words in candidates.items():
        char_counts, word_counts = np.split(counts[language], [len(CharClass)])
        if word_counts.any():
            common = np.flatnonzero(
                word_counts[:-1] >= min_word_share * word_counts.sum()
            )
            shares = (
                np.append(
                    word_counts[common], word_counts.sum() - word_counts[common].sum()
                )
                / word_counts.sum()
            )
            common_words = [words[index] for index in common]
            references.append(
                ReferenceDistribution(
                    language, char_counts / char_counts.sum(), common_words, shares
                )
            )
    return references


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[ReferenceDistribution],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each full ``text``, without a shuffle.

    Adds these columns, replacing any of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words`` (words in 8-grams that repeat within the text);
    - ``base_failed``: too few words, or too many in repeated 8-grams;
    - ``reference_lang``, the nearest reference, with ``char_distance`` and ``word_distance`` to it,
      and ``divergent`` if either exceeds its threshold;
    - ``kept``: neither ``base_failed`` nor ``divergent``.

    Returns one row per input row and ignores the ``lang`` column. Ties go to the first reference.
    A null or empty text has no words and fails. If there are no words or no references, the
    reference and distances are null and ``divergent`` is false. Empty input returns no rows.
    """
    broadcast_refs = docs.sparkSession.sparkContext.broadcast(list(references))

    def compute_metrics(texts: pa.Array) -> Columns:
        words = Words.of(texts)
        return *_compute_base_counts(texts, words), *_compute_divergence(
            texts, words, broadcast_refs.value, thresholds
        )

    failed = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * col("n_words")
    )
    return add_columns(
        docs, [text_or_empty()], compute_metrics, _METRICS_SCHEMA
    ).withColumns({"base_failed": failed, "kept": ~failed & ~col("divergent")})


def jensen_shannon_divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the divergence (squared distance) of each row of counts from a reference distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.clip(divergence, 0, 1)


def count_repeated_words(words: Words, ngram_size: int = REPEAT_WINDOW) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, ngram_counts = words.window_repeats(ngram_size)
    starts = np.sort(starts[ngram_counts > 1])
    newly_covered = np.minimum(np.diff(starts, append=len(words.codes)), ngram_size)
    return np.bincount(words.owners[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )


def _compute_base_counts(texts: pa.Array, words: Words) -> Columns:
    lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return (
        words.counts,
        np.bincount(words.owners, lengths, len(texts)).astype(np.int64),
        pc.count_substring_regex(texts, SYMBOL_PATTERN),
        _count_duplicate_lines(texts),
        count_repeated_words(words),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    non_blank = pc.binary_length(pc.ascii_trim(lines, _WHITE_SPACE)).to_numpy() > 0
    codes = lines.dictionary_encode().indices.to_numpy()
    keys = np.sort(
        (
            sizes_to_parent_indices(lines_by_text.value_lengths().to_numpy()) << 32
            | codes
        )[non_blank]
    )
    starts, counts = runs(keys)
    return np.bincount(keys[starts] >> 32, counts - 1, len(texts)).astype(np.int64)


def _compute_divergence(
    texts: pa.Array,
    words: Words,
    references: Sequence[ReferenceDistribution],
    thresholds: QualityThresholds,
) -> Columns:
    if not references:
        return *[pa.nulls(len(texts))] * 3, np.zeros(len(texts), bool)
    char_counts = count_char_classes(texts)
    normalized_vocab = _normalize_vocabulary(words)
    char_jsd = np.array(
        [jensen_shannon_divergence(char_counts, ref.kind_shares) for ref in references]
    )
    word_jsd = np.array(
        [
            jensen_shannon_divergence(
                _count_listed_words(words, normalized_vocab, ref.words), ref.word_shares
            )
            for ref in references
        ]
    )
    nearest = (char_jsd + word_jsd).argmin(axis=0)
    char_jsd, word_jsd = (
        values[nearest, np.arange(len(texts))] for values in (char_jsd, word_jsd)
    )

    # A sample of size n over k bins has an expected divergence of (k - 1) / (8 n ln 2) from its source.
    # Characters are sampled a word at a time, so n is the word count for both histograms.
    noise = thresholds.noise_allowance / (8 * np.log(2) * np.maximum(words.counts, 1))
    num_word_bins = np.array([len(ref.word_shares) for ref in references])[nearest]
    chars_diverge = (
        char_jsd > thresholds.max_char_distance**2 + (len(CharClass) - 1) * noise
    )
    words_diverge = (
        word_jsd > thresholds.max_word_distance**2 + (num_word_bins - 1) * noise
    )
    chars_diverge &= char_counts.sum(axis=1) >= thresholds.min_chars_to_compare
    words_diverge &= words.counts >= thresholds.min_words_to_compare

    has_no_words = words.counts == 0
    return (
        pa.array([ref.language for ref in references]).take(
            pa.array(nearest, mask=has_no_words)
        ),
        pa.array(np.sqrt(char_jsd), mask=has_no_words),
        pa.array(np.sqrt(word_jsd), mask=has_no_words),
        (chars_diverge | words_diverge) & ~has_no_words,
    )


def _normalize_vocabulary(words: Words) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words.vocabulary, _WORD_PUNCTUATION))


def _count_listed_words(
    words: Words, normalized_vocab: pa.Array, word_list: list[str]
) -> np.ndarray:
    """Count each word in ``word_list`` per text, with a final bin for all other words."""
    bins = (
        pc.index_in(normalized_vocab, pa.array(word_list, normalized_vocab.type))
        .fill_null(len(word_list))
        .to_numpy()
    )
    return histograms(
        words.owners, bins[words.codes], (len(words.counts), len(word_list) + 1)
    )


def _find_common_word_candidates(
    labelled_docs: DataFrame, share: float
) -> dict[str, list[str]]:
    """Return at most ``1 / share`` heavy-hitter candidates per language.

    Every word with a relative frequency of at least ``2 * share`` is included. Chunks where it is
    below ``share`` contribute less than ``share`` of the language total, so the counts from the
    other chunks must make up the rest.
    """
    with staging_area(labelled_docs.sparkSession, "common-words") as stage:
        partial_counts = map_chunks(
            labelled_docs,
            partial(_find_frequent_words, share),
            "lang string, word string, count long",
        )
        counts = stage(
            partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        totals = counts.filter(col("word").isNull()).select(
            "lang", col("count").alias("total")
        )
        candidates = lookup_join(counts, totals, "lang").filter(
            col("count") >= share * col("total")
        )
        words = sort_array(collect_list(nullif("word", lit(""))))
        return dict(sorted(candidates.groupBy("lang").agg(words).collect()))


def _find_frequent_words(
    share: float, texts: pa.Array, languages: pa.Array
) -> Iterator[Columns]:
    """Yield counts of the words that make up at least ``share`` of their language in a chunk.

    An extra row with a null word holds each language's total word count.
    """
    for language, language_texts in _group_by_language(texts, languages):
        words = Words.of(language_texts)
        normalized_vocab = _normalize_vocabulary(words).dictionary_encode()
        counts = np.bincount(normalized_vocab.indices.to_numpy()[words.codes])
        frequent = np.flatnonzero(counts >= share * len(words.codes))
        terms = [*normalized_vocab.dictionary.take(frequent).to_pylist(), None]
        yield [language] * len(terms), terms, np.append(
            counts[frequent], len(words.codes)
        )


def _compute_language_histograms(
    candidates: Mapping[str, list[str]], texts: pa.Array, languages: pa.Array
) -> Iterator[Columns]:
    for language, language_texts in _group_by_language(texts, languages):
        words = Words.of(language_texts)
        word_counts = _count_listed_words(
            words, _normalize_vocabulary(words), candidates[language]
        )
        counts = np.concatenate(
            [count_char_classes(language_texts).sum(axis=0), word_counts.sum(axis=0)]
        )
        yield [language] * len(counts), np.arange(len(counts)), counts


def _group_by_language(
    texts: pa.Array, languages: pa.Array
) -> Iterator[tuple[str, pa.Array]]:
    for language in pc.unique(languages).to_pylist():
        yield language, texts.filter(pc.equal(languages, language))
