"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
each function's confusion matrix from their agreement alone (Dawid and Skene, 1979). The resulting
posteriors are soft labels for a linear classifier on hashed features, which also scores the
documents on which the labelling functions abstain or disagree.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

from sitewarden.llm.arrays import sizes_to_offsets, runs, mix64
from sitewarden.llm.corpus import sample_texts, text_or_empty
from sitewarden.llm.quality_rules import count_repeated_words
from sitewarden.llm.tasks import Columns, add_columns, map_chunks, map_groups
from sitewarden.llm.words import (
    CharClass,
    Words,
    character_kinds,
    flatten_code_points,
    count_char_classes,
)
from sitewarden.workspace import materialize_measuring, staging_area

BAD, GOOD, ABSTAIN = 0, 1, 2


class LabellingFunction(NamedTuple):
    """Votes GOOD at or beyond ``good``, BAD at or beyond ``bad``, and abstains in between."""

    good: float
    bad: float

    def vote(self, values: np.ndarray) -> np.ndarray:
        scaled = (values - self.bad) / (self.good - self.bad)
        return np.select([scaled >= 1, scaled <= 0], [GOOD, BAD], ABSTAIN)


# One labelling function per metric returned by `_compute_metrics`.
LABELLING_FUNCTIONS = {
    "symbol_share": LabellingFunction(good=0.02, bad=0.08),
    "capital_share": LabellingFunction(good=0.15, bad=0.5),
    "small_letter_share": LabellingFunction(good=0.88, bad=0.8),
    "plain_word_share": LabellingFunction(good=0.85, bad=0.65),
    "repeated_word_share": LabellingFunction(good=0.2, bad=0.6),
    "echoed_word_share": LabellingFunction(good=0.1, bad=0.35),
    "top_word_share": LabellingFunction(good=0.2, bad=0.35),
    "word_variety": LabellingFunction(good=0.75, bad=0.6),
    "punctuated_word_share": LabellingFunction(good=0.05, bad=0.02),
}

_FEATURE_HASH_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
_SHARD_BYTES = 1 << 22
_FILLER_WORDS = 16


@dataclass(frozen=True)
class LabelModel:
    """The prior of the good class and the vote probabilities ``votes[is_good, function, vote]``.

    Abstentions are treated as uninformative.
    """

    prior: float
    votes: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, iterations: int = 100
    ) -> "LabelModel":
        """Fit by expectation-maximisation over distinct vote patterns, weighted by ``counts``."""
        one_hot_votes = np.eye(3, 2)[patterns]
        # Pseudocounts favouring correct votes prevent label switching and decide when data is absent.
        pseudocounts = np.array([[2.0, 1.0], [0.2, 4.0]])[:, None, :]
        prob_good = 1 - np.clip((patterns == BAD).sum(axis=1) / 2, 0, 1)
        for _ in range(iterations):
            class_counts = np.array([1 - prob_good, prob_good]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", class_counts, one_hot_votes) + pseudocounts
            )
            prior = (class_counts[1].sum() + 1) / (counts.sum() + 2)
            model = cls(prior, vote_counts / vote_counts.sum(axis=2, keepdims=True))
            prob_good = model.posterior(patterns)
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, given each vote pattern."""
        log_likelihood_ratios = (
            np.log(self.votes[1] / self.votes[0]) * np.eye(3, 2)[patterns]
        )
        return _sigmoid(
            log_likelihood_ratios.sum(axis=(1, 2))
            + np.log(self.prior / (1 - self.prior))
        )

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint_bad = (1 - self.prior) * self.votes[0]
        joint_good = self.prior * self.votes[1]
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        return correct / (correct + joint_bad[:, GOOD] + joint_good[:, BAD])


@dataclass(frozen=True)
class QualityModel:
    """The label model and the weights of the classifier trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(docs: DataFrame, sample_size: int = 20_000) -> QualityModel:
    """Fit a quality model on the ``text`` of a corpus, most of which should be ordinary prose.

    The label model uses the votes on all rows. Only distinct vote patterns are collected, at most
    ``3 ** len(LABELLING_FUNCTIONS)``. The classifier is trained on up to ``sample_size`` distinct
    texts, sampled by hash and not truncated: each shard is fitted separately and the weights are
    averaged. The result does not depend on partitioning, and duplicate texts do not affect the
    sample. Empty input gives all-zero weights.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = map_chunks(
        texts, _count_vote_patterns, "votes array<int>, count long"
    )
    pattern_counts = sorted(partial_counts.groupBy("votes").sum("count").collect())
    patterns = np.array([votes for votes, _ in pattern_counts], int).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    label_model = LabelModel.fit(patterns, counts)

    with staging_area(docs.sparkSession, "quality-sample") as stage:
        sample = sample_texts(texts.withColumn("group", lit(0)), sample_size, stage)
        sample, total_bytes = materialize_measuring(
            sample, F.sum(octet_length("text")), keep=stage
        )
        num_shards = (total_bytes or 0) // _SHARD_BYTES + 1
        shard = pmod(F.hash("text"), lit(num_shards))
        sharded = sample.withColumn("shard", shard).repartitionById(num_shards, "shard")
        shard_weights = map_groups(
            sharded,
            "shard",
            partial(_fit_shard, label_model),
            "slot int, weight double",
        )
        weight_sums = shard_weights.groupBy("slot").sum("weight").toArrow()
    weights = np.zeros(_NUM_FEATURES, np.float32)
    weights[weight_sums[0].to_numpy()] = weight_sums[1].to_numpy() / num_shards
    return QualityModel(label_model, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each full ``text``, adding ``quality_score`` (0 to 1) and ``kept`` (>= ``threshold``).

    Existing columns with those names are replaced. Returns one row per input row without a shuffle,
    and equal texts get equal scores. A text that is null or has no words scores 0. Empty input
    returns no rows.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> Columns:
        words = Words.of(texts)
        rows, cols, values = _extract_features(words)
        margins = np.bincount(rows, broadcast_weights.value[cols] * values, len(texts))
        return [_sigmoid(margins) * (words.counts > 0)]

    scored = add_columns(docs, [text_or_empty()], score_batch, "quality_score double")
    return scored.withColumn("kept", col("quality_score") >= threshold)


def _count_vote_patterns(texts: pa.Array) -> Iterator[Columns]:
    patterns, counts = np.unique(
        _build_label_matrix(texts, Words.of(texts)), axis=0, return_counts=True
    )
    yield patterns.tolist(), counts


def _build_label_matrix(texts: pa.Array, words: Words) -> np.ndarray:
    metrics = _compute_metrics(texts, words)
    return np.column_stack(
        [rule.vote(metrics[name]) for name, rule in LABELLING_FUNCTIONS.items()]
    )


def _compute_metrics(texts: pa.Array, words: Words) -> Mapping[str, np.ndarray]:
    """Compute the labelling functions' input metrics, with NaN where a text is too short."""

    def safe_ratio(
        numerator: np.ndarray, denominator: np.ndarray, min_denominator: float
    ) -> np.ndarray:
        return numerator / np.where(denominator >= min_denominator, denominator, np.nan)

    def word_ratio(mask: np.ndarray, min_words: int) -> np.ndarray:
        return safe_ratio(
            np.bincount(words.owners, mask[words.codes], len(texts)),
            num_words,
            min_words,
        )

    num_words = words.counts
    char_counts = count_char_classes(texts)
    vocab_char_counts = count_char_classes(words.vocabulary)
    num_non_space = char_counts.sum(axis=1) - char_counts[:, CharClass.SPACE]
    num_lower = char_counts[:, CharClass.LOWER] + char_counts[:, CharClass.CASELESS]
    num_letters = vocab_char_counts[:, : CharClass.DIGIT].sum(axis=1)
    num_punct = vocab_char_counts[:, CharClass.PUNCTUATION]
    is_plain = (
        (num_letters > 0)
        & (num_punct <= 1)
        & (num_letters + num_punct == vocab_char_counts.sum(axis=1))
    )

    keys = np.sort(words.owners << 32 | words.codes)
    starts, term_freqs = runs(keys)
    num_distinct = np.bincount(keys[starts] >> 32, minlength=len(texts))
    max_freq = np.zeros(len(texts), int)
    np.maximum.at(max_freq, keys[starts] >> 32, term_freqs)
    return {
        "symbol_share": safe_ratio(char_counts[:, CharClass.SYMBOL], num_non_space, 10),
        "capital_share": safe_ratio(
            char_counts[:, CharClass.UPPER],
            num_lower + char_counts[:, CharClass.UPPER],
            10,
        ),
        "small_letter_share": safe_ratio(num_lower, num_non_space, 400),
        "plain_word_share": word_ratio(is_plain, 8),
        "repeated_word_share": safe_ratio(count_repeated_words(words), num_words, 16),
        "echoed_word_share": safe_ratio(
            np.bincount(words.owners, _flag_consecutive_repeats(words), len(texts)),
            num_words,
            8,
        ),
        "top_word_share": safe_ratio(max_freq, num_words, 16),
        "word_variety": safe_ratio(
            np.log1p(num_distinct), np.log1p(num_words), np.log1p(16)
        ),
        "punctuated_word_share": word_ratio(num_punct > 0, 60),
    }


def _flag_consecutive_repeats(words: Words) -> np.ndarray:
    """Flag each word that equals the previous word in the same text."""
    return (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse matrix of texts by hashed features in COO format (rows, columns, values).

    The feature families are words, word shapes (character classes plus a consecutive-repeat flag)
    and word trigram repeat counts. Each value is the square root of the feature count divided by
    the word count. Every text is padded with filler words at feature index 0, which smooths the
    scores of very short texts.
    """
    code_points, lengths = flatten_code_points(words.vocabulary)
    char_classes = character_kinds()[code_points]
    offsets = sizes_to_offsets(lengths)
    class_masks = np.bitwise_or.reduceat(np.uint8(1) << char_classes, offsets[:-1])
    shapes = class_masks.astype(np.uint64)
    for positions in (
        offsets[:-1],
        np.maximum(offsets[1:] - 2, offsets[:-1]),
        offsets[1:] - 1,
    ):
        shapes = shapes * np.uint64(len(CharClass)) + char_classes[positions]
    trigram_starts, trigram_counts = words.window_repeats(3)

    families = [
        (words.owners, words.hashes),
        (
            words.owners,
            mix64(2 * shapes[words.codes] + _flag_consecutive_repeats(words)),
        ),
        (
            words.owners[trigram_starts],
            mix64(np.minimum(np.log2(trigram_counts), 4).astype(np.uint64)),
        ),
    ]
    filler_rows = np.repeat(np.arange(len(words.counts)), _FILLER_WORDS)
    families.append((filler_rows, np.zeros(len(filler_rows), np.uint64)))
    keys = np.concatenate(
        [
            rows << _FEATURE_HASH_BITS
            | (hashes >> np.uint64(64 - _FEATURE_HASH_BITS)).view(np.int64)
            for rows, hashes in families
        ]
    )
    keys.sort()
    run_starts, counts = runs(keys)
    rows, cols = np.divmod(keys[run_starts], _NUM_FEATURES)
    return rows, cols, np.sqrt(counts / (words.counts[rows] + _FILLER_WORDS))


def _fit_shard(labels: LabelModel, shard: pa.Table, steps: int = 120) -> Columns:
    """Fit logistic regression on soft labels by accelerated gradient descent with early stopping."""
    texts = shard["text"].combine_chunks().sort()
    words = Words.of(texts)
    targets = labels.posterior(_build_label_matrix(texts, words))
    rows, cols, values = _extract_features(words)
    # Each of the three feature families has an L2 norm of at most 1, so the curvature is below 3/4.
    learning_rate = 4 / 3 / len(texts)
    weights = lookahead = np.zeros(_NUM_FEATURES)
    for step in range(steps):
        errors = (
            _sigmoid(np.bincount(rows, lookahead[cols] * values, len(texts))) - targets
        )
        updated = lookahead - learning_rate * np.bincount(
            cols, errors[rows] * values, _NUM_FEATURES
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    nonzero_indices = np.flatnonzero(weights)
    return nonzero_indices, weights[nonzero_indices]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
