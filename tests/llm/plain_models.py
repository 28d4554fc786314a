"""Full reference implementations of the filters, processing one text and one word at a time."""

import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from urllib.parse import unquote

import numpy as np
import xxhash

from sitewarden.llm.language_id import SCRIPT_RANGES
from sitewarden.llm.quality_classifier import LABELLING_FUNCTIONS
from tests.llm.brute_force import compute_base_counts, split_words

LOWER, UPPER, CASELESS, DIGIT, SPACE, PUNCTUATION, SYMBOL, OTHER = range(8)


def mix(value):
    multiplier = 0x9E3779B97F4A7C15
    value = value * multiplier % 2**64
    return (value ^ value >> 32) * multiplier % 2**64


def kind_of(character):
    category = unicodedata.category(character)
    if character in "\t\n\v\f\r":
        return SPACE
    if character in "#%&*/@\\_{}":
        return SYMBOL
    by_case = {"Ll": LOWER, "Lu": UPPER, "Lt": UPPER}
    by_prefix = dict(
        L=CASELESS, M=CASELESS, N=DIGIT, Z=SPACE, P=PUNCTUATION, S=SYMBOL, C=OTHER
    )
    return by_case.get(category, by_prefix[category[0]])


def classify_url(url, rules, vocabulary):
    """Return a URL's host, path, matched rule, verdict, strict hits, soft hits and soft weight."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = [
        "".join(run) for _, run in groupby(unquote(url or "").lower(), str.isalpha)
    ]
    strict_hits = sum(word in vocabulary.strict for word in words)
    weights = [vocabulary.soft.get(word, 0) for word in set(words)]
    soft_hits = sum(weight > 0 for weight in weights)
    verdict = (
        "block" if strict_hits or (soft_hits >= 2 and sum(weights) >= 3) else "allow"
    )
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    longest_match = max(
        matching_rules, key=lambda match: len(match[0]), default=(None, verdict)
    )
    return host, path, *longest_match, strict_hits, soft_hits, sum(weights)


def letters_of(word):
    return [
        ord(character) for character in word.lower() if kind_of(character) <= CASELESS
    ]


def detect_script(letters):
    blocks = [
        (name, *block) for name, ranges in SCRIPT_RANGES.items() for block in ranges
    ]
    return next(
        (name for name, first, last in blocks if first <= letters[0] <= last), "other"
    )


def extract_word_features(letters):
    """Return two lists of hash buckets: trigram features, then unigram and whole-word features."""
    windows = zip([1, *letters], letters, [*letters[1:], 1], strict=False)
    trigrams = [
        mix(left << 42 | right << 21 | letter) for left, letter, right in windows
    ]
    other_hashes = [*map(mix, letters), mix(sum(trigrams))]
    return [value >> 47 | 1 for value in trigrams], [
        value >> 47 & ~1 for value in other_hashes
    ]


class ReferenceLanguageModel:
    def __init__(self, name, texts):
        self.name = name
        self.counts = Counter()
        scripts = Counter()
        for letters in filter(None, map(letters_of, split_words(" ".join(texts)))):
            self.counts.update(sum(extract_word_features(letters), []))
            scripts[detect_script(letters)] += 1
        self.scripts = {
            script
            for script, count in scripts.items()
            if count >= scripts.total() / 100
        }
        self.total = self.counts.total()
        trigram_counts = [count for bucket, count in self.counts.items() if bucket % 2]
        self.usual = sum(n * self._gain(n - 1) for n in trigram_counts) / sum(
            trigram_counts
        )

    def gain(self, buckets):
        return sum(self._gain(self.counts[bucket]) for bucket in buckets)

    def _gain(self, count):
        unseen_prob = 0.02 / 2**17
        return math.log((0.98 * count / self.total + unseen_prob) / unseen_prob) / 3


def train_language_models(labelled_texts):
    texts = defaultdict(set)
    for text, language in labelled_texts:
        if None not in (text, language):
            texts[language].add(text)
    languages_by_size = sorted(texts, key=lambda name: (-len(texts[name]), name))
    return [ReferenceLanguageModel(name, texts[name]) for name in languages_by_size]


def score_word(models, letters):
    candidates = [
        model for model in models if letters and detect_script(letters) in model.scripts
    ]
    gains = {
        model: model.gain(sum(extract_word_features(letters), []))
        for model in candidates
    }
    return [
        (
            max(gains[model] - max(gains.values()), -3 * len(letters) ** 0.5)
            if model in candidates
            else -1e4 * bool(candidates)
        )
        for model in models
    ]


def identify_language(models, text, penalty=12):
    """Return the language, confidence score, spans, known-script fraction and model fit.

    The text must contain at least one letter.
    """
    words = list(map(letters_of, split_words(text)))
    scores = [score_word(models, letters) for letters in words]
    trellis = [[0] * len(models)]
    for word_scores in scores:
        totals = [
            max(a, -penalty) + b for a, b in zip(trellis[-1], word_scores, strict=True)
        ]
        trellis.append([total - max(totals) for total in totals])
    path = []
    for column in reversed(trellis[1:]):
        path.insert(
            0, path[0] if path and column[path[0]] >= -penalty else column.index(0)
        )

    known = [
        (models[label], letters)
        for label, letters in zip(path, words, strict=True)
        if letters and any(detect_script(letters) in model.scripts for model in models)
    ]
    letter_counts = [
        sum(len(letters) for m, letters in known if m is model) for model in models
    ]
    best = letter_counts.index(max(letter_counts))
    total = sum(map(len, words))
    logits = np.sum(
        [s for s, label in zip(scores, path, strict=True) if label == best], axis=0
    )
    confidence = 1 / np.exp(logits - logits[best]).sum()
    smoothing = 20 * models[best].usual
    observed = (
        sum(m.gain(extract_word_features(letters)[0]) for m, letters in known)
        + smoothing
    )
    expected = sum(m.usual * len(letters) for m, letters in known) + smoothing
    runs = [list(run) for _, run in groupby(range(len(path)), path.__getitem__)]
    spans = [(run[0], len(run), models[path[run[0]]].name) for run in runs]
    fit_metrics = sum(letter_counts) / total, min(observed / expected, 1.0) * bool(
        known
    )
    return (
        models[best].name,
        letter_counts[best] / total * confidence,
        spans,
        *fit_metrics,
    )


def js_divergence(first, second):
    """Return the Jensen-Shannon divergence of two counters, in bits."""
    total = 0
    for key in first | second:
        probs = first[key] / first.total(), second[key] / second.total()
        total += (
            sum(prob * math.log2(2 * prob / sum(probs)) for prob in probs if prob) / 2
        )
    return total


def normalize_words(text):
    return [word.strip(".,;:!?\"'()").lower() for word in split_words(text)]


def build_language_profiles(labelled_texts):
    """Return character class and word counts per language, with rare words in a single bin."""
    profiles = {}
    for language in sorted({language for _, language in labelled_texts if language}):
        texts = [text for text, label in labelled_texts if text and label == language]
        counts = Counter(normalize_words(" ".join(texts)))
        common = {
            word for word, n in counts.items() if word and n >= 0.003 * counts.total()
        }
        word_bins = Counter(
            word if word in common else None for word in counts.elements()
        )
        profiles[language] = Counter(map(kind_of, "".join(texts))), word_bins
    return profiles


def classify_quality(profiles, text):
    """Return the nearest language, the character and word distances to it, and a keep flag.

    The text must contain at least one word.
    """
    candidates = []
    for language, (class_counts, word_bins) in profiles.items():
        doc_bins = Counter(
            word if word in word_bins else None for word in normalize_words(text)
        )
        char_jsd = js_divergence(Counter(map(kind_of, text)), class_counts)
        word_jsd = js_divergence(doc_bins, word_bins)
        candidates.append(
            (char_jsd + word_jsd, language, char_jsd, word_jsd, len(word_bins) - 1)
        )
    _, language, char_jsd, word_jsd, vocab_size = min(candidates)
    n_words, *_, failed = compute_base_counts(text)
    noise = 1.5 / (8 * math.log(2) * n_words)
    char_outlier = len(text) >= 100 and char_jsd > 0.2**2 + 7 * noise
    word_outlier = n_words >= 50 and word_jsd > 0.25**2 + vocab_size * noise
    return (
        language,
        char_jsd**0.5,
        word_jsd**0.5,
        not (failed or char_outlier or word_outlier),
    )


def votes_on(text):
    """Return each labelling function's vote: 1 (good), 0 (bad) or None (abstain)."""
    words = split_words(text)
    class_counts = Counter(map(kind_of, text))
    shapes = [Counter(map(kind_of, word)) for word in words]
    letter_counts = [shape[LOWER] + shape[UPPER] + shape[CASELESS] for shape in shapes]
    is_plain_word = [
        n_letters
        and shape[PUNCTUATION] <= 1
        and n_letters + shape[PUNCTUATION] == shape.total()
        for n_letters, shape in zip(letter_counts, shapes, strict=True)
    ]
    n_words = len(words)
    n_visible = len(text) - class_counts[SPACE]
    n_lower = class_counts[LOWER] + class_counts[CASELESS]
    metrics = {
        "symbol_share": (class_counts[SYMBOL], n_visible, 10),
        "capital_share": (class_counts[UPPER], n_lower + class_counts[UPPER], 10),
        "small_letter_share": (n_lower, n_visible, 400),
        "plain_word_share": (sum(is_plain_word), n_words, 8),
        "repeated_word_share": (compute_base_counts(text)[4], n_words, 16),
        "echoed_word_share": (sum(a == b for a, b in pairwise(words)), n_words, 8),
        "top_word_share": (max(Counter(words).values(), default=0), n_words, 16),
        "word_variety": (
            math.log1p(len(set(words))),
            math.log1p(n_words),
            math.log1p(16),
        ),
        "punctuated_word_share": (
            sum(PUNCTUATION in shape for shape in shapes),
            n_words,
            60,
        ),
    }
    votes = []
    for name, (good, bad) in LABELLING_FUNCTIONS.items():
        count, total, min_total = metrics[name]
        scaled = (count / total - bad) / (good - bad) if total >= min_total else 0.5
        votes.append(1 if scaled >= 1 else 0 if scaled <= 0 else None)
    return votes


def estimate_posteriors(label_matrix):
    """Estimate each text's probability of being good by expectation-maximisation over its votes."""
    posteriors = [1 - min(votes.count(0) / 2, 1) for votes in label_matrix]
    for _ in range(100):
        vote_counts = [[[2.0, 1.0], [0.2, 4.0]] for _ in LABELLING_FUNCTIONS]
        for votes, posterior in zip(label_matrix, posteriors, strict=True):
            for (bad_counts, good_counts), vote in zip(vote_counts, votes, strict=True):
                if vote is not None:
                    bad_counts[vote] += 1 - posterior
                    good_counts[vote] += posterior
        prior_odds = (sum(posteriors) + 1) / (len(posteriors) - sum(posteriors) + 1)
        ratios = [
            {v: g[v] / sum(g) / (b[v] / sum(b)) for v in (0, 1)} for b, g in vote_counts
        ]
        odds = [
            prior_odds
            * math.prod(ratio.get(v, 1) for ratio, v in zip(ratios, votes, strict=True))
            for votes in label_matrix
        ]
        posteriors = [value / (1 + value) for value in odds]
    return posteriors


def text_features(text):
    words = split_words(text)
    hashes = [0] * 16 + [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
    for prev_word, word in pairwise([None, *words]):
        char_classes = list(map(kind_of, word))
        shape = sum(1 << char_class for char_class in set(char_classes))
        for char_class in (char_classes[0], char_classes[-2:][0], char_classes[-1]):
            shape = shape * 8 + char_class
        hashes.append(mix(2 * shape + (word == prev_word)))
    trigrams = Counter(zip(words, words[1:], words[2:], strict=False))
    hashes += [
        mix(min(int(math.log2(trigrams[trigram])), 4))
        for trigram in trigrams.elements()
    ]
    bucket_counts = Counter(value >> 46 for value in hashes)
    return {
        bucket: math.sqrt(count / (len(words) + 16))
        for bucket, count in bucket_counts.items()
    }


def compute_quality_scores(texts):
    """Score each text with a logistic regression model trained on all distinct texts."""
    targets = dict(
        zip(texts, estimate_posteriors(list(map(votes_on, texts))), strict=True)
    )
    features = list(map(text_features, targets))
    buckets = sorted(set().union(*features))
    matrix = np.array(
        [[vector.get(bucket, 0) for bucket in buckets] for vector in features]
    )
    weights = lookahead = np.zeros(len(buckets))
    for step in range(120):
        errors = 1 / (1 + np.exp(-matrix @ lookahead)) - list(targets.values())
        updated = lookahead - 4 / 3 * errors @ matrix / len(targets)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    scores = dict(zip(targets, 1 / (1 + np.exp(-matrix @ weights)), strict=True))
    return [float(scores[text] * bool(split_words(text))) for text in texts]
