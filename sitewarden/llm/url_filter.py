"""Allow or block pages by URL, using explicit rules first and then a weighted vocabulary."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    struct,
    translate,
    when,
)

from sitewarden.llm.tasks import Columns, add_columns

# A starter vocabulary; load a maintained one with `Vocabulary.from_table`.
# Terms that are enough on their own to flag a URL as adult, gambling, drug or piracy spam.
STRICT_TERMS = tuple(
    "camgirl camgirls hentai porn porno xxx casino casinos sportsbook cialis levitra viagra"
    " keygen nulled warez".split()
)
# Terms that also have legitimate uses, by weight: 2 if they suggest such spam, 1 if they co-occur
# with it, and negative if they suggest an informational page on the topic instead.
SOFT_TERMS = {
    term: weight
    for weight, terms in {
        2: "erotic escort escorts fetish hookup naked nude nudes sex sexy baccarat bet bets betting"
        " blackjack gambling jackpot poker roulette slots spins pills steroids tramadol xanax"
        " cracked torrents payday replica",
        1: "adult cams dating girls hot webcam bonus deposit odds win buy cheap discount pharmacy"
        " free instant loans rolex unlimited",
        -2: "addiction clinic education health history law museum policy prevention research",
    }.items()
    for term in terms.split()
}


class UrlRule(NamedTuple):
    """A verdict for one host and its subdomains, on paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase terms and the thresholds for blocking a URL.

    A URL is blocked if it contains any strict term, or if it has at least ``min_soft_terms``
    distinct positive-weight soft terms and a total soft weight of at least ``min_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, int] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: int = 3

    @classmethod
    def from_table(
        cls, terms_df: DataFrame, max_terms: int = 1_000_000, **thresholds
    ) -> "Vocabulary":
        """Build a vocabulary from ``term`` and ``weight`` columns. A null weight means strict.

        Null and empty terms are ignored. For duplicate terms, a strict row takes precedence, then
        the highest weight. Every task holds the vocabulary in memory, so more than ``max_terms``
        terms raises ``ValueError``.
        """
        weight = col("weight").cast("int")
        strictest_weight = when(bool_and(weight.isNotNull()), F.max(weight))
        deduped_df = (
            terms_df.filter(col("term") != "")
            .groupBy(lower("term"))
            .agg(strictest_weight)
        )
        weights = dict(deduped_df.take(max_terms + 1))
        if len(weights) > max_terms:
            raise ValueError(f"the vocabulary has more than {max_terms} terms")
        soft_terms = {
            term: weight for term, weight in weights.items() if weight is not None
        }
        return cls(sorted(weights.keys() - soft_terms.keys()), soft_terms, **thresholds)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        return automaton

    def hits(self, url: str | None) -> tuple[int, int, int, list[str]]:
        """Match a URL against the vocabulary.

        Returns the number of strict hits, the number of distinct positive-weight soft terms, the
        total weight of all distinct soft terms, and the sorted list of matched terms.
        """
        padded_url = f" {unquote(url or '').lower()} "
        candidates = self._automaton.iter(padded_url) if len(self._automaton) else ()
        matches = [
            (term, weight)
            for end, (term, weight) in candidates
            if not padded_url[end - len(term)].isalpha()
            and not padded_url[end + 1].isalpha()
        ]
        weights = [weight for weight in dict(matches).values() if weight is not None]
        strict_hits = sum(weight is None for _, weight in matches)
        return (
            strict_hits,
            sum(w > 0 for w in weights),
            sum(weights),
            sorted(dict(matches)),
        )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked, in one pass and without a shuffle.

    A single Aho-Corasick automaton finds all terms in the percent-decoded, lowercased URL. A match
    counts only if it has no adjacent letter, so ``sex`` does not match ``essex``. The longest
    matching rule overrides the vocabulary, with ties going to the first listed. Rules are inlined
    in the query plan, so they suit hundreds of exceptions, not blocklists with millions of entries.

    Adds ``host``, ``path``, ``strict_hits``, ``soft_hits``, ``soft_weight``, ``terms``, ``rule``
    and ``verdict`` (``allow`` or ``block``), replacing existing columns with those names. Returns
    one row per input row, including duplicates. A null URL, or one without ``://``, has an empty
    host and path; null and empty URLs are allowed. URLs are searched in full regardless of length,
    and empty input produces no rows.
    """
    vocabulary = vocabulary or Vocabulary()
    broadcast_vocabulary = pages_df.sparkSession.sparkContext.broadcast(vocabulary)

    def match_terms(urls: pa.Array) -> Columns:
        return list(
            zip(*map(broadcast_vocabulary.value.hits, urls.to_pylist()), strict=True)
        )

    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    scored_df = add_columns(
        pages_df,
        [url],
        match_terms,
        "strict_hits int, soft_hits int, soft_weight int, terms array<string>",
    ).withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    is_blocked = (col("strict_hits") > 0) | (
        (col("soft_hits") >= vocabulary.min_soft_terms)
        & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    rule = _longest_matching_rule(rules)
    term_verdict = when(is_blocked, "block").otherwise("allow")
    return scored_df.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], term_verdict)}
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
