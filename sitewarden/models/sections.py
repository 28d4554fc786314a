"""Match citation narratives to rule sections using Naive Bayes and TF-IDF similarity."""

from collections.abc import Callable
from datetime import date
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    struct,
    substring_index,
    tanh,
    trim,
)

from sitewarden.functions.citations import GENERAL_DUTY_CODE, cited_section
from sitewarden.functions.text import words
from sitewarden.models.vectors import inverse_document_frequency
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.partitions import (
    repartition_for_parallelism,
    get_partition_count,
)
from sitewarden.plans.catalog import RULE_KEY, with_rule_text
from sitewarden.plans.inspections import loaded_before
from sitewarden.plans.narratives import reassemble_narratives
from sitewarden.schemas import CITATION_KEY
from sitewarden.workspace import materialize, materialize_as_table

# Smoothing weight of the corpus-wide word distribution, mixed with each section's distribution.
BACKGROUND_WEIGHT = 0.5

# Maximum number of cells in the dense word-by-section matrix each task holds (8 bytes per cell).
MATRIX_CELLS = 1 << 22

NARRATIVES_PER_TASK = 10_000


def predict_cited_section(
    violations: DataFrame, lines: DataFrame, catalog: DataFrame, training_cutoff: date
) -> DataFrame:
    """Predict the section from the narrative of each citation published on or after the cutoff.

    Trains Naive Bayes on the citations first published before ``training_cutoff``. ``section`` is
    what the inspector cited; if ``predicted_section`` differs, the citation may need review.
    """
    section_lookup = catalog.select(
        col(RULE_KEY).alias("cited"), col(RULE_KEY).alias("section")
    )
    with_narrative = lookup_join(
        violations, lines.select(CITATION_KEY).distinct(), CITATION_KEY, "inner"
    )
    labels = (
        lookup_join(
            with_computed_columns(with_narrative, cited=cited_section("standard")),
            section_lookup,
            "cited",
        )
        .groupBy(*CITATION_KEY)
        .agg(
            F.min("section").alias("section"),
            bool_or(loaded_before(training_cutoff)).alias("is_past"),
        )
    )
    distinct_words = array_distinct(words("line_text"))
    examples = materialize_as_table(
        reassemble_narratives(lines)
        .join(labels, CITATION_KEY)
        .dropna(subset=["line_text", "section"])
        .select(*CITATION_KEY, "section", "is_past", distinct_words.alias("words"))
    )
    predictions = _classify(
        examples.filter("is_past"), examples.filter(~col("is_past"))
    )
    return predictions.select(*CITATION_KEY, "section", "predicted_section")


def suggest_rules_for_general_duty(
    violations: DataFrame, lines: DataFrame, catalog: DataFrame, top_k: int = 3
) -> DataFrame:
    """Run :func:`suggest_rules` on general-duty clause citations, which cite no specific rule."""
    general_duty_keys = violations.filter(trim("standard") == GENERAL_DUTY_CODE).select(
        *CITATION_KEY
    )
    general_duty_lines = lookup_join(
        lines, general_duty_keys.distinct(), CITATION_KEY, "left_semi"
    )
    return suggest_rules(general_duty_lines, catalog, top_k)


def suggest_rules(lines: DataFrame, catalog: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` most similar sections per narrative, each with its best paragraph.

    ``similarity`` is the cosine similarity of TF-IDF vectors. It is computed with an inverted index
    of the catalog, so the cost per narrative depends only on the catalog. A narrative that shares
    no word with any rule gets one row with a null suggestion.
    """
    paragraph_word_counts = materialize(_count_paragraph_words(catalog))
    section_word_counts = paragraph_word_counts.groupBy("section", "word").agg(
        F.sum("count").alias("count")
    )
    idf = materialize(_compute_idf(section_word_counts))
    narrative_word_counts = (
        lines.dropna(subset=CITATION_KEY)
        .select(*CITATION_KEY, explode(words("line_text")).alias("word"))
        .groupBy(*CITATION_KEY, "word")
        .count()
    )
    narrative_vectors = materialize(
        _build_tfidf_vectors(narrative_word_counts, CITATION_KEY, idf, "weight")
    )
    section_vectors = materialize_as_table(
        _build_tfidf_vectors(section_word_counts, ["section"], idf, "rule_weight")
    )
    paragraph_vectors = _build_tfidf_vectors(
        paragraph_word_counts, ["section", RULE_KEY], idf, "rule_weight"
    )
    cosine_similarity = F.round(F.sum(col("weight") * col("rule_weight")), 9)

    rank_window = Window.partitionBy(*CITATION_KEY).orderBy(
        desc("similarity"), "section"
    )
    top_sections = (
        lookup_join(
            repartition_for_parallelism(narrative_vectors, *CITATION_KEY),
            section_vectors,
            "word",
            "inner",
        )
        .groupBy(*CITATION_KEY, "section")
        .agg(cosine_similarity.alias("similarity"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
    )
    suggestion_columns = [*CITATION_KEY, "place", "section", "similarity"]
    candidates = top_sections.join(narrative_vectors, CITATION_KEY)
    best_paragraphs = (
        lookup_join(candidates, paragraph_vectors, ["section", "word"], "inner")
        .groupBy(*suggestion_columns, RULE_KEY)
        .agg(cosine_similarity.alias("fit"))
        .groupBy(*suggestion_columns)
        .agg(F.min(struct(-col("fit"), RULE_KEY))[RULE_KEY].alias(RULE_KEY))
    )
    narrative_keys = (
        lines.dropna(subset=[*CITATION_KEY, "line_text"])
        .select(*CITATION_KEY)
        .distinct()
    )
    suggestions = narrative_keys.join(best_paragraphs, CITATION_KEY, "left")
    return with_rule_text(suggestions, catalog, "standard_title", "paragraph_text")


def _classify(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Predict sections with a Naive Bayes model stored as a (word, section, evidence) table.

    Each section's word distribution is smoothed with the corpus-wide distribution. A word that
    never occurs in a section then contributes zero evidence, so only observed pairs need a row.

    A join would fan out each occurrence of a common word to nearly every section. The words that
    occur in the most sections are therefore scored from a dense matrix of bounded size, and only
    the rest are joined. No word is dropped, and both paths give the same result.
    """
    class_count_rows = (
        training_df.groupBy("section").count().orderBy("section").collect()
    )
    if not class_count_rows:
        return scoring_df.withColumn("predicted_section", lit(None).cast("string"))

    class_counts = dict(class_count_rows)
    evidence = materialize_as_table(
        _compute_word_evidence(training_df, sum(class_counts.values()))
    )
    words_by_section_count = (
        evidence.groupBy("word").count().orderBy(desc("count"), "word")
    )
    common_words = materialize_as_table(
        words_by_section_count.limit(MATRIX_CELLS // len(class_count_rows)).select(
            "word"
        )
    )
    rare_evidence = materialize_as_table(
        lookup_join(evidence, common_words, "word", "left_anti")
    )
    predict_section = _make_section_predictor(
        lookup_join(evidence, common_words, "word", "left_semi"), class_counts
    )

    num_partitions = get_partition_count(
        scoring_df.sparkSession, scoring_df.count(), NARRATIVES_PER_TASK
    )
    scoring_df = scoring_df.repartition(num_partitions, *CITATION_KEY)
    rare_scores = (
        lookup_join(
            scoring_df.select(*CITATION_KEY, _explode_words()),
            rare_evidence,
            "word",
            "inner",
        )
        .groupBy(*CITATION_KEY, "section")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy(*CITATION_KEY)
        .agg(collect_list(struct("section", "evidence")).alias("rare"))
    )
    return scoring_df.join(rare_scores, CITATION_KEY, "left").select(
        *scoring_df.columns,
        predict_section("words", "rare.section", "rare.evidence").alias(
            "predicted_section"
        ),
    )


def _make_section_predictor(
    common_evidence: DataFrame, class_counts: dict[str, int]
) -> Callable[..., Column]:
    """Build a UDF that predicts a section from a narrative's words and its rare-word scores.

    ``common_evidence`` holds the evidence for the common words. ``class_counts`` maps each section
    to its number of training examples, in tie-breaking order. Only sections with positive evidence
    are candidates; if there are none, the UDF falls back to the most frequent section.
    """
    evidence_table = common_evidence.toArrow()
    sections = pa.array(list(class_counts))
    vocabulary = pc.unique(evidence_table["word"])
    indices = pc.index_in(evidence_table["word"], vocabulary), pc.index_in(
        evidence_table["section"], sections
    )
    matrix = np.zeros((len(vocabulary), len(sections)))
    matrix[indices[0].to_numpy(), indices[1].to_numpy()] = evidence_table[
        "evidence"
    ].to_numpy()
    counts = np.array(list(class_counts.values()))
    broadcast_model = common_evidence.sparkSession.sparkContext.broadcast(
        (sections, vocabulary, matrix, counts)
    )

    def get_offsets(list_array: pa.Array) -> list[int]:
        return [
            0,
            *np.cumsum(
                pc.list_value_length(list_array).fill_null(0).to_numpy()
            ).tolist(),
        ]

    @arrow_udf("string")
    def predict_section(
        narrative_words: pa.Array, rare_sections: pa.Array, rare_evidence: pa.Array
    ) -> pa.Array:
        sections, vocabulary, matrix, counts = broadcast_model.value
        word_indices = (
            pc.index_in(narrative_words.flatten(), vocabulary).fill_null(-1).to_numpy()
        )
        section_indices = pc.index_in(rare_sections.flatten(), sections).to_numpy()
        rare_scores = rare_evidence.flatten().to_numpy()
        log_prior = np.log(counts)
        predictions = np.full(len(narrative_words), counts.argmax())
        spans = zip(
            pairwise(get_offsets(narrative_words)),
            pairwise(get_offsets(rare_sections)),
            strict=True,
        )
        for i, ((word_start, word_stop), (rare_start, rare_stop)) in enumerate(spans):
            matrix_rows = word_indices[word_start:word_stop]
            scores = matrix[matrix_rows[matrix_rows >= 0]].sum(axis=0)
            scores[section_indices[rare_start:rare_stop]] += rare_scores[
                rare_start:rare_stop
            ]
            if scores.any():
                predictions[i] = np.where(
                    scores > 0, (scores + log_prior).round(6), -np.inf
                ).argmax()
        return sections.take(predictions)

    return predict_section


def _compute_word_evidence(training_df: DataFrame, size: int) -> DataFrame:
    """Compute IDF-weighted evidence per (word, section) from ``size`` training narratives."""
    pair_counts = materialize_as_table(
        training_df.select("section", _explode_words()).groupBy(1, 2).count()
    )
    [total_count] = pair_counts.agg(F.sum("count")).first()
    for name in ("section", "word"):
        marginal_counts = pair_counts.groupBy(name).agg(
            F.sum("count").alias(f"of_{name}")
        )
        pair_counts = materialize_as_table(
            lookup_join(pair_counts, marginal_counts, name)
        )
    lift = col("count") / col("of_section") / (col("of_word") / total_count)
    log_ratio = log1p(lift * (1 - BACKGROUND_WEIGHT) / BACKGROUND_WEIGHT)
    idf_weight = tanh(inverse_document_frequency(col("of_word"), size) / 4)
    return pair_counts.select(
        "word", "section", (idf_weight * log_ratio).alias("evidence")
    )


def _explode_words() -> Column:
    return explode("words").alias("word")


def _count_paragraph_words(catalog: DataFrame) -> DataFrame:
    text = concat_ws(" ", "subpart_title", "standard_title", "paragraph_text")
    section = substring_index(trim(RULE_KEY), "(", 1)
    return (
        catalog.select(
            section.alias("section"), RULE_KEY, explode(words(text)).alias("word")
        )
        .groupBy("section", RULE_KEY, "word")
        .count()
    )


def _compute_idf(section_word_counts: DataFrame) -> DataFrame:
    """Compute the IDF of every catalog word, treating each section as a document."""
    num_sections = section_word_counts.select("section").distinct().count()
    idf = inverse_document_frequency(count("*"), num_sections)
    return section_word_counts.groupBy("word").agg(idf.alias("rarity"))


def _build_tfidf_vectors(
    word_counts: DataFrame, document_key: list[str], idf: DataFrame, name: str
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights. Keeping only catalog words bounds the window size."""
    weight = (1 + log("count")) * col("rarity")
    l2_norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*document_key)))
    return lookup_join(word_counts, idf, "word", "inner").select(
        *document_key, "word", (weight / l2_norm).alias(name)
    )
