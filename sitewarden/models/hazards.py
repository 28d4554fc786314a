"""Cluster accident narratives into hazard topics.

Uses spherical k-means on TF-IDF vectors. Vectors and centroids are both (id, word, weight) tables
compared through a join, so the full vocabulary is used without having to fit in memory.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sitewarden.functions.text import words
from sitewarden.models.vectors import inverse_document_frequency, l2_normalize
from sitewarden.operators.joins import lookup_join
from sitewarden.plans.accidents import get_current_accidents
from sitewarden.workspace import (
    materialize_as_table,
    materialize_measuring,
    staging_area,
)

RESIDUAL_TOPIC = 0
RESIDUAL_TERMS = "(no recurring theme)"
TERMS_PER_TOPIC = 5
SEEDS_PER_TOPIC = 5
# Cosine similarity thresholds for assigning an accident to a topic and for merging two topics.
RELATED, SAME_THEME = 0.05, 0.6


def cluster_hazard_topics(
    accidents: DataFrame,
    abstracts: DataFrame,
    topics: int = 30,
    iterations: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Assign each accident a ``topic`` and the ``topic_terms`` that describe it.

    Descriptions, keywords and abstracts are first clustered with more seeds than needed. The most
    similar clusters are merged until ``topics`` remain, or fewer if some are still near-duplicates,
    then refined for ``iterations`` rounds. Accidents that match no topic get the residual topic 0.
    """
    with staging_area(accidents.sparkSession, "topics") as stage:
        current, num_accidents = materialize_measuring(
            get_current_accidents(accidents, "event_desc", "event_keyword"),
            count("*"),
            keep=stage,
        )
        vectors = stage(
            _build_tfidf_vectors(
                stage(_extract_words(current, abstracts)), num_accidents
            )
        )

        seeds = _select_seeds(vectors, topics * SEEDS_PER_TOPIC, seed)
        assignments = stage(
            _assign_nearest_centroid(vectors, _compute_centroids(vectors, seeds))
        )
        topic_mapping = _merge_topics(
            stage(_compute_centroids(vectors, assignments)), topics
        )
        assignments = assignments.join(broadcast(topic_mapping), "topic").select(
            "summary_nr", col("theme").alias("topic")
        )
        for _ in range(iterations):
            assignments = stage(
                _assign_nearest_centroid(
                    vectors, stage(_compute_centroids(vectors, assignments))
                )
            )

        labeled = assignments.join(
            broadcast(_terms(_compute_centroids(vectors, assignments))), "topic"
        )
        return materialize_as_table(
            current.select("summary_nr")
            .join(labeled, "summary_nr", "left")
            .fillna({"topic": RESIDUAL_TOPIC, "topic_terms": RESIDUAL_TERMS})
        )


def _extract_words(accidents: DataFrame, abstracts: DataFrame) -> DataFrame:
    matched_abstracts = lookup_join(
        abstracts, accidents.select("summary_nr"), "summary_nr", "left_semi"
    )
    return (
        accidents.select(
            "summary_nr", col("event_keyword").alias("text"), lit(True).alias("key")
        )
        .union(accidents.select("summary_nr", "event_desc", lit(False)))
        .union(matched_abstracts.select("summary_nr", "abstract_text", lit(False)))
        .withColumn("word", explode(words("text")))
        .filter(col("word").rlike(r"\p{L}"))
        .groupBy("summary_nr", "word")
        .agg(bool_or("key").alias("key"))
    )


def _build_tfidf_vectors(accident_words: DataFrame, num_accidents: int) -> DataFrame:
    """Build L2-normalized TF-IDF vectors that down-weight boilerplate and very rare words.

    Words never used as keywords are also down-weighted: they tend to describe outcomes, not hazards.
    """
    doc_freq = count("*")
    scale = when(bool_or("key"), 1.0).otherwise(0.3) * doc_freq / (doc_freq + 2)
    weights = accident_words.groupBy("word").agg(
        (scale * inverse_document_frequency(doc_freq, num_accidents)).alias("weight")
    )
    return l2_normalize(
        lookup_join(accident_words.drop("key"), weights, "word"), ["summary_nr"]
    )


def _select_seeds(vectors: DataFrame, num_seeds: int, seed: int) -> DataFrame:
    """Sample accidents by hash and assign each to its own initial topic."""
    accident_ids = vectors.select("summary_nr").dropna().distinct()
    sampled = accident_ids.orderBy(xxhash64("summary_nr", lit(seed))).take(num_seeds)
    assignments = [
        (topic, summary_nr) for topic, (summary_nr,) in enumerate(sorted(sampled))
    ]
    return vectors.sparkSession.createDataFrame(
        assignments, "topic int, summary_nr long"
    )


def _compute_centroids(vectors: DataFrame, assignments: DataFrame) -> DataFrame:
    grouped = vectors.join(assignments, "summary_nr").groupBy("topic", "word")
    return l2_normalize(grouped.agg(F.sum("weight").alias("weight")), ["topic"])


def _assign_nearest_centroid(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    similarities = _compute_cosine_similarities(
        vectors, centroids, "summary_nr"
    ).filter(col("cosine") >= RELATED)
    nearest_topic = F.min(struct(-col("cosine"), "topic"))["topic"]
    return similarities.groupBy("summary_nr").agg(nearest_topic.alias("topic"))


def _compute_cosine_similarities(
    vectors: DataFrame, centroids: DataFrame, id_col: str
) -> DataFrame:
    """Compute cosine similarities, rounded so that ties do not depend on summation order."""
    pairs = lookup_join(
        vectors, centroids.withColumnRenamed("weight", "centre"), "word", "inner"
    )
    cosine = F.round(F.sum(col("weight") * col("centre")), 9)
    return pairs.groupBy(id_col, "topic").agg(cosine.alias("cosine"))


def _merge_topics(centroids: DataFrame, topics: int) -> DataFrame:
    """Map each seed ``topic`` to a merged, 1-based ``theme``, collecting only the similarities."""
    entries = _compute_cosine_similarities(
        centroids.withColumnRenamed("topic", "other"), centroids, "other"
    ).collect()
    size = max((topic + 1 for _, topic, _ in entries), default=0)
    gram = np.zeros((size, size))
    for other, topic, cosine in entries:
        gram[other, topic] = cosine

    clusters = np.eye(size)[gram.diagonal() > 0]
    while len(clusters) > 1:
        cluster_gram = clusters @ gram @ clusters.T
        norms = np.sqrt(cluster_gram.diagonal())
        similarities = cluster_gram / np.outer(norms, norms) - 2 * np.tri(len(clusters))
        i, j = np.unravel_index(similarities.argmax(), similarities.shape)
        if len(clusters) <= topics and similarities[i, j] < SAME_THEME:
            break
        clusters[i] += clusters[j]
        clusters = np.delete(clusters, j, axis=0)
    topic_mapping = [
        (int(topic), int(cluster) + 1) for cluster, topic in np.argwhere(clusters)
    ]
    return centroids.sparkSession.createDataFrame(topic_mapping, "topic int, theme int")


def _terms(centroids: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("topic").orderBy(
        F.round("weight", 9).desc(), "word"
    )
    sorted_terms = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        centroids.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(array_join(sorted_terms, ", ").alias("topic_terms"))
    )
