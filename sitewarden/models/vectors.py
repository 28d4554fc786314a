"""Sparse word vectors, stored in long format as (id, ``word``, ``weight``) rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, sqrt

from sitewarden.operators.joins import lookup_join


def inverse_document_frequency(doc_freq: Column, num_docs: int) -> Column:
    """Compute the smoothed IDF, which approaches zero for boilerplate words but stays positive."""
    return log((num_docs + 1) / doc_freq)


def l2_normalize(vectors: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Scale each vector to unit L2 norm."""
    norm = sqrt(F.sum(col("weight") ** 2)).alias("length")
    with_norm = lookup_join(vectors, vectors.groupBy(*id_cols).agg(norm), id_cols)
    return with_norm.withColumn("weight", col("weight") / col("length")).drop("length")
