"""Partitioning helpers for data whose size does not reflect its processing cost."""

from pyspark.sql import DataFrame, SparkSession


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use the whole cluster.

    The shuffle partition setting is a lower bound, because executors may not be allocated yet.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_partition_count(
    spark: SparkSession, row_count: int, rows_per_partition: int
) -> int:
    """Return a partition count that limits each partition to roughly ``rows_per_partition`` rows.

    Spark sizes partitions by compressed bytes, which are a poor estimate of sort memory.
    """
    return max(
        -(-row_count // rows_per_partition), spark.sparkContext.defaultParallelism
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across the cluster a small input that Spark would otherwise give to one task."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)
