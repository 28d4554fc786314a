"""Backfill a streaming job from stored tables."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from sitewarden.streaming.runner import Writers, read_landing_stream, run_streams


def replay(
    tables: Mapping[str, DataFrame],
    landing_dir: str,
    job: Callable[..., Writers],
    arrival_column: str = "load_dt",
    num_chunks: int = 3,
) -> None:
    """Land the tables in chunks ordered by ``arrival_column`` and run ``job`` after each chunk.

    ``job`` receives one stream per table. It stops after each chunk and restarts from its
    checkpoint for the next, as it would under a scheduler, and can then continue with live files.
    """
    first_df = next(iter(tables.values()))
    spark = first_df.sparkSession
    percentiles = [index / num_chunks for index in range(num_chunks)]
    start_times = first_df.agg(
        percentile_approx(arrival_column, percentiles, 100).cast("array<string>")
    ).first()[0]
    boundaries = [lit(start).cast("timestamp_ntz") for start in (start_times or [])[1:]]

    for lower_bound, upper_bound in pairwise([None, *boundaries, None]):
        for name, df in tables.items():
            if lower_bound is not None:
                df = df.filter(col(arrival_column) >= lower_bound)
            if upper_bound is not None:
                df = df.filter(col(arrival_column) < upper_bound)
            df.write.mode("append").parquet(f"{landing_dir}/{name}")
        run_streams(
            job(*[read_landing_stream(spark, landing_dir, name) for name in tables])
        )
