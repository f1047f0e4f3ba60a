"""Join helpers: broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows, else leave it to a shuffle join.

    The count runs once over a side that is expected to be small (plans, vocabularies,
    checkpoint lists); beyond the limit the join falls back to a sort-merge join, with AQE
    splitting skewed partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin rows over at least the cluster's default parallelism before CPU-heavy
    per-row work (edit distances, alignment, tokenising), when the scan produced fewer
    partitions than that. Large inputs already arrive in many partitions and pass through.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
