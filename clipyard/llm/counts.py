"""Bringing the most frequent items of a large table of counts to the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.components import cut_lineage


def most_frequent(counts: DataFrame, key: str, limit: int) -> pd.DataFrame:
    """The ``limit`` rows with the greatest ``n``, greatest first, ties to the smaller ``key``.

    ``n`` is positive. Rows are first counted by the size of ``n`` in steps of 4%, so that only those of the
    steps that reach the limit are sorted. One task merges them; the driver gets no more than the result,
    however many partitions there are. ``counts`` is read twice and should be written down.
    """
    step = F.floor(F.log2("n") * 16)
    sizes = sorted(((r.step, r["count"]) for r in counts.groupBy(step.alias("step")).count().collect()), reverse=True)
    lowest, above = 0, 0
    for lowest, size in sizes:
        above += size
        if above >= limit:
            break
    return cut_lineage(counts.filter(step >= lowest).orderBy(F.desc("n"), key).limit(limit)).toPandas().sort_values(["n", key], ascending=[False, True], ignore_index=True)
