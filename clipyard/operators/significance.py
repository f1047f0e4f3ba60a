"""Paired bootstrap: does one system really make fewer errors than another on the same utterances?"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.functions.hashing import seeded_hash

#: Resamples; the share found is off by more than 0.05 about once in 100,000 comparisons.
RESAMPLES = 2000
#: Utterances that one task resamples.
BLOCK_ROWS = 50_000

_SUMS = ("base_errors", "base_words", "errors", "words")


def better_share(pairs: DataFrame, by: Sequence[str], seed: int = 42, resamples: int = RESAMPLES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per comparison (``by``), the share of resamples in which the base's error rate is strictly lower.

    ``pairs`` has one row per comparison and utterance: ``utt_id``, errors and words of the base (``base_errors``,
    ``base_words``) and of the other system (``errors``, ``words``). A resample draws as many utterances as there
    are, with replacement; one without words on either side counts as not lower.

    Utterances are dealt into blocks. How many draws fall into each block is one multinomial draw that every
    task repeats from the seed; each task then draws its own utterances. That equals drawing from all at once,
    and only sums leave a task.
    """
    by = list(by)
    sizes = pairs.groupBy(*by).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    placed = pairs.join(sizes, by).withColumn("block", F.pmod(seeded_hash(seed, "bootstrap", "utt_id"), F.col("blocks")).cast("int"))
    blocks = placed.groupBy(*by, "block").agg(F.sort_array(F.collect_list(F.struct("utt_id", *_SUMS))).alias("rows"))
    sizes = blocks.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("block", F.size("rows").alias("n")))).alias("sizes"))
    blocks = blocks.join(sizes, by).withColumn("stream", F.abs(seeded_hash(seed, "comparison", *by)))
    sums = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in _SUMS]))

    @F.pandas_udf(sums)
    def resample(rows: pd.Series, block: pd.Series, sizes: pd.Series, stream: pd.Series) -> pd.Series:
        out = []
        for utterances, own, dealt, key in zip(rows, block, sizes, stream, strict=True):
            n = np.array([s["n"] for s in dealt])
            draws = np.random.default_rng(key).multinomial(n.sum(), n / n.sum(), size=resamples)
            draws = draws[:, [s["block"] for s in dealt].index(own)]
            values = np.array([[u[c] for c in _SUMS] for u in utterances], dtype=np.int64)
            rng = np.random.default_rng([key, own])
            found = [values[rng.integers(0, len(values), size=m)].sum(axis=0).tolist() for m in draws]
            out.append([dict(zip(_SUMS, f, strict=True)) for f in found])
        return pd.Series(out)

    drawn = blocks.select(*by, F.posexplode(resample("rows", "block", "sizes", "stream")).alias("resample", "sums"))
    totals = drawn.groupBy(*by, "resample").agg(*(F.sum(f"sums.{c}").alias(c) for c in _SUMS))
    lower = F.expr("base_words > 0 and words > 0 and base_errors / base_words < errors / words")
    return totals.groupBy(*by).agg(F.avg(lower.cast("double")).alias("better_share"))


def compare_with_best(scored: DataFrame, series: str = "eval_set", system: str = "checkpoint", **options: int) -> DataFrame:
    """Compare every system of a series with the one of the lowest corpus WER, on the utterances that both have.

    ``scored`` has ``utt_id``, ``word_errors`` and ``ref_words``; repeated rows of an utterance count together.
    """
    each = scored.groupBy(series, system, "utt_id").agg(F.sum("word_errors").alias("errors"), F.sum("ref_words").alias("words"))
    rate = lambda errors, words: F.try_divide(F.col(errors).cast("double"), F.col(words))
    rates = each.groupBy(series, system).agg(F.sum("errors").alias("errors"), F.sum("words").alias("words")).withColumn("wer", rate("errors", "words"))
    # null last, ties to the smaller system
    best = rates.groupBy(series).agg(F.min(F.struct(F.col("wer").isNull(), "wer", system))[system].alias("best"))
    others = rates.join(best, series).filter(F.col(system) != F.col("best")).select(series, system, "best")
    base = each.select(series, F.col(system).alias("best"), "utt_id", F.col("errors").alias("base_errors"), F.col("words").alias("base_words"))
    pairs = each.join(others, [series, system]).join(base, [series, "best", "utt_id"])
    compared = pairs.groupBy(series, system).agg(F.count("*").alias("utterances"), *(F.sum(c).alias(c) for c in _SUMS))
    compared = compared.select(series, system, "utterances", rate("errors", "words").alias("wer"), rate("base_errors", "base_words").alias("best_wer"))
    found = others.join(compared, [series, system], "left").join(better_share(pairs, [series, system], **options), [series, system], "left")
    return found.withColumn("utterances", F.coalesce("utterances", F.lit(0).cast("long")))
