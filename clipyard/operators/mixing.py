"""Combining corpora: bag union, weighted draws in a declared ratio, repeat factors.

Weights count utterances, not hours. They are normalised to p, and n draws are split into
quotas by largest remainder (ties by source name). Draw j of a source with m rows takes
the row of seeded rank ``j mod m`` on pass ``j div m``; draws are ordered by
``((j + 0.5) / p, source)``, so every prefix of the sequence keeps the ratio.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.functions.durations import E4_PER_HOUR, e4
from clipyard.functions.hashing import seeded_hash
from clipyard.operators.ordering import dense_ordinals


#: Passes over a row that one task turns into draws.
PASSES = 1000


class MixError(ValueError):
    """A mix that cannot be drawn: bad weights, or a source with a quota and no rows."""


@dataclass(frozen=True)
class SourceQuota:
    source: str
    weight: float
    p: float
    rows: int
    quota: int


def concat_corpora(corpora: dict[str, DataFrame], label: str = "origin") -> DataFrame:
    """Bag union by column name with a label column; missing columns become null."""
    out = None
    for name, df in corpora.items():
        tagged = df.select(F.lit(name).alias(label), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no corpora to combine")
    return out


def mix_quotas(weights: dict[str, float], rows: dict[str, int], n: int | None = None) -> list[SourceQuota]:
    """Normalised weights and largest-remainder quotas, on the driver (one entry per source)."""
    if any(w is None or w < 0 or math.isnan(w) for w in weights.values()):
        raise MixError("weights must be non-negative numbers")
    active = {s: w for s, w in weights.items() if w > 0}
    if not active:
        raise MixError("no source has a positive weight")
    total_w = sum(active.values())
    if n is None:
        n = sum(rows.get(s, 0) for s in active)
    if n < 0:
        raise MixError("n must not be negative")
    p = {s: w / total_w for s, w in active.items()}
    base = {s: math.floor(n * p[s]) for s in active}
    left = n - sum(base.values())
    order = sorted(active, key=lambda s: (-(n * p[s] - base[s]), s))
    for s in order[:left]:
        base[s] += 1
    out = []
    for s in sorted(active):
        if base[s] > 0 and rows.get(s, 0) == 0:
            raise MixError(f"source {s!r} has a quota of {base[s]} but no rows")
        out.append(SourceQuota(s, active[s], p[s], rows.get(s, 0), base[s]))
    return out


def _quotas_for(rows_df: DataFrame, mix: DataFrame, n: int | None) -> list[SourceQuota]:
    weights = {r["source"]: r["weight"] for r in mix.select("source", "weight").collect()}
    counts = {r["source"]: r["n"] for r in rows_df.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    return mix_quotas(weights, counts, n)


def _drawn_before(quotas: list[SourceQuota]) -> Column:
    """How many draws come before the one of ``source`` with the key ``_key``, from the quotas alone.

    The draws of a source have the keys (j + 0.5) / p. Their number below a key follows by division, and the
    neighbours of that estimate are compared exactly as a sort would compare them.
    """
    total = F.lit(0).cast("long")
    for q in quotas:
        if q.quota > 0:
            estimate = F.floor(F.col("_key") * q.p)
            earlier = lambda j, q=q: ((j + 0.5) / F.lit(q.p) < F.col("_key")) | (((j + 0.5) / F.lit(q.p) == F.col("_key")) & (F.lit(q.source) < F.col("source")))
            below = estimate - 1 + sum((earlier(estimate + k).cast("long") for k in (-1, 0, 1)), F.lit(0).cast("long"))
            total += F.greatest(F.lit(0).cast("long"), F.least(below, F.lit(q.quota).cast("long")))
    return total


def weighted_mix(rows: DataFrame, mix: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """Draw n rows over the mix sources in weight ratio; small sources repeat in passes.

    ``rows`` holds (source, utt_id), one row per utterance, and columns that its draws keep. Each row is expanded only into
    its own draws, so the work is proportional to n, and no source is gathered in one task. A
    draw's place in the mix is computed from the quotas, without sorting the draws.
    """
    quotas = _quotas_for(rows, mix, n)
    spark = rows.sparkSession
    plan = spark.createDataFrame(
        [(q.source, q.p, q.rows, q.quota) for q in quotas if q.quota > 0],
        "source string, p double, m long, quota long",
    )
    drawn = rows.join(F.broadcast(plan.select("source")), "source", "left_semi")
    ranked = dense_ordinals(
        drawn.withColumn("_h", seeded_hash(seed, "mix", "source", "utt_id")), ["_h", "utt_id"], within=["source"], name="_r"
    )
    joined = ranked.join(F.broadcast(plan), "source")
    # row r is drawn on passes 0 .. ceil((quota - r) / m) - 1
    passes = F.ceil((F.col("quota") - F.col("_r")) / F.col("m")).cast("int")
    # the passes of a small source are dealt to many tasks before they become rows
    kept = [c for c in rows.columns if c not in ("source", "utt_id")]
    blocks = joined.filter(F.col("_r") < F.col("quota")).withColumn("_last", passes - 1)
    blocks = blocks.withColumn("_from", F.explode(F.sequence(F.lit(0), "_last", F.lit(PASSES)))).repartition("source", "_r", "_from")
    upto = F.least(F.col("_from") + (PASSES - 1), F.col("_last"))
    draws = blocks.select("source", "utt_id", "p", "m", "_r", *kept, F.explode(F.sequence("_from", upto)).alias("pass"))
    draws = draws.withColumn("_key", (F.col("pass") * F.col("m") + F.col("_r") + 0.5) / F.col("p"))
    return draws.select(_drawn_before(quotas).alias("draw_id"), "source", "utt_id", F.col("pass").cast("int"), *kept)


def hours_by_pass(rows: DataFrame, mix: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """What ``weighted_mix`` draws from each source in each pass: draws, whether they are all rows, and hours.

    ``rows`` also has ``duration``; null durations add nothing.
    """
    quotas = [(q.source, q.p, q.rows) for q in _quotas_for(rows, mix, n)]
    draws = weighted_mix(rows.select("source", "utt_id", "duration"), mix, n, seed)
    passes = draws.groupBy("source", "pass").agg(F.count("*").alias("draws"), F.coalesce(F.sum(e4("duration")), F.lit(0)).alias("_e4"))
    sources = rows.sparkSession.createDataFrame(quotas, "source string, p double, rows long")
    passes = passes.join(F.broadcast(sources), "source")
    return passes.select("source", "pass", "p", "draws", (F.col("draws") == F.col("rows")).alias("complete"), (F.col("_e4") / E4_PER_HOUR).alias("hours"))


def repeat_factors(rows: DataFrame, mix: DataFrame, n: int | None = None) -> DataFrame:
    """Per positive-weight source: p, rows, quota, passes over its rows and its hours."""
    quotas = _quotas_for(rows.select("source"), mix, n)
    spark = rows.sparkSession
    plan = spark.createDataFrame(
        [(q.source, q.p, q.rows, q.quota) for q in quotas], "source string, p double, rows long, quota long"
    )
    hours = rows.groupBy("source").agg(F.coalesce(F.sum(e4("duration")), F.lit(0)).alias("_e4"))
    out = plan.join(hours, "source", "left")
    return out.select(
        "source",
        "p",
        "rows",
        "quota",
        F.when(F.col("rows") > 0, F.col("quota") / F.col("rows")).alias("passes"),
        F.when(F.col("rows") > 0, F.floor(F.col("quota") / F.col("rows"))).cast("long").alias("full_passes"),
        (F.coalesce(F.col("_e4"), F.lit(0)) / E4_PER_HOUR).alias("hours"),
    )

