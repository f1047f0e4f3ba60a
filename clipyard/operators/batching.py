"""Duration buckets, bucket edges, batch sizes, batches and their spread over ranks.

A bucket plan is a row with ascending ``edges`` and one ``batch_sizes`` entry per bucket.
With one more size than edges the last bucket takes everything above the last edge;
with equal lengths those rows get a null bucket and are not batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.durations import e4
from clipyard.functions.hashing import seeded_hash
from clipyard.operators.ordering import dense_ordinals


class BucketPlanError(ValueError):
    """A bucket plan whose shape cannot be used for batching."""


def check_plans(plans: DataFrame) -> DataFrame:
    """One row per plan: array lengths, ascending, shape and validity."""
    edges, sizes = F.col("edges"), F.col("batch_sizes")
    n_edges, n_sizes = F.size(edges), F.size(sizes)
    ascending = F.when(n_edges <= 1, F.lit(True)).otherwise(
        F.forall(F.sequence(F.lit(2), n_edges), lambda i: F.element_at(edges, i) > F.element_at(edges, i - 1))
    )
    positive = F.forall(edges, lambda e: e.isNotNull() & (e > 0))
    shape = (
        F.when(n_sizes == n_edges + 1, "overflow").when(n_sizes == n_edges, "exact").otherwise("invalid")
    )
    return plans.select(
        "plan",
        n_edges.cast("int").alias("n_edges"),
        n_sizes.cast("int").alias("n_sizes"),
        F.coalesce(ascending, F.lit(False)).alias("ascending"),
        shape.alias("shape"),
        (F.coalesce(ascending, F.lit(False)) & F.coalesce(positive, F.lit(False)) & (shape != "invalid")).alias("valid"),
    )


def plan_arrays(plan: DataFrame) -> tuple[list[float], list[int]]:
    """Fetch one plan's edges and sizes (a few dozen numbers) and check its shape."""
    rows = plan.select("edges", "batch_sizes").limit(2).collect()
    if len(rows) != 1:
        raise BucketPlanError(f"expected one bucket plan, found {len(rows)}")
    edges, sizes = list(rows[0]["edges"]), list(rows[0]["batch_sizes"])
    if len(sizes) not in (len(edges), len(edges) + 1):
        raise BucketPlanError(f"{len(edges)} edges need {len(edges)} or {len(edges) + 1} batch sizes, got {len(sizes)}")
    if any(e is None for e in edges) or any(b <= a for a, b in zip(edges, edges[1:])):
        raise BucketPlanError("edges must be non-null and strictly ascending")
    return [float(e) for e in edges], [int(s) for s in sizes]


def bucket_of(duration: Column, edges: list[float], overflow: bool) -> Column:
    """Number of edges strictly below the duration; null above the last edge without overflow."""
    n = len(edges)
    below = sum((F.when(duration > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    bucket = F.when(duration.isNotNull(), below.cast("int"))
    if not overflow:
        bucket = F.when(bucket < n, bucket)
    return bucket


def assign_buckets(df: DataFrame, edges: list[float], batch_sizes: list[int] | None = None) -> DataFrame:
    """Add ``bucket`` and ``batch_size`` from the duration, as plain JVM comparisons."""
    sizes = list(batch_sizes) if batch_sizes is not None else [None] * (len(edges) + 1)
    if len(sizes) not in (len(edges), len(edges) + 1):
        raise BucketPlanError(f"{len(edges)} edges need {len(edges)} or {len(edges) + 1} batch sizes, got {len(sizes)}")
    overflow = len(sizes) == len(edges) + 1
    out = df.withColumn("bucket", bucket_of(F.col("duration"), edges, overflow))
    size_arr = F.array(*[F.lit(s).cast("int") for s in sizes])
    return out.withColumn("batch_size", F.when(F.col("bucket").isNotNull(), F.element_at(size_arr, F.col("bucket") + 1)))


def estimate_duration_bins(df: DataFrame, num_buckets: int = 20, weight: str = "duration") -> DataFrame:
    """Edges that put equal audio time (or equal counts) in each bucket.

    Rows are first reduced to one row per distinct e4 value (at most 200,000 for 20 s of
    audio), so the cumulative window runs over a table that does not grow with the corpus.
    """
    if num_buckets < 1:
        raise ValueError("num_buckets must be positive")
    w = F.col("_e4") if weight == "duration" else F.lit(1)
    per_value = (
        df.withColumn("_e4", e4("duration"))
        .filter(F.col("_e4").isNotNull())
        .groupBy("_e4")
        .agg(F.sum(w).cast("long").alias("_mass"))
    )
    by_value = Window.orderBy("_e4")
    cum = (
        per_value.withColumn("_cum", F.sum("_mass").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_total", F.sum("_mass").over(Window.partitionBy()))
        .withColumn("_prev", F.coalesce(F.lag("_cum").over(by_value), F.lit(0)))
    )
    # v is an edge when some i in 1..B-1 has prev * B < i * total <= cum * B.
    first_i = F.floor(F.col("_prev") * num_buckets / F.col("_total")) + 1
    hit = cum.filter(
        (first_i <= num_buckets - 1) & (first_i * F.col("_total") <= F.col("_cum") * num_buckets)
    )
    return dense_ordinals(hit.select("_e4"), ["_e4"], name="edge_index").select(
        F.col("edge_index").cast("int"), (F.col("_e4") / 10000.0).alias("edge_seconds")
    )


def size_bucket_batches(df: DataFrame, budget_seconds: float, power_of_two: bool = True) -> DataFrame:
    """Per bucket: ``max(1, floor(budget / longest clip))``, optionally floored to a power of two."""
    per = df.filter(F.col("bucket").isNotNull()).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("utterances"), F.max("duration").alias("max_duration")
    )
    raw = F.greatest(F.lit(1), F.floor(F.lit(float(budget_seconds)) / F.col("max_duration")).cast("long"))
    if power_of_two:
        guess = F.pow(F.lit(2.0), F.floor(F.log2(raw))).cast("long")
        # correct a floating-point log2 that lands one off at an exact power of two
        size = F.when(guess * 2 <= raw, guess * 2).when(guess > raw, guess / 2).otherwise(guess).cast("long")
    else:
        size = raw
    return per.select("bucket", "utterances", "max_duration", size.cast("int").alias("batch_size"))


def batch_counts(df: DataFrame, drop_last: bool = False) -> DataFrame:
    """Number of batches (``batches``) that each bucket's rows make, without cutting them."""
    per = df.filter(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.count(F.lit(1)).alias("_n"), F.first("batch_size").alias("_b"))
    share = F.col("_n") / F.col("_b")
    return per.select("bucket", (F.floor(share) if drop_last else F.ceil(share)).cast("long").alias("batches"))


def bucket_batches(df: DataFrame, seed: int = 42, drop_last: bool = False, key: str = "utt_id") -> DataFrame:
    """Cut each bucket into batches of its size in a seeded order, then number the batches.

    Expects a unique ``key``, ``bucket`` and ``batch_size``; rows with a null bucket are
    left out. A hot bucket is split over many tasks by the dense ranking, not gathered in one.
    """
    rows = df.filter(F.col("bucket").isNotNull()).withColumn("_h", seeded_hash(seed, "member", key))
    ranked = dense_ordinals(rows, ["_h", key], within=["bucket"], name="_rank")
    ranked = ranked.withColumn("_k", F.floor(F.col("_rank") / F.col("batch_size")).cast("long"))
    # which batches there are follows from the buckets' sizes; rows of a dropped one find no number
    batches = batch_counts(ranked, drop_last).filter("batches > 0").select("bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.col("batches") - 1)).alias("_k"))
    batches = batches.withColumn("_bh", seeded_hash(seed, "batch", "bucket", "_k"))
    numbered = dense_ordinals(batches, ["_bh", "bucket", "_k"], name="batch_id").select("bucket", "_k", "batch_id")
    extra = [c for c in df.columns if c not in (key, "bucket", "batch_size")]
    return ranked.join(numbered, ["bucket", "_k"]).select(key, "bucket", "batch_id", "batch_size", *extra)


def fixed_batches(df: DataFrame, batch_size: int = 32, shuffle=False, seed: int = 42, by: str | None = None) -> DataFrame:
    """Consecutive batches of ``batch_size`` in utt_id order, or in a seeded order.

    ``shuffle`` is a bool, or with ``by`` a column expression choosing per group (e.g.
    shuffle only the training split). Groups are ranked in one pass. One row per batch
    with its members (ascending), size and longest non-null duration.
    """
    shuffled = shuffle if not isinstance(shuffle, bool) else F.lit(shuffle)
    keyed = df.withColumn("_k", F.when(shuffled, seeded_hash(seed, "fixed", "utt_id")).otherwise(F.col("utt_id")))
    within = [by] if by else []
    ranked = dense_ordinals(keyed, ["_k", "utt_id"], within=within, name="_pos")
    ranked = ranked.withColumn("batch_id", F.floor(F.col("_pos") / batch_size).cast("long"))
    return ranked.groupBy(*within, "batch_id").agg(
        F.sort_array(F.collect_list("utt_id")).alias("members"),
        F.count(F.lit(1)).cast("int").alias("size"),
        F.max("duration").alias("max_duration"),
    )


def distribute_batches(
    batches: DataFrame, world_size: int = 8, num_workers: int = 2, limit_batches: int | None = None
) -> DataFrame:
    """Spread batch ids over ranks and loader workers; drop an incomplete last step and steps past the cap.

    ``batches`` has dense ``batch_id``s from 0, or ``batches`` per bucket as ``batch_counts`` gives them: the plan
    depends on their number alone.
    """
    total = F.sum("batches") if "batches" in batches.columns else F.max("batch_id") + 1
    steps = (batches.agg(total).first()[0] or 0) // world_size
    if limit_batches is not None:
        steps = min(steps, limit_batches)
    return batches.sparkSession.range(steps * world_size).select(
        F.col("id").alias("batch_id"),
        F.pmod(F.col("id"), F.lit(world_size)).cast("int").alias("rank"),
        F.floor(F.col("id") / world_size).cast("long").alias("step"),
        F.pmod(F.floor(F.col("id") / world_size), F.lit(num_workers)).cast("int").alias("worker"),
    )


def sorted_batch_plan(df: DataFrame, batch_size: int = 32) -> DataFrame:
    """Inference batches over rows sorted by (duration, utt_id), with padded audio per batch."""
    ranked = dense_ordinals(df.filter(F.col("duration").isNotNull()), ["duration", "utt_id"], name="_pos")
    ranked = ranked.withColumn("batch_id", F.floor(F.col("_pos") / batch_size).cast("long"))
    per = ranked.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("int").alias("size"),
        F.min_by("utt_id", "_pos").alias("first_utt_id"),
        F.max_by("utt_id", "_pos").alias("last_utt_id"),
        F.sum("duration").alias("audio_seconds"),
        F.max("duration").alias("max_duration"),
    )
    return per.withColumn("padded_seconds", F.col("size") * F.col("max_duration"))


def bucket_padding(df: DataFrame, edges: list[float], batch_sizes: list[int]) -> DataFrame:
    """Per non-empty bucket: bounds, audio held and the padding share of a padded batch."""
    b = assign_buckets(df, edges, batch_sizes).filter(F.col("bucket").isNotNull())
    per = b.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("utterances"),
        F.sum("duration").alias("audio_seconds"),
        F.max("duration").alias("max_duration"),
    )
    edge_arr = F.array(*[F.lit(float(e)) for e in edges])
    return per.select(
        "bucket",
        F.when(F.col("bucket") > 0, F.element_at(edge_arr, F.col("bucket"))).alias("lower"),
        F.when(F.col("bucket") < len(edges), F.element_at(edge_arr, F.col("bucket") + 1)).alias("upper"),
        "utterances",
        "audio_seconds",
        "max_duration",
        (1 - F.try_divide(F.col("audio_seconds"), F.col("utterances") * F.col("max_duration"))).alias("padding_share"),
    )
