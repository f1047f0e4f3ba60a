"""Dense ordinals, seeded permutations and shards.

``row_number()`` over an unpartitioned window sends every row to one task. Instead the
rows are range-partitioned on the order key and checkpointed, so that each partition is
a fixed, sorted slice; a row's ordinal is its index inside the slice plus the number of
rows in earlier slices. Only a table of counts per slice (and per group) is aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.hashing import seeded_hash
from clipyard.functions.joins import broadcast_if_small
from clipyard.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def dense_ordinals(
    df: DataFrame,
    order_by: Sequence,
    within: Sequence[str] = (),
    name: str = "ordinal",
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: a zero-based dense position in ``order_by`` order, per ``within`` group.

    Ties in ``order_by`` are broken arbitrarily, so give a unique key last. Groups may be
    null (a null group is a group). The result does not depend on the input partitioning.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    within = list(within)
    keys = _as_cols(within) + _as_cols(order_by)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    indexed = sliced.withColumn("_slice", F.spark_partition_id()).withColumn(
        "_local",
        F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("long"), _LOCAL_BITS),
    )
    gkeys = [f"_g{i}" for i in range(len(within))]
    counts = indexed.groupBy("_slice", *[F.col(c).alias(g) for c, g in zip(within, gkeys)]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    slice_start = (
        counts.groupBy("_slice")
        .agg(F.sum("_n").alias("_sn"))
        .select("_slice", F.coalesce(F.sum("_sn").over(before.orderBy("_slice")), F.lit(0)).alias("_start"))
    )
    if within:
        group_order = [F.col(g).asc_nulls_first() for g in gkeys]
        group_start = (
            counts.groupBy(*gkeys)
            .agg(F.sum("_n").alias("_gn"))
            .select(*gkeys, F.coalesce(F.sum("_gn").over(before.orderBy(*group_order)), F.lit(0)).alias("_gstart"))
        )
        offsets = (
            counts.select("_slice", *gkeys)
            .join(slice_start, "_slice")
            .join(group_start.select(*[F.col(g).alias(g + "_r") for g in gkeys], "_gstart"),
                  [F.col(g).eqNullSafe(F.col(g + "_r")) for g in gkeys])
            .select(F.col("_slice").alias("_slice_r"), *gkeys, (F.col("_start") - F.col("_gstart")).alias("_offset"))
        )
        cond = [F.col("_slice") == F.col("_slice_r")] + [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(within, gkeys)]
    else:
        offsets = slice_start.select(F.col("_slice").alias("_slice_r"), F.col("_start").alias("_offset"))
        cond = [F.col("_slice") == F.col("_slice_r")]
    # one row per (slice, group): at most slices + groups rows, checked before broadcasting
    joined = indexed.join(broadcast_if_small(offsets), cond)
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).alias(name))


def assign_ordinals(df: DataFrame, order_by: Sequence, name: str = "ordinal") -> DataFrame:
    """Number rows densely from zero in ``order_by`` order (repeated rows included)."""
    return dense_ordinals(df, order_by, name=name)


def shuffle_corpus(df: DataFrame, seed: int = 42, epoch: int = 0, key: str = "utt_id") -> DataFrame:
    """Add ``position``: each row's place in a seeded permutation.

    The permutation depends only on seed, epoch and the key values, never on the order or
    partitioning of the input. Keys should be unique.
    """
    keyed = df.withColumn("_shuffle_key", seeded_hash(seed, f"shuffle:{epoch}", key))
    ranked = dense_ordinals(keyed, ["_shuffle_key", key], name="position")
    return ranked.drop("_shuffle_key")


def assign_shards(df: DataFrame, num_shards: int = 256, position: str = "position") -> DataFrame:
    """``shard_id = position mod num_shards``: sizes differ by at most one, no row dropped."""
    if num_shards <= 0:
        raise ValueError("num_shards must be positive")
    return df.withColumn("shard_id", F.pmod(F.col(position), F.lit(num_shards)).cast("int"))
