"""Groups of rows that share keys, directly or through other rows, and splits that keep groups whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.hashing import seeded_hash
from clipyard.session import checkpoint_dir

#: Bits of a group's random number, and those that one pass of the search for a threshold resolves.
HASH_BITS, PASS_BITS = 60, 12


def connected_groups(members: DataFrame) -> DataFrame:
    """``row`` and ``group`` (the smallest connected row) for every row of ``members`` (``row`` bigint, ``key``).

    Rows with the same non-null key belong together; a row may have several keys, or a null one. In each round
    every key passes the smallest label among its rows on to all of them, and each row then takes over its
    label's own label, so labels also jump along chains. Both steps aggregate before they shuffle.
    """
    checkpoint_dir(members.sparkSession)
    keyed = members.filter("key is not null").distinct().checkpoint()
    labels = members.select("row", F.col("row").alias("group")).distinct().checkpoint()
    while True:
        least = keyed.join(labels, "row").groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"))
        least = least.checkpoint()
        if least.filter("least != most").isEmpty():
            return labels
        passed = keyed.join(least.filter("least != most"), "key").groupBy("row").agg(F.min("least").alias("least"))
        labels = labels.join(passed, "row", "left").select("row", F.least("group", F.coalesce("least", "group")).alias("group"))
        jumps = labels.select(F.col("row").alias("group"), F.col("group").alias("next")).filter("group != next")
        labels = labels.join(jumps, "group", "left").select("row", F.coalesce("next", "group").alias("group")).checkpoint()


def choose_groups(groups: DataFrame, share: float, seed: int) -> DataFrame:
    """Add ``chosen``: whole groups, in a seeded random order, until they make up ``share`` of the total ``weight``.

    ``groups`` has one row per ``group`` with a ``weight`` of 0 or more. The chosen weight is off by at most half of
    the group at the border. The border is a threshold for the groups' random numbers, found by summing weights
    over ever smaller ranges of numbers, so no task sorts all groups.
    """
    draw = F.shiftrightunsigned(seeded_hash(seed, "choose_groups", "group"), 64 - HASH_BITS)
    drawn = groups.withColumn("_draw", draw)
    target = share * (groups.agg(F.sum("weight")).first()[0] or 0)
    low, taken = 0, 0
    for shift in range(HASH_BITS - PASS_BITS, -1, -PASS_BITS):
        inside = drawn.filter(F.col("_draw").between(low, low + (1 << (shift + PASS_BITS)) - 1))
        ranges = inside.groupBy(F.shiftright("_draw", shift).alias("range")).agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
        border = None
        for r in sorted(ranges.collect()):  # at most 2 ** PASS_BITS rows
            if taken + r.weight > target:
                border = r
                break
            low, taken = (r.range + 1) << shift, taken + r.weight
        if border is None:
            break
        low = border.range << shift
        if border.n == 1 or shift == 0:
            if target - taken > border.weight / 2:
                low = (border.range + 1) << shift
            break
    return drawn.withColumn("chosen", F.col("_draw") < low).drop("_draw")
