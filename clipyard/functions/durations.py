"""Duration expressions.

Sums and comparisons of durations use ``e4``, a long count of 0.1 ms, so that totals do
not depend on the order in which partitions are added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

E4_PER_HOUR = 36_000_000


def e4(duration="duration") -> Column:
    """``round(duration * 10000)``, half away from zero, as a long; null stays null."""
    d = F.col(duration) if isinstance(duration, str) else duration
    return F.round(d * F.lit(10000.0)).cast("long")


def in_duration_range(duration="duration", min_duration: float = 0.1, max_duration: float = 20.0) -> Column:
    """Both ends inclusive, compared with the stored value; null is outside."""
    d = F.col(duration) if isinstance(duration, str) else duration
    return d.isNotNull() & (d >= F.lit(min_duration)) & (d <= F.lit(max_duration))
