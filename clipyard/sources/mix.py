"""Mix definitions: which sources feed training, with what weight and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.joins import broadcast_if_small


def stamp_tags(df: DataFrame, columns: list[str]) -> DataFrame:
    """A tag whose key names one of ``columns`` replaces that column's value (cast to its type)."""
    out = df
    types = dict(df.dtypes)
    for c in columns:
        if c in ("tags", "weight"):
            continue
        tagged = F.col("tags")[c]
        replacement = tagged if types[c] == "string" else tagged.cast(types[c])
        out = out.withColumn(c, F.when(F.map_contains_key("tags", F.lit(c)), replacement).otherwise(F.col(c)))
    return out


def read_sources(manifest: DataFrame, mix: DataFrame, columns=("source", "utt_id", "lang", "duration", "text")) -> DataFrame:
    """Rows of every mix source, with the source's weight (as declared) and tags stamped on.

    The mix definition is a handful of rows; it is broadcast after a size check.
    """
    defs = broadcast_if_small(mix.select("source", "weight", "tags"))
    rows = manifest.join(defs, "source")
    return stamp_tags(rows.select(*columns, "weight", "tags"), list(columns))
