"""Merging re-delivered manifest lines into the landed utterance table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ("duration", "text", "lang")


def winning_lines(good_lines: DataFrame) -> DataFrame:
    """One update per audio_filepath: the line with the greatest (file_path, line_no).

    ``max_by`` aggregates partially before the shuffle, so a path repeated many times
    costs one row per map task.
    """
    order = F.struct("file_path", "line_no")
    payload = F.struct(*[F.col(c) for c in FIELDS])
    return good_lines.groupBy("audio_filepath").agg(F.max_by(payload, order).alias("_w")).select(
        "audio_filepath", *[F.col(f"_w.{c}").alias(c) for c in FIELDS]
    )


def upsert(target: DataFrame, good_lines: DataFrame) -> DataFrame:
    """Update matching rows by exact path, insert unmatched paths; ``changed`` marks touched rows.

    Running it again on its own output with the same lines changes nothing further.
    """
    wins = winning_lines(good_lines)
    upd = wins.select(F.col("audio_filepath").alias("_p"), *[F.col(c).alias(f"_u_{c}") for c in FIELDS])
    joined = target.join(upd, F.col("audio_filepath") == F.col("_p"), "left")
    hit = F.col("_p").isNotNull()
    changed = F.lit(False)
    for c in FIELDS:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"_u_{c}"))
    updated = joined.select(
        "utt_id",
        "audio_filepath",
        *[F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in FIELDS],
        "source",
        "split",
        "speaker_id",
        (hit & changed).alias("changed"),
    )
    inserted = wins.join(target.select("audio_filepath").distinct(), "audio_filepath", "left_anti").select(
        F.lit(None).cast("long").alias("utt_id"),
        "audio_filepath",
        *FIELDS,
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("split"),
        F.lit(None).cast("long").alias("speaker_id"),
        F.lit(True).alias("changed"),
    )
    return updated.unionByName(inserted)
