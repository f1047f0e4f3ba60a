"""Jobs that decide which utterances train a model and which validate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.durations import e4
from clipyard.functions.text import is_blank
from clipyard.operators.grouping import choose_groups, connected_groups
from clipyard.session import new_run_dir
from clipyard.sources.manifest import write_manifest
from clipyard.tables import landed_utterances


def heldout_split(
    spark: SparkSession, tables_dir: str, source: str = "lehja_en", valid_share: float = 0.1, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """A validation set that shares no speaker and no recording with the training set.

    Utterances of one speaker belong together, and so do those with the same text and duration, which are the
    same recording under two paths. Whole groups go to validation until it holds its share of the audio time.
    Writes one manifest per new split, in utt_id order, below the output folder (``new_split=train``, ``valid``).
    """
    rows = landed_utterances(spark, tables_dir, "source", "split", "speaker_id", "audio_filepath", "duration", "text", "lang")
    rows = rows.filter((F.col("source") == source) & F.col("split").isin("train", "valid"))
    speaker = F.concat(F.lit("speaker "), F.col("speaker_id").cast("string"))
    recording = F.when(~is_blank("text"), F.concat(e4("duration").cast("string"), F.lit(" "), F.md5("text")))
    groups = connected_groups(rows.select(F.col("utt_id").alias("row"), F.explode(F.array(speaker, recording)).alias("key")))
    grouped = rows.join(groups.select(F.col("row").alias("utt_id"), "group"), "utt_id")
    weights = grouped.groupBy("group").agg(F.sum(F.greatest(F.coalesce(e4("duration"), F.lit(0)), F.lit(0))).alias("weight"))
    chosen = choose_groups(weights, valid_share, seed)
    new_split = F.when(F.col("chosen"), "valid").otherwise("train").alias("new_split")
    placed = grouped.join(chosen.select("group", new_split), "group")
    out = output_dir or new_run_dir(spark, "heldout_split")
    write_manifest(placed, f"{out}/manifests", order_by=("utt_id",), partition_by=("new_split",))
    return placed.select("utt_id", "split", F.col("group").alias("group_id"), "new_split")
