"""Reading the corpus tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.session import audio_session

TABLES = (
    "utterances",
    "raw_clips",
    "wav_files",
    "manifest_lines",
    "predictions",
    "mix_sources",
    "bucket_plans",
    "tokenizer_pieces",
)
#: Tables whose rows hold whole clips.
AUDIO_TABLES = ("raw_clips", "wav_files")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table, ``<tables_dir>/<name>.parquet``; those with audio are read a few rows at a time."""
    if name in AUDIO_TABLES:
        spark = audio_session(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed_utterances(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The landed manifest with one row per utt_id.

    Re-delivered lines keep their id and carry the same values, so removing exact copies
    leaves one row per utt_id. ``distinct`` is a hash aggregate on the selected columns,
    which lets later filters on any of them reach the Parquet scan. Only the requested
    columns are read (``utt_id`` is always kept).
    """
    df = read_table(spark, tables_dir, "utterances")
    if columns:
        keep = ["utt_id"] + [c for c in columns if c != "utt_id"]
        df = df.select(*keep)
    return df.distinct()


def bucket_plan(spark: SparkSession, tables_dir: str, plan: str) -> DataFrame:
    """The single row of one bucket plan (``edges``, ``batch_sizes``)."""
    return read_table(spark, tables_dir, "bucket_plans").filter(F.col("plan") == plan)
