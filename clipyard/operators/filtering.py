"""Filters, deduplication and validation of landed manifest rows."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.functions.durations import e4, in_duration_range
from clipyard.functions.text import WHITE_SPACE_RUN, is_blank, words

KNOWN_LANGS = ("hi", "en")


def filter_duration(df: DataFrame, min_duration: float = 0.1, max_duration: float = 20.0) -> DataFrame:
    """Keep rows with ``min_duration <= duration <= max_duration``; nulls are dropped.

    A plain comparison, so Catalyst pushes it into the Parquet or JSON scan.
    """
    if min_duration > max_duration:
        raise ValueError("min_duration must not exceed max_duration")
    return df.filter(in_duration_range("duration", min_duration, max_duration))


def dedupe_utterances(df: DataFrame) -> DataFrame:
    """One row per utt_id (repeated rows are exact copies), plus ``path_count``: distinct
    utt_ids sharing the exact path. The per-path counts are joined back, so a hot path is
    one aggregated row, and AQE splits the skewed side of the join.
    """
    once = df.distinct()
    shared = once.groupBy("audio_filepath").agg(F.count(F.lit(1)).alias("path_count"))
    return once.join(shared, "audio_filepath").select(*df.columns, "path_count")


def utterance_issues(df: DataFrame, known_langs=KNOWN_LANGS) -> DataFrame:
    """Add ``issues`` (sorted names of failed manifest rules) and ``valid``."""
    d, lang = F.col("duration"), F.col("lang")
    rules = [
        ("duration_missing", d.isNull()),
        ("duration_not_positive", d.isNotNull() & (d <= 0)),
        ("lang_unknown", lang.isNull() | ~lang.isin(*known_langs)),
        ("text_blank", is_blank("text")),
        ("path_not_absolute", ~F.col("audio_filepath").startswith("/")),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules)])
    issues = F.filter(flagged, lambda x: x.isNotNull())
    return df.withColumn("issues", issues).withColumn("valid", F.size("issues") == 0)


def split_leakage(df: DataFrame, eval_splits=("valid", "test"), train_split: str = "train") -> DataFrame:
    """Evaluation rows whose (source, text, e4) also occurs in the training split.

    Both sides are aggregated per match key before the join, so a hot key costs one row.
    """
    rows = df.filter(~is_blank("text") & F.col("duration").isNotNull()).withColumn("_e4", e4("duration"))
    keys = ["source", "text", "_e4"]
    train = rows.filter(F.col("split") == train_split).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("train_matches"), F.min("utt_id").alias("first_train_utt_id")
    )
    evaluation = rows.filter(F.col("split").isin(*eval_splits)).select("utt_id", "split", *keys)
    return evaluation.join(train, keys).select(
        "utt_id", "source", "split", "train_matches", "first_train_utt_id"
    )


def _letters(text) -> tuple[Column, Column]:
    """Numbers of Devanagari code points and of Latin letters."""
    count = lambda others: F.length(F.regexp_replace(text, others, "")).cast("int")
    return count(r"[^\x{0900}-\x{097F}]"), count(r"[^A-Za-z]")


def _script(deva, latin) -> Column:
    """The language of the script that most letters are in; null for a tie."""
    return F.when(deva > latin, "hi").when(latin > deva, "en")


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode normal form C, for which Spark has no function."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def repair_manifest(df: DataFrame, min_duration: float = 0.1, max_duration: float = 20.0) -> DataFrame:
    """Repair ``text`` and ``lang``, and say in ``reject`` why a row can't be used (null if it can).

    Text is composed and single-spaced, without zero-width joiners at the start of words. Tags are trimmed and
    lower-cased, three-letter ones shortened; where that gives no known language, the script of the text decides.
    The first reason counts: 'duration' (null or out of range), 'text' (no words), 'lang' (unknown).
    """
    cleaned = F.transform(words(composed("text")), lambda w: F.regexp_replace(w, "^\u200d+", ""))
    text = F.when(F.col("text").isNotNull(), F.array_join(F.filter(cleaned, lambda w: w != ""), " "))
    tag = F.lower(F.regexp_replace("lang", f"^{WHITE_SPACE_RUN}|{WHITE_SPACE_RUN}$", ""))
    tag = F.when(tag == "hin", "hi").when(tag == "eng", "en").otherwise(tag)
    repaired = df.withColumn("text", text)
    repaired = repaired.withColumn("lang", F.when(tag.isin(*KNOWN_LANGS), tag).otherwise(_script(*_letters(F.col("text")))))
    usable = in_duration_range("duration", min_duration, max_duration)
    reject = F.when(~usable, "duration").when(F.coalesce(F.col("text"), F.lit("")) == "", "text").when(F.col("lang").isNull(), "lang")
    return repaired.withColumn("reject", reject)


def lang_script_mismatch(df: DataFrame) -> DataFrame:
    """Rows whose trimmed, lower-cased lang differs from the majority script of the text."""
    text = F.col("text")
    deva, latin = _letters(text)
    scored = df.filter(text.isNotNull()).withColumn("deva", deva).withColumn("latin", latin)
    scored = scored.withColumn("script", _script(F.col("deva"), F.col("latin")))
    tag = F.lower(F.trim(F.col("lang")))
    return scored.filter(F.col("script").isNotNull() & ~tag.eqNullSafe(F.col("script"))).select(
        "utt_id", "lang", "deva", "latin", "script"
    )
