"""Corpus statistics: per-group profiles, histograms, speaker spread, speaking rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.durations import E4_PER_HOUR, e4
from clipyard.functions.text import joined_words, words
from clipyard.operators.text_stats import characters


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def corpus_profile(df: DataFrame, by=("source", "split", "lang")) -> DataFrame:
    """Utterances, hours, duration range, vocabulary and alphabet size per group."""
    by = list(by)
    d = F.col("duration")
    base = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("utterances"),
        F.count(d).alias("with_duration"),
        F.coalesce(F.sum(e4("duration")), F.lit(0)).cast("long").alias("total_e4"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
    )
    vocab = df.select(*by, F.explode(words("text")).alias("word")).distinct()
    vocab_size = vocab.groupBy(*by).agg(F.count(F.lit(1)).alias("vocabulary"))
    alphabet = (
        vocab.select(*by, F.explode(characters("word")).alias("ch"))
        .distinct()
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("alphabet"))
    )
    out = _null_safe_join(_null_safe_join(base, vocab_size, by), alphabet, by)
    return out.select(
        *by,
        "utterances",
        "with_duration",
        "total_e4",
        (F.col("total_e4") / E4_PER_HOUR).alias("hours"),
        "min_duration",
        "max_duration",
        F.coalesce("vocabulary", F.lit(0)).cast("long").alias("vocabulary"),
        F.coalesce("alphabet", F.lit(0)).cast("long").alias("alphabet"),
    )


def duration_histogram(df: DataFrame, lo: float = 0.0, hi: float = 30.0, bins: int = 30, metric: str = "duration") -> DataFrame:
    """Equal-width bins over [lo, hi) with underflow bin 0 and overflow bin bins + 1, empty bins included."""
    m = F.col(metric)
    b = (
        F.when(m < lo, 0)
        .when(m >= hi, bins + 1)
        .otherwise(F.floor((m - F.lit(lo)) / F.lit(hi - lo) * bins) + 1)
        .cast("int")
    )
    counts = df.filter(m.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("utterances"))
    spark = df.sparkSession
    width = (hi - lo) / bins
    frame = spark.range(0, bins + 2).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select(
        "bin",
        F.when(F.col("bin") > 0, F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") <= bins, F.lit(lo) + F.col("bin") * width).alias("upper"),
    )
    return frame.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("utterances", F.lit(0)).alias("utterances")
    )


def speaker_profile(df: DataFrame) -> DataFrame:
    """Utterances, hours, sources and splits per speaker, and each speaker's share of utterances."""
    per = df.groupBy("speaker_id").agg(
        F.count(F.lit(1)).alias("utterances"),
        F.coalesce(F.sum(e4("duration")), F.lit(0)).alias("_e4"),
        F.count_distinct("source").alias("sources"),
        F.count_distinct("split").alias("splits"),
    )
    total = df.count()  # one number for the share
    return per.select(
        "speaker_id",
        "utterances",
        (F.col("_e4") / E4_PER_HOUR).alias("hours"),
        "sources",
        "splits",
        (F.col("utterances") / F.lit(float(total))).alias("share"),
    )


def speaking_rates(df: DataFrame) -> DataFrame:
    """Characters of the single-spaced words per second, for rows with a positive duration.

    Spark may evaluate a later filter on the rate before the one on the duration, so the division allows for zero.
    """
    chars = F.coalesce(F.length(joined_words("text")), F.lit(0)).cast("int")
    return df.filter(F.col("duration") > 0).withColumn("chars", chars).withColumn(
        "chars_per_second", F.try_divide("chars", "duration")
    )


def speaking_rate_outliers(df: DataFrame, min_rate: float = 2.0, max_rate: float = 30.0) -> DataFrame:
    rates = speaking_rates(df)
    r = F.col("chars_per_second")
    return rates.filter((r < min_rate) | (r > max_rate)).select("utt_id", "source", "lang", "duration", "chars", "chars_per_second")


def speaking_rate_histogram(df: DataFrame, hi: float = 40.0, bins: int = 20, by=("lang",)) -> DataFrame:
    """Bins of width hi / bins per group, plus an overflow bin; only bins with rows."""
    width = hi / bins
    r = F.col("chars_per_second")
    b = F.when(r >= hi, bins + 1).otherwise(F.floor(r / width) + 1).cast("int")
    out = speaking_rates(df).groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("utterances"))
    return out.select(
        *by,
        "bin",
        ((F.col("bin") - 1) * width).cast("double").alias("lower"),
        F.when(F.col("bin") <= bins, (F.col("bin") * width).cast("double")).alias("upper"),
        "utterances",
    )


def approx_duration_quantiles(df: DataFrame, qs=(0.5, 0.9, 0.99), by=("lang",), accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles per group (rank error at most n / accuracy) and exact n."""
    rows = df.filter(F.col("duration").isNotNull())
    agg = rows.groupBy(*by).agg(
        F.percentile_approx("duration", list(qs), accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*by, F.explode(pairs).alias("_p"), "n").select(*by, F.col("_p.q").alias("q"), F.col("_p.value").alias("value"), "n")


def speaker_split_overlap(df: DataFrame, train_split: str = "train", eval_splits=("valid", "test")) -> DataFrame:
    """Speakers heard in both the training split and an evaluation split of the same source.

    Counts are aggregated per (source, speaker, split) first, so a dominant speaker is one
    row per split whatever its number of utterances.
    """
    rows = df.filter(F.col("speaker_id").isNotNull() & F.col("split").isin(train_split, *eval_splits))
    per = rows.groupBy("source", "speaker_id", "split").agg(F.count(F.lit(1)).alias("_n"))
    is_train = F.col("split") == train_split
    out = per.groupBy("source", "speaker_id").agg(
        F.sum(F.when(is_train, F.col("_n")).otherwise(0)).alias("train_utterances"),
        F.sum(F.when(~is_train, F.col("_n")).otherwise(0)).alias("eval_utterances"),
        F.array_sort(F.collect_list(F.when(~is_train, F.col("split")))).alias("eval_splits"),
    )
    return out.filter((F.col("train_utterances") > 0) & (F.col("eval_utterances") > 0))
