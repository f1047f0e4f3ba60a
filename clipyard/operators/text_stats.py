"""Word and character statistics of transcripts: vocabulary, alphabet, coverage, OOV."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.text import WHITE_SPACE_CLASS, words

# Every code point, a surrogate pair counting as one.
_ANY_CHAR = r"(?s)(.)"


def characters(text) -> "F.Column":
    """Array of the one-character strings of ``text``, in order."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(_ANY_CHAR), 1)


def code_point(ch) -> "F.Column":
    """The code point of a one-character string."""
    c = F.col(ch) if isinstance(ch, str) else ch
    return F.conv(F.hex(F.encode(c, "UTF-32")), 16, 10).cast("int")


def word_counts(df: DataFrame, by=("lang",)) -> DataFrame:
    """One row per (group, word) with its number of occurrences."""
    return (
        df.select(*by, F.explode(words("text")).alias("word"))
        .groupBy(*by, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def character_counts(counts: DataFrame, by=("lang",)) -> DataFrame:
    """Code points of the words, weighted by word count (words never hold white space)."""
    chars = counts.select(*by, F.explode(characters("word")).alias("char"), "count")
    return chars.groupBy(*by, "char").agg(F.sum("count").cast("long").alias("count")).withColumn("code_point", code_point("char"))


def character_coverage(counts: DataFrame, coverage: float = 0.99, by=("lang",)) -> DataFrame:
    """Rank characters by frequency (ties by code point) and mark those reaching ``coverage``.

    The window runs per language over its alphabet, which does not grow with the corpus.
    """
    chars = character_counts(counts, by)
    w = Window.partitionBy(*by).orderBy(F.col("count").desc(), F.col("code_point").asc())
    ranked = (
        chars.withColumn("rank", F.row_number().over(w).cast("int"))
        .withColumn("_cum", F.sum("count").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_total", F.sum("count").over(Window.partitionBy(*by)))
    )
    # covered for ranks up to the first whose cumulative count reaches the target
    covered = (F.col("_cum") - F.col("count")) < F.lit(float(coverage)) * F.col("_total")
    return ranked.select(*by, "char", "code_point", "count", "rank", covered.alias("covered"))


def alphabet_report(df: DataFrame, by=("lang",)) -> DataFrame:
    """Every non-white-space code point per language with occurrences, utterances and script flag."""
    rows = df.filter(F.col("text").isNotNull())
    chars = rows.select(*by, "utt_id", F.explode(characters("text")).alias("char")).filter(
        ~F.col("char").rlike("^" + WHITE_SPACE_CLASS + "$")
    )
    per_utt = chars.groupBy(*by, "char", "utt_id").agg(F.count(F.lit(1)).alias("_n"))
    out = per_utt.groupBy(*by, "char").agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("utterances"))
    cp = code_point("char")
    in_script = (
        F.when(F.col("lang") == "hi", cp.between(0x0900, 0x097F))
        .when(F.col("lang") == "en", F.col("char").rlike("^[A-Za-z']$"))
        .otherwise(F.lit(False))
    )
    return out.select(*by, "char", cp.alias("code_point"), "occurrences", "utterances", F.coalesce(in_script, F.lit(False)).alias("in_script"))


def oov_rate(df: DataFrame, train_split: str = "train", eval_splits=("valid", "test")) -> DataFrame:
    """Share of evaluation word occurrences missing from the same language's training words.

    Evaluation words are counted per (lang, split, word) before the lookup, so a frequent
    word costs one join row.
    """
    tokens = df.select("lang", "split", F.explode(words("text")).alias("word"))
    vocab = tokens.filter(F.col("split") == train_split).select(F.col("lang").alias("_vl"), F.col("word").alias("_vw")).distinct()
    evals = tokens.filter(F.col("split").isin(*eval_splits)).groupBy("lang", "split", "word").agg(F.count(F.lit(1)).alias("_n"))
    looked = evals.join(vocab, F.col("lang").eqNullSafe(F.col("_vl")) & (F.col("word") == F.col("_vw")), "left")
    counted = looked.groupBy("lang", "split").agg(
        F.sum("_n").alias("words"),
        F.sum(F.when(F.col("_vw").isNull(), F.col("_n")).otherwise(0)).alias("oov_words"),
    )
    groups = df.filter(F.col("split").isin(*eval_splits)).select("lang", "split").distinct()
    out = groups.join(
        counted.select(F.col("lang").alias("_cl"), F.col("split").alias("_cs"), "words", "oov_words"),
        F.col("lang").eqNullSafe(F.col("_cl")) & (F.col("split") == F.col("_cs")),
        "left",
    ).select(
        "lang",
        "split",
        F.coalesce("words", F.lit(0)).cast("long").alias("words"),
        F.coalesce("oov_words", F.lit(0)).cast("long").alias("oov_words"),
    )
    return out.withColumn("oov_rate", F.try_divide(F.col("oov_words").cast("double"), F.col("words")))


def approx_vocabulary_size(df: DataFrame, by=("lang",), rsd: float = 0.01) -> DataFrame:
    """Exact word occurrences and a HyperLogLog++ estimate of distinct words per group."""
    tokens = df.select(*by, F.explode(words("text")).alias("word"))
    return tokens.groupBy(*by).agg(
        F.count(F.lit(1)).alias("words"), F.approx_count_distinct("word", rsd).alias("distinct_words")
    )
