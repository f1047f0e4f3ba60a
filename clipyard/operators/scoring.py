"""Scoring predictions: per-row error counts, corpus rates per group, checkpoint ranking.

Corpus rates are always ``sum(errors) / sum(reference length)``, never a mean of per-row
rates; they may exceed 1 and are null when the reference length is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.functions.alignment import DELETION, MATCH, SUBSTITUTION, align_words, heard_words
from clipyard.functions.joins import broadcast_if_small, spread_for_cpu
from clipyard.functions.scoring import with_scores
from clipyard.functions.text import words


def utterance_error_rates(df: DataFrame, ref: str = "text", hyp: str = "pred_text", chars: bool = True) -> DataFrame:
    """Add ref_words, word_errors, wer (and ref_chars, char_errors, cer) to every row."""
    return with_scores(df, ref, hyp, chars=chars)


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den))


def _sums(chars: bool = True):
    out = [
        F.count(F.lit(1)).alias("utterances"),
        F.sum("ref_words").cast("long").alias("ref_words"),
        F.sum("word_errors").cast("long").alias("word_errors"),
    ]
    if chars:
        out += [F.sum("ref_chars").cast("long").alias("ref_chars"), F.sum("char_errors").cast("long").alias("char_errors")]
    return out


def error_rates(scored: DataFrame, by: list[str], total_by: list[str] | None = None) -> DataFrame:
    """Corpus WER and CER per ``by`` group, plus total rows per ``total_by`` when given.

    Totals come from grouping sets, so the scored rows are read once. Total rows carry
    null in the columns of ``by`` that are not in ``total_by`` and ``is_total`` true.
    """
    chars = "char_errors" in scored.columns
    if total_by is None:
        out = scored.groupBy(*by).agg(*_sums(chars))
    else:
        extra = [c for c in by if c not in total_by]
        out = scored.groupingSets([by, total_by], *by).agg(*_sums(chars), F.grouping(extra[0]).alias("_g"))
        out = out.withColumn("is_total", F.col("_g") == 1).drop("_g")
    out = out.withColumn("wer", _rate("word_errors", "ref_words"))
    return out.withColumn("cer", _rate("char_errors", "ref_chars")) if chars else out


def select_checkpoints(rates: DataFrame, k: int = 5) -> DataFrame:
    """The k checkpoints with the lowest WER (ties to the earlier step, null WER last)."""
    top = rates.orderBy(F.col("wer").asc_nulls_last(), F.col("checkpoint").asc()).limit(k)
    w = Window.orderBy(F.col("wer").asc_nulls_last(), F.col("checkpoint").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "checkpoint", "wer", "word_errors", "ref_words")


def wer_trend(rates: DataFrame, series: str = "eval_set", step: str = "checkpoint") -> DataFrame:
    """WER per step with the previous step's WER, the change and whether it is the best so far."""
    w = Window.partitionBy(series).orderBy(step)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return rates.select(
        series,
        step,
        "wer",
        F.lag("wer").over(w).alias("previous_wer"),
        (F.col("wer") - F.lag("wer").over(w)).alias("delta"),
        F.when(F.row_number().over(w) == 1, True)
        .otherwise(F.coalesce(F.col("wer") < F.min("wer").over(earlier), F.min("wer").over(earlier).isNull() & F.col("wer").isNotNull()))
        .alias("best_so_far"),
    )


def worst_utterances(scored: DataFrame, k: int = 20, by=("eval_set", "checkpoint")) -> DataFrame:
    """Top k rows per group by WER (then errors, utt_id, hypothesis).

    Spark plans this as a window group limit, so only k rows per group and map task are
    shuffled even for a very large group.
    """
    w = Window.partitionBy(*by).orderBy(
        F.col("wer").desc(),
        F.col("word_errors").desc(),
        F.col("utt_id").asc(),
        F.col("pred_text").asc_nulls_first(),
        F.col("text").asc_nulls_first(),
        F.col("audio_filepath").asc(),
        F.col("duration").asc_nulls_first(),
        F.col("lang").asc_nulls_first(),
    )
    ranked = scored.filter(F.col("ref_words") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def prediction_gaps(expected: DataFrame, predictions: DataFrame) -> DataFrame:
    """(eval_set, checkpoint, utt_id) of each set member lacking a prediction.

    ``expected`` holds (eval_set, utt_id); each is paired with the set's checkpoints, which
    are few and broadcast after a size check, so no set lands in one task.
    """
    checkpoints = predictions.select("eval_set", "checkpoint").distinct()
    pairs = expected.join(broadcast_if_small(checkpoints), "eval_set")
    seen = predictions.select("eval_set", "checkpoint", "utt_id")
    return pairs.join(seen, ["eval_set", "checkpoint", "utt_id"], "left_anti").select("eval_set", "checkpoint", "utt_id")


def with_alignment(df: DataFrame, ref: str = "text", hyp: str = "pred_text") -> DataFrame:
    """Add ``_rw`` (reference words) and ``_al`` (substitutions, deletions, insertions, ref_status)."""
    return spread_for_cpu(df).withColumn("_rw", words(ref)).withColumn("_al", align_words(F.col("_rw"), words(hyp)))


def error_breakdown(df: DataFrame, by=("eval_set", "checkpoint")) -> DataFrame:
    """Substitutions, deletions and insertions per group, with WER from their sum."""
    aligned = with_alignment(df)
    out = aligned.groupBy(*by).agg(
        F.sum("_al.substitutions").cast("long").alias("substitutions"),
        F.sum("_al.deletions").cast("long").alias("deletions"),
        F.sum("_al.insertions").cast("long").alias("insertions"),
        F.sum(F.size("_rw")).cast("long").alias("ref_words"),
    )
    out = out.withColumn("errors", F.col("substitutions") + F.col("deletions") + F.col("insertions"))
    return out.select(*by, "substitutions", "deletions", "insertions", "errors", "ref_words", _rate("errors", "ref_words").alias("wer"))


def word_accuracy(df: DataFrame, by=("eval_set", "checkpoint")) -> DataFrame:
    """How often each reference word was aligned to an equal, a different or no hypothesis word."""
    aligned = with_alignment(df)
    exploded = aligned.select(*by, F.explode(F.arrays_zip(F.col("_rw").alias("w"), F.col("_al.ref_status").alias("s"))).alias("_p"))
    status = F.col("_p.s")
    out = exploded.groupBy(*by, F.col("_p.w").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum(F.when(status == MATCH, 1).otherwise(0)).cast("long").alias("correct"),
        F.sum(F.when(status == SUBSTITUTION, 1).otherwise(0)).cast("long").alias("substituted"),
        F.sum(F.when(status == DELETION, 1).otherwise(0)).cast("long").alias("deleted"),
    )
    return out.withColumn("accuracy", F.col("correct") / F.col("occurrences"))


def suspect_reference_words(df: DataFrame, least: int = 3) -> DataFrame:
    """Reference words that more than half of the hypotheses replace by the same other word, or leave out.

    Every distinct hypothesis of a checkpoint with any words counts once; references with fewer than ``least`` are
    left out. Words are counted by a digest of their reference, which the few results get back at the end.
    """
    keys = ["eval_set", "utt_id", "_text"]
    rows = df.filter((F.size(words("text")) > 0) & (F.size(words("pred_text")) > 0))
    rows = rows.select("eval_set", "utt_id", F.md5("text").alias("_text"), "text", "checkpoint", "pred_text").distinct()
    said = spread_for_cpu(rows).select(*keys, words("text").alias("_rw"), words("pred_text").alias("_hw"))
    pairs = said.select(*keys, F.posexplode(F.arrays_zip(F.col("_rw").alias("word"), heard_words("_rw", "_hw").alias("heard"))).alias("position", "_p"))
    counts = pairs.groupBy(*keys, "position", "_p").agg(F.count(F.lit(1)).cast("int").alias("n"))
    most = counts.groupBy(*keys, "position").agg(F.sum("n").cast("int").alias("hypotheses"), F.max("n").alias("agreeing"), F.max_by("_p", "n").alias("_p"))
    suspect = most.filter((F.col("hypotheses") >= least) & (2 * F.col("agreeing") > F.col("hypotheses")) & ~F.col("_p.word").eqNullSafe(F.col("_p.heard")))
    texts = rows.select(*keys, "text").distinct()
    return suspect.join(texts, keys).select("eval_set", "utt_id", "text", "position", "_p.word", "_p.heard", "hypotheses", "agreeing")


def prediction_failures(df: DataFrame, by=("eval_set", "checkpoint")) -> DataFrame:
    """Rows, null and empty hypotheses, empty references and exact repeats per group."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    return copies.groupBy(*by).agg(
        F.sum(c).alias("rows"),
        F.sum(F.when(F.col("pred_text").isNull(), c).otherwise(0)).alias("null_pred"),
        F.sum(F.when(F.col("pred_text").isNotNull() & (F.size(words("pred_text")) == 0), c).otherwise(0)).alias("empty_pred"),
        F.sum(F.when(F.size(words("text")) == 0, c).otherwise(0)).alias("empty_ref"),
        (F.sum(c) - F.count(F.lit(1))).alias("repeated_rows"),
    )


def rate_histogram(scored: DataFrame, rate: str = "wer", bins: int = 10, by=("eval_set", "checkpoint")) -> DataFrame:
    """Tenth-wide bins of a per-row rate in [0, 1) plus an overflow bin; null rates form bin null."""
    r = F.col(rate)
    b = F.when(r.isNull(), F.lit(None)).when(r >= 1, bins + 1).otherwise(F.floor(r * bins) + 1).cast("int")
    out = scored.withColumn("bin", b).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("utterances"))
    return out.select(
        *by,
        "bin",
        ((F.col("bin") - 1) / bins).alias("lower"),
        F.when(F.col("bin") <= bins, F.col("bin") / bins).alias("upper"),
        "utterances",
    )
