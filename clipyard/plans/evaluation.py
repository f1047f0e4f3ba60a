"""Jobs that score recogniser predictions: error rates, checkpoint ranking and review views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import batching, scoring
from clipyard.operators.significance import compare_with_best
from clipyard.functions.text import words
from clipyard.plans.sql_parts import edit_distance
from clipyard.plans.sql_parts import words as sql_words
from clipyard.tables import bucket_plan, landed_utterances, read_table

PRIMARY_EVAL_SET = "kathan_hi_valid"
EVAL_SETS = {"kathan_hi_valid": ("kathan_hi", "valid"), "lehja_en_valid": ("lehja_en", "valid")}


def _scored(spark, tables_dir):
    return scoring.utterance_error_rates(read_table(spark, tables_dir, "predictions"))


def utterance_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir).select(
        "utt_id", "checkpoint", "eval_set", "ref_words", "word_errors", "wer", "ref_chars", "char_errors", "cer"
    )


_SCORED_SQL = f"""(SELECT *, CAST(len(R) AS INTEGER) AS ref_words, CAST({edit_distance('R', 'H')} AS INTEGER) AS word_errors,
     CAST(len(RC) AS INTEGER) AS ref_chars, CAST({edit_distance('RC', 'HC')} AS INTEGER) AS char_errors
   FROM (SELECT *, list_transform(range(1, length(array_to_string(R, ' ')) + 1), lambda k: substring(array_to_string(R, ' '), k, 1)) AS RC,
                   list_transform(range(1, length(array_to_string(H, ' ')) + 1), lambda k: substring(array_to_string(H, ' '), k, 1)) AS HC
         FROM (SELECT *, {sql_words('text')} AS R, {sql_words('pred_text')} AS H FROM predictions)))"""

UTTERANCE_ERROR_RATES_SQL = f"""
SELECT utt_id, checkpoint, eval_set, ref_words, word_errors, CASE WHEN ref_words > 0 THEN word_errors / ref_words END AS wer,
  ref_chars, char_errors, CASE WHEN ref_chars > 0 THEN char_errors / ref_chars END AS cer
FROM {_SCORED_SQL}
"""


def error_rates_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = scoring.error_rates(_scored(spark, tables_dir), ["eval_set", "checkpoint", "lang"], ["eval_set", "checkpoint"])
    return rates.select(
        "eval_set", "checkpoint", "lang", "is_total", "utterances", "ref_words", "word_errors", "wer", "ref_chars", "char_errors", "cer"
    )


_GROUP_SUMS = """count(*) AS utterances, CAST(sum(ref_words) AS BIGINT) AS ref_words, CAST(sum(word_errors) AS BIGINT) AS word_errors,
  CASE WHEN sum(ref_words) > 0 THEN sum(word_errors) / sum(ref_words) END AS wer,
  CAST(sum(ref_chars) AS BIGINT) AS ref_chars, CAST(sum(char_errors) AS BIGINT) AS char_errors,
  CASE WHEN sum(ref_chars) > 0 THEN sum(char_errors) / sum(ref_chars) END AS cer"""

ERROR_RATES_BY_GROUP_SQL = f"""
WITH s AS {_SCORED_SQL}
SELECT eval_set, checkpoint, lang, false AS is_total, {_GROUP_SUMS} FROM s GROUP BY eval_set, checkpoint, lang
UNION ALL
SELECT eval_set, checkpoint, NULL AS lang, true AS is_total, {_GROUP_SUMS} FROM s GROUP BY eval_set, checkpoint
"""


def _checkpoint_rates(spark, tables_dir, eval_set=None):
    scored = _word_scored(spark, tables_dir)
    if eval_set is not None:
        scored = scored.filter(F.col("eval_set") == eval_set)
    return scoring.error_rates(scored, ["eval_set", "checkpoint"])


def select_checkpoints(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best checkpoints by WER on the first validation set."""
    return scoring.select_checkpoints(_checkpoint_rates(spark, tables_dir, PRIMARY_EVAL_SET), k)


SELECT_CHECKPOINTS_SQL = f"""
WITH s AS {_SCORED_SQL},
r AS (SELECT checkpoint, CASE WHEN sum(ref_words) > 0 THEN sum(word_errors) / sum(ref_words) END AS wer,
        CAST(sum(word_errors) AS BIGINT) AS word_errors, CAST(sum(ref_words) AS BIGINT) AS ref_words
      FROM s WHERE eval_set = 'kathan_hi_valid' GROUP BY checkpoint),
o AS (SELECT CAST(row_number() OVER (ORDER BY wer ASC NULLS LAST, checkpoint) AS INTEGER) AS rank, * FROM r)
SELECT rank, checkpoint, wer, word_errors, ref_words FROM o WHERE rank <= 5
"""


def suspect_reference_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which transcript words do most hypotheses correct in the same way? They are worth a look by hand."""
    return scoring.suspect_reference_words(read_table(spark, tables_dir, "predictions"))


def checkpoint_significance(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Does the best checkpoint of each evaluation set really beat the others, or was it lucky with the utterances?"""
    predictions = read_table(spark, tables_dir, "predictions")
    found = compare_with_best(scoring.utterance_error_rates(predictions, chars=False), seed=seed)
    return found.select("eval_set", "checkpoint", F.col("best").alias("best_checkpoint"), "utterances", "wer", "best_wer", "better_share")


def checkpoint_wer_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.wer_trend(_checkpoint_rates(spark, tables_dir))


CHECKPOINT_WER_TREND_SQL = f"""
WITH s AS {_SCORED_SQL},
r AS (SELECT eval_set, checkpoint, CASE WHEN sum(ref_words) > 0 THEN sum(word_errors) / sum(ref_words) END AS wer FROM s GROUP BY ALL),
w AS (SELECT *, lag(wer) OVER (PARTITION BY eval_set ORDER BY checkpoint) AS previous_wer,
        min(wer) OVER (PARTITION BY eval_set ORDER BY checkpoint ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before,
        row_number() OVER (PARTITION BY eval_set ORDER BY checkpoint) AS n FROM r)
SELECT eval_set, checkpoint, wer, previous_wer, wer - previous_wer AS delta,
  CASE WHEN n = 1 THEN true ELSE coalesce(wer < best_before, best_before IS NULL AND wer IS NOT NULL) END AS best_so_far
FROM w
"""


def _word_scored(spark, tables_dir):
    return scoring.utterance_error_rates(read_table(spark, tables_dir, "predictions"), chars=False)


def wer_by_duration_bucket(spark: SparkSession, tables_dir: str, plan: str = "overflow_17") -> DataFrame:
    edges, sizes = batching.plan_arrays(bucket_plan(spark, tables_dir, plan))
    scored = batching.assign_buckets(_word_scored(spark, tables_dir), edges, sizes)
    out = scoring.error_rates(scored, ["eval_set", "checkpoint", "bucket"])
    return out.select("eval_set", "checkpoint", "bucket", "utterances", "ref_words", "word_errors", "wer")


_RATE_SUMS = """count(*) AS utterances, CAST(sum(ref_words) AS BIGINT) AS ref_words, CAST(sum(word_errors) AS BIGINT) AS word_errors,
  CASE WHEN sum(ref_words) > 0 THEN sum(word_errors) / sum(ref_words) END AS wer"""

WER_BY_DURATION_BUCKET_SQL = f"""
WITH s AS {_SCORED_SQL}, p AS (SELECT * FROM bucket_plans WHERE plan = 'overflow_17'),
b AS (SELECT s.*, CASE WHEN s.duration IS NULL THEN NULL
        WHEN len(p.batch_sizes) = len(p.edges) AND len(list_filter(p.edges, lambda e: e < s.duration)) = len(p.edges) THEN NULL
        ELSE CAST(len(list_filter(p.edges, lambda e: e < s.duration)) AS INTEGER) END AS bucket FROM s, p)
SELECT eval_set, checkpoint, bucket, {_RATE_SUMS} FROM b GROUP BY ALL
"""


def speaker_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WER per speaker and checkpoint; speakers come from the landed utterances."""
    speakers = landed_utterances(spark, tables_dir, "speaker_id")
    scored = _word_scored(spark, tables_dir).join(speakers, "utt_id", "left")
    out = scoring.error_rates(scored, ["eval_set", "checkpoint", "speaker_id"])
    return out.select("eval_set", "checkpoint", "speaker_id", "utterances", "ref_words", "word_errors", "wer")


SPEAKER_ERROR_RATES_SQL = f"""
WITH s AS {_SCORED_SQL}, sp AS (SELECT DISTINCT ON (utt_id) utt_id, speaker_id FROM utterances)
SELECT eval_set, checkpoint, speaker_id, {_RATE_SUMS} FROM s LEFT JOIN sp USING (utt_id) GROUP BY ALL
"""


def worst_utterances(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    rows = read_table(spark, tables_dir, "predictions").distinct().filter(F.size(words("text")) > 0)
    scored = scoring.utterance_error_rates(rows, chars=False)
    return scoring.worst_utterances(scored, k).select(
        "eval_set", "checkpoint", "rank", "utt_id", "wer", "word_errors", "ref_words", "text", "pred_text"
    )


WORST_UTTERANCES_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, CASE WHEN ref_words > 0 THEN word_errors / ref_words END AS wer
           FROM (SELECT *, CAST(len(R) AS INTEGER) AS ref_words, CAST({edit_distance('R', 'H')} AS INTEGER) AS word_errors
                 FROM (SELECT *, {sql_words('text')} AS R, {sql_words('pred_text')} AS H FROM (SELECT DISTINCT * FROM predictions))))
           WHERE wer IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY eval_set, checkpoint ORDER BY wer DESC, word_errors DESC, utt_id,
        pred_text ASC NULLS FIRST, text ASC NULLS FIRST, audio_filepath, duration ASC NULLS FIRST, lang ASC NULLS FIRST) AS INTEGER) AS rank FROM s)
SELECT eval_set, checkpoint, rank, utt_id, wer, word_errors, ref_words, text, pred_text FROM r WHERE rank <= 20
"""


def failed_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.prediction_failures(read_table(spark, tables_dir, "predictions"))


FAILED_PREDICTIONS_SQL = f"""
WITH p AS (SELECT * FROM predictions),
d AS (SELECT eval_set, checkpoint, count(*) AS n FROM (SELECT DISTINCT * FROM p) GROUP BY ALL)
SELECT eval_set, checkpoint, count(*) AS rows, count(*) FILTER (WHERE pred_text IS NULL) AS null_pred,
  count(*) FILTER (WHERE pred_text IS NOT NULL AND len({sql_words('pred_text')}) = 0) AS empty_pred,
  count(*) FILTER (WHERE len({sql_words('text')}) = 0) AS empty_ref, count(*) - any_value(d.n) AS repeated_rows
FROM p JOIN d USING (eval_set, checkpoint) GROUP BY ALL
"""


def wer_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.rate_histogram(_word_scored(spark, tables_dir), "wer", 10)


WER_HISTOGRAM_SQL = f"""
WITH s AS (SELECT eval_set, checkpoint, CASE WHEN ref_words > 0 THEN word_errors / ref_words END AS wer FROM {_SCORED_SQL}),
b AS (SELECT eval_set, checkpoint, CAST(CASE WHEN wer IS NULL THEN NULL WHEN wer >= 1 THEN 11 ELSE floor(wer * 10) + 1 END AS INTEGER) AS bin FROM s)
SELECT eval_set, checkpoint, bin, (bin - 1) / 10 AS lower, CASE WHEN bin <= 10 THEN bin / 10 END AS upper, count(*) AS utterances
FROM b GROUP BY ALL
"""


def prediction_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utterances of each evaluation set that a checkpoint of the set has no prediction for."""
    rows = landed_utterances(spark, tables_dir, "source", "split")
    expected = None
    for name, (source, split) in EVAL_SETS.items():
        part = rows.filter((F.col("source") == source) & (F.col("split") == split)).select(F.lit(name).alias("eval_set"), "utt_id")
        expected = part if expected is None else expected.unionByName(part)
    return scoring.prediction_gaps(expected, read_table(spark, tables_dir, "predictions"))


PREDICTION_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT CASE WHEN source = 'kathan_hi' THEN 'kathan_hi_valid' ELSE 'lehja_en_valid' END AS eval_set, utt_id
           FROM utterances WHERE split = 'valid' AND source IN ('kathan_hi', 'lehja_en')),
c AS (SELECT DISTINCT eval_set, checkpoint FROM predictions)
SELECT e.eval_set, c.checkpoint, e.utt_id FROM e JOIN c USING (eval_set)
WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.eval_set = e.eval_set AND p.checkpoint = c.checkpoint AND p.utt_id = e.utt_id)
"""


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.error_breakdown(read_table(spark, tables_dir, "predictions"))


def word_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.word_accuracy(read_table(spark, tables_dir, "predictions"))
