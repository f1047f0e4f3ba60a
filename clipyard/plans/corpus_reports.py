"""Jobs over the landed utterance table: cleaning, validation, profiles and text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import filtering, profiling, text_stats
from clipyard.operators.ordering import assign_ordinals as _assign_ordinals
from clipyard.operators.ordering import assign_shards as _assign_shards
from clipyard.operators.ordering import shuffle_corpus as _shuffle_corpus
from clipyard.plans.sql_parts import DISTINCT_UTTERANCES as DU
from clipyard.plans.sql_parts import WS, chars, e4, words
from clipyard.session import new_run_dir
from clipyard.tables import landed_utterances, read_table

UTTERANCE_COLUMNS = ["utt_id", "source", "split", "lang", "audio_filepath", "duration", "text", "speaker_id", "ingested_at"]


def filter_duration(spark: SparkSession, tables_dir: str, min_duration: float = 0.1, max_duration: float = 20.0) -> DataFrame:
    """Manifest rows inside the training duration range, repeats kept."""
    return filtering.filter_duration(read_table(spark, tables_dir, "utterances"), min_duration, max_duration)


FILTER_DURATION_SQL = "SELECT * FROM utterances WHERE duration >= 0.1 AND duration <= 20.0"


def assign_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense landing order: ingested_at, then utt_id."""
    rows = read_table(spark, tables_dir, "utterances").select("utt_id", "ingested_at")
    return _assign_ordinals(rows, ["ingested_at", "utt_id"]).select("ordinal", "utt_id")


ASSIGN_ORDINALS_SQL = "SELECT row_number() OVER (ORDER BY ingested_at, utt_id) - 1 AS ordinal, utt_id FROM utterances"


def shuffle_corpus(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 0) -> DataFrame:
    return _shuffle_corpus(landed_utterances(spark, tables_dir), seed, epoch).select("utt_id", "position")


def assign_shards(spark: SparkSession, tables_dir: str, num_shards: int = 256, seed: int = 42) -> DataFrame:
    shuffled = _shuffle_corpus(landed_utterances(spark, tables_dir), seed)
    return _assign_shards(shuffled, num_shards).select("utt_id", "shard_id")


def dedupe_utterances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtering.dedupe_utterances(read_table(spark, tables_dir, "utterances"))


DEDUPE_UTTERANCES_SQL = f"""
SELECT u.*, count(*) OVER (PARTITION BY audio_filepath) AS path_count FROM {DU} u
"""


def validate_utterances(spark: SparkSession, tables_dir: str, write: bool = True) -> DataFrame:
    """Flag manifest-rule failures; write clean and quarantined rows to their own tables."""
    checked = filtering.utterance_issues(landed_utterances(spark, tables_dir, *UTTERANCE_COLUMNS))
    if write:
        out = new_run_dir(spark, "validate_utterances")
        checked = checked.checkpoint(eager=True)
        checked.filter("valid").drop("issues", "valid").write.parquet(f"{out}/clean")
        checked.filter("NOT valid").drop("valid").write.parquet(f"{out}/quarantine")
        clean = spark.read.parquet(f"{out}/clean").select("utt_id", F.array().cast("array<string>").alias("issues"), F.lit(True).alias("valid"))
        held = spark.read.parquet(f"{out}/quarantine").select("utt_id", "issues", F.lit(False).alias("valid"))
        return clean.unionByName(held)
    return checked.select("utt_id", "issues", "valid")


VALIDATE_UTTERANCES_SQL = f"""
SELECT utt_id, issues, len(issues) = 0 AS valid FROM (
  SELECT utt_id, list_sort(list_filter([
    CASE WHEN duration IS NULL THEN 'duration_missing' END,
    CASE WHEN duration <= 0 THEN 'duration_not_positive' END,
    CASE WHEN lang IS NULL OR lang NOT IN ('hi', 'en') THEN 'lang_unknown' END,
    CASE WHEN text IS NULL OR len({words('text')}) = 0 THEN 'text_blank' END,
    CASE WHEN NOT starts_with(audio_filepath, '/') THEN 'path_not_absolute' END
  ], lambda x: x IS NOT NULL)) AS issues FROM {DU})
"""


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtering.split_leakage(landed_utterances(spark, tables_dir, "source", "split", "text", "duration"))


SPLIT_LEAKAGE_SQL = f"""
WITH r AS (SELECT utt_id, source, split, text, {e4()} AS e4 FROM {DU}
           WHERE duration IS NOT NULL AND len({words('text')}) > 0),
t AS (SELECT source, text, e4, count(*) AS train_matches, min(utt_id) AS first_train_utt_id FROM r WHERE split = 'train' GROUP BY ALL)
SELECT r.utt_id, r.source, r.split, t.train_matches, t.first_train_utt_id
FROM r JOIN t USING (source, text, e4) WHERE r.split IN ('valid', 'test')
"""


def lang_script_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtering.lang_script_mismatch(landed_utterances(spark, tables_dir, "lang", "text"))


LANG_SCRIPT_MISMATCH_SQL = f"""
WITH s AS (SELECT utt_id, lang,
  CAST(length(regexp_replace(text, '[^\\x{{0900}}-\\x{{097F}}]', '', 'g')) AS INTEGER) AS deva,
  CAST(length(regexp_replace(text, '[^A-Za-z]', '', 'g')) AS INTEGER) AS latin
  FROM {DU} WHERE text IS NOT NULL),
t AS (SELECT *, CASE WHEN deva > latin THEN 'hi' WHEN latin > deva THEN 'en' END AS script FROM s)
SELECT utt_id, lang, deva, latin, script FROM t
WHERE script IS NOT NULL AND lower(trim(lang)) IS DISTINCT FROM script
"""


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.corpus_profile(landed_utterances(spark, tables_dir, "source", "split", "lang", "duration", "text"))


CORPUS_PROFILE_SQL = f"""
WITH u AS {DU},
b AS (SELECT source, split, lang, count(*) AS utterances, count(duration) AS with_duration,
        CAST(coalesce(sum({e4()}), 0) AS BIGINT) AS total_e4, min(duration) AS min_duration, max(duration) AS max_duration
      FROM u GROUP BY ALL),
w AS (SELECT DISTINCT source, split, lang, unnest({words('text')}) AS word FROM u),
v AS (SELECT source, split, lang, count(*) AS vocabulary FROM w GROUP BY ALL),
c AS (SELECT source, split, lang, count(DISTINCT ch) AS alphabet FROM (SELECT source, split, lang, unnest({chars('word')}) AS ch FROM w) GROUP BY ALL)
SELECT b.source, b.split, b.lang, utterances, with_duration, total_e4, total_e4 / 36000000 AS hours,
       min_duration, max_duration, CAST(coalesce(vocabulary, 0) AS BIGINT) AS vocabulary, CAST(coalesce(alphabet, 0) AS BIGINT) AS alphabet
FROM b LEFT JOIN v ON b.source = v.source AND b.split = v.split AND b.lang IS NOT DISTINCT FROM v.lang
       LEFT JOIN c ON b.source = c.source AND b.split = c.split AND b.lang IS NOT DISTINCT FROM c.lang
"""


def metric_histogram(spark: SparkSession, tables_dir: str, lo: float = 0.0, hi: float = 30.0, bins: int = 30) -> DataFrame:
    return profiling.duration_histogram(landed_utterances(spark, tables_dir, "duration"), lo, hi, bins)


METRIC_HISTOGRAM_SQL = f"""
WITH b AS (SELECT CAST(CASE WHEN duration < 0 THEN 0 WHEN duration >= 30 THEN 31
                       ELSE floor((duration - 0) / 30 * 30) + 1 END AS INTEGER) AS bin
           FROM {DU} WHERE duration IS NOT NULL),
f AS (SELECT CAST(i AS INTEGER) AS bin FROM range(0, 32) t(i))
SELECT f.bin, CASE WHEN f.bin > 0 THEN (f.bin - 1) * 1.0 END AS lower, CASE WHEN f.bin <= 30 THEN f.bin * 1.0 END AS upper,
       CAST(count(b.bin) AS BIGINT) AS utterances
FROM f LEFT JOIN b ON f.bin = b.bin GROUP BY f.bin
"""


def speaker_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.speaker_profile(landed_utterances(spark, tables_dir, "speaker_id", "duration", "source", "split"))


SPEAKER_PROFILE_SQL = f"""
SELECT speaker_id, count(*) AS utterances, coalesce(sum({e4()}), 0) / 36000000 AS hours,
       count(DISTINCT source) AS sources, count(DISTINCT split) AS splits,
       count(*) / (SELECT count(DISTINCT utt_id) FROM utterances) AS share
FROM {DU} GROUP BY speaker_id
"""

_RATE_ROWS = f"""(SELECT utt_id, source, lang, duration, CAST(coalesce(length(array_to_string({words('text')}, ' ')), 0) AS INTEGER) AS chars
   FROM {DU} WHERE duration > 0)"""


def speaking_rate_outliers(spark: SparkSession, tables_dir: str, min_rate: float = 2.0, max_rate: float = 30.0) -> DataFrame:
    return profiling.speaking_rate_outliers(landed_utterances(spark, tables_dir, "source", "lang", "duration", "text"), min_rate, max_rate)


SPEAKING_RATE_OUTLIERS_SQL = f"""
SELECT utt_id, source, lang, duration, chars, chars / duration AS chars_per_second FROM {_RATE_ROWS}
WHERE chars / duration < 2 OR chars / duration > 30
"""


def speaking_rate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.speaking_rate_histogram(landed_utterances(spark, tables_dir, "lang", "duration", "text"))


SPEAKING_RATE_HISTOGRAM_SQL = f"""
WITH r AS (SELECT lang, chars / duration AS rate FROM {_RATE_ROWS}),
b AS (SELECT lang, CAST(CASE WHEN rate >= 40 THEN 21 ELSE floor(rate / 2) + 1 END AS INTEGER) AS bin FROM r)
SELECT lang, bin, (bin - 1) * 2.0 AS lower, CASE WHEN bin <= 20 THEN bin * 2.0 END AS upper, count(*) AS utterances
FROM b GROUP BY ALL
"""


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_duration_quantiles(landed_utterances(spark, tables_dir, "lang", "duration"))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_stats.approx_vocabulary_size(landed_utterances(spark, tables_dir, "lang", "text"))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_stats.word_counts(landed_utterances(spark, tables_dir, "lang", "text"))


WORD_COUNTS_SQL = f"""
SELECT lang, word, count(*) AS count FROM (SELECT lang, unnest({words('text')}) AS word FROM {DU}) GROUP BY ALL
"""


def character_coverage(spark: SparkSession, tables_dir: str, coverage: float = 0.99) -> DataFrame:
    counts = text_stats.word_counts(landed_utterances(spark, tables_dir, "lang", "text"))
    return text_stats.character_coverage(counts, coverage)


CHARACTER_COVERAGE_SQL = f"""
WITH wc AS ({WORD_COUNTS_SQL}),
c AS (SELECT lang, ch AS char, CAST(sum(count) AS BIGINT) AS count FROM (SELECT lang, unnest({chars('word')}) AS ch, count FROM wc) GROUP BY ALL),
r AS (SELECT *, CAST(unicode(char) AS INTEGER) AS code_point,
        CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, unicode(char)) AS INTEGER) AS rank,
        sum(count) OVER (PARTITION BY lang ORDER BY count DESC, unicode(char) ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
        sum(count) OVER (PARTITION BY lang) AS total FROM c)
SELECT lang, char, code_point, count, rank, (cum - count) < 0.99 * total AS covered FROM r
"""


def alphabet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_stats.alphabet_report(landed_utterances(spark, tables_dir, "lang", "text"))


ALPHABET_REPORT_SQL = f"""
WITH c AS (SELECT lang, utt_id, unnest({chars('text')}) AS char FROM {DU} WHERE text IS NOT NULL),
k AS (SELECT * FROM c WHERE NOT regexp_full_match(char, '{WS}'))
SELECT lang, char, CAST(unicode(char) AS INTEGER) AS code_point, count(*) AS occurrences, count(DISTINCT utt_id) AS utterances,
  CASE WHEN lang = 'hi' THEN unicode(char) BETWEEN 2304 AND 2431
       WHEN lang = 'en' THEN regexp_full_match(char, '[A-Za-z'']') ELSE false END AS in_script
FROM k GROUP BY lang, char
"""


def oov_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text_stats.oov_rate(landed_utterances(spark, tables_dir, "lang", "split", "text"))


OOV_RATE_SQL = f"""
WITH u AS {DU},
t AS (SELECT lang, split, unnest({words('text')}) AS word FROM u),
v AS (SELECT DISTINCT lang, word FROM t WHERE split = 'train'),
c AS (SELECT t.lang, t.split, count(*) AS words, count(*) FILTER (WHERE v.word IS NULL) AS oov_words
      FROM t LEFT JOIN v ON t.lang IS NOT DISTINCT FROM v.lang AND t.word = v.word
      WHERE t.split IN ('valid', 'test') GROUP BY ALL),
g AS (SELECT DISTINCT lang, split FROM u WHERE split IN ('valid', 'test'))
SELECT g.lang, g.split, CAST(coalesce(words, 0) AS BIGINT) AS words, CAST(coalesce(oov_words, 0) AS BIGINT) AS oov_words,
       CASE WHEN coalesce(words, 0) > 0 THEN oov_words / words END AS oov_rate
FROM g LEFT JOIN c ON g.lang IS NOT DISTINCT FROM c.lang AND g.split = c.split
"""


def speaker_split_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speakers of a source heard in training and in validation or test: a leakage risk for WER."""
    rows = landed_utterances(spark, tables_dir, "source", "split", "speaker_id")
    return profiling.speaker_split_overlap(rows)


SPEAKER_SPLIT_OVERLAP_SQL = f"""
WITH r AS (SELECT source, speaker_id, split, count(*) AS n FROM {DU}
           WHERE speaker_id IS NOT NULL AND split IN ('train', 'valid', 'test') GROUP BY ALL),
g AS (SELECT source, speaker_id, sum(CASE WHEN split = 'train' THEN n ELSE 0 END) AS train_utterances,
        sum(CASE WHEN split <> 'train' THEN n ELSE 0 END) AS eval_utterances,
        list_sort(list(split) FILTER (WHERE split <> 'train')) AS eval_splits FROM r GROUP BY ALL)
SELECT source, speaker_id, CAST(train_utterances AS BIGINT) AS train_utterances, CAST(eval_utterances AS BIGINT) AS eval_utterances, eval_splits
FROM g WHERE train_utterances > 0 AND eval_utterances > 0
"""
