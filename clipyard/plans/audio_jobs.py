"""Jobs over raw clips and audio files: preparation, transcoding, features, shards."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.durations import in_duration_range
from clipyard.functions.joins import broadcast_if_small
from clipyard.operators import audio
from clipyard.operators.inference import transcribe_each
from clipyard.operators.numbering import numbered, row_numbers
from clipyard.operators.ordering import assign_shards, shuffle_corpus
from clipyard.session import audio_session, checkpoint_dir, new_run_dir, require_mounted
from clipyard.sources import audio_files, corpus, tarred, versioned
from clipyard.sources.manifest import write_single_manifest
from clipyard.tables import landed_utterances, read_table

log = logging.getLogger(__name__)

#: Hashes of file names that are sent to all tasks to skip unwanted audio; for longer manifests every file is transcribed.
SENT_NAMES = 2_000_000


def read_corpus_split(spark: SparkSession, tables_dir: str, corpus_name: str = "lehja", split: str = "valid") -> DataFrame:
    """One requested split of a raw corpus in source order, aliases resolved, audio undecoded."""
    rows = corpus.read_corpus_split(read_table(spark, tables_dir, "raw_clips"), corpus_name, split, with_order=True)
    return rows.orderBy("_file", "_row").drop("_file", "_row")


READ_CORPUS_SPLIT_SQL = """
SELECT 'valid' AS requested_split, 'test' AS read_split, audio_filepath.path AS path, audio_filepath.bytes AS audio_bytes, text
FROM raw_clips WHERE corpus = 'lehja' AND split = 'test' AND subset IS NULL
"""


def transcode_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw clip re-encoded as PCM-16 WAV, in source order; bad clips flagged, not fatal here."""
    raw = read_table(spark, tables_dir, "raw_clips").select(
        F.col("audio_filepath.path").alias("path"), F.col("audio_filepath.bytes").alias("audio"), "_metadata.file_path", "_metadata.row_index"
    )
    out = audio.transcode_audio(raw.orderBy("file_path", "row_index").select("path", "audio"), on_error="keep")
    return out.select("path", "sample_rate", "channels", "num_frames", "duration", F.col("error").isNotNull().alias("error"), "wav")


def audio_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clips, frames and seconds per corpus, encoding, rate and channel count (header reads only)."""
    raw = read_table(spark, tables_dir, "raw_clips").select("corpus", F.col("audio_filepath.bytes").alias("audio"))
    h = audio.decode_headers(raw).drop("audio")
    h = h.withColumn("encoding", F.when(F.col("error").isNotNull(), "bad").otherwise(F.col("encoding")))
    return h.groupBy("corpus", "encoding", "sample_rate", "channels").agg(
        F.count(F.lit(1)).alias("clips"),
        F.coalesce(F.sum("num_frames"), F.lit(0)).cast("long").alias("frames"),
        F.coalesce(F.sum(F.col("num_frames") / F.col("sample_rate")), F.lit(0.0)).alias("seconds"),
    )


def _prepare(spark, tables_dir, corpus_name, split, lang, output_dir, on_error):
    corpus.check_request(corpus_name, split, lang)
    root = require_mounted(output_dir or new_run_dir(spark, f"prepare_corpus/{corpus_name}/{split}")).rstrip("/")
    if not os.path.isabs(root):
        raise ValueError("output folder must be absolute")
    new = f"{root}.new-{uuid.uuid4().hex[:12]}"
    os.makedirs(new)
    rows = corpus.read_corpus_split(read_table(spark, tables_dir, "raw_clips"), corpus_name, split, with_order=True)
    ranked = numbered(rows, row_numbers(rows.select("_file", "_row"), ordinal=F.lit(True)))
    written = audio_files.write_wavs(ranked, new, on_error=on_error, final_dir=root).withColumn("lang", F.lit(lang))
    checkpoint_dir(spark)
    written = written.checkpoint(eager=True)  # the file writes happen here, once
    good = written.filter(F.col("error").isNull())
    write_single_manifest(good, os.path.join(new, f"{lang}_manifest.json"))
    n_good = good.count()
    n_bad = written.count() - n_good
    if on_error == "keep":
        written.filter(F.col("error").isNotNull()).select("ordinal", "path", "text", "error").write.parquet(os.path.join(new, "rejected"))
    versioned.take_place(new, root)
    log.warning("prepared %s/%s into %s: %d rows written, %d rejected", corpus_name, split, root, n_good, n_bad)
    return written


def prepare_corpus(spark: SparkSession, tables_dir: str, corpus_name: str = "lehja", split: str = "train", lang: str = "en",
                   output_dir: str | None = None) -> DataFrame:
    """Raw split → dense ordinals → one PCM-16 WAV per clip → JSON Lines manifest.

    Any bad clip fails the job before a manifest is written. A run is written beside the output folder and takes
    its place when it is complete, so a rerun gives the same paths and no file of an earlier run is left among
    them. What the folder held before stays beside it, as ``<folder>.replaced-<id>``.
    """
    written = _prepare(spark, tables_dir, corpus_name, split, lang, output_dir, "fail")
    return written.select("ordinal", "audio_filepath", "duration", "text", "lang")


def prepare_corpus_keep_errors(spark: SparkSession, tables_dir: str, corpus_name: str = "kathan", split: str = "train",
                               lang: str = "hi", output_dir: str | None = None) -> DataFrame:
    """Like prepare_corpus, but bad clips are listed with their error instead of aborting."""
    written = _prepare(spark, tables_dir, corpus_name, split, lang, output_dir, "keep")
    return written.select("ordinal", "audio_filepath", "duration", "num_frames", "sample_rate", "channels", "text", "lang", "error")


def _utterance_audio(spark, tables_dir, *cols):
    spark = audio_session(spark)
    rows = landed_utterances(spark, tables_dir, "audio_filepath", *cols)
    return audio_files.attach_audio(rows, read_table(spark, tables_dir, "wav_files"))


def attach_audio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _utterance_audio(spark, tables_dir).select("utt_id", "audio_filepath", "has_audio", "audio_length", "audio")


ATTACH_AUDIO_SQL = """
WITH u AS (SELECT DISTINCT ON (utt_id) utt_id, audio_filepath FROM utterances),
f AS (SELECT regexp_replace(path, '^file:', '') AS k, length, content FROM wav_files)
SELECT u.utt_id, u.audio_filepath, f.k IS NOT NULL AS has_audio, f.length AS audio_length, f.content AS audio
FROM u LEFT JOIN f ON starts_with(u.audio_filepath, '/') AND regexp_replace(u.audio_filepath, '/+', '/', 'g') = f.k
"""


def missing_audio_report(spark: SparkSession, tables_dir: str, source: str = "vachan_en", split: str = "test") -> DataFrame:
    rows = landed_utterances(spark, tables_dir, "source", "split", "audio_filepath")
    part = rows.filter((F.col("source") == source) & (F.col("split") == split))
    return audio_files.missing_and_orphans(rows, part, read_table(spark, tables_dir, "wav_files"))


MISSING_AUDIO_REPORT_SQL = """
WITH u AS (SELECT DISTINCT ON (utt_id) * FROM utterances),
f AS (SELECT path, regexp_replace(path, '^file:', '') AS k FROM wav_files),
n AS (SELECT CASE WHEN starts_with(audio_filepath, '/') THEN regexp_replace(audio_filepath, '/+', '/', 'g') END AS k, * FROM u)
SELECT 'missing_file' AS kind, audio_filepath AS path, utt_id FROM n
WHERE source = 'vachan_en' AND split = 'test' AND (k IS NULL OR k NOT IN (SELECT k FROM f))
UNION ALL
SELECT 'orphan_file', path, NULL FROM f WHERE k NOT IN (SELECT k FROM n WHERE k IS NOT NULL)
"""


def manifest_audio_mismatch(spark: SparkSession, tables_dir: str, max_gap: float = 0.01) -> DataFrame:
    """Rows whose stated duration is null, or off by more than ``max_gap`` from the file, or whose file is bad.

    Headers are read where the files are scanned, so only a few numbers per file are joined.
    """
    headers = audio.audio_durations(_wav_files(spark, tables_dir)).withColumn("_key", audio_files.file_key("path"))
    rows = landed_utterances(spark, tables_dir, "audio_filepath", "duration")
    h = rows.withColumn("_key", audio_files.normalised_path("audio_filepath")).join(headers, "_key")
    h = h.withColumn("audio_duration", F.col("rounded_duration")).withColumn("gap", F.abs(F.col("duration") - F.col("audio_duration")))
    return h.filter(F.col("error").isNotNull() | F.col("duration").isNull() | (F.col("gap") > max_gap)).select(
        "utt_id", "audio_filepath", "duration", "audio_duration", "gap"
    )


def _wav_files(spark, tables_dir):
    return read_table(spark, tables_dir, "wav_files").select("path", F.col("content").alias("audio"))


def resample_audio(spark: SparkSession, tables_dir: str, sample_rate: int = 16000) -> DataFrame:
    return audio.resample_audio(_wav_files(spark, tables_dir), sample_rate=sample_rate).select(
        "path", "source_rate", "source_channels", "sample_rate", "channels", "num_frames", "samples", "error"
    )


def log_mel_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audio.log_mel_features(_wav_files(spark, tables_dir)).select("path", "n_frames", "n_mels", "features")


def normalize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = audio.log_mel_features(_wav_files(spark, tables_dir), normalize=True)
    return feats.select("path", "n_frames", F.col("features").alias("normalized"))


def spec_augment(spark: SparkSession, tables_dir: str, seed: int = 42, epoch: int = 0, dither: float = 0.0) -> DataFrame:
    feats = audio.augmented_features(_wav_files(spark, tables_dir), dither=dither, seed=seed, epoch=epoch)
    return feats.select("path", "freq_masks", "time_masks", "augmented")


def extract_features(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Manifest rows with audio → normalised 128-bin log-mel at 16 kHz mono, written as a feature table."""
    rows = _utterance_audio(spark, tables_dir, "source", "split", "duration").filter("has_audio")
    feats = audio.log_mel_features(rows.select("utt_id", "source", "split", "audio_filepath", "duration", "audio"), normalize=True)
    out = output_dir or new_run_dir(spark, "extract_features")
    feats.write.mode("errorifexists").parquet(f"{out}/features")
    return audio_session(spark).read.parquet(f"{out}/features")  # features take even more room than audio


def tar_corpus(spark: SparkSession, tables_dir: str, num_shards: int = 256, min_duration: float = 0.1,
               max_duration: float = 20.0, seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Filter, shuffle and shard manifest rows with audio into tar archives and manifests."""
    rows = landed_utterances(spark, tables_dir, "audio_filepath", "duration", "text", "lang")
    target = output_dir or new_run_dir(spark, "tar_corpus")
    return tar_utterances(rows, read_table(spark, tables_dir, "wav_files"), target, num_shards, min_duration, max_duration, seed)


def tar_utterances(rows: DataFrame, files: DataFrame, target: str, num_shards: int = 256, min_duration: float = 0.1,
                   max_duration: float = 20.0, seed: int = 42) -> DataFrame:
    """Publish the given manifest rows as a tar dataset; returns the kept ones with their shard.

    The rows are sent to the audio where that is possible, so that audio moves once, into its shard.
    """
    kept = assign_shards(shuffle_corpus(_with_file(rows, files, min_duration, max_duration), seed), num_shards)
    tarred.write_shards(_keyed_audio(files).join(broadcast_if_small(kept), "key"), target, num_shards)
    return kept.select("utt_id", "shard_id", "audio_filepath", "duration", "text", "lang")


def extend_tarred_corpus(rows: DataFrame, files: DataFrame, target: str, first_shard: int = 256, num_shards: int = 64,
                         min_duration: float = 0.1, max_duration: float = 20.0, seed: int = 42) -> DataFrame:
    """Add newly delivered clips to the tar dataset in ``target`` as further shards.

    ``rows`` is the delivery's manifest, filtered as in ``tar_corpus``; clips that the dataset holds
    already are left out. Returns every clip of the enlarged dataset; ``is_new`` marks those in the
    added shards.
    """
    tarred.extend_shards(_with_file(rows, files, min_duration, max_duration), _keyed_audio(files), target, first_shard, num_shards, seed)
    clips = tarred.read_combined_manifest(rows.sparkSession, target)
    return clips.select("utt_id", (F.col("shard_id") >= first_shard).alias("is_new"), "shard_id", "audio_filepath", "duration", "text", "lang")


def _keyed_audio(files):
    return files.select(audio_files.file_key("path").alias("key"), F.col("content").alias("audio"))


def _with_file(rows, files, min_duration, max_duration):
    """Manifest rows of a fit duration whose audio file exists, with its ``key``."""
    rows = rows.filter(in_duration_range("duration", min_duration, max_duration)).withColumn("key", audio_files.normalised_path("audio_filepath"))
    return rows.join(files.select(audio_files.file_key("path").alias("key")), "key", "left_semi")


def read_tarred_corpus(spark: SparkSession, tables_dir: str, num_shards: int = 256, seed: int = 42) -> DataFrame:
    """Write the shards of tar_corpus, then stream them back paired with their manifests."""
    target = new_run_dir(spark, "tar_corpus")
    tar_corpus(spark, tables_dir, num_shards=num_shards, seed=seed, output_dir=target)
    last = num_shards - 1
    return tarred.read_tarred(
        spark,
        os.path.join(target, "sharded_manifests", f"manifest__OP_0..{last}_CL_.json"),
        os.path.join(target, f"audio__OP_0..{last}_CL_.tar"),
    )


def _heard(spark, tables_dir, models, batch_size, source=None, split=None):
    """Manifest rows with audio and one hypothesis per model; files are transcribed where they are scanned."""
    rows = landed_utterances(spark, tables_dir, "source", "split", "audio_filepath", "duration", "text", "lang")
    for column, value in (("source", source), ("split", split)):
        if value is not None:
            rows = rows.filter(F.col(column) == value)
    rows = rows.withColumn("key", audio_files.normalised_path("audio_filepath"))
    files, named = _keyed_audio(read_table(spark, tables_dir, "wav_files")), rows.select(F.xxhash64("key").alias("name")).distinct()
    if named.limit(SENT_NAMES + 1).count() <= SENT_NAMES:
        files = files.join(F.broadcast(named), F.xxhash64("key") == named["name"], "left_semi")
    return rows.join(transcribe_each(files, models, batch_size), "key")


def transcribe_with(spark: SparkSession, tables_dir: str, make_model, batch_size: int = 32) -> DataFrame:
    """Every manifest row with audio, transcribed by ``make_model()`` (loaded once per task)."""
    heard = _heard(spark, tables_dir, {"pred_text": make_model}, batch_size)
    return heard.select("utt_id", "audio_filepath", "duration", "text", "lang", "pred_text")


def evaluate_checkpoints_with(spark: SparkSession, tables_dir: str, checkpoints: dict, batch_size: int = 32,
                              output_dir: str | None = None, source: str = "vachan_en", split: str = "test") -> DataFrame:
    """Transcribe one split of a source under each checkpoint, write the predictions, score WER per checkpoint.

    ``checkpoints`` maps a checkpoint step to its ``make_model`` factory. Each clip is read and
    decoded once for all of them, so a task holds every checkpoint's model. Predictions are
    written as one JSON Lines file set per run (manifest fields plus ``pred_text``).
    """
    from clipyard.operators import scoring

    out = output_dir or new_run_dir(spark, "evaluate_checkpoints")
    heard = _heard(spark, tables_dir, {f"pred_{step}": make for step, make in checkpoints.items()}, batch_size, source, split)
    each = [F.struct(F.lit(int(step)).cast("long").alias("checkpoint"), F.col(f"pred_{step}").alias("pred_text")) for step in sorted(checkpoints)]
    preds = heard.select("utt_id", "audio_filepath", "duration", "text", "lang", F.inline(F.array(*each)))
    preds.select("checkpoint", "utt_id", "audio_filepath", "duration", "text", "lang", "pred_text").write.mode(
        "errorifexists"
    ).option("ignoreNullFields", "false").partitionBy("checkpoint").json(f"{out}/predictions")
    stored = spark.read.schema(
        "utt_id long, audio_filepath string, duration double, text string, lang string, pred_text string, checkpoint long"
    ).json(f"{out}/predictions")
    scored = scoring.utterance_error_rates(stored)
    return scoring.error_rates(scored, ["checkpoint"]).select(
        "checkpoint", "utterances", "ref_words", "word_errors", "wer", "ref_chars", "char_errors", "cer"
    )


def shard_balance_report(spark: SparkSession, tables_dir: str, num_shards: int = 256, min_duration: float = 0.1,
                         max_duration: float = 20.0, seed: int = 42) -> DataFrame:
    """Per tar shard of tar_corpus: members, audio seconds and bytes, empty shards included.

    Shards are balanced in count by construction; this shows whether they are balanced in
    audio time and size too. Only file lengths are read, not the audio.
    """
    rows, files = landed_utterances(spark, tables_dir, "audio_filepath", "duration"), read_table(spark, tables_dir, "wav_files")
    kept = assign_shards(shuffle_corpus(_with_file(rows, files, min_duration, max_duration), seed), num_shards)
    per = kept.join(files.select(audio_files.file_key("path").alias("key"), "length"), "key").groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("members"), F.sum("duration").alias("audio_seconds"), F.sum("length").alias("bytes")
    )
    frame = spark.range(num_shards).select(F.col("id").cast("int").alias("shard_id"))
    return frame.join(F.broadcast(per), "shard_id", "left").select(
        "shard_id",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.coalesce("audio_seconds", F.lit(0.0)).alias("audio_seconds"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )
