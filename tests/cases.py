"""Jobs paired with the oracle SQL that states their result."""

from clipyard.plans import audio_jobs, corpus_reports, evaluation, ingest, tokenizers, training
from clipyard.streaming import jobs as streams


def _pairs(module, names):
    return {n: (getattr(module, n), getattr(module, f"{n.upper()}_SQL")) for n in names}


CASES = {}
CASES.update(_pairs(corpus_reports, [
    "filter_duration", "assign_ordinals", "dedupe_utterances", "validate_utterances", "split_leakage",
    "lang_script_mismatch", "corpus_profile", "metric_histogram", "speaker_profile", "speaking_rate_outliers",
    "speaking_rate_histogram", "word_counts", "character_coverage", "alphabet_report", "oov_rate",
    "speaker_split_overlap",
]))
CASES.update(_pairs(training, [
    "bucket_plan_check", "assign_buckets", "estimate_duration_bins", "size_bucket_batches", "bucket_padding_profile",
    "distribute_batches", "transcription_batch_plan", "mix_repeat_factors", "read_mix_sources", "concat_corpora",
    "duration_bucket_report",
]))
CASES.update(_pairs(evaluation, [
    "utterance_error_rates", "error_rates_by_group", "select_checkpoints", "checkpoint_wer_trend",
    "wer_by_duration_bucket", "speaker_error_rates", "worst_utterances", "failed_predictions", "wer_histogram",
    "prediction_coverage",
]))
CASES.update(_pairs(ingest, ["ingest_manifests", "ingest_quality_summary", "upsert_manifests"]))
CASES.update(_pairs(audio_jobs, ["read_corpus_split", "attach_audio", "missing_audio_report"]))
CASES.update(_pairs(streams, ["stream_bucket_batches", "stream_corpus_totals"]))
CASES["stream_ingest_manifests"] = (streams.stream_ingest_manifests, ingest.INGEST_MANIFESTS_SQL)
CASES["aggregate_vocab"] = (tokenizers.aggregate_vocab, tokenizers.AGGREGATE_VOCAB_SQL)
