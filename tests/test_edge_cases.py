"""Hand-written edge cases for filters, buckets, mixes, shards, rates and tokenizer ids."""

import pytest
from pyspark.sql import functions as F

from clipyard.operators import batching, filtering, mixing, ordering, scoring, tokenizer
from clipyard.plans import corpus_reports


def test_duration_filter_keeps_both_ends_and_drops_null(spark):
    df = spark.createDataFrame([(i, d) for i, d in enumerate([0.0999, 0.1, 20.0, 20.0001, None])], "utt_id long, duration double")
    kept = sorted(r.duration for r in filtering.filter_duration(df).collect())
    assert kept == [0.1, 20.0]
    twice = filtering.filter_duration(filtering.filter_duration(df))
    assert twice.count() == 2
    tighter = filtering.filter_duration(filtering.filter_duration(df), 0.1, 10.0)
    assert [r.duration for r in tighter.collect()] == [0.1]


@pytest.mark.parametrize(
    "sizes, expected",
    [([8, 4, 2], [0, 1, 2]), ([8, 4], [0, 1, None])],
)
def test_bucket_edges_and_overflow(spark, sizes, expected):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0001), (3, 5.0)], "utt_id long, duration double")
    out = batching.assign_buckets(df, [2.0, 4.0], sizes).orderBy("utt_id").collect()
    assert [r.bucket for r in out] == expected
    assert [r.batch_size for r in out] == [sizes[b] if b is not None else None for b in expected]


def test_bad_plan_shape_fails(spark):
    df = spark.createDataFrame([(1, 2.0)], "utt_id long, duration double")
    with pytest.raises(batching.BucketPlanError):
        batching.assign_buckets(df, [3.0, 6.0, 9.0], [32, 16])


def test_equal_durations_give_one_edge(spark):
    df = spark.createDataFrame([(i, 3.0) for i in range(50)], "utt_id long, duration double")
    edges = batching.estimate_duration_bins(df, 20).collect()
    assert [(r.edge_index, r.edge_seconds) for r in edges] == [(0, 3.0)]


def test_mix_quotas_follow_ratio_and_largest_remainder():
    q = {x.source: x.quota for x in mixing.mix_quotas({"a": 4, "b": 1}, {"a": 100, "b": 100}, 10)}
    assert q == {"a": 8, "b": 2}
    q = {x.source: x.quota for x in mixing.mix_quotas({"a": 0.8, "b": 0.2}, {"a": 100, "b": 100}, 10)}
    assert q == {"a": 8, "b": 2}
    q = {x.source: x.quota for x in mixing.mix_quotas({"a": 1, "b": 1, "c": 1}, {"a": 5, "b": 5, "c": 5}, 10)}
    assert q == {"a": 4, "b": 3, "c": 3}
    with pytest.raises(mixing.MixError):
        mixing.mix_quotas({"a": 1, "b": 1}, {"a": 3}, 10)
    with pytest.raises(mixing.MixError):
        mixing.mix_quotas({"a": 0}, {"a": 3}, 10)
    with pytest.raises(mixing.MixError):
        mixing.mix_quotas({"a": -1, "b": 2}, {"a": 3, "b": 3}, 10)


def test_weighted_mix_repeats_small_source_in_passes(spark):
    rows = spark.createDataFrame([("big", i) for i in range(8)] + [("small", 100 + i) for i in range(3)], "source string, utt_id long")
    mix = spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, weight double")
    draws = mixing.weighted_mix(rows, mix, n=12, seed=7).collect()
    assert sorted(d.draw_id for d in draws) == list(range(12))
    small = [d for d in draws if d.source == "small"]
    assert len(small) == 6
    # each pass uses every small row once
    for p in (0, 1):
        assert sorted(d.utt_id for d in small if d.pass_ == p) if False else sorted(d.utt_id for d in small if d["pass"] == p) == [100, 101, 102]
    # every prefix keeps the ratio within one draw
    order = [d.source for d in sorted(draws, key=lambda d: d.draw_id)]
    for k in range(1, 13):
        assert abs(order[:k].count("small") - k / 2) <= 1


@pytest.mark.parametrize("n, shards, sizes", [(10, 4, [3, 3, 2, 2]), (2, 4, [1, 1, 0, 0])])
def test_shard_sizes(spark, n, shards, sizes):
    df = spark.createDataFrame([(i,) for i in range(n)], "utt_id long")
    out = ordering.assign_shards(ordering.shuffle_corpus(df, 42), shards).groupBy("shard_id").count().collect()
    got = {r.shard_id: r["count"] for r in out}
    assert sorted((got.get(k, 0) for k in range(shards)), reverse=True) == sizes


def test_aggregate_vocab_offsets(spark):
    pieces = spark.createDataFrame(
        [("en_1024", "en", i, f"e{i}") for i in range(1024)] + [("hi_256", "hi", i, f"h{i}") for i in range(256)],
        "tokenizer string, lang string, piece_id int, piece string",
    )
    out = tokenizer.aggregate_vocab(pieces, [("en_1024", "en"), ("hi_256", "hi")])
    ids = sorted(r.global_id for r in out.collect())
    assert ids == list(range(1280))
    assert out.filter((F.col("lang") == "hi") & (F.col("local_id") == 0)).first().global_id == 1024


WER_CASES = [
    ("a b c d", "a x c d e", 4, 2, 0.5),
    ("a", "x y z", 1, 3, 3.0),
    ("", "a", 0, 1, None),
    (None, None, 0, 0, None),
]


@pytest.mark.parametrize("ref, hyp, n, errors, wer", WER_CASES)
def test_word_error_cases(spark, ref, hyp, n, errors, wer):
    df = spark.createDataFrame([(1, ref, hyp)], "utt_id long, text string, pred_text string")
    row = scoring.utterance_error_rates(df).first()
    assert (row.ref_words, row.word_errors, row.wer) == (n, errors, wer)


def test_corpus_wer_is_not_a_mean_of_rates(spark):
    df = spark.createDataFrame(
        [(1, "g", "a", "x"), (2, "g", "a b c d e f g h i", "a b c d e f g h i")],
        "utt_id long, eval_set string, text string, pred_text string",
    )
    rates = scoring.error_rates(scoring.utterance_error_rates(df), ["eval_set"]).first()
    assert rates.wer == pytest.approx(0.1)


def test_empty_reference_counts_in_corpus_total(spark):
    df = spark.createDataFrame([(1, "g", "", "a"), (2, "g", "a b", "a b")], "utt_id long, eval_set string, text string, pred_text string")
    r = scoring.error_rates(scoring.utterance_error_rates(df), ["eval_set"]).first()
    assert (r.word_errors, r.ref_words, r.wer) == (1, 2, 0.5)


def test_cer_counts_code_points_of_devanagari(spark):
    df = spark.createDataFrame([(1, "नमस्ते", "नमस्त")], "utt_id long, text string, pred_text string")
    row = scoring.utterance_error_rates(df).first()
    assert (row.ref_chars, row.char_errors) == (6, 1)


def test_words_split_on_unicode_white_space_only(spark):
    text = "a b\tc​d  e　f\n"  # no-break, tab, zero-width (not white space), ideographic space
    df = spark.createDataFrame([(1, text, "x")], "utt_id long, text string, pred_text string")
    assert scoring.utterance_error_rates(df).first().ref_words == 5


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], "utt_id long, eval_set string, checkpoint long, text string, pred_text string")
    out = scoring.error_rates(scoring.utterance_error_rates(df), ["eval_set", "checkpoint"])
    assert out.count() == 0 and "wer" in out.columns


def test_empty_inputs_give_empty_results(spark):
    empty = spark.createDataFrame([], "utt_id long, duration double, source string, split string, lang string, text string")
    assert ordering.assign_ordinals(empty, ["utt_id"]).count() == 0
    assert ordering.shuffle_corpus(empty).count() == 0
    assert batching.estimate_duration_bins(empty, 20).count() == 0
    b = batching.assign_buckets(empty, [2.0, 4.0], [4, 2, 1])
    assert batching.bucket_batches(b.select("utt_id", "bucket", "batch_size")).count() == 0
    assert batching.fixed_batches(empty, 32).count() == 0
    from clipyard.operators import profiling, text_stats

    assert profiling.corpus_profile(empty).count() == 0
    assert text_stats.word_counts(empty).count() == 0


def test_scheme_paths_are_refused_for_python_writes():
    from clipyard.session import is_mounted_path, require_mounted

    assert is_mounted_path("/data/x") and is_mounted_path("file:/data/x")
    assert require_mounted("file:/data/x") == "/data/x"
    with pytest.raises(ValueError):
        require_mounted("hdfs://nn/data/x")


def test_speaking_rates_skip_clips_without_duration(spark, scratch):
    rows = [(1, "s", "en", 0.0, "a b"), (2, "s", "en", 1.0, "a"), (3, "s", "en", 1.0, "a b c"), (4, "s", "en", None, "a"), (5, "s", "en", 0.1, "a b c")]
    spark.createDataFrame(rows, "utt_id long, source string, lang string, duration double, text string").coalesce(1).write.parquet(f"{scratch}/utterances.parquet")
    found = corpus_reports.speaking_rate_outliers(spark, scratch).collect()
    assert sorted((r.utt_id, r.chars) for r in found) == [(2, 1), (5, 5)]
    assert sum(r.utterances for r in corpus_reports.speaking_rate_histogram(spark, scratch).collect()) == 3
