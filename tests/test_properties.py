"""Results do not depend on partitioning; shards and batches cover each row once."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipyard.operators import batching, ordering


def _ids(spark, ids, parts):
    return spark.createDataFrame([(i, (i * 37) % 11 / 3.0) for i in ids], "utt_id long, duration double").repartition(parts)


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(0, 10_000), max_size=60), st.sampled_from([1, 4, 17]))
def test_ordinals_are_dense_and_partition_independent(spark, ids, parts):
    df = _ids(spark, sorted(ids), parts)
    got = {r.utt_id: r.ordinal for r in ordering.assign_ordinals(df, ["utt_id"]).collect()}
    assert got == {u: i for i, u in enumerate(sorted(ids))}
    pos1 = {r.utt_id: r.position for r in ordering.shuffle_corpus(df, 42).collect()}
    pos2 = {r.utt_id: r.position for r in ordering.shuffle_corpus(_ids(spark, sorted(ids), 3), 42).collect()}
    assert pos1 == pos2 and sorted(pos1.values()) == list(range(len(ids)))


def test_shuffle_changes_with_seed_and_epoch(spark):
    df = _ids(spark, range(200), 4)
    a = {r.utt_id: r.position for r in ordering.shuffle_corpus(df, 42, 0).collect()}
    b = {r.utt_id: r.position for r in ordering.shuffle_corpus(df, 43, 0).collect()}
    c = {r.utt_id: r.position for r in ordering.shuffle_corpus(df, 42, 1).collect()}
    assert a != b and a != c


def test_dense_ranks_within_groups_including_null(spark):
    rows = [(i, None if i % 5 == 0 else i % 3) for i in range(100)]
    df = spark.createDataFrame(rows, "utt_id long, g int").repartition(7)
    out = ordering.dense_ordinals(df, ["utt_id"], within=["g"], name="r").collect()
    groups = {}
    for r in out:
        groups.setdefault(r.g, []).append((r.utt_id, r.r))
    for members in groups.values():
        members.sort()
        assert [r for _, r in members] == list(range(len(members)))


def test_bucket_batches_cover_rows_once_and_respect_sizes(spark):
    df = spark.createDataFrame([(i, 0.5 + (i % 97) / 10.0) for i in range(1000)], "utt_id long, duration double")
    b = batching.assign_buckets(df, [2.0, 5.0], [64, 16, 8])
    out = batching.bucket_batches(b.select("utt_id", "bucket", "batch_size"), seed=1).collect()
    assert sorted(r.utt_id for r in out) == list(range(1000))
    per = {}
    for r in out:
        per.setdefault(r.batch_id, []).append(r)
    assert sorted(per) == list(range(len(per)))
    partial = 0
    for members in per.values():
        assert len({m.bucket for m in members}) == 1
        assert len(members) <= members[0].batch_size
        partial += len(members) < members[0].batch_size
    assert partial <= 3
    dropped = batching.bucket_batches(b.select("utt_id", "bucket", "batch_size"), seed=1, drop_last=True)
    sizes = dropped.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.first("batch_size").alias("b")).collect()
    assert all(r.n == r.b for r in sizes)


def test_distribution_depends_only_on_batch_count(spark):
    batches = spark.createDataFrame([(i,) for i in range(21)], "batch_id long")
    out = batching.distribute_batches(batches, world_size=8, num_workers=2).orderBy("batch_id").collect()
    assert len(out) == 16
    assert [(r.rank, r.step, r.worker) for r in out[:9]] == [(i, 0, 0) for i in range(8)] + [(0, 1, 1)]
    capped = batching.distribute_batches(batches, world_size=8, num_workers=2, limit_batches=1).count()
    assert capped == 8


def test_fixed_batches_in_order(spark):
    df = spark.createDataFrame([(i, float(i % 7) if i % 9 else None) for i in range(70)], "utt_id long, duration double")
    out = batching.fixed_batches(df, 32).orderBy("batch_id").collect()
    assert [r.size for r in out] == [32, 32, 6]
    assert out[0].members == list(range(32))
    assert out[2].max_duration == max(float(i % 7) for i in range(64, 70) if i % 9)


def test_shard_balance_covers_every_kept_row(spark, sf001):
    from clipyard.plans import audio_jobs

    report = audio_jobs.shard_balance_report(spark, sf001, num_shards=4).collect()
    assert [r.shard_id for r in sorted(report, key=lambda r: r.shard_id)] == [0, 1, 2, 3]
    members = [r.members for r in report]
    kept = audio_jobs.tar_corpus(spark, sf001, num_shards=4).count()
    assert sum(members) == kept and max(members) - min(members) <= 1
