"""Seeded jobs on the corpus tables: laws that hold whatever the seed."""

from collections import Counter

from pyspark.sql import functions as F

from clipyard.plans import training
from clipyard.tables import landed_utterances


def test_weighted_mix_agrees_with_repeat_factors(spark, sf001):
    draws = training.weighted_mix(spark, sf001).collect()
    factors = {r.source: r for r in training.mix_repeat_factors(spark, sf001).collect()}
    per_source = Counter(d.source for d in draws)
    assert sorted(d.draw_id for d in draws) == list(range(len(draws)))
    for source, f in factors.items():
        assert per_source.get(source, 0) == f.quota
        rows = [d for d in draws if d.source == source]
        for p in range(f.full_passes):
            ids = [d.utt_id for d in rows if d["pass"] == p]
            assert len(ids) == len(set(ids)) == f.rows


def test_fixed_batches_keep_source_order_outside_training(spark, sf001):
    batches = training.fixed_batches(spark, sf001).collect()
    rows = landed_utterances(spark, sf001, "split").collect()
    for split in ("valid", "test"):
        ids = sorted(r.utt_id for r in rows if r.split == split)
        mine = sorted((b for b in batches if b.split == split), key=lambda b: b.batch_id)
        assert [m for b in mine for m in b.members] == ids
        assert all(b.size == 32 for b in mine[:-1])
    train = [m for b in batches if b.split == "train" for m in b.members]
    assert sorted(train) == sorted(r.utt_id for r in rows if r.split == "train")


def test_bucket_batches_and_distribution_on_tables(spark, sf001):
    batches = training.bucket_batches(spark, sf001)
    assert batches.count() == batches.select("utt_id").distinct().count()
    sizes = batches.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.max("batch_size").alias("b")).collect()
    assert all(r.n <= r.b for r in sizes)
    k = len(sizes)
    dist = training.distribute_batches(spark, sf001).collect()
    assert len(dist) == min(k // 8, 1000) * 8
