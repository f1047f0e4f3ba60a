"""Jobs that turn manifests and a mix definition into bucketed, distributed batch plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import batching, filtering, mixing
from clipyard.plans.sql_parts import DISTINCT_UTTERANCES as DU
from clipyard.plans.ingest import INGEST_MANIFESTS_SQL
from clipyard.plans.sql_parts import e4
from clipyard.sources.manifest import parse_manifest_lines
from clipyard.sources.mix import read_sources
from clipyard.tables import bucket_plan, landed_utterances, read_table


def _plan(spark, tables_dir, plan):
    return batching.plan_arrays(bucket_plan(spark, tables_dir, plan))


def bucket_plan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batching.check_plans(read_table(spark, tables_dir, "bucket_plans"))


BUCKET_PLAN_CHECK_SQL = """
SELECT plan, CAST(len(edges) AS INTEGER) AS n_edges, CAST(len(batch_sizes) AS INTEGER) AS n_sizes,
  coalesce(len(edges) <= 1 OR list_bool_and(list_transform(range(2, len(edges) + 1), lambda i: edges[i] > edges[i - 1])), false) AS ascending,
  CASE WHEN len(batch_sizes) = len(edges) + 1 THEN 'overflow' WHEN len(batch_sizes) = len(edges) THEN 'exact' ELSE 'invalid' END AS shape,
  coalesce(len(edges) <= 1 OR list_bool_and(list_transform(range(2, len(edges) + 1), lambda i: edges[i] > edges[i - 1])), false)
    AND coalesce(list_bool_and(list_transform(edges, lambda e: e IS NOT NULL AND e > 0)), true)
    AND len(batch_sizes) IN (len(edges), len(edges) + 1) AS valid
FROM bucket_plans
"""


def assign_buckets(spark: SparkSession, tables_dir: str, plan: str = "overflow_17") -> DataFrame:
    """Bucket and batch size of every utterance under one plan; a malformed plan fails."""
    edges, sizes = _plan(spark, tables_dir, plan)
    rows = landed_utterances(spark, tables_dir, "duration")
    return batching.assign_buckets(rows, edges, sizes).select("utt_id", "bucket", "batch_size")


_BUCKETED = f"""(SELECT u.utt_id, u.duration, p.batch_sizes,
    CASE WHEN u.duration IS NULL THEN NULL
         WHEN len(p.batch_sizes) = len(p.edges) AND len(list_filter(p.edges, lambda e: e < u.duration)) = len(p.edges) THEN NULL
         ELSE CAST(len(list_filter(p.edges, lambda e: e < u.duration)) AS INTEGER) END AS bucket
  FROM {DU} u, (SELECT * FROM bucket_plans WHERE plan = 'overflow_17') p)"""

ASSIGN_BUCKETS_SQL = f"SELECT utt_id, bucket, batch_sizes[bucket + 1] AS batch_size FROM {_BUCKETED}"


def estimate_duration_bins(spark: SparkSession, tables_dir: str, num_buckets: int = 20) -> DataFrame:
    rows = filtering.filter_duration(landed_utterances(spark, tables_dir, "duration"))
    return batching.estimate_duration_bins(rows, num_buckets)


ESTIMATE_DURATION_BINS_SQL = f"""
WITH r AS (SELECT {e4()} AS e4 FROM {DU} WHERE duration >= 0.1 AND duration <= 20.0),
v AS (SELECT e4, sum(sum(e4)) OVER (ORDER BY e4) AS cum FROM r GROUP BY e4),
t AS (SELECT sum(e4) AS total FROM r),
e AS (SELECT DISTINCT min(v.e4) AS edge FROM v, t, range(1, 20) i(i) WHERE 20 * v.cum >= i.i * t.total GROUP BY i.i)
SELECT CAST(row_number() OVER (ORDER BY edge) - 1 AS INTEGER) AS edge_index, edge / 10000 AS edge_seconds FROM e
"""


def size_bucket_batches(spark: SparkSession, tables_dir: str, plan: str = "overflow_17", budget_seconds: float = 1800, power_of_two: bool = True) -> DataFrame:
    edges, sizes = _plan(spark, tables_dir, plan)
    rows = filtering.filter_duration(landed_utterances(spark, tables_dir, "duration"))
    return batching.size_bucket_batches(batching.assign_buckets(rows, edges, sizes), budget_seconds, power_of_two)


SIZE_BUCKET_BATCHES_SQL = f"""
WITH b AS (SELECT * FROM {_BUCKETED} WHERE duration >= 0.1 AND duration <= 20.0 AND bucket IS NOT NULL),
g AS (SELECT bucket, count(*) AS utterances, max(duration) AS max_duration FROM b GROUP BY bucket)
SELECT bucket, utterances, max_duration,
  CAST(pow(2, floor(log2(greatest(1, floor(1800 / max_duration))))) AS INTEGER) AS batch_size FROM g
"""


def bucket_padding_profile(spark: SparkSession, tables_dir: str, plan: str = "overflow_17") -> DataFrame:
    """How much audio each bucket holds and the padding share of its padded batches."""
    edges, sizes = _plan(spark, tables_dir, plan)
    rows = filtering.filter_duration(landed_utterances(spark, tables_dir, "duration"))
    return batching.bucket_padding(rows, edges, sizes)


BUCKET_PADDING_PROFILE_SQL = f"""
WITH b AS (SELECT * FROM {_BUCKETED} WHERE duration >= 0.1 AND duration <= 20.0 AND bucket IS NOT NULL),
p AS (SELECT edges FROM bucket_plans WHERE plan = 'overflow_17'),
g AS (SELECT bucket, count(*) AS utterances, sum(duration) AS audio_seconds, max(duration) AS max_duration FROM b GROUP BY bucket)
SELECT bucket, CASE WHEN bucket > 0 THEN p.edges[bucket] END AS lower, CASE WHEN bucket < len(p.edges) THEN p.edges[bucket + 1] END AS upper,
  utterances, audio_seconds, max_duration, 1 - audio_seconds / (utterances * max_duration) AS padding_share
FROM g, p
"""


def _bucketed_rows(spark, tables_dir, plan):
    edges, sizes = _plan(spark, tables_dir, plan)
    return batching.assign_buckets(landed_utterances(spark, tables_dir, "duration"), edges, sizes).select("utt_id", "bucket", "batch_size")


def bucket_batches(spark: SparkSession, tables_dir: str, plan: str = "overflow_17", seed: int = 42, drop_last: bool = False) -> DataFrame:
    return batching.bucket_batches(_bucketed_rows(spark, tables_dir, plan), seed, drop_last)


def fixed_batches(spark: SparkSession, tables_dir: str, batch_size: int = 32, seed: int = 42) -> DataFrame:
    """Batches of 32 per split: shuffled for 'train', in utt_id order for the others."""
    rows = landed_utterances(spark, tables_dir, "split", "duration")
    out = batching.fixed_batches(rows, batch_size, shuffle=F.col("split") == "train", seed=seed, by="split")
    return out.select("split", "batch_id", "members", "size", "max_duration")


def distribute_batches(spark: SparkSession, tables_dir: str, world_size: int = 8, num_workers: int = 2, limit_batches: int = 1000) -> DataFrame:
    counts = batching.batch_counts(_bucketed_rows(spark, tables_dir, "overflow_17"))
    return batching.distribute_batches(counts, world_size, num_workers, limit_batches)


DISTRIBUTE_BATCHES_SQL = f"""
WITH b AS (SELECT bucket, count(*) AS r, any_value(batch_sizes[bucket + 1]) AS s FROM {_BUCKETED} WHERE bucket IS NOT NULL GROUP BY bucket),
k AS (SELECT CAST(coalesce(sum(ceil(r / s)), 0) AS BIGINT) AS k FROM b)
SELECT i AS batch_id, CAST(i % 8 AS INTEGER) AS rank, i // 8 AS step, CAST((i // 8) % 2 AS INTEGER) AS worker
FROM k, range(0, k.k) t(i) WHERE i // 8 < least(k.k // 8, 1000)
"""


def transcription_batch_plan(spark: SparkSession, tables_dir: str, source: str = "kathan_hi", split: str = "valid", batch_size: int = 32) -> DataFrame:
    rows = landed_utterances(spark, tables_dir, "source", "split", "duration")
    rows = rows.filter((F.col("source") == source) & (F.col("split") == split))
    return batching.sorted_batch_plan(rows, batch_size)


TRANSCRIPTION_BATCH_PLAN_SQL = f"""
WITH r AS (SELECT utt_id, duration, row_number() OVER (ORDER BY duration, utt_id) - 1 AS pos
           FROM {DU} WHERE source = 'kathan_hi' AND split = 'valid' AND duration IS NOT NULL)
SELECT pos // 32 AS batch_id, CAST(count(*) AS INTEGER) AS size, arg_min(utt_id, pos) AS first_utt_id,
  arg_max(utt_id, pos) AS last_utt_id, sum(duration) AS audio_seconds, max(duration) AS max_duration,
  count(*) * max(duration) AS padded_seconds
FROM r GROUP BY pos // 32
"""


def _mix_rows(spark, tables_dir):
    return landed_utterances(spark, tables_dir, "source", "split", "duration").filter(F.col("split") == "train")


def weighted_mix(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    return mixing.weighted_mix(_mix_rows(spark, tables_dir).select("source", "utt_id"), read_table(spark, tables_dir, "mix_sources"), n, seed)


def mix_hours_by_pass(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """How many hours does the mix draw from each source in each pass, next to its weight by count?"""
    return mixing.hours_by_pass(_mix_rows(spark, tables_dir), read_table(spark, tables_dir, "mix_sources"), None, seed)


def mix_repeat_factors(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    return mixing.repeat_factors(_mix_rows(spark, tables_dir), read_table(spark, tables_dir, "mix_sources"), n)


MIX_REPEAT_FACTORS_SQL = f"""
WITH s AS (SELECT source, weight FROM mix_sources WHERE weight > 0),
r AS (SELECT source, count(*) AS rows, sum({e4()}) AS e4 FROM {DU} WHERE split = 'train' GROUP BY source),
j AS (SELECT s.source, s.weight / sum(s.weight) OVER () AS p, coalesce(r.rows, 0) AS rows, coalesce(r.e4, 0) AS e4 FROM s LEFT JOIN r USING (source)),
n AS (SELECT sum(rows) AS n FROM j),
q AS (SELECT j.*, floor(n.n * p) AS base, n.n * p - floor(n.n * p) AS rem, n.n AS n FROM j, n),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, source) AS o, n - sum(base) OVER () AS leftover FROM q)
SELECT source, p, CAST(rows AS BIGINT) AS rows, CAST(base + CASE WHEN o <= leftover THEN 1 ELSE 0 END AS BIGINT) AS quota,
  CASE WHEN rows > 0 THEN (base + CASE WHEN o <= leftover THEN 1 ELSE 0 END) / rows END AS passes,
  CASE WHEN rows > 0 THEN CAST(floor((base + CASE WHEN o <= leftover THEN 1 ELSE 0 END) / rows) AS BIGINT) END AS full_passes,
  e4 / 36000000 AS hours
FROM o
"""


def read_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows of every mix source with its weight and tags stamped on."""
    rows = read_table(spark, tables_dir, "utterances").filter(F.col("split") == "train")
    return read_sources(rows, read_table(spark, tables_dir, "mix_sources"))


READ_MIX_SOURCES_SQL = """
SELECT u.source, u.utt_id, CASE WHEN map_contains(m.tags, 'lang') THEN m.tags['lang'] ELSE u.lang END AS lang,
  u.duration, u.text, m.weight, m.tags
FROM utterances u JOIN mix_sources m ON u.source = m.source WHERE u.split = 'train'
"""


def concat_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows and parsed manifest lines as one labelled bag of rows."""
    landed = read_table(spark, tables_dir, "utterances").select("utt_id", "source", "split", "audio_filepath", "duration", "text", "lang")
    parsed = parse_manifest_lines(read_table(spark, tables_dir, "manifest_lines"))
    good = parsed.filter(F.col("corrupt_line").isNull()).select("audio_filepath", "duration", "text", "lang")
    out = mixing.concat_corpora({"landed": landed, "lines": good})
    return out.select("origin", "utt_id", "source", "split", "audio_filepath", "duration", "text", "lang")


CONCAT_CORPORA_SQL = f"""
SELECT 'landed' AS origin, utt_id, source, split, audio_filepath, duration, text, lang FROM utterances
UNION ALL
SELECT 'lines', NULL, NULL, NULL, audio_filepath, duration, text, lang FROM ({INGEST_MANIFESTS_SQL}) WHERE corrupt_line IS NULL
"""


def build_training_plan(
    spark: SparkSession,
    tables_dir: str,
    plan: str = "overflow_17",
    seed: int = 42,
    world_size: int = 8,
    num_workers: int = 2,
    limit_batches: int | None = None,
    min_duration: float = 0.1,
    max_duration: float = 20.0,
) -> DataFrame:
    """Mix → duration filter → weighted draws → buckets → batches → ranks, on metadata only.

    Every draw of the mix keeps its (source, utt_id, pass) and gets its bucket, batch,
    rank, step and loader worker; ``limit_batches`` caps the steps, by default none is cut off.
    Audio is attached only when the plan is consumed.
    """
    edges, sizes = _plan(spark, tables_dir, plan)
    rows = filtering.filter_duration(_mix_rows(spark, tables_dir), min_duration, max_duration)
    mix = read_table(spark, tables_dir, "mix_sources")
    draws = mixing.weighted_mix(rows.select("source", "utt_id", "duration"), mix, None, seed)
    bucketed = batching.assign_buckets(draws, edges, sizes)
    batches = batching.bucket_batches(bucketed.select("draw_id", "bucket", "batch_size", "source", "utt_id", "pass", "duration"), seed, key="draw_id")
    ranks = batching.distribute_batches(batches, world_size, num_workers, limit_batches)
    return batches.join(ranks, "batch_id").select(
        "draw_id", "source", "utt_id", "pass", "duration", "bucket", "batch_size", "batch_id", "rank", "step", "worker"
    )


def duration_bucket_report(spark: SparkSession, tables_dir: str, num_buckets: int = 20,
                           min_duration: float = 0.1, max_duration: float = 20.0) -> DataFrame:
    """Which duration buckets should this corpus use, and how much audio falls in each?

    Estimates equal-audio bucket edges from the corpus itself (at most num_buckets - 1
    numbers reach the driver), then profiles each bucket with an overflow bucket on top.
    """
    rows = filtering.filter_duration(landed_utterances(spark, tables_dir, "duration"), min_duration, max_duration)
    edges = [r["edge_seconds"] for r in batching.estimate_duration_bins(rows, num_buckets).orderBy("edge_index").collect()]
    return batching.bucket_padding(rows, edges, [None] * (len(edges) + 1))


DURATION_BUCKET_REPORT_SQL = f"""
WITH e AS ({ESTIMATE_DURATION_BINS_SQL}),
ed AS (SELECT list(edge_seconds ORDER BY edge_index) AS edges FROM e),
r AS (SELECT duration FROM {DU} WHERE duration >= 0.1 AND duration <= 20.0),
b AS (SELECT r.duration, CAST(len(list_filter(ed.edges, lambda x: x < r.duration)) AS INTEGER) AS bucket, ed.edges FROM r, ed),
g AS (SELECT bucket, count(*) AS utterances, sum(duration) AS audio_seconds, max(duration) AS max_duration,
        any_value(edges) AS edges FROM b GROUP BY bucket)
SELECT bucket, CASE WHEN bucket > 0 THEN edges[bucket] END AS lower, CASE WHEN bucket < len(edges) THEN edges[bucket + 1] END AS upper,
  utterances, audio_seconds, max_duration, 1 - audio_seconds / (utterances * max_duration) AS padding_share
FROM g
"""
