"""Streaming jobs over the corpus tables, run to completion with an ``availableNow`` trigger.

Each job keeps its checkpoint and output under one folder; rerunning with the same folder
resumes from the checkpoint, so a stop and restart neither loses nor repeats input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.durations import E4_PER_HOUR, e4
from clipyard.operators.batching import plan_arrays
from clipyard.session import new_run_dir
from clipyard.sources import versioned
from clipyard.sources.manifest import parse_manifest_lines
from clipyard.streaming.buckets import bucket_batch_stream
from clipyard.streaming.sources import stream_table
from clipyard.tables import bucket_plan, read_table



def _table_path(tables_dir: str, name: str) -> str:
    """A pattern for one table that fits a single file as well as a folder of part files."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _schema(spark, tables_dir, name):
    return read_table(spark, tables_dir, name).schema


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_bucket_batches(spark: SparkSession, source_dir: str, edges, sizes, work_dir: str, lanes: int = 1,
                       schema=None, file_glob: str | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    stream = stream_table(spark, source_dir, schema, file_glob, max_files_per_trigger).select("utt_id", "duration")
    out = os.path.join(work_dir, "batches")
    q = (
        bucket_batch_stream(stream, edges, sizes, lanes)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(out)


def stream_bucket_batches(spark: SparkSession, tables_dir: str, plan: str = "overflow_17", lanes: int = 1,
                          work_dir: str | None = None) -> DataFrame:
    """Utterances as a stream → bucket → emit full batches, appended to an output table."""
    edges, sizes = plan_arrays(bucket_plan(spark, tables_dir, plan))
    work = work_dir or new_run_dir(spark, "stream_bucket_batches")
    return run_bucket_batches(spark, _table_path(tables_dir, "utterances"), edges, sizes, work, lanes, _schema(spark, tables_dir, "utterances"),
                              max_files_per_trigger=None)


def run_ingest(spark: SparkSession, source_dir: str, work_dir: str, schema, file_glob: str | None = None,
               max_files_per_trigger: int | None = 1) -> DataFrame:
    """Two exactly-once file sinks: typed manifest rows and quarantined lines."""
    lines = stream_table(spark, source_dir, schema, file_glob, max_files_per_trigger)
    parsed = parse_manifest_lines(lines.select("file_path", "line_no", "line"))
    good_q = (
        parsed.filter(F.col("corrupt_line").isNull()).drop("corrupt_line")
        .writeStream.format("parquet").option("path", os.path.join(work_dir, "manifest"))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint_manifest"))
        .trigger(availableNow=True).start()
    )
    bad_q = (
        parsed.filter(F.col("corrupt_line").isNotNull()).select("file_path", "line_no", "corrupt_line")
        .writeStream.format("parquet").option("path", os.path.join(work_dir, "quarantine"))
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint_quarantine"))
        .trigger(availableNow=True).start()
    )
    _run(good_q)
    _run(bad_q)
    good = spark.read.parquet(os.path.join(work_dir, "manifest")).withColumn("corrupt_line", F.lit(None).cast("string"))
    bad = spark.read.parquet(os.path.join(work_dir, "quarantine"))
    return good.unionByName(bad, allowMissingColumns=True).select(
        "file_path", "line_no", "audio_filepath", "duration", "text", "lang", "corrupt_line"
    )


def stream_ingest_manifests(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Manifest lines as a stream → typed rows and quarantined lines, each an append-only table."""
    work = work_dir or new_run_dir(spark, "stream_ingest_manifests")
    return run_ingest(spark, _table_path(tables_dir, "manifest_lines"), work, _schema(spark, tables_dir, "manifest_lines"), max_files_per_trigger=None)


def totals_stream(stream: DataFrame) -> DataFrame:
    """Running totals per (source, lang) of a stream of utterances, each utt_id counted once."""
    rows = stream.dropDuplicates(["utt_id"])
    return rows.groupBy("source", "lang").agg(
        F.count(F.lit(1)).alias("utterances"),
        F.count("duration").alias("with_duration"),
        F.coalesce(F.sum(e4("duration")), F.lit(0)).cast("long").alias("total_e4"),
    )


def run_totals(spark: SparkSession, source_dir: str, work_dir: str, schema, file_glob: str | None = None,
               max_files_per_trigger: int | None = 1) -> DataFrame:
    stream = stream_table(spark, source_dir, schema, file_glob, max_files_per_trigger).select("utt_id", "source", "lang", "duration")
    root = os.path.join(work_dir, "totals")

    def publish(batch: DataFrame, epoch: int) -> None:
        versioned.write_version(batch, root)

    q = (
        totals_stream(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .foreachBatch(publish).trigger(availableNow=True).start()
    )
    _run(q)
    current = versioned.read_current(spark, root)
    if current is None:
        current = spark.createDataFrame([], "source string, lang string, utterances long, with_duration long, total_e4 long")
    return current.withColumn("hours", F.col("total_e4") / E4_PER_HOUR)


def stream_corpus_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running utterance and hour totals per source and language as rows land."""
    work = work_dir or new_run_dir(spark, "stream_corpus_totals")
    return run_totals(spark, _table_path(tables_dir, "utterances"), work, _schema(spark, tables_dir, "utterances"), max_files_per_trigger=None)


STREAM_BUCKET_BATCHES_SQL = """
WITH u AS (SELECT DISTINCT ON (utt_id) utt_id, duration FROM utterances WHERE duration IS NOT NULL),
p AS (SELECT * FROM bucket_plans WHERE plan = 'overflow_17'),
b AS (SELECT u.utt_id, CAST(len(list_filter(p.edges, lambda e: e < u.duration)) AS INTEGER) AS bucket, p.batch_sizes FROM u, p),
r AS (SELECT utt_id, bucket, batch_sizes[bucket + 1] AS batch_size,
        row_number() OVER (PARTITION BY bucket ORDER BY utt_id) - 1 AS k, count(*) OVER (PARTITION BY bucket) AS n FROM b)
SELECT utt_id, bucket, CAST(k // batch_size AS BIGINT) AS batch_no, batch_size FROM r WHERE k < (n // batch_size) * batch_size
"""

STREAM_CORPUS_TOTALS_SQL = """
WITH u AS (SELECT DISTINCT ON (utt_id) * FROM utterances)
SELECT source, lang, count(*) AS utterances, count(duration) AS with_duration,
  CAST(coalesce(sum(CAST(round(duration * 10000) AS BIGINT)), 0) AS BIGINT) AS total_e4,
  coalesce(sum(CAST(round(duration * 10000) AS BIGINT)), 0) / 36000000 AS hours
FROM u GROUP BY ALL
"""
