"""Jobs that write files: a rerun replaces what an earlier run left; source order holds over several files."""

import json
import os

import pytest
from pyspark.sql import functions as F
from clipyard.plans import audio_jobs
from clipyard.tables import read_table


@pytest.fixture
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_preparing_again_leaves_only_the_new_files(spark, small, scratch):
    smaller, out = f"{scratch}/smaller", f"{scratch}/out"
    clips = read_table(spark, small, "raw_clips").filter("corpus = 'kathan' and split = 'train'")
    clips.limit(3).write.parquet(f"{smaller}/raw_clips.parquet")
    paths = []
    for tables in (small, small, smaller):
        rows = audio_jobs.prepare_corpus_keep_errors(spark, tables, output_dir=out).collect()
        good = sorted((r for r in rows if r.error is None), key=lambda r: r.ordinal)
        paths.append([r.audio_filepath for r in good])
        assert paths[-1] == [f"{out}/{r.ordinal:06d}.wav" for r in good]
        assert sorted(f for f in os.listdir(out) if f.endswith(".wav")) == [f"{r.ordinal:06d}.wav" for r in good]
        with open(f"{out}/hi_manifest.json", encoding="utf-8") as file:
            assert [json.loads(line)["audio_filepath"] for line in file] == [r.audio_filepath for r in good]
        assert spark.read.parquet(f"{out}/rejected").count() == len(rows) - len(good)
    assert len(rows) == 3 and paths[0] == paths[1]


def test_clips_keep_source_order_over_files(spark, small, scratch):
    clips = read_table(spark, small, "raw_clips").filter("corpus = 'lehja'")
    clips = clips.withColumn("audio_filepath", F.struct(F.col("audio_filepath.bytes").alias("bytes"), F.col("audio_filepath.path").alias("path")))
    rows = clips.collect()
    # the first file is the smaller one, and Spark scans large files first
    for i, part in enumerate((rows[:1], rows[1:])):
        spark.createDataFrame(part, clips.schema).coalesce(1).write.parquet(f"{scratch}/raw_clips.parquet/part={i}")
    want = [r.audio_filepath.path for r in rows]
    assert [r.path for r in audio_jobs.transcode_audio(spark, scratch).collect()] == want
    assert [r.path for r in audio_jobs.read_corpus_split(spark, scratch).collect()] == want
