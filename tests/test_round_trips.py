"""Sinks read back to what was written: manifests, tar shards, versioned tables."""

import json
import os
import tarfile

from pyspark.sql import functions as F

from clipyard.operators.ordering import assign_shards, shuffle_corpus


def test_upsert_is_idempotent(spark, scratch):
    from clipyard.operators.merge import upsert

    target = spark.createDataFrame(
        [(1, "/a.wav", 1.0, "old", "hi", "s", "train", 7), (2, "/b.wav", 2.0, "same", "en", "s", "train", 8)],
        "utt_id long, audio_filepath string, duration double, text string, lang string, source string, split string, speaker_id long",
    )
    # made up for the test: two deliveries of /a.wav, an unchanged /b.wav and a new /c.wav
    lines = spark.createDataFrame(
        [("f1", 0, "/a.wav", 1.0, "mid", "hi"), ("f2", 0, "/a.wav", 1.0, "new", "hi"), ("f1", 1, "/b.wav", 2.0, "same", "en"), ("f1", 2, "/c.wav", 3.0, "c", "en")],
        "file_path string, line_no long, audio_filepath string, duration double, text string, lang string",
    )
    once = upsert(target, lines)
    rows = {r.audio_filepath: r for r in once.collect()}
    assert rows["/a.wav"].text == "new" and rows["/a.wav"].changed
    assert not rows["/b.wav"].changed and rows["/c.wav"].utt_id is None and rows["/c.wav"].changed
    twice = upsert(once.drop("changed"), lines)
    strip = lambda df: sorted((tuple(r) for r in df.drop("changed").collect()), key=repr)
    assert strip(twice) == strip(once)
    assert twice.filter(F.col("changed")).count() == 0
