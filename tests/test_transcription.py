"""Clips are transcribed where they are scanned: only texts are joined, and each clip is decoded once for all models."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from clipyard.plans import audio_jobs


def _lengths(prefix):
    return lambda: lambda batch, lengths: [f"{prefix}{n}" for n in lengths.tolist()]


def test_no_shuffle_carries_audio(spark, data_root):
    heard = audio_jobs.transcribe_with(spark, os.path.join(data_root, "sf0.001"), _lengths("n"))
    plan = heard._jdf.queryExecution().optimizedPlan()
    text = heard._jdf.queryExecution().executedPlan().toString()
    below = text[text.index("MapInArrow"):]
    scan = below[: below.index("wav_files")]
    assert "hashpartitioning" not in scan and "rangepartitioning" not in scan, text
    assert heard.filter("pred_text is not null").count() > 0
