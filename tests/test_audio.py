"""WAV decoding, transcoding, resampling and features against the standard library and NumPy."""

import io
import os
import tracemalloc
import wave

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.functions import dsp
from clipyard.plans.audio_jobs import extract_features
from clipyard.session import AUDIO_ROWS
from clipyard.tables import read_table


def wav_bytes(samples: np.ndarray, rate: int) -> bytes:
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1 if samples.ndim == 1 else samples.shape[1])
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(samples.astype("<i2").tobytes())
    return buf.getvalue()


def test_louder_input_gives_larger_features():
    t = np.arange(16000) / 16000
    quiet = dsp.log_mel(0.1 * np.sin(2 * np.pi * 440 * t))
    loud = dsp.log_mel(0.5 * np.sin(2 * np.pi * 440 * t))
    assert (loud[:, :40].mean(axis=0) > quiet[:, :40].mean(axis=0)).all()


def test_resample_keeps_sine_frequency_and_silence():
    t = np.arange(8000) / 8000
    x = np.sin(2 * np.pi * 1000 * t)
    y = dsp.resample(x, 8000, 16000)
    assert y.size == 16000
    spectrum = np.abs(np.fft.rfft(y))
    assert abs(np.argmax(spectrum) * 16000 / y.size - 1000) < 2
    assert not dsp.resample(np.zeros(800), 8000, 16000).any()


def test_normalisation_laws():
    rng = np.random.default_rng(1)
    feats = rng.normal(size=(50, 8)).astype(np.float32)
    out = dsp.normalize_per_feature(feats)
    assert np.allclose(out.mean(axis=0), 0, atol=1e-5)
    assert ((out.std(axis=0, ddof=1) < 1) & (out.std(axis=0, ddof=1) > 0.999)).all()
    assert not dsp.normalize_per_feature(feats[:1]).any()


def test_masks_are_reproducible_and_inside():
    a = dsp.augment_masks("p", 200, 128, seed=42, epoch=0)
    assert a == dsp.augment_masks("p", 200, 128, seed=42, epoch=0)
    assert a != dsp.augment_masks("p", 200, 128, seed=42, epoch=1)
    fm, tm = a
    assert all(0 <= w <= 27 and s + w <= 128 for s, w in fm)
    assert all(0 <= w <= 10 and s + w <= 200 for s, w in tm)


def _tones(spark):
    # made up for the test: two tones, digital silence and bytes that aren't audio
    clips = [np.int16(8000 * np.sin(np.arange(9000) * f)) for f in (0.1, 0.3)] + [np.zeros(4000, np.int16)]
    return spark.createDataFrame([*((f"/{i}.wav", wav_bytes(c, 16000)) for i, c in enumerate(clips)), ("/bad.wav", b"x")], "path string, audio binary")


class _Rows:
    """Stands for a table: gives the function that its tasks would run."""

    def __init__(self, *fields):
        self.schema = T._parse_datatype_string(", ".join(fields))

    def mapInArrow(self, run, schema):
        self.run = run
        return self

    def filter(self, condition):
        return self


def _second(i):
    return wav_bytes((np.arange(16000) % (50 + i) * 100).astype(np.int16), 16000)


def _results(operator):
    """Batches that the operator makes of a single one of 16 MB."""
    clips = [_second(i % 7) for i in range(500)]
    rows = _Rows("path string", "audio binary")
    operator(rows)
    return list(rows.run(iter([pa.RecordBatch.from_arrays([pa.array(map(str, range(500))), pa.array(clips)], ["path", "audio"])])))


def _bounded(made):
    return [p for batch in made for p in batch["path"].to_pylist()] == list(map(str, range(500))) and max(b.num_rows for b in made) < 140


def _rows_at_once(df):
    """Rows of each batch that a Python task gets."""

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    return [r.n for r in df.mapInArrow(count, "n long").collect()]


def test_tables_with_audio_are_read_a_few_rows_at_a_time(spark, scratch):
    wide = spark.newSession()
    wide.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10000)
    wide.conf.set("spark.sql.shuffle.partitions", 5)
    wide.range(200).selectExpr("string(id) AS path", "binary(string(id)) AS content").coalesce(1).write.parquet(f"{scratch}/wav_files.parquet")
    files = read_table(wide, scratch, "wav_files")
    rows = _rows_at_once(files)
    assert sum(rows) == 200 and max(rows) <= AUDIO_ROWS
    own = files.sparkSession.conf
    assert int(own.get("spark.sql.parquet.columnarReaderBatchSize")) <= AUDIO_ROWS and own.get("spark.sql.shuffle.partitions") == "5"
    assert wide.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


def test_feature_tables_are_read_a_few_rows_at_a_time(spark, scratch):
    wide = spark.newSession()
    wide.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10000)
    # made up for the test: 100 short clips and their manifest
    clips = [(i, "s", "train", f"/a/{i}.wav", 0.02, wav_bytes(np.full(320, i, np.int16), 16000)) for i in range(100)]
    rows = wide.createDataFrame(clips, "utt_id long, source string, split string, audio_filepath string, duration double, content binary").coalesce(1)
    rows.drop("content").write.parquet(f"{scratch}/utterances.parquet")
    rows.selectExpr("audio_filepath AS path", "bigint(length(content)) AS length", "content").write.parquet(f"{scratch}/wav_files.parquet")
    feats = extract_features(wide, scratch, f"{scratch}/out")
    found = _rows_at_once(feats.coalesce(1))
    assert sum(found) == 100 and max(found) <= AUDIO_ROWS
    assert int(feats.sparkSession.conf.get("spark.sql.parquet.columnarReaderBatchSize")) <= AUDIO_ROWS


def test_spectra_of_long_clips_are_held_in_parts():
    clip = np.sin(np.arange(16000 * 120) * 0.2)  # two minutes
    tracemalloc.start()
    feats = dsp.log_mel(clip)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert feats.shape == (12001, 128) and peak < 4 * clip.nbytes
    around = dsp.log_mel(clip[1000 * 160 : 1100 * 160])
    assert np.allclose(feats[1005:1095], around[5:95], atol=1e-4)
