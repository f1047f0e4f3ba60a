"""A delivery joins a published tar dataset as further shards, without touching what is there."""

import json
import os

import pytest

from clipyard.plans.audio_jobs import extend_tarred_corpus, tar_utterances

ROWS = "utt_id long, audio_filepath string, duration double, text string, lang string"


def _rows(spark, numbers):
    # made up for the test: every tenth clip is too long, every seventh has no file
    return spark.createDataFrame([(i, f"/a//{i}.wav", 30.0 if i % 10 == 0 else 1.0 + i / 7, f"t{i} é" if i % 3 else None, "hi") for i in numbers], ROWS)


def _files(spark, numbers):
    return spark.createDataFrame([(f"file:/a/{i}.wav", 4, bytes([i]) * 4) for i in numbers if i % 7], "path string, length long, content binary")


def _content(folder):
    found = {}
    for at, _, names in os.walk(folder):
        for name in names:
            with open(os.path.join(at, name), "rb") as file:
                found[os.path.relpath(os.path.join(at, name), folder)] = file.read()
    return found


@pytest.fixture()
def published(spark, scratch):
    tar_utterances(_rows(spark, range(1, 40)), _files(spark, range(1, 90)), scratch, num_shards=4)
    return scratch, _content(scratch)


def _extend(spark, folder, numbers, first_shard=4, num_shards=3):
    out = extend_tarred_corpus(_rows(spark, numbers), _files(spark, range(1, 90)), folder, first_shard, num_shards)
    return {r.utt_id: r for r in out.collect()}


def test_the_same_delivery_again_changes_nothing(spark, published):
    folder, _ = published
    first = _extend(spark, folder, range(30, 90))
    after = _content(folder)
    assert _extend(spark, folder, reversed(range(30, 90))) == first and _content(folder) == after
