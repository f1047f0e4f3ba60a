"""Corpora prepared from a registry, and repaired manifests, against plain Python."""

import json
import os
import re
import unicodedata
from glob import glob

import pytest

from clipyard.operators.filtering import repair_manifest
from clipyard.plans import ingest
from clipyard.tables import landed_utterances

SPACES = "[\t-\r \x85\xa0  -     　]+"


def plain_repair(lang, text, duration):
    if text is not None:
        words = [w.lstrip("‍") for w in re.split(SPACES, unicodedata.normalize("NFC", text))]
        text = " ".join(w for w in words if w)
    tag = re.sub(f"^{SPACES}|{SPACES}$", "", lang).lower() if lang is not None else None
    tag = {"hin": "hi", "eng": "en"}.get(tag, tag)
    if tag not in ("hi", "en"):
        deva, latin = (len(re.findall(c, text or "")) for c in ("[ऀ-ॿ]", "[A-Za-z]"))
        tag = "hi" if deva > latin else "en" if latin > deva else None
    reject = "duration" if duration is None or not 0.1 <= duration <= 20 else "text" if not text else None if tag else "lang"
    return tag, text, reject


def test_repaired_rows_equal_plain_python(spark, sf001, scratch):
    before = {r.utt_id: r for r in landed_utterances(spark, sf001, "lang", "text", "duration").collect()}
    after = ingest.clean_manifest(spark, sf001, scratch).collect()
    assert len(after) == len(before) and {r.reject for r in after} >= {None, "duration", "text"}
    for r in after:
        old = before[r.utt_id]
        assert (r.lang, r.text, r.reject) == plain_repair(old.lang, old.text, old.duration)
    written = [json.loads(x) for p in glob(f"{scratch}/manifests/*/*/*.json") for x in open(p, encoding="utf-8")]
    assert len(written) == sum(r.reject is None for r in after)


@pytest.mark.parametrize("again", [False, True])
def test_repair_of_odd_rows_is_stable(spark, again):
    # made-up rows: joiners, no-break spaces, decomposed letters, unknown tags
    rows = [(" HIN\xa0", "‍क़  ‍ ‍x"), (None, "abc क"), ("fr", "12 !"), ("eng", None), ("", "é z"), ("hi", "‍")]
    table = spark.createDataFrame([(lang, text, 1.0) for lang, text in rows], "lang string, text string, duration double")
    found = repair_manifest(repair_manifest(table).drop("reject") if again else table).collect()
    assert [(r.lang, r.text, r.reject) for r in found] == [plain_repair(lang, text, 1.0) for lang, text in rows]
