"""No row of a table is lost on its way: folders of part files, odd tags, trailing text, unnamed corpora."""

import os

import pytest
from clipyard.plans import tokenizers
from clipyard.streaming import jobs
from clipyard.tables import landed_utterances, read_table


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    for name in ("utterances", "manifest_lines"):
        read_table(spark, small, name).repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.stream_corpus_totals, jobs.stream_ingest_manifests):
        rows = sorted(map(repr, job(spark, small).collect()))
        assert rows and rows == sorted(map(repr, job(spark, scratch).collect()))


def test_every_transcript_has_a_row(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    encoded = tokenizers.encode_text(spark, small)
    assert encoded.count() == landed_utterances(spark, small).count()
    assert encoded.filter("(token_ids is null) != (reason is not null)").count() == 0
    assert tokenizers.decode_tokens(spark, small).count() == encoded.count()
