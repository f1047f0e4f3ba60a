"""Streaming jobs survive a stop and restart: nothing lost, nothing twice."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from clipyard.streaming import jobs


def _write(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


UTT_SCHEMA = "utt_id long, source string, lang string, duration double"


def _utts(ids, dur=lambda i: 1.0 + (i % 5)):
    return pa.table(
        {
            "utt_id": pa.array(ids, pa.int64()),
            "source": pa.array(["s"] * len(ids)),
            "lang": pa.array([None if i % 4 == 0 else "hi" for i in ids]),
            "duration": pa.array([None if i % 7 == 0 else dur(i) for i in ids], pa.float64()),
        }
    )


def test_bucket_batcher_restart_loses_and_repeats_nothing(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(UTT_SCHEMA)
    edges, sizes = [2.0, 4.0], [3, 2, 4]
    _write(src, "utterances_000.parquet", _utts(list(range(0, 20))))
    first = jobs.run_bucket_batches(spark, src, edges, sizes, work, schema=schema).collect()
    # a repeated id arrives later with the next file
    _write(src, "utterances_001.parquet", _utts(list(range(20, 45)) + [3]))
    second = jobs.run_bucket_batches(spark, src, edges, sizes, work, schema=schema).collect()
    ids = [r.utt_id for r in second]
    assert len(ids) == len(set(ids)) and set(r.utt_id for r in first) <= set(ids)
    # expected: per bucket, ids in ascending order cut into full groups
    rows = sorted({i for i in range(45) if i % 7 != 0})
    dur = {i: 1.0 + (i % 5) for i in rows}
    expected = {}
    for b, size in enumerate(sizes):
        members = [i for i in rows if sum(dur[i] > e for e in edges) == b]
        for k in range(len(members) // size):
            for i in members[k * size : (k + 1) * size]:
                expected[i] = (b, k, size)
    assert {r.utt_id: (r.bucket, r.batch_no, r.batch_size) for r in second} == expected


def test_totals_restart_counts_each_id_once(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(UTT_SCHEMA)
    _write(src, "utterances_000.parquet", _utts(list(range(10))))
    jobs.run_totals(spark, src, work, schema)
    _write(src, "utterances_001.parquet", _utts(list(range(5, 15))))
    out = jobs.run_totals(spark, src, work, schema).collect()
    total = sum(r.utterances for r in out)
    assert total == 15
    assert sum(r.with_duration for r in out) == len([i for i in range(15) if i % 7 != 0])


def test_ingest_restart_lands_each_line_once(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    from pyspark.sql import types as T

    schema = T._parse_datatype_string("file_path string, line_no long, line string")

    def lines(start, n):
        # made up for the test: every third line is deliberately truncated JSON
        rows = [("f", i, '{"audio_filepath": "/a/%d.wav", "duration": 1.5}' % i if i % 3 else '{"audio_filepath": ') for i in range(start, start + n)]
        return pa.table({"file_path": [r[0] for r in rows], "line_no": pa.array([r[1] for r in rows], pa.int64()), "line": [r[2] for r in rows]})

    _write(src, "manifest_lines_000.parquet", lines(0, 6))
    jobs.run_ingest(spark, src, work, schema)
    _write(src, "manifest_lines_001.parquet", lines(6, 6))
    out = jobs.run_ingest(spark, src, work, schema).collect()
    assert sorted(r.line_no for r in out) == list(range(12))
    assert sum(r.corrupt_line is not None for r in out) == 4


def _triggers(work):
    """Micro-batches that a run has committed."""
    return len([f for f in os.listdir(os.path.join(work, "checkpoint", "commits")) if f.isdigit()])


def test_totals_take_small_files_together(spark, scratch):
    work = os.path.join(scratch, "work")
    for k in range(5):
        _write(os.path.join(scratch, "utterances.parquet"), f"part-{k}.parquet", _utts(list(range(k * 8, k * 8 + 10))))
    out = jobs.stream_corpus_totals(spark, scratch, work_dir=work).collect()
    assert sum(r.utterances for r in out) == 42 and _triggers(work) < 5


def test_batcher_takes_small_files_together(spark, scratch):
    work = os.path.join(scratch, "work")
    for k in range(5):
        _write(os.path.join(scratch, "utterances.parquet"), f"part-{k}.parquet", _utts(list(range(k * 8, k * 8 + 10)), lambda i: 1.0))
    _write(scratch, "bucket_plans.parquet", pa.table({"plan": ["p"], "edges": [[2.0]], "batch_sizes": [[3, 2]]}))
    out = jobs.stream_bucket_batches(spark, scratch, plan="p", work_dir=work).collect()
    ids = [i for i in range(42) if i % 7]
    assert {(r.utt_id, r.batch_no) for r in out} == {(i, k // 3) for k, i in enumerate(ids)} and _triggers(work) < 5
