"""The pipeline's stages on small made-up tables with null, empty and repeated rows."""

import random

import pytest

import corpus_pipeline
from clipyard.llm.quality import quality_scores


@pytest.fixture(scope="module")
def tables(spark, documents, words, tmp_path_factory):
    """Plain texts with a line that all of them share, copies, and rows without text or id."""
    rng = random.Random(5)
    line = lambda n=12: " ".join(rng.choices(words, k=n)).capitalize() + "."
    texts = ["\n".join(line() for _ in range(6)) for _ in range(30)]
    rows = [(i, t + "\nEvery page of this site ends with these words.") for i, t in enumerate(texts)]
    rows += [(100, texts[0] + "\n" + line()), (101, texts[1]), (101, texts[1]), (102, None), (103, ""), (None, line(40))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    documents(rows).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def _labels(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{folder}/labels.parquet")


def test_without_labels_only_repeats_go(spark, tables, scratch):
    folder, rows = tables
    _labels(spark, folder, [(1, None, None), (999, 0, 1)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (corpus_pipeline.drop_low_quality, corpus_pipeline.drop_toxic):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and sorted(map(repr, kept.collect())) == sorted(map(repr, docs.collect()))
    sequences = corpus_pipeline.run(spark, folder, f"{scratch}/run").collect()
    left = {r.doc_id: r.text for r in spark.read.parquet(f"{scratch}/run/near_copies").collect()}
    assert set(range(30)) <= set(left)
    shared = "Every page of this site ends with these words."
    assert [i for i, t in left.items() if shared in (t or "")] == [0]
    assert left[5] == rows[5][1].removesuffix("\n" + shared)
    assert 101 not in left  # nothing but lines that document 1 has
    parts = {}
    for r in sorted(corpus_pipeline.sequence_texts(spark, f"{scratch}/run").collect()):
        parts[r.doc_id] = parts.get(r.doc_id, b"") + bytes(r.content)
    assert {i: t.decode() for i, t in parts.items()} == {i: t or "" for i, t in left.items() if i is not None}
    assert sum(s.n_pieces for s in sequences) >= len(left)


def test_few_labels_still_tell_good_from_bad(documents, spark, words):
    good = [" ".join(words[i : i + 60]).capitalize() + "." for i in range(8)]
    bad = ["$$$ !!! " * (20 + i) for i in range(8)]
    labels = spark.createDataFrame([(i, int(i < 8)) for i in range(16)], "doc_id long, quality int")
    for n in (1, 3, 8):
        known = labels.filter(f"doc_id % 8 < {n}")
        scores = {r.doc_id: r.score for r in quality_scores(documents(good + bad), known).collect()}
        assert len(scores) == 16 and min(scores[i] for i in range(8)) >= max(scores[i] for i in range(8, 16))
