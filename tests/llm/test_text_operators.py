import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clipyard.llm.bpe import decode_documents, digest_documents, encode_documents
from clipyard.llm.counts import most_frequent
from clipyard.llm.language_model import pseudo_likelihood
from clipyard.llm.licenses import find_licenses
from clipyard.llm.neighbours import nearest_neighbours
from clipyard.llm.packing import pack_documents
from clipyard.llm.quality import quality_scores
from clipyard.llm.toxicity import toxicity_scores


def test_packing_holds_every_token_once(documents, odd_texts, words):
    texts = odd_texts + [" ".join(words[i : i + i % 300]) for i in range(300)]
    packed = pack_documents(documents(texts), capacities=(256, 1024, 2048)).collect()
    spans = sorted((p.doc_id, p.start, p.length) for s in packed for p in s.pieces)
    ends = {}
    for doc, start, length in spans:
        assert start == ends.get(doc, 0)
        ends[doc] = start + length
    assert ends == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    for s in packed:
        assert s.used == sum(p.length for p in s.pieces) and s.n_pieces == len(s.pieces)
        assert s.capacity == min(c for c in (256, 1024, 2048) if c >= s.used)
    assert sum(s.used for s in packed) > 0.95 * sum(s.capacity for s in packed)
    assert len({s.sequence_id for s in packed}) == len(packed)
    assert pack_documents(documents([])).count() == 0


def test_tokens_equal_the_tokenizer_library(documents, odd_texts, words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts + [" ".join(words), "aaa aaaa's they'll 12345 --- !!\r\n x", "".join(words[:30]), "é" * 50]
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    encoded = encode_documents(documents(texts), definition)
    library = Tokenizer.from_file(path)
    for r in decode_documents(encoded, definition).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.text == library.decode(ids, skip_special_tokens=False) == (texts[r.doc_id] or "")
    assert encode_documents(documents([]), definition).count() == 0


def test_license_places_match_a_plain_scan(documents, odd_texts, words):
    texts = odd_texts + [
        "All Rights Reserved. GNU General-Public\nLicense, all rights reserved",
        "CC-BY by cc by",
        "Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0.",
        "all right reserved general public",
        "Kelvin: all rights reKerved ccé by",
    ]
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found = {r.doc_id: r for r in find_licenses(documents(texts)).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        at = [(k, name) for p, name in phrases.items() for k in range(len(w)) if tuple(w[k : k + len(p)]) == p]
        want = (len(w), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({n for _, n in at})))
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == want
        assert 0 <= found[i].score <= 1
    n = len(odd_texts)
    assert found[n + 2].labels == "mit" and found[n + 3].labels == "apache-2.0"
    assert find_licenses(documents([])).count() == 0


def test_neighbours_reach_nine_in_ten(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16))
    x[1000:1040] = x[0]  # more equal vectors than neighbours asked for
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("inf")] * 16), (9300, [1.0, None])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    queries = range(0, 3000, 100)
    hits = 0
    for q in queries:
        own = sorted((r for r in rows if r.query_id == q), key=lambda r: r.rank)
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [int(i) for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(abs(r.score - distance[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert {r.query_id for r in rows} == set(queries) and hits >= 0.9 * 10 * len(queries)
    few = nearest_neighbours(table.filter("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_quality_of_held_out_texts(spark, documents, odd_texts, words):
    good = [" ".join(words[i * 3 : i * 3 + 60]).capitalize() + "." for i in range(300)]
    texts = [t if i % 3 else t.upper().replace(" ", "!! ") for i, t in enumerate(good)] + odd_texts
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(1, None), (999, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_scores(documents(texts), labels).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    held = [i for i in range(300) if found[i].held_out]
    assert len(held) > 40 and np.mean([found[i].predicted == (i % 3 > 0) for i in held]) > 0.95
    assert {r.score for r in quality_scores(documents(["a b"]), labels.limit(0)).collect()} == {0.5}
    assert quality_scores(documents([]), labels).count() == 0


def test_toxicity_of_held_out_texts(spark, documents, odd_texts, words):
    # "grumf" is a made-up insult that appears with changing endings
    plain = [" ".join(words[i * 5 : i * 5 + 50]) for i in range(600)]
    texts = [t if i % 4 else t.replace(" ", f" grumfo{words[i][:3]} ", 2) for i, t in enumerate(plain)] + odd_texts
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(1, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity_scores(documents(texts), labels).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    held = [i for i in range(600) if found[i].held_out]
    assert len(held) > 100 and np.mean([found[i].predicted == (i % 4 == 0) for i in held]) > 0.95
    assert {r.predicted for r in toxicity_scores(documents(["a b"]), labels.limit(0)).collect()} == {0}
    assert toxicity_scores(documents([]), labels).count() == 0


def test_likelihood_prefers_the_usual_order(documents, odd_texts):
    usual = "the cat sat on the mat and the dog lay by the door".split()
    texts = [" ".join(usual[k % 5 :] + usual) for k in range(400)] + [" ".join(usual), " ".join(sorted(usual))] + odd_texts
    found = {r.doc_id: r for r in pseudo_likelihood(documents(texts)).collect()}
    assert len(found) == len(texts)
    assert found[400].log_probability > found[401].log_probability
    empty = found[402]
    assert (empty.n_words, empty.log_probability, empty.perplexity) == (0, 0.0, None)
    assert all(np.isfinite(r.log_probability) and r.log_probability <= 0 for r in found.values())
    assert pseudo_likelihood(documents([])).count() == 0


def test_likelihood_counts_every_word(documents, words):
    frequent = " ".join(sorted(set(words))[:450])
    texts = ["zzzxxxzz", "xxxzzzxx"] + [frequent] * 60 + ["zzzxxxzz"] * 49
    for held_words in (1 << 20, 449, 1):
        found = {r.doc_id: r.log_probability for r in pseudo_likelihood(documents(texts), held_words).collect()}
        assert len(found) == len(texts) and abs(found[0] - found[1] - np.log(50)) < 1e-6


def test_digests_equal_those_of_the_tokenizer_library(documents, odd_texts, words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts + [" ".join(words[i : i + 40]) for i in range(0, 4000, 40)]
    with open(path, encoding="utf-8") as file:
        found = digest_documents(documents(texts), file.read()).collect()
    library, digest = Tokenizer.from_file(path), lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, found)) == expected


@pytest.mark.parametrize("limit", [1, 7, 40, 500])
def test_most_frequent_items_match_a_full_sort(spark, limit):
    # made up for the test: few large counts, many ties
    rows = [((i * 7919) % 1009 - 500, 1 + 3000 // (1 + i // 4)) for i in range(200)]
    found = most_frequent(spark.createDataFrame(rows, "word long, n long").repartition(7), "word", limit)
    assert list(zip(found["word"], found["n"])) == sorted(rows, key=lambda r: (-r[1], r[0]))[:limit]
    assert not len(most_frequent(spark.createDataFrame([], "word long, n long"), "word", limit))
