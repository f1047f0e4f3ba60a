"""Encoding with trained merges equals a plain replay, and its reports equal plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from clipyard.functions.text import words
from clipyard.operators.bpe_training import BpeModel, encode_trained, read_model, write_models
from clipyard.plans import tokenizers
from clipyard.tables import landed_utterances


def replay(word, model):
    """Apply every merge once, in order, to one word."""
    symbols = ["▁", *(c if c in model.pieces else "<unk>" for c in word)]
    for left, right, _ in model.merges:
        out = []
        for s in symbols:
            if out and out[-1] == left and s == right:
                out[-1] = left + right
            else:
                out.append(s)
        symbols = out
    return symbols


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tokenizers"))
    return folder, tokenizers.train_bpe(spark, sf001, folder)


def test_files_hold_the_vocabulary_and_every_merge(spark, trained):
    folder, vocabulary = trained
    for lang, size in (("en", 1024), ("hi", 256)):
        model = read_model(folder, lang)
        rows = sorted((r for r in vocabulary.collect() if r.lang == lang), key=lambda r: r.piece_id)
        assert [r.piece for r in rows] == model.pieces and len(rows) == size
        assert {(r.left, r.right) for r in rows if r.kind == "merge"} <= {m[:2] for m in model.merges}


def test_corpus_tokens_equal_a_plain_replay(spark, sf001, trained):
    folder, _ = trained
    models = {lang: read_model(folder, lang) for lang in ("en", "hi")}
    offsets = {"en": 0, "hi": len(models["en"].pieces)}
    found = {r.utt_id: r for r in tokenizers.tokenize_corpus(spark, sf001, folder).collect()}
    texts = landed_utterances(spark, sf001, "lang", "text").select("utt_id", "lang", words("text").alias("words")).collect()
    assert len(found) == len(texts)
    known = {}
    for r in texts:
        if r.lang not in models:
            assert found[r.utt_id].token_ids is None and found[r.utt_id].unknown is None
            continue
        ids = []
        for word in r.words:
            if (r.lang, word) not in known:
                known[r.lang, word] = [models[r.lang].pieces.index(s) + offsets[r.lang] for s in replay(word, models[r.lang])]
            ids += known[r.lang, word]
        assert found[r.utt_id].token_ids == ids
        assert found[r.utt_id].unknown == ids.count(offsets[r.lang])


def test_covered_texts_come_back(spark, sf001, trained):
    rows = {r.lang: r for r in tokenizers.bpe_round_trip(spark, sf001, trained[0]).collect()}
    assert sum(r.utterances for r in rows.values()) == landed_utterances(spark, sf001, "lang").count()
    for lang, r in rows.items():
        if lang in ("en", "hi"):
            assert 0 < r.round_tripped == r.covered < r.utterances and r.unknown_tokens > 0
        else:
            assert r.covered is r.round_tripped is r.tokens is r.unknown_tokens is None


def test_infeasible_utterances_equal_a_plain_count(spark, sf001, trained):
    folder, _ = trained
    rows = tokenizers.tokenize_corpus(spark, sf001, folder).join(landed_utterances(spark, sf001, "split", "duration"), "utt_id").collect()
    expected = []
    for r in rows:
        if r.split == "train" and r.token_ids is not None and r.duration is not None and 0.1 <= r.duration <= 16.7:
            needed = len(r.token_ids) + sum(a == b for a, b in zip(r.token_ids, r.token_ids[1:]))
            frames = -(-(1 + math.floor(r.duration * 10000 + 0.5) // 100) // 8)
            if needed > frames:
                expected.append((r.utt_id, r.lang, r.duration, len(r.token_ids), needed, frames))
    assert expected
    assert sorted(map(tuple, tokenizers.ctc_infeasible_utterances(spark, sf001, folder).collect())) == sorted(expected)


def test_several_merges_can_make_one_piece(spark, tmp_path):
    # "abc" comes from ab + c and from a + bc; the merge of "abcd" lies between them
    merges = [("a", "b", 9), ("ab", "c", 8), ("abc", "d", 7), ("b", "c", 6), ("a", "bc", 5), ("abc", "e", 4)]
    write_models({"en": BpeModel("en", ["<unk>", *"abcde▁", "ab", "abc", "abcd", "bc", "abce"], merges)}, str(tmp_path))
    model = read_model(str(tmp_path), "en")
    texts = spark.createDataFrame([(1, "en", "abcd abce xabc  bcbc"), (2, "en", None), (3, None, "a"), (4, "EN", "a")], "utt_id long, lang string, text string")
    rows = {r.utt_id: r for r in encode_trained(texts, [model]).collect()}
    assert [model.pieces[i] for i in rows[1].token_ids] == [s for w in ("abcd", "abce", "xabc", "bcbc") for s in replay(w, model)]
    assert rows[1].unknown == 1 and rows[2].token_ids == [] and rows[2].unknown == 0
    assert rows[3].token_ids is rows[4].token_ids is rows[4].unknown is None
    assert encode_trained(texts.filter(F.lit(False)), [model]).count() == 0


def test_a_smaller_vocabulary_begins_the_larger_one(spark, sf001, trained):
    rows = {(r.lang, r.size): r for r in tokenizers.compare_vocab_sizes(spark, sf001).collect()}
    assert set(rows) == {(lang, size) for lang in ("en", "hi") for size in (256, 512, 1024)}
    found = tokenizers.tokenize_corpus(spark, sf001, trained[0]).filter("token_ids is not null")
    infeasible = tokenizers.ctc_infeasible_utterances(spark, sf001, trained[0])
    for lang, size in (("en", 1024), ("hi", 256)):
        mine = found.filter(F.col("lang") == lang)
        r = rows[lang, size]
        assert r.pieces == size and r.tokens == mine.agg(F.sum(F.size("token_ids"))).first()[0]
        assert r.unused_pieces == size - mine.select(F.explode("token_ids")).distinct().count()
        assert r.infeasible == infeasible.filter(F.col("lang") == lang).count()
    for lang in ("en", "hi"):
        tokens = [rows[lang, size].tokens for size in (256, 512, 1024)]
        assert tokens == sorted(tokens, reverse=True) and len({rows[lang, s].words for s in (256, 512, 1024)}) == 1
