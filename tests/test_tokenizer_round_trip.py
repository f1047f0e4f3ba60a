"""decode(encode(text)) gives back the single-spaced words when no piece is unknown."""

from pyspark.sql import functions as F

from clipyard.functions.text import joined_words
from clipyard.plans import tokenizers
from clipyard.tables import landed_utterances


def test_decode_inverts_encode_for_covered_text(spark, sf001):
    decoded = tokenizers.decode_tokens(spark, sf001)
    texts = landed_utterances(spark, sf001, "text").select("utt_id", joined_words("text").alias("words"))
    enc = tokenizers.encode_text(spark, sf001).select("utt_id", "n_unknown")
    rows = decoded.join(enc, "utt_id").join(texts, "utt_id").filter(F.col("n_unknown") == 0).collect()
    assert len(rows) > 100
    assert all(r.decoded_text == r.words for r in rows)
    assert all(r.piece_lang == r.lang for r in rows if r.token_ids)


def test_global_ids_stay_in_the_language_range(spark, sf001):
    enc = tokenizers.encode_text(spark, sf001).collect()
    without = [r for r in enc if r.lang not in ("en", "hi")]
    assert without and all(r.token_ids is r.n_tokens is r.n_unknown is None and r.reason for r in without)
    for r in enc:
        if r.lang not in ("en", "hi"):
            continue
        assert r.reason is None and r.n_tokens == len(r.token_ids)
        lo, hi = (0, 1024) if r.lang == "en" else (1024, 1280)
        assert all(lo <= i < hi for i in r.token_ids)
