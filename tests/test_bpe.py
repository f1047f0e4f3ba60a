"""Distributed BPE equals textbook sequential BPE, ties included."""

from collections import Counter

from clipyard.operators import text_stats, tokenizer


def textbook_bpe(word_counts, covered, size):
    words = Counter()
    for w, c in word_counts.items():
        words[tuple(["▁"] + [ch if ch in covered else "<unk>" for ch in w])] += c
    chars = sorted(set(covered) | {"▁"})
    vocab, pieces = ["<unk>"] + chars, {"<unk>", *chars}
    while len(vocab) < size:
        pc = Counter()
        for sym, c in words.items():
            for a, b in zip(sym, sym[1:]):
                if "<unk>" not in (a, b):
                    pc[(a, b)] += c
        if not pc:
            break
        (a, b), _ = min(pc.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))
        merged = Counter()
        for sym, c in words.items():
            out, i = [], 0
            while i < len(sym):
                if i + 1 < len(sym) and sym[i] == a and sym[i + 1] == b:
                    out.append(a + b)
                    i += 2
                else:
                    out.append(sym[i])
                    i += 1
            merged[tuple(out)] += c
        words = merged
        if a + b not in pieces:
            vocab.append(a + b)
            pieces.add(a + b)
    return vocab


def test_bpe_matches_textbook_with_ties_and_unknowns(spark):
    # made-up words with repeated letters, ties and one rare character left uncovered
    texts = ["aaaa abab baba", "ab ab ab cd cd", "abcd dcba aabb", "xyz xy yz zx", "aaa bbb ccc q"]
    rows = [(i, "en", t) for i, t in enumerate(texts * 3)]
    df = spark.createDataFrame(rows, "utt_id long, lang string, text string")
    counts = text_stats.word_counts(df)
    coverage = text_stats.character_coverage(counts, 0.97)
    vocab = tokenizer.train_bpe(counts, coverage, {"en": 40}, sampled=3, guesses=4).collect()
    mine = [r.piece for r in sorted(vocab, key=lambda r: r.piece_id)]
    wc = {r.word: r["count"] for r in counts.collect()}
    covered = {r.char for r in coverage.collect() if r.covered}
    assert "q" not in covered
    assert mine == textbook_bpe(wc, covered, 40)
    kinds = [r.kind for r in sorted(vocab, key=lambda r: r.piece_id)]
    assert kinds[0] == "unk" and set(kinds[1:]) <= {"char", "merge"}


def test_bpe_on_corpus_table_prefix_of_merges(spark, sf001):
    from clipyard.tables import landed_utterances
    from pyspark.sql import functions as F

    rows = landed_utterances(spark, sf001, "lang", "text").filter(F.col("lang") == "hi")
    counts = text_stats.word_counts(rows)
    coverage = text_stats.character_coverage(counts, 0.99)
    vocab = tokenizer.train_bpe(counts, coverage, {"hi": 120}).collect()
    mine = [r.piece for r in sorted(vocab, key=lambda r: r.piece_id)]
    wc = {r.word: r["count"] for r in counts.collect()}
    covered = {r.char for r in coverage.collect() if r.covered}
    assert mine == textbook_bpe(wc, covered, 120)
