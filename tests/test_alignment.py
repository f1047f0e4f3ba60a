"""Alignment counts against brute force, and bit-parallel distance against plain DP."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from clipyard.functions.alignment import DELETION, MATCH, SUBSTITUTION, align
from clipyard.functions.scoring import levenshtein
from clipyard.operators import scoring


def dp(a, b):
    d = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        nd = [i]
        for j, y in enumerate(b, 1):
            nd.append(min(d[j] + 1, d[j - 1] + (x != y), nd[j - 1] + 1))
        d = nd
    return d[-1]


words = st.lists(st.sampled_from(["a", "b", "c", "नम"]), max_size=9)


@settings(max_examples=300, deadline=None)
@given(words, words)
def test_alignment_sums_to_distance(ref, hyp):
    sub, dele, ins, status = align(ref, hyp)
    assert sub + dele + ins == dp(ref, hyp) == levenshtein(ref, hyp)
    assert len(status) == len(ref)
    assert status.count(SUBSTITUTION) == sub and status.count(DELETION) == dele
    assert len(ref) - dele + ins == len(hyp)


def test_levenshtein_on_long_strings():
    rng = random.Random(3)
    for _ in range(20):
        a = "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 300)))
        b = "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 300)))
        assert levenshtein(a, b) == dp(a, b)


def test_backtrace_prefers_match_then_substitution():
    assert align(["a", "b"], ["a", "c"])[3] == [MATCH, SUBSTITUTION]
    assert align(["a", "b", "c"], ["a", "c"])[:3] == (0, 1, 0)


def test_breakdown_totals_equal_word_errors(spark, sf001):
    from clipyard.tables import read_table

    preds = read_table(spark, sf001, "predictions")
    br = {(r.eval_set, r.checkpoint): r for r in scoring.error_breakdown(preds).collect()}
    rates = scoring.error_rates(scoring.utterance_error_rates(preds), ["eval_set", "checkpoint"]).collect()
    for r in rates:
        b = br[(r.eval_set, r.checkpoint)]
        assert b.errors == r.word_errors and b.ref_words == r.ref_words
    acc = scoring.word_accuracy(preds).collect()
    assert sum(a.occurrences for a in acc) == sum(r.ref_words for r in rates)
    assert sum(a.substituted for a in acc) == sum(b.substitutions for b in br.values())
    assert sum(a.deleted for a in acc) == sum(b.deletions for b in br.values())
