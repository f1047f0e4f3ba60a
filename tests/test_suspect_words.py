"""Suspect reference words against a plain count over aligned hypotheses."""

from collections import Counter, defaultdict

from clipyard.functions.alignment import heard_positions
from clipyard.operators.scoring import suspect_reference_words
from clipyard.plans import evaluation
from clipyard.tables import read_table

SCHEMA = "eval_set string, utt_id long, text string, checkpoint long, pred_text string"


def plain_suspects(rows):
    said = defaultdict(set)
    for r in rows:
        if (r["pred_text"] or "").split() and (r["text"] or "").split():
            said[r["eval_set"], r["utt_id"], r["text"]].add((r["checkpoint"], r["pred_text"]))
    found = []
    for key, hypotheses in said.items():
        ref = key[2].split()
        heard = [Counter() for _ in ref]
        for _, text in hypotheses:
            hyp = text.split()
            for count, at in zip(heard, heard_positions(ref, hyp)):
                count[None if at is None else hyp[at]] += 1
        for i, count in enumerate(heard):
            word, n = count.most_common(1)[0]
            if len(hypotheses) >= 3 and 2 * n > len(hypotheses) and word != ref[i]:
                found.append((*key, i, ref[i], word, len(hypotheses), n))
    return sorted(found, key=repr)


def test_majorities_and_odd_rows(spark):
    # made-up references and hypotheses
    rows = [("s", 1, "the cat sat down", c, h) for c, h in enumerate(["the cap sat", "the cap sat", "the cat sat", "the cap sat down x", None, " "])]
    rows += [("s", 1, "the cat sat down", 0, "the cap sat")] * 5  # exact repeats count once
    rows += [("s", 2, "a b", c, "a c") for c in range(2)] + [("s", 3, None, c, "a") for c in range(4)]
    rows += [("s", 4, "one two", 7, h) for h in ("one", "one too", "won")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, suspect_reference_words(table).collect()), key=repr)
    assert found == plain_suspects([dict(zip(("eval_set", "utt_id", "text", "checkpoint", "pred_text"), r)) for r in rows])
    assert ("s", 1, "the cat sat down", 1, "cat", "cap", 4, 3) in found and all(f[1] in (1, 4) for f in found)


def test_predictions_table(spark, sf001):
    rows = read_table(spark, sf001, "predictions").collect()
    assert sorted(map(tuple, evaluation.suspect_reference_words(spark, sf001).collect()), key=repr) == plain_suspects([r.asDict() for r in rows])
