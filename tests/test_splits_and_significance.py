"""Held-out splits against a plain union-find; bootstrap shares against every possible resample."""

import json
import os
from collections import Counter, defaultdict
from glob import glob
from itertools import product
from math import floor

import pytest
from pyspark.sql import functions as F

from clipyard.operators.grouping import choose_groups, connected_groups
from clipyard.operators.significance import better_share, compare_with_best
from clipyard.plans import evaluation, splits
from clipyard.tables import landed_utterances


def plain_groups(keys):
    """Smallest connected row of every row; ``keys`` maps rows to their keys."""
    group = {row: row for row in keys}
    changed = True
    while changed:
        least = {}
        for row, own in keys.items():
            for key in own:
                least[key] = min(least.get(key, row), group[row])
        new = {row: min([group[row], *(least[k] for k in own)]) for row, own in keys.items()}
        changed, group = new != group, new
    return group


def test_groups_follow_chains_and_ignore_null_keys(spark):
    # a chain of 40 rows, a star, a repeated row, and rows without a key
    rows = [(100 - i, f"c{i}") for i in range(40)] + [(100 - i, f"c{i + 1}") for i in range(40)]
    rows += [(200 + i, "star") for i in range(30)] + [(200, "star"), (7, None), (8, None), (8, "alone")]
    keys = defaultdict(set)
    for row, key in rows:
        keys[row] |= {key} - {None}
    found = connected_groups(spark.createDataFrame(rows, "row long, key string")).collect()
    assert len(found) == len(keys) and {r.row: r.group for r in found} == plain_groups(keys)
    assert connected_groups(spark.createDataFrame([], "row long, key string")).count() == 0


@pytest.mark.parametrize("weights", [[5] * 200, [1000, *range(60)], [0, 0, 3], [0]])
def test_chosen_groups_make_up_the_share(spark, weights):
    table = spark.createDataFrame(list(enumerate(weights)), "group long, weight long")
    for seed in (1, 2):
        chosen = {r.group for r in choose_groups(table, 0.3, seed).filter("chosen").collect()}
        assert abs(sum(weights[g] for g in chosen) - 0.3 * sum(weights)) <= max(weights) / 2
        assert chosen == {r.group for r in choose_groups(table.orderBy(F.desc("group")).repartition(5), 0.3, seed).filter("chosen").collect()}


def test_heldout_split_separates_speakers_and_recordings(spark, sf001, scratch):
    rows = landed_utterances(spark, sf001, "source", "split", "speaker_id", "duration", "text")
    rows = rows.filter("source = 'lehja_en' and split in ('train', 'valid')").collect()
    keys = {}
    for r in rows:
        keys[r.utt_id] = {("speaker", r.speaker_id)} if r.speaker_id is not None else set()
        if r.text and r.text.strip() and r.duration is not None:
            keys[r.utt_id].add((r.text, floor(abs(r.duration) * 10000 + 0.5) * (1 if r.duration >= 0 else -1)))
    found = {r.utt_id: r for r in splits.heldout_split(spark, sf001, output_dir=scratch).collect()}
    assert {u: r.group_id for u, r in found.items()} == plain_groups(keys)
    assert len({(r.group_id, r.new_split) for r in found.values()}) == len({r.group_id for r in found.values()})
    time = {r.utt_id: max(r.duration or 0, 0) for r in rows}
    group = Counter()
    for utt, r in found.items():
        group[r.group_id] += time[utt]
    held_out = sum(time[u] for u, r in found.items() if r.new_split == "valid")
    assert held_out > 0 and abs(held_out - 0.1 * sum(time.values())) <= max(group.values())
    for name in ("train", "valid"):
        lines = [json.loads(x) for p in sorted(glob(os.path.join(scratch, "manifests", f"new_split={name}", "*.json"))) for x in open(p, encoding="utf-8")]
        assert len(lines) == sum(r.new_split == name for r in found.values())
        assert set(lines[0]) == {"audio_filepath", "duration", "text", "lang"}


def exact_share(utterances):
    lower = 0
    for drawn in product(utterances, repeat=len(utterances)):
        base_errors, base_words, errors, words = map(sum, zip(*drawn))
        lower += bool(base_words and words and base_errors / base_words < errors / words)
    return lower / len(utterances) ** len(utterances)


@pytest.mark.parametrize("block_rows", [50_000, 2])
def test_share_equals_that_of_all_resamples(spark, block_rows):
    sets = {
        "close": [(1, 5, 2, 5), (0, 3, 0, 3), (2, 4, 1, 4), (0, 6, 1, 6), (1, 2, 1, 2)],
        "without words": [(0, 0, 0, 0), (0, 2, 1, 2), (1, 0, 0, 0)],
        "one": [(0, 1, 1, 1)],
        "equal": [(1, 4, 1, 4), (2, 4, 2, 4)],
    }
    rows = [(name, i, *u) for name, utterances in sets.items() for i, u in enumerate(utterances)]
    pairs = spark.createDataFrame(rows, "name string, utt_id long, base_errors long, base_words long, errors long, words long")
    found = {r.name: r.better_share for r in better_share(pairs, ["name"], block_rows=block_rows).collect()}
    assert set(found) == set(sets)
    for name, utterances in sets.items():
        assert abs(found[name] - exact_share(utterances)) < 0.05


def test_systems_are_compared_on_shared_utterances(spark):
    rows = [("a", 1, 1, 0, 10), ("a", 1, 2, 1, 10), ("a", 2, 2, 3, 10), ("a", 2, 2, 2, 10), ("a", 3, 9, 9, 10), ("a", 4, 1, 0, 0), ("b", 1, 1, 1, 1)]
    scored = spark.createDataFrame(rows, "eval_set string, checkpoint long, utt_id long, word_errors int, ref_words int")
    found = {r.checkpoint: r for r in compare_with_best(scored).collect()}
    assert set(found) == {2, 3, 4} and {r.best for r in found.values()} == {1}
    assert (found[2].utterances, found[2].wer, found[2].best_wer, found[2].better_share) == (1, 0.25, 0.1, 1.0)
    assert (found[3].utterances, found[3].wer, found[3].best_wer, found[3].better_share) == (0, None, None, None)
    assert (found[4].utterances, found[4].wer, found[4].best_wer, found[4].better_share) == (1, None, 0.0, 0.0)


def test_every_other_checkpoint_is_compared(spark, sf001):
    best = {r.eval_set: r.checkpoint for r in evaluation.error_rates_by_group(spark, sf001).filter("is_total").orderBy(F.desc("wer"), F.desc("checkpoint")).collect()}
    found = evaluation.checkpoint_significance(spark, sf001).collect()
    assert len(found) == 10 and all(r.best_checkpoint == best[r.eval_set] != r.checkpoint for r in found)
    assert all(0 <= r.better_share <= 1 for r in found)
