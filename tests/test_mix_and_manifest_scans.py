"""Draw positions equal a sort of all draws; manifests read in ranges keep their line numbers."""

from collections import Counter, defaultdict

import pytest

from clipyard.operators.mixing import mix_quotas, weighted_mix
from clipyard.plans import training


@pytest.mark.parametrize(
    ("weights", "sizes", "n"),
    [
        ({"a": 1.0, "b": 1.0, "c": 1.0}, {"a": 7, "b": 7, "c": 3}, 100),  # equal keys in every round
        ({"a": 0.7, "b": 0.2, "c": 0.1, "d": 0.0}, {"a": 40, "b": 90, "c": 1, "d": 5}, None),
        ({"a": 1e-3, "b": 3.0}, {"a": 2, "b": 1}, 4001),
        ({"a": 1 / 3, "b": 2 / 3}, {"a": 5, "b": 10}, 1),
    ],
)
def test_places_in_the_mix_equal_a_sort(spark, weights, sizes, n):
    rows = spark.createDataFrame([(s, i, i / 10) for s, m in sizes.items() for i in range(m)], "source string, utt_id long, duration double")
    mix = spark.createDataFrame(list(weights.items()), "source string, weight double")
    draws = sorted(weighted_mix(rows, mix, n, seed=3).collect())
    quotas = mix_quotas(weights, sizes, n)
    order = sorted(((j + 0.5) / q.p, q.source, j // q.rows) for q in quotas for j in range(q.quota))
    assert [(r.draw_id, r.source, r["pass"]) for r in draws] == [(i, source, turn) for i, (_, source, turn) in enumerate(order)]
    per_pass = defaultdict(Counter)
    for r in draws:
        assert r.duration == r.utt_id / 10
        per_pass[r.source, r["pass"]][r.utt_id] += 1
    last = {q.source: -(-q.quota // q.rows) - 1 for q in quotas if q.quota}
    for (source, turn), drawn in per_pass.items():
        assert max(drawn.values()) == 1 and (turn == last[source] or len(drawn) == sizes[source])


def test_hours_by_pass_agree_with_the_mix(spark, sf001):
    draws = training.weighted_mix(spark, sf001).groupBy("source", "pass").count().collect()
    found = {(r.source, r["pass"]): r for r in training.mix_hours_by_pass(spark, sf001).collect()}
    assert {k: r.draws for k, r in found.items()} == {(r.source, r["pass"]): r["count"] for r in draws}
    factors = {r.source: r for r in training.mix_repeat_factors(spark, sf001).collect()}
    for (source, _), r in found.items():
        assert r.p == pytest.approx(factors[source].p) and r.complete == (r.draws == factors[source].rows)
        assert not r.complete or r.hours == pytest.approx(factors[source].hours)
