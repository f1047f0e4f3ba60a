"""Approximate aggregates stay within their stated error of the exact values."""

import math
import os

import pytest
from pyspark.sql import functions as F

from clipyard.plans import corpus_reports
from clipyard.tables import landed_utterances


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_distinct_words_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    approx = {r.lang: r for r in corpus_reports.approx_vocabulary_size(spark, tables).collect()}
    exact = corpus_reports.word_counts(spark, tables).groupBy("lang").agg(
        F.count(F.lit(1)).alias("distinct"), F.sum("count").alias("words")
    )
    for r in exact.collect():
        a = approx[r.lang]
        assert a.words == r.words
        assert abs(a.distinct_words - r.distinct) <= 0.05 * r.distinct


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_quantile_ranks_within_one_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = corpus_reports.approx_duration_quantiles(spark, tables).collect()
    rows = landed_utterances(spark, tables, "lang", "duration").filter(F.col("duration").isNotNull()).collect()
    by_lang: dict = {}
    for r in rows:
        by_lang.setdefault(r.lang, []).append(r.duration)
    for g in got:
        values = sorted(by_lang[g.lang])
        n = len(values)
        assert g.n == n
        target = math.ceil(g.q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == g.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
