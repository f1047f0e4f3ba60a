import math
import re
from collections import Counter

import duckdb
import pytest

from clipyard.llm import ranked_search
from clipyard.llm.ranked_search import BENCHMARK_SOURCES_SQL, benchmark_sources, rank_documents

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in WORD.findall(text or "")]


def plain_search(docs, queries, k=10):
    """Score every document for every query."""
    split = [(i, Counter(words_of(t))) for i, t in docs if i is not None and words_of(t)]
    n, total, holding = len(split), sum(sum(c.values()) for _, c in split), Counter(w for _, c in split for w in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(words_of(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, count in split:
            m = 10 + 90 * sum(count.values()) * n // total
            weigh = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
            scores.append((-sum(weigh(w) * (10**9 * count[w] // (1000 * count[w] + 8 * m)) for w in terms if w in count), doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("indexed", [2_000_000, 400])
def test_results_equal_a_search_of_every_document(spark, documents, odd_texts, words, monkeypatch, indexed):
    monkeypatch.setattr(ranked_search, "INDEXED", indexed)
    texts = odd_texts + [" ".join(words[(i * i + j * j) % (10 + i % 90)] for j in range(i % 40)) for i in range(400)]
    docs = [*enumerate(texts), (None, "same text here"), (5, "same text here")]
    queries = [(1, " ".join(words[:30])), (2, "SAME text, text"), (3, "nothing-has-this"), (4, None), (5, "日本語 Ünïcode"), (5, words[3]), (None, words[4])]
    table = spark.createDataFrame([(q, t, 0, 1.0) for q, t in queries], "item_id long, text string, rank int, score double")
    for k in (1, 10):
        found = rank_documents(documents(docs), table, k)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, queries, k)
    assert rank_documents(documents([]), table).count() == 0
    assert rank_documents(documents(texts), table.limit(0)).count() == 0


def test_results_equal_sql(spark, sf001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"create view {name} as select * from read_parquet('{sf001}/{name}.parquet')")
    expected = con.execute(BENCHMARK_SOURCES_SQL).fetchall()
    assert sorted(map(tuple, benchmark_sources(spark, sf001).collect())) == sorted(expected)
