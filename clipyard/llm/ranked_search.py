"""Ranked word search over all documents, by the Best Position Algorithm.

Every task indexes its documents by the words that queries ask for: one list per word, highest impact first.
A query reads its lists from the top. Each document it meets is looked up in all of the lists at once, which
marks positions ahead of those read so far. Where the marks reach without a gap, every document is known, so
the impacts at those best positions bound what any other document can score. The search of a task ends when
the bound is strictly below the lowest score on the query's list of results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clipyard.llm.textops import WORD_BYTES, split_words, text_chunks
from clipyard.tables import read_table

#: Postings of query words that a task indexes at once (about 50 bytes each).
INDEXED = 2_000_000
#: Query words sent to all tasks at once; more queries are searched in further passes.
QUERY_WORDS = 1_000_000
#: Positions read from each list before the first bound is taken; each next step reads twice as many.
FIRST_STEP = 16


def _query_words(queries: DataFrame) -> DataFrame:
    """Distinct words of each query, as ``item_id`` and ``words`` (array<bigint> of hashes)."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                words = split_words(texts, WORD_BYTES)
                ids = batch["item_id"].take(pa.array(texts.first + words.row))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.hashes().view(np.int64))], ["item_id", "word"])

    queries = queries.select(F.col("item_id").cast("long").alias("item_id"), "text")
    return queries.mapInArrow(split, "item_id long, word long").groupBy("item_id").agg(F.sort_array(F.collect_set("word")).alias("words"))


def _passes(queries: DataFrame) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Ids and words of as many queries at a time as the tasks can hold."""
    ids, words = [], []
    for row in _query_words(queries).toLocalIterator():
        ids.append(row.item_id)
        words.append(np.array(row.words, dtype=np.int64))
        if sum(map(len, words)) >= QUERY_WORDS:
            yield ids, words
            ids, words = [], []
    if ids:
        yield ids, words


def _postings(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each chunk: its first row, the words of each row, and row, word number and occurrences of each word asked for."""
    for texts in text_chunks(column):
        words = split_words(texts, WORD_BYTES)
        hashes = words.hashes().view(np.int64)
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        asked = vocabulary[at] == hashes
        pair, times = np.unique((words.row[asked].astype(np.int64) << 32) | at[asked], return_counts=True)
        yield texts.first, np.bincount(words.row, minlength=len(texts)), pair >> 32, pair & 0xFFFFFFFF, times


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Documents holding each word of the vocabulary, documents with any word, and words of the corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, words = np.zeros(len(shared.value), dtype=np.int64), 0, 0
        for batch in batches:
            for _, size, _, word, _ in _postings(batch["text"], shared.value):
                holding += np.bincount(word, minlength=len(holding))
                documents += int(np.count_nonzero(size))
                words += int(size.sum())
        there = np.flatnonzero(holding)
        # a row for each word, and one without a word for the whole task
        rows = [[*there.tolist(), None], [*holding[there].tolist(), 0], [0] * len(there) + [documents], [0] * len(there) + [words]]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["word", "holding", "documents", "words"])

    counts = docs.select("text").mapInArrow(count, "word long, holding long, documents long, words long").groupBy("word").agg(*(F.sum(c).alias(c) for c in ("holding", "documents", "words")))
    holding, documents, words = np.zeros(len(vocabulary), dtype=np.int64), 0, 0
    for row in counts.collect():  # one row for each word of the vocabulary at most
        if row.word is None:
            documents, words = row.documents, row.words
        else:
            holding[row.word] = row.holding
    return holding, documents, words


class Index:
    """Impact lists over some documents."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, word: np.ndarray, impact: np.ndarray, vocabulary: int) -> None:
        order = np.lexsort((doc, -impact, word))
        self.ids, self.doc, self.word, self.impact = ids, doc[order], word[order], impact[order]
        self.begin = np.searchsorted(self.word, np.arange(vocabulary + 1))
        # the positions of each document in all lists, for direct access
        self.positions = np.argsort(self.doc, kind="stable")
        self.first = np.searchsorted(self.doc[self.positions], np.arange(len(ids) + 1))
        self.seen = np.zeros(len(doc), dtype=bool)
        self.met = np.zeros(len(ids), dtype=bool)
        self.asked = np.zeros(vocabulary, dtype=bool)

    def _look_up(self, docs: np.ndarray) -> np.ndarray:
        """Scores of documents over the words asked for; marks their positions in those lists."""
        size = self.first[docs + 1] - self.first[docs]
        owner = np.repeat(np.arange(len(docs)), size)
        at = self.positions[np.arange(len(owner)) + np.repeat(self.first[docs] - np.cumsum(size) + size, size)]
        wanted = self.asked[self.word[at]]
        at, owner = at[wanted], owner[wanted]
        self.seen[at] = True
        scores = np.zeros(len(docs), dtype=np.int64)
        np.add.at(scores, owner, self.impact[at])
        return scores

    def search(self, words: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The k best of these documents and of earlier results, as (-score, id) in ascending order."""
        words = words[self.begin[words] < self.begin[words + 1]]
        begin, end = self.begin[words], self.begin[words + 1]
        position, read, step = begin.copy(), begin.copy(), FIRST_STEP
        self.asked[words] = True
        met: list[np.ndarray] = []
        while (position < end).any():
            upto = np.minimum(read + step, end)
            docs = np.unique(np.concatenate([self.doc[a:b] for a, b in zip(read, upto, strict=True)]))
            read, step = upto, 2 * step
            docs = docs[~self.met[docs]]
            self.met[docs] = True
            met.append(docs)
            scores = self._look_up(docs)
            enough = scores > 0 if len(best) < k else scores >= -best[-1][0]
            best = sorted(best + list(zip((-scores[enough]).tolist(), self.ids[docs[enough]].tolist(), strict=True)))[:k]
            for i in range(len(words)):
                # the first position not seen yet, looked for in growing stretches
                reach = 64
                while position[i] < end[i]:
                    gap = np.flatnonzero(~self.seen[position[i] : min(position[i] + reach, end[i])])
                    if len(gap):
                        position[i] += gap[0]
                        break
                    position[i], reach = min(position[i] + reach, end[i]), 4 * reach
            # a document not met yet comes after the best position of every list
            bound = self.impact[np.maximum(position - 1, begin)][position < end].sum()
            if len(best) == k and bound < -best[-1][0]:
                break
        self.asked[words] = False
        for a, b in zip(begin, end, strict=True):
            self.seen[a:b] = False
        for docs in met:
            self.met[docs] = False
        return best


def _search(docs: DataFrame, ids: list[int | None], queries: list[np.ndarray], k: int) -> DataFrame:
    """The k best documents of each query within every task."""
    vocabulary = np.unique(np.concatenate(queries))
    holding, n, words = _statistics(docs, vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(d) + 1))) for d in holding], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weight, ids, [np.searchsorted(vocabulary, q) for q in queries]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weight, ids, queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []

        def search() -> None:
            starts = np.cumsum([0] + [len(h[0]) for h in held])
            doc = np.concatenate([h[1] + s for h, s in zip(held, starts, strict=False)])
            index = Index(np.concatenate([h[0] for h in held]), doc, *(np.concatenate([h[i] for h in held]) for i in (2, 3)), len(vocabulary))
            held.clear()
            for i, query in enumerate(queries):
                best[i] = index.search(query, best[i], k)

        for batch in batches:
            for first, size, row, word, times in _postings(batch["text"], vocabulary):
                relative = 10 + (90 * size * n) // max(words, 1)
                impact = weight[word] * ((1_000_000_000 * times) // (1000 * times + 8 * relative[row]))
                held.append((batch["doc_id"].slice(first, len(size)).to_numpy(zero_copy_only=False), row, word, impact))
                if sum(len(h[1]) for h in held) >= INDEXED:
                    search()
        if held:
            search()
        rows = [(ids[i], doc, -score) for i, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each query, as ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; ids are integers, and other
    columns are ignored. Words are runs of letters, digits and characters beyond ASCII; only A-Z are
    lower-cased. A word that ``d`` of ``N`` documents hold weighs floor(1000 ln((2N + 2) / (2d + 1))). Its weight
    times 10^9 t div (1000 t + 8m) counts for a document with ``t`` occurrences, where m is 10 + 90 times the
    document's length relative to the average one. Equal scores rank by the smaller doc_id.

    Documents without an id or a word take no part. Rows that repeat a document rank each. Queries of the same
    item_id are one query with all their words; those without a word, or that no document answers, have no rows.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for ids, words in _passes(queries):
        part = _search(docs, ids, words, k)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are closest in wording to each benchmark item?"""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


#: Every document's score for every item, then the ten best.
BENCHMARK_SOURCES_SQL = """
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\\x{80}-\\x{10FFFF}]+')) as word
    from documents where text is not null
), tf as (select doc_id, word, count(*)::bigint as tf from words group by doc_id, word),
sizes as (select doc_id, count(*)::bigint as n from words group by doc_id),
corpus as (select count(*)::bigint as docs, sum(n)::bigint as words from sizes),
weights as (select word, floor(1000 * ln((2 * any_value(docs) + 2)::double / (2 * count(*) + 1)))::bigint as w from tf, corpus group by word),
asked as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\\x{80}-\\x{10FFFF}]+')) as word
    from benchmark where text is not null
), scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::bigint as score
    from asked join tf using (word) join weights using (word) join sizes using (doc_id), corpus
    group by item_id, doc_id
), ranked as (select item_id, row_number() over (partition by item_id order by score desc, doc_id) as rank, doc_id, score from scores where score > 0)
select item_id, rank, doc_id, score from ranked where rank <= 10
"""
