"""Toxicity classifier: a convolutional network over hashed word embeddings, trained in NumPy.

A word's vector is the sum of embeddings hashed from the whole word, its beginnings and its ending,
so that new forms of a known stem are recognised. Filters of several widths run over the words; the
largest response of each filter anywhere in the text feeds the output. A threshold for each language
(guessed from function words in the text) is fixed on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.components import cut_lineage
from clipyard.llm.learning import held_out, summed
from clipyard.llm.textops import WORD_BYTES, Words, split_words, text_chunks
from clipyard.tables import read_table

#: Buckets of the embedding table, size of an embedding, filters of each width.
BUCKETS, SIZE, FILTERS, FILTER_WIDTHS = 1 << 18, 8, 8, (1, 2, 3)
#: Labelled texts of either class that the network is trained on, at most.
TRAINING_ROWS = 3000
#: From this score on a text counts as toxic.
TOXIC = 0.7

#: Common function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was on as are be this by at from or an it not",
    "de": "der die und den von zu das mit sich auf für ist nicht ein eine als auch dem im des",
    "fr": "le les et des du une est dans qui par pour au sur pas plus avec ce il sont aux",
    "es": "el los las del que por con una su para como más es al lo se y un pero sus",
}
LANGUAGES = [*FUNCTION_WORDS, "other"]


def _word_table() -> tuple[np.ndarray, np.ndarray]:
    texts = next(text_chunks(pa.array(FUNCTION_WORDS.values())))
    words = split_words(texts, WORD_BYTES)
    order = np.argsort(words.hashes())
    return words.hashes()[order], words.row[order]


def _languages(words: Words, hashes: np.ndarray, rows: int) -> np.ndarray:
    """For each text the language most of whose function words it holds."""
    known, language = _word_table()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hit = known[at] == hashes
    votes = np.bincount(words.row[hit] * len(LANGUAGES) + language[at[hit]], minlength=rows * len(LANGUAGES)).reshape(rows, -1)
    votes[:, -1] = votes.max(axis=1) == 0
    return votes.argmax(axis=1)


def _buckets(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Rows of the embedding table for each word: the word, its first 4, 5 and 6 bytes, its last 4."""
    start, end = words.start, words.end
    parts = [hashes, *(words.hashes(start, np.minimum(start + k, end)) + np.uint64(k) for k in (4, 5, 6)), words.hashes(np.maximum(end - 4, start), end) + np.uint64(9)]
    return np.stack([(p % np.uint64(BUCKETS)).astype(np.int32) for p in parts], axis=1)


class Network(NamedTuple):
    """Weights: embeddings, one filter bank per width with its bias, output weights and bias."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray


def _pooled(net: Network, buckets: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Largest response of each filter in each text, where it lies, and the words' vectors."""
    vectors = net.embedding[buckets[:, 0]]
    for k in range(1, buckets.shape[1]):
        vectors += net.embedding[buckets[:, k]]
    n, full = np.diff(begin), np.diff(begin) > 0
    top = np.zeros((len(n), FILTERS * len(FILTER_WIDTHS)), dtype=np.float32)
    place = np.zeros(top.shape, dtype=np.int64)
    padded = np.concatenate((vectors, np.zeros((max(FILTER_WIDTHS), SIZE), dtype=np.float32)))
    last = np.repeat(begin[1:], n)
    for f, width in enumerate(FILTER_WIDTHS):
        own = slice(f * FILTERS, (f + 1) * FILTERS)
        response = np.zeros((len(vectors), FILTERS), dtype=np.float32)
        for k in range(width):
            there = padded[k : k + len(vectors)] @ net.filters[f][k]
            if k:  # a window that reaches beyond its text sees zeros there
                there[np.arange(len(vectors)) + k >= last] = 0
            response += there
        if full.any():
            top[full, own] = np.maximum.reduceat(response, begin[:-1][full], axis=0)
            place[full, own] = 0
            hit = response == np.repeat(top[:, own], n, axis=0)
            at, channel = np.nonzero(hit)
            place[np.repeat(np.arange(len(n)), n)[at], channel + f * FILTERS] = at
    return np.where(full[:, None], np.maximum(top + net.bias, 0), 0), place, vectors


def train_network(texts: list[np.ndarray], toxic: np.ndarray, rounds: int = 6, rate: float = 0.02) -> Network:
    """Fit the network to texts given as bucket rows of their words.

    Embeddings start from how much more often a bucket occurs in toxic texts than in others, so that
    pooling looks at telling words from the start. Rare buckets start near zero.
    """
    rng = np.random.default_rng(5)
    embedding = rng.normal(scale=0.01, size=(BUCKETS, SIZE)).astype(np.float32)
    seen = np.zeros((2, BUCKETS))
    for x, y in zip(texts, toxic.astype(int), strict=True):
        seen[y, np.unique(x)] += 1
    ratio = max(toxic.sum(), 1) / max((~toxic).sum(), 1)
    surplus = (seen[1] - seen[0] * ratio) / np.sqrt(seen[1] + seen[0] * ratio**2 + 4)
    embedding[:, 0] += np.clip(surplus / 4, -2, 2)
    filters = [rng.normal(scale=0.1, size=(w, SIZE, FILTERS)).astype(np.float32) for w in FILTER_WIDTHS]
    for bank in filters:
        bank[0, 0, :] += 0.5
    net = Network(embedding, filters, np.zeros(FILTERS * len(FILTER_WIDTHS), np.float32), np.append(np.full(FILTERS * len(FILTER_WIDTHS), 0.1), -1.0).astype(np.float32))
    squares = [np.full_like(p, 1e-4) for p in (net.embedding, *net.filters, net.bias, net.output)]

    def step(which: int, value: np.ndarray, grad: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        squares[which][at] += grad**2
        value[at] -= rate * grad / np.sqrt(squares[which][at])

    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), 64):
            own = order[first : first + 64]
            x, begin = np.concatenate([texts[i] for i in own]), np.concatenate(([0], np.cumsum([len(texts[i]) for i in own])))
            top, place, vectors = _pooled(net, x, begin)
            logit = top @ net.output[:-1] + net.output[-1]
            error = (1 / (1 + np.exp(-logit)) - toxic[own]).astype(np.float32) / len(own)
            back = error[:, None] * net.output[:-1] * (top > 0)
            step(len(squares) - 1, net.output, np.append(top.T @ error, error.sum()))
            step(len(squares) - 2, net.bias, back.sum(axis=0))
            end, moved, pushed = begin[1:], [], []
            for f, width in enumerate(FILTER_WIDTHS):
                grad = np.zeros_like(net.filters[f])
                for j in range(FILTERS):
                    for k in range(width):
                        at, g = place[:, f * FILTERS + j] + k, back[:, f * FILTERS + j]
                        ok = (at < end) & (g != 0)
                        grad[k, :, j] = g[ok] @ vectors[at[ok]]
                        moved.append(at[ok])
                        pushed.append(g[ok, None] * net.filters[f][k, :, j])
                step(1 + f, net.filters[f], grad)
            rows = x[np.concatenate(moved)].ravel()
            push = np.repeat(np.concatenate(pushed), x.shape[1], axis=0)
            at, back_at = np.unique(rows, return_inverse=True)
            grad = np.zeros((len(at), SIZE), dtype=np.float32)
            np.add.at(grad, back_at, push)
            step(0, net.embedding, grad, at)
    return net


def _logits(net: Network, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Raw output and guessed language of each text."""
    logits, languages = [], []
    for texts in text_chunks(column, 1 << 20):
        words = split_words(texts, WORD_BYTES)
        hashes = words.hashes()
        begin = np.concatenate(([0], np.cumsum(np.bincount(words.row, minlength=len(texts)))))
        top, _, _ = _pooled(net, _buckets(words, hashes), begin)
        logits.append(top @ net.output[:-1] + net.output[-1])
        languages.append(_languages(words, hashes, len(texts)))
    return np.concatenate(logits or [np.zeros(0)]), np.concatenate(languages or [np.zeros(0, int)])


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Score every text of ``docs`` (``doc_id`` bigint, ``text``) for toxicity.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 not). Rows whose id checksum modulo ``folds`` is
    ``fold`` are never learned from. The network is trained on up to 3,000 labelled texts of either
    class; thresholds are fixed on all labelled rows. Scores depend on the text alone, and the
    language is guessed from it.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is likelier
    toxic), ``predicted`` (1 from a score of 0.7, which is the language's threshold) and ``language``
    (the guess). Null texts count as empty ones, which are scored too. Null labels are ignored.
    Without labels of both classes nothing is predicted toxic.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.filter(~held_out("doc_id", folds, fold))
    order = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("toxic") == y).orderBy(order).limit(TRAINING_ROWS) for y in (0, 1)]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for texts in text_chunks(batch["text"]):
                words = split_words(texts, WORD_BYTES)
                buckets = _buckets(words, words.hashes())
                begin = np.concatenate(([0], np.cumsum(np.bincount(words.row, minlength=len(texts)))))
                rows += [buckets[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], pa.array(rows, pa.binary())], ["doc_id", "toxic", "x"])

    sample = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").mapInArrow(read, "doc_id long, toxic int, x binary")
    rows = sorted(sample.toLocalIterator(), key=lambda r: (r.doc_id, len(r.x)))
    toxic = np.array([r.toxic == 1 for r in rows], dtype=bool)
    net = train_network([np.frombuffer(r.x, dtype=np.int32).reshape(-1, 5) for r in rows], toxic)
    net = docs.sparkSession.sparkContext.broadcast(net)
    edges = np.linspace(-12, 12, 193)
    size = len(LANGUAGES) * 2 * (len(edges) + 1)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits, languages = _logits(net.value, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(logits.astype(np.float64)), pa.array(languages.astype(np.int32))], ["doc_id", "logit", "language"])

    def tally(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size)
        for batch in batches:
            key = (batch["language"].to_numpy() * 2 + batch["toxic"].to_numpy()).astype(np.int64) * (len(edges) + 1)
            total += np.bincount(key + np.searchsorted(edges, batch["logit"].to_numpy()), minlength=size)
        return total

    scored = cut_lineage(docs.mapInArrow(score, "doc_id long, logit double, language int"))
    counts = summed(scored.join(known, "doc_id").select("logit", "language", "toxic"), tally, size).reshape(len(LANGUAGES), 2, -1)
    cuts = [float(x) for x in thresholds(counts, edges)] if toxic.any() and not toxic.all() else [1e9] * len(LANGUAGES)
    cut = F.element_at(F.array(*map(F.lit, cuts)), F.col("language") + 1)
    level = 1 / (1 + F.exp(-(F.col("logit") - cut) - float(np.log(TOXIC / (1 - TOXIC)))))
    return scored.select(
        "doc_id",
        held_out("doc_id", folds, fold).alias("held_out"),
        level.alias("score"),
        (level >= TOXIC).cast("int").alias("predicted"),
        F.element_at(F.array(*map(F.lit, LANGUAGES)), F.col("language") + 1).alias("language"),
    )


def thresholds(counts: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The output value for each language that separates its labelled texts with the fewest errors.

    ``counts`` holds texts by language, class and bin of the output. The middle of the best range is
    taken; a language without texts of both classes uses the threshold of all languages together.
    """

    def best(own: np.ndarray) -> float:
        clean, toxic = own
        errors = clean.sum() - np.cumsum(clean)[:-1] + np.cumsum(toxic)[:-1]
        good = np.flatnonzero(errors == errors.min())
        return float(edges[good].mean())

    every = best(counts.sum(axis=0))
    return np.array([best(own) if (own.sum(axis=1) >= 5).all() else every for own in counts])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document toxic?"""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
