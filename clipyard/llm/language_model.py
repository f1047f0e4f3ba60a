"""Language-model scores by masked pseudo-likelihood from a small bidirectional network.

The network predicts every word from the two words on either side. Its classes are the corpus's most
frequent words and, for all others, classes by length and kind of characters, in which each
word has its share of the corpus. Word counts cover the whole corpus. Every partition trains on all of
its windows from the same start; the weights are averaged by the windows seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.components import cut_lineage
from clipyard.llm.counts import most_frequent
from clipyard.llm.learning import summed
from clipyard.llm.textops import Texts, byte_class, split_words, text_chunks
from clipyard.tables import read_table

#: Classes: GROUPS times MEMBERS, of which SHAPES are for words outside the vocabulary.
GROUPS, MEMBERS, SHAPES = 16, 32, 64
CLASSES = GROUPS * MEMBERS
#: Words on either side, size of a word's vector, hidden units.
SIDE, SIZE, HIDDEN = 2, 8, 16
#: Most frequent words whose counts are sent to the tasks (16 bytes each); the counts of others are joined.
HELD_WORDS = 1 << 17
#: Windows in one step of training.
BATCH = 4096

_EDGE = CLASSES  # stands for what lies beyond either end of a text
_LETTERS, _DIGITS = byte_class((65, 90), (97, 122), (128, 255)), byte_class((48, 57))
_SHAPES = [
    ("embedding", (CLASSES + 1, SIZE)), ("inner", (2 * SIDE * SIZE, HIDDEN)), ("inner_bias", (HIDDEN,)),
    ("group", (HIDDEN, GROUPS)), ("group_bias", (GROUPS,)), ("member", (HIDDEN, MEMBERS)), ("member_bias", (GROUPS, MEMBERS)),
]


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and shape (by length, and whether letters, digits or marks begin and end it) of each word."""
    words = split_words(texts)
    length = words.end - words.start
    first, last = texts.data[words.start] if len(length) else length, texts.data[words.end - 1] if len(length) else length
    kind = np.where(_DIGITS[first], 2, np.where(_LETTERS[first], np.where(_LETTERS[last], 0, 1), 3)) if len(length) else length
    return words.row, words.hashes(), np.minimum(length - 1, SHAPES // 4 - 1) * 4 + kind


def corpus_words(docs: DataFrame) -> DataFrame:
    """How often each distinct word occurs in all texts: ``word`` (hash), ``shape`` and ``n``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            shape = (word & np.uint64(SHAPES - 1)).astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(shape), pa.array(n)], ["word", "shape", "n"])

        for batch in batches:
            for texts in text_chunks(batch["text"]):
                _, hashes, shape = _words(texts)
                held.append(_named(hashes, shape))
                if sum(map(len, held)) > 4_000_000:
                    yield flush()
        if held:
            yield flush()

    counts = docs.select("text").mapInArrow(count, "word long, shape int, n long")
    return counts.groupBy("word", "shape").agg(F.sum("n").alias("n"))


def _named(hashes: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Word hashes that carry their shape in the lowest bits."""
    return (hashes & ~np.uint64(SHAPES - 1)) | shape.astype(np.uint64)


class Vocabulary:
    """Frequent words with their classes, and what a word's log count lacks to its log share of the class."""

    def __init__(self, words: np.ndarray, others: np.ndarray) -> None:
        self.order = np.argsort(words)
        self.words = words[self.order]
        # ``others`` has the words of each shape, repeats counted; one more stands for unseen ones
        self.within = np.zeros(CLASSES)
        self.within[CLASSES - SHAPES :] = -np.log(others + 1)

    def classes(self, hashes: np.ndarray, shape: np.ndarray) -> np.ndarray:
        other = CLASSES - SHAPES + shape
        if not len(self.words):
            return other
        named = _named(hashes, shape)
        at = np.minimum(np.searchsorted(self.words, named), len(self.words) - 1)
        return np.where(self.words[at] == named, self.order[at], other)


def _unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _SHAPES:
        out[name] = flat[at : at + int(np.prod(shape))].reshape(shape)
        at += int(np.prod(shape))
    return out


def initial_weights(frequency: np.ndarray) -> np.ndarray:
    """Random weights whose biases give each class its share of the corpus."""
    rng = np.random.default_rng(3)
    flat = rng.normal(scale=0.1, size=sum(int(np.prod(s)) for _, s in _SHAPES)).astype(np.float32)
    net, share = _unpack(flat), (frequency + 1).reshape(GROUPS, MEMBERS)
    net["inner"] *= 3
    net["inner_bias"][:] = 0
    net["group_bias"][:] = np.log(share.sum(axis=1) / share.sum())
    net["member_bias"][:] = np.log(share / share.sum(axis=1, keepdims=True))
    return flat


def _windows(row: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Classes of the words around each word, without the word itself."""
    padded = np.concatenate((np.full(SIDE, _EDGE), classes, np.full(SIDE, _EDGE)))
    rows = np.concatenate((np.full(SIDE, -1), row, np.full(SIDE, -1)))
    shifts = [k for k in range(2 * SIDE + 1) if k != SIDE]
    return np.stack([np.where(rows[k : k + len(row)] == row, padded[k : k + len(row)], _EDGE) for k in shifts], axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    """Shares by row; inputs are sums of bounded hidden units, so a cap stands in for the row's maximum."""
    x = np.exp(np.clip(x, -40, 40, out=x), out=x)
    x *= 1 / (x @ np.ones((x.shape[1], 1), dtype=x.dtype))
    return x


def _forward(net: dict[str, np.ndarray], around: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    x = net["embedding"][around].reshape(len(around), -1)
    hidden = np.tanh(x @ net["inner"] + net["inner_bias"])
    group = _softmax(hidden @ net["group"] + net["group_bias"])
    member = _softmax(hidden @ net["member"] + net["member_bias"][target // MEMBERS])
    return x, hidden, group, member


def train(flat: np.ndarray, around: np.ndarray, target: np.ndarray, squares: np.ndarray, rate: float = 0.05) -> None:
    """One pass of adaptive gradient steps over the windows; changes ``flat`` and ``squares``."""
    net = _unpack(flat)
    for first in range(0, len(target), BATCH):
        near, own = around[first : first + BATCH], target[first : first + BATCH]
        x, hidden, group, member = _forward(net, near, own)
        every = np.arange(len(own))
        group[every, own // MEMBERS] -= 1
        member[every, own % MEMBERS] -= 1
        back = (group @ net["group"].T + member @ net["member"].T) * (1 - hidden**2)
        inner = (back @ net["inner"].T).reshape(-1, SIZE)
        spread = near.ravel()
        grad = [np.stack([np.bincount(spread, weights=inner[:, k], minlength=CLASSES + 1) for k in range(SIZE)], axis=1)]
        grad += [x.T @ back, back.sum(axis=0), hidden.T @ group, group.sum(axis=0), hidden.T @ member]
        which = np.zeros((GROUPS, len(own)), dtype=np.float32)
        which[own // MEMBERS, every] = 1
        grad.append(which @ member)
        grad = np.concatenate([g.ravel() for g in grad]).astype(np.float32) / len(own)
        squares += grad**2
        flat -= rate * grad / np.sqrt(squares)


def word_scores(flat: np.ndarray, vocabulary: Vocabulary, around: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log probability of each word given the words around it; words outside the vocabulary lack their log count."""
    net, out = _unpack(flat), vocabulary.within[target]
    for first in range(0, len(target), 4 * BATCH):
        part = slice(first, first + 4 * BATCH)
        own = target[part]
        _, _, group, member = _forward(net, around[part], own)
        every = np.arange(len(own))
        out[part] += np.log(group[every, own // MEMBERS] + 1e-30) + np.log(member[every, own % MEMBERS] + 1e-30)
    return out


def pseudo_likelihood(docs: DataFrame, held_words: int = HELD_WORDS) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) by how well its words fit their neighbours.

    Words are separated by white space and compared without regard to the case of A-Z. All texts are
    counted and trained on. Returns one row per input row: ``doc_id``, ``n_words``, ``log_probability``
    (the sum over all words), ``mean_log_probability`` and ``perplexity``. Null, empty and blank texts
    have no words, a sum of 0, and null for the other two. ``held_words`` changes how counts reach the
    texts, not the result. Rows with a null or repeated doc_id are
    scored like others. Weights depend slightly on how the table is split into partitions.
    """
    words = cut_lineage(corpus_words(docs))
    held = most_frequent(words, "word", max(held_words, CLASSES - SHAPES))
    top = held[: CLASSES - SHAPES]
    kinds = words.groupBy("shape").agg(F.sum("n").alias("n")).toPandas().set_index("shape")["n"]
    kinds = kinds.reindex(range(SHAPES), fill_value=0).to_numpy(dtype=np.float64)
    np.subtract.at(kinds, top["shape"].to_numpy(dtype=np.int64), top["n"].to_numpy(dtype=np.float64))
    vocabulary = Vocabulary(top["word"].to_numpy(dtype=np.int64).view(np.uint64), kinds)
    frequency = np.zeros(CLASSES)
    frequency[: len(top)], frequency[CLASSES - SHAPES :] = top["n"], kinds
    known = held["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(known)
    counts = docs.sparkSession.sparkContext.broadcast((known[order], np.log(held["n"].to_numpy(dtype=np.float64))[order]))
    start = initial_weights(frequency)

    def fit(batches: Iterable[pa.RecordBatch]) -> np.ndarray | None:
        flat, squares, seen = start.copy(), np.full_like(start, 1e-6), 0
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                row, hashes, shape = _words(texts)
                classes = vocabulary.classes(hashes, shape)
                mixed = np.random.default_rng(len(row)).permutation(len(row))
                train(flat, _windows(row, classes)[mixed], classes[mixed], squares)
                seen += len(row)
        return np.append(flat.astype(np.float64) * seen, seen) if seen else None

    sums = summed(docs.select("text"), fit, len(start) + 1)
    weights = (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else start

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = counts.value
        for batch in batches:
            n, total, rest = [np.zeros(0, dtype=np.int64)], [np.zeros(0)], [np.zeros(0, dtype=np.uint64)]
            ends = [np.zeros(1, dtype=np.int64)]
            for texts in text_chunks(batch["text"]):
                row, hashes, shape = _words(texts)
                classes = vocabulary.classes(hashes, shape)
                own = word_scores(weights, vocabulary, _windows(row, classes), classes)
                other = np.flatnonzero(classes >= CLASSES - SHAPES)
                named = _named(hashes, shape)[other]
                at = np.minimum(np.searchsorted(known, named), len(known) - 1)
                there = known[at] == named if len(named) else np.zeros(0, dtype=bool)
                own[other[there]] += logs[at[there]]
                n.append(np.bincount(row, minlength=len(texts)))
                total.append(np.bincount(row, weights=own, minlength=len(texts)))
                rest.append(named[~there])
                ends.append(ends[-1][-1] + np.cumsum(np.bincount(row[other[~there]], minlength=len(texts))))
            uncounted = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(rest).view(np.int64)))
            columns = [batch["doc_id"], pa.array(np.concatenate(n)), pa.array(np.concatenate(total)), uncounted]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "log_probability", "uncounted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_words long, log_probability double, uncounted array<long>")
    if len(held) >= held_words:  # rarer words may be left, whose counts stay distributed
        scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()))
        rare = words.filter(F.col("n") <= int(held["n"].min())).select("word", F.ln("n").alias("log"))
        lacking = scored.select("row", F.explode("uncounted").alias("word")).join(rare, "word").groupBy("row").agg(F.sum("log").alias("log"))
        scored = scored.join(lacking, "row", "left").withColumn("log_probability", F.col("log_probability") + F.coalesce("log", F.lit(0.0)))
    scored = scored.select("doc_id", "n_words", "log_probability")
    mean = F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words"))
    return scored.withColumn("mean_log_probability", mean).withColumn("perplexity", F.exp(-F.col("mean_log_probability")))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well does each document's text fit a language model of the corpus?"""
    return pseudo_likelihood(read_table(spark, tables_dir, "documents"))
