"""Quality classifier: a kernel ridge model over statistics of each text.

Random Fourier features approximate a Gaussian kernel. Tasks sum up the normal equations over their
rows, so the fit covers all labelled rows and only sums leave the tasks. Isotonic regression on rows
kept out of the fit turns raw values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.components import cut_lineage
from clipyard.llm.learning import held_out, isotonic, summed
from clipyard.llm.textops import byte_class, split_words, text_chunks
from clipyard.llm.vectors import matrix
from clipyard.tables import read_table

#: Random features, width of the kernel in standard deviations, weight of the ridge penalty a row.
FEATURES, KERNEL_WIDTH, PENALTY = 256, 6.0, 1e-4
#: From this score on a text counts as good.
GOOD = 0.7

_UPPER, _LOWER, _DIGIT = byte_class((65, 90)), byte_class((97, 122)), byte_class((48, 57))
_MARKS = byte_class((33, 47), (58, 64), (91, 96), (123, 126))
_STOPS = byte_class((33, 34), (39, 41), (44, 46), (58, 59), (63, 63))
_COUNTED = [_UPPER, _LOWER, _DIGIT, _MARKS & ~_STOPS, _STOPS, byte_class((10, 10)), byte_class((33, 33)), byte_class((124, 124)), byte_class((128, 255)), byte_class((60, 62), (123, 125))]
N_STATISTICS = len(_COUNTED) + 9


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of numbers for each text: shares of kinds of characters, word lengths, repetition."""
    out = []
    for texts in text_chunks(column):
        n, size = len(texts), np.diff(texts.bounds)
        per_byte = np.maximum(size, 1)
        share = []
        for kind in _COUNTED:
            sums = np.concatenate(([0], np.cumsum(kind[texts.data], dtype=np.int64)))
            share.append((sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]) / per_byte)
        words = split_words(texts)
        count = np.bincount(words.row, minlength=n)
        per_word = np.maximum(count, 1)
        hashes, length = words.hashes(), words.end - words.start
        of = lambda flags: np.bincount(words.row, weights=flags, minlength=n) / per_word
        again = np.zeros(len(hashes))
        again[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
        keyed = np.sort((hashes >> np.uint64(24)) | (words.row.astype(np.uint64) << np.uint64(40)))
        fresh = np.append(True, keyed[1:] != keyed[:-1]) if len(keyed) else np.zeros(0, dtype=bool)
        distinct = np.bincount((keyed[fresh] >> np.uint64(40)).astype(np.int64), minlength=n)
        mean = of(length)
        marked = (_MARKS & ~_STOPS)[texts.data[words.end - 1]] if len(hashes) else again
        loud = _UPPER[texts.data[words.start]] & _UPPER[texts.data[np.minimum(words.start + 1, words.end - 1)]] if len(hashes) else again
        share += [np.log1p(size), np.log1p(count), mean, np.sqrt(np.maximum(0, of(length**2) - mean**2)), of(again), of(marked), of(loud), distinct / per_word, np.log1p(distinct)]
        out.append(np.stack(share, axis=1))
    return np.concatenate(out) if out else np.zeros((0, N_STATISTICS))


def _fourier(x: np.ndarray) -> np.ndarray:
    """Random Fourier features of standardised statistics, and a constant."""
    rng = np.random.default_rng(11)
    lines, shift = rng.normal(size=(N_STATISTICS, FEATURES)) / KERNEL_WIDTH, rng.uniform(0, 2 * np.pi, FEATURES)
    return np.concatenate((np.cos(x @ lines + shift) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))), axis=1)


def learnable(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """``docs`` that the classifier may learn from, with their label as ``y``; nulls and the held-out fold are left out."""
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max(F.col("quality").cast("double")).alias("y"))
    return docs.filter(~held_out("doc_id", folds, fold)).join(known, "doc_id")


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """Score every text of ``docs`` (``doc_id`` bigint, ``text``) for quality.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Rows whose id checksum modulo ``folds``
    is ``fold`` are never learned from. Scores depend on the text alone.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1, the calibrated
    probability of label 1) and ``predicted`` (1 from a score of 0.7). Null texts count as empty
    ones, which are scored too. Null labels are ignored. Where labels are so few that none can be
    kept out of the fit, it is calibrated on its own rows. Without any label the score is 0.5.
    """

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch["text"])
            ends = np.arange(0, x.size + 1, N_STATISTICS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))], ["doc_id", "x"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = cut_lineage(docs.mapInArrow(describe, "doc_id long, x array<double>"))
    known = cut_lineage(learnable(described, labels, folds, fold).select("x", "y", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("spare")))

    def moments(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(2 * N_STATISTICS + 1)
        for batch in batches:
            x = matrix(batch["x"])
            total += np.concatenate((x.sum(axis=0), (x**2).sum(axis=0), [len(x)]))
        return total

    sums = summed(known.select("x"), moments, 2 * N_STATISTICS + 1)
    n = max(sums[-1], 1)
    mean = sums[:N_STATISTICS] / n
    scale = np.sqrt(np.maximum(sums[N_STATISTICS:-1] / n - mean**2, 0)) + 1e-6
    features = lambda batch: _fourier(np.clip((matrix(batch["x"]) - mean) / scale, -5, 5))
    size = FEATURES + 1

    def equations(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        left, right = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            z = features(batch)
            left += z.T @ z
            right += z.T @ batch["y"].to_numpy()
        return np.concatenate((left.ravel(), right))

    sums = summed(known.filter("not spare").select("x", "y"), equations, size * size + size)
    weights = np.linalg.solve(sums[: size * size].reshape(size, size) + (PENALTY * n + 1e-3) * np.eye(size), sums[size * size :])
    edges = np.linspace(-0.5, 1.5, 401)

    def compare(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((2, len(edges) + 1))
        for batch in batches:
            at, y = np.searchsorted(edges, features(batch) @ weights), batch["y"].to_numpy()
            total += [np.bincount(at, weights=y, minlength=len(edges) + 1), np.bincount(at, minlength=len(edges) + 1)]
        return total.ravel()

    good, rows = summed(known.filter("spare").select("x", "y"), compare, 2 * len(edges) + 2).reshape(2, -1)
    if not rows.any():  # too few labels to keep some out of the fit
        good, rows = summed(known.select("x", "y"), compare, 2 * len(edges) + 2).reshape(2, -1)
    middle, seen = np.append(edges, edges[-1]), rows > 0
    at, share = isotonic(middle[seen], good[seen], rows[seen]) if seen.any() else (np.zeros(1), np.full(1, 0.5))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.interp(features(batch) @ weights, at, share))], ["doc_id", "score"])

    scored = described.mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document good text rather than junk?"""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
