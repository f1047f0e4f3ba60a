"""Helpers that the trained operators share: folds, sums of arrays over tasks, calibration."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that add up partial sums before the rest reaches the Spark driver.
ADDING_TASKS = 16


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is never trained on, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def summed(df: DataFrame, function: Callable[[Iterable[pa.RecordBatch]], np.ndarray | None], size: int) -> np.ndarray:
    """The sum over all partitions of the ``size`` doubles that ``function`` makes of each."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = function(batches)
        if made is not None:
            yield pa.RecordBatch.from_arrays([pa.array([made.astype("<f8").tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch["sums"]:
                own = np.frombuffer(x.as_py(), dtype="<f8")
                total = own.copy() if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = df.mapInArrow(partial, "sums binary").repartition(ADDING_TASKS).mapInArrow(add, "sums binary").collect()
    return np.sum([np.frombuffer(p[0], dtype="<f8") for p in parts], axis=0) if parts else np.zeros(size)


def isotonic(value: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Calibrated shares of ``good`` among ``n`` that never fall with ``value``, by pooling violators."""
    order = np.argsort(value)
    pools: list[list[float]] = []
    for v, g, c in zip(value[order].tolist(), good[order].tolist(), n[order].tolist(), strict=True):
        pools.append([v, v, g, c])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, g2, c2 = pools.pop()
            pools[-1][1:] = [last, pools[-1][2] + g2, pools[-1][3] + c2]
    at = np.array([x for p in pools for x in p[:2]])
    share = np.array([p[2] / p[3] for p in pools for _ in range(2)])
    return at, share
