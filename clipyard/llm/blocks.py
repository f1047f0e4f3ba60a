"""Running a Python function over bounded groups of rows that Spark has brought together."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables with the rows of one value of ``block`` each, from batches sorted by it."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        keys = table["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(table)]
        if held and held[-1]["block"][0].as_py() != keys[0]:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1], strict=True):
            yield pa.concat_tables([*held, table.slice(a, b - a)])
            held = []
        held.append(table.slice(cuts[-2]))
    if held:
        yield pa.concat_tables(held)


def map_blocks(df: DataFrame, function: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each value of the bigint column ``block``.

    Rows are shuffled by the block and sorted by it, and a task holds one block at a time. The
    caller keeps blocks small. It is much cheaper than ``applyInArrow`` for many small groups.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[pa.RecordBatch] = []
        for table in _runs(batches):
            made = function(table)
            if made is not None and made.num_rows:
                out.append(made)
            if len(out) >= 2000:
                yield from pa.Table.from_batches(out).combine_chunks().to_batches()
                out = []
        if out:
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()

    return df.repartition("block").sortWithinPartitions("block").mapInArrow(run, schema)
