"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.tables import read_table

#: Permitted sequence lengths in tokens.
CAPACITIES = (1024, 2048, 4096, 8192)
#: Pieces packed together; it bounds a task's memory.
GROUP_PIECES = 100_000


def byte_tokens(text: str = "text") -> Column:
    """Tokens of a byte-level model: one per UTF-8 byte, and one that ends the document."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def sequence_cost(capacity: int, longest: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention over its length."""
    return capacity * (1 + 0.25 * capacity / longest)


def pack_lengths(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece, and the final capacity of each bin.

    Pieces are placed longest first into the open bin that they fill best. Where none has room, a bin
    is opened at the capacity whose cost per token is least, given the piece and the shorter pieces
    that are left to fill it. In the end each bin shrinks to the smallest capacity that holds it.
    """
    sizes = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    todo = lengths[order]
    left = np.concatenate((np.cumsum(todo[::-1])[::-1], [0]))
    shorter = {c: np.searchsorted(-todo, -(c - todo), side="left") for c in sizes}
    cost = {c: sequence_cost(c, sizes[-1]) for c in sizes}
    used: list[int] = []
    room: list[int] = []
    free: dict[int, list[int]] = {}
    mask = 0  # bit r is set while a bin with room for r tokens is open
    bins = np.empty(len(lengths), dtype=np.int64)
    for k, size in enumerate(todo.tolist()):
        fitting = mask >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            b = free[space].pop()
            if not free[space]:
                mask ^= 1 << space
        else:
            fill = lambda c: size + min(c - size, left[max(k + 1, shorter[c][k])])
            space = min((c for c in sizes if c >= size), key=lambda c: (cost[c] / fill(c), c))
            b = len(used)
            used.append(0)
            room.append(0)
        used[b] += size
        room[b] = space - size
        bins[order[k]] = b
        if room[b]:
            free.setdefault(room[b], []).append(b)
            mask |= 1 << room[b]
    return bins, np.asarray(sizes)[np.searchsorted(sizes, np.asarray(used, dtype=np.int64))]


def pack_documents(docs: DataFrame, tokens: Column | None = None, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Pack every token of ``docs`` (``doc_id`` bigint, ``text``) into sequences.

    ``tokens`` is a document's number of tokens, by default that of a byte-level model. Documents
    longer than the largest capacity are cut into pieces of that length. Pieces are dealt out by a
    hash of their id and start, and packed in groups of up to 100,000; only ids and lengths move.

    Returns one row per sequence: ``sequence_id``, ``capacity``, ``used`` (tokens), ``n_pieces`` and
    ``pieces``, an array of (``doc_id``, ``start``, ``length``) with the longest piece first. A null or
    empty text holds its end token alone. Rows with a null or repeated doc_id are packed like others.
    A count that is null or below 1 counts as 1. An empty table gives no sequences.
    """
    largest = max(capacities)
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.greatest(tokens if tokens is not None else byte_tokens(), F.lit(1)).cast("long").alias("n"))
    pieces = counted.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(largest).cast("long"))))
    pieces = pieces.select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(largest)).alias("length"))
    pieces = pieces.withColumn("deal", F.xxhash64("doc_id", "start", "length"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []

        def close() -> pa.RecordBatch:
            nonlocal made
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            length = table["length"].to_numpy()
            bins, capacity = pack_lengths(length, capacities)
            order = np.lexsort((-length, bins))
            n = np.bincount(bins)
            rows = table.select(["doc_id", "start", "length"]).take(pa.array(order)).combine_chunks().to_batches()[0]
            ends = np.concatenate(([0], np.cumsum(n))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(rows.columns, names=rows.schema.names))
            used = np.bincount(bins, weights=length).astype(np.int64)
            ids = made + np.arange(len(n), dtype=np.int64)
            made += len(n)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(capacity.astype(np.int64)), pa.array(used), pa.array(n.astype(np.int64)), lists],
                ["sequence_id", "capacity", "used", "n_pieces", "pieces"],
            )

        rows = 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= GROUP_PIECES:
                yield close()
                rows = 0
        if held:
            yield close()

    dealt = pieces.repartition("deal").sortWithinPartitions("deal", "doc_id", "start")
    schema = "sequence_id long, capacity long, used long, n_pieces long, pieces array<struct<doc_id: long, start: long, length: long>>"
    return dealt.mapInArrow(pack, schema)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share which training sequence, and how long is each?"""
    return pack_documents(read_table(spark, tables_dir, "documents"))
