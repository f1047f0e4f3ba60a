"""Approximate nearest neighbours by multiprobe locality-sensitive hashing with p-stable projections."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipyard.llm.blocks import map_blocks
from clipyard.llm.components import cut_lineage
from clipyard.llm.vectors import matrix, usable
from clipyard.tables import read_table

#: Hash tables, projections in each, bucket width in mean vector lengths, and buckets a query visits.
TABLES, PROJECTIONS, WIDTH, PROBES = 6, 3, 1.5, 30
#: Vectors compared with a group of queries at once.
BLOCK_ROWS = 8192

_FOUND = "query_id long, vec_id long, score double"


def _projected(x: np.ndarray, table: int, projections: int, width: float) -> np.ndarray:
    """Positions of vectors on the table's random lines, in bucket widths."""
    rng = np.random.default_rng([table, x.shape[1]])
    lines, shift = rng.normal(size=(x.shape[1], projections)), rng.uniform(size=projections)
    return x @ lines / width + shift


def _codes(table: int, cells: np.ndarray, dimension: int) -> np.ndarray:
    """One number for a bucket: table, dimension and the cell on each line."""
    code = np.full(cells.shape[:-1], table * 1_000_003 + dimension, dtype=np.int64)
    for k in range(cells.shape[-1]):
        code = code * np.int64(6_364_136_223_846_793_005) + cells[..., k] + 1
    return code


def probe_order(offsets: np.ndarray, probes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the tables and cell shifts to visit, likeliest first.

    ``offsets`` (queries, tables, projections) says where in its cell a query lies (0 to 1). A
    neighbour lies across a boundary the likelier, the nearer that boundary is; the sum of squared
    distances to all crossed boundaries orders the shifts of all tables together.
    """
    shifts = np.array(list(itertools.product((0, -1, 1), repeat=offsets.shape[2])))
    across = np.where(shifts < 0, offsets[:, :, None, :], np.where(shifts > 0, 1 - offsets[:, :, None, :], 0))
    score = (across**2).sum(axis=3).reshape(len(offsets), -1)
    best = np.argsort(score, axis=1, kind="stable")[:, :probes]
    return best // len(shifts), shifts[best % len(shifts)], best


def _nearest(table: pa.Table, k: int) -> pa.RecordBatch | None:
    """The k nearest vectors of the block for each of its queries, by exact distance."""
    query, ids = table["query"].to_numpy(zero_copy_only=False), table["vec_id"].to_numpy()
    if query.all() or not query.any():
        return None
    x = matrix(table["embedding"])
    q, v, own, names = x[query], x[~query], ids[query], ids[~query]
    order = np.argsort(names)
    v, names = v[order], names[order]
    norms, out = (v**2).sum(axis=1), []
    for first in range(0, len(q), 256):
        part = q[first : first + 256]
        near = norms - 2 * part @ v.T + (part**2).sum(axis=1)[:, None]
        near[own[first : first + 256, None] == names] = np.inf
        top = min(k, len(names)) - 1
        limit = np.partition(near, top, axis=1)[:, top] + 1e-9 * (1 + norms.max())
        for i, row in enumerate(near):
            close = np.flatnonzero((row <= limit[i]) & np.isfinite(row))
            exact = np.sqrt(((v[close] - part[i]) ** 2).sum(axis=1))
            best = np.lexsort((names[close], exact))[:k]
            out.append((np.full(len(best), own[first + i]), names[close][best], exact[best]))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["query_id", "vec_id", "score"])


def _search(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compare queries with the vectors of the same ``bucket``, in blocks of bounded size."""
    chunks = rows.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("chunks"))
    dealt = rows.join(chunks, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
    asked = queries.join(chunks, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    columns = [F.xxhash64("bucket", "part").alias("block"), "vec_id", "embedding"]
    both = dealt.select(*columns, F.lit(False).alias("query")).union(asked.select(*columns, F.lit(True).alias("query")))
    found = map_blocks(both, lambda t: _nearest(t, k), _FOUND).distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, probes: int = PROBES) -> DataFrame:
    """The k nearest other vectors, by Euclidean distance, of every row that ``is_query`` marks.

    ``vectors`` has ``vec_id`` (bigint, one row each) and ``embedding`` (an array of numbers). Every
    vector is indexed; vectors that are null, zero or hold null or non-finite values take no part, and
    only vectors of one length are compared. Of equal vectors the k + 1 with the smallest ids are
    indexed, since no other can be among the k nearest. A query that finds fewer than k vectors in
    its buckets is compared with all rows instead.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance in doubles); equal
    distances rank by vec_id. A query has fewer than k rows only where fewer other vectors exist.
    """
    good = vectors.filter(usable()).filter("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query"))
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = good.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1).select("vec_id", "embedding")
    queries = good.filter("query").select("vec_id", "embedding")
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    width = WIDTH * float(good.agg(F.sqrt(F.avg(length))).first()[0] or 1.0)

    def place(batches: Iterable[pa.RecordBatch], asked: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch["embedding"].offsets.to_numpy())
            for n in np.unique(size):
                rows = batch.take(pa.array(np.flatnonzero(size == n)))
                x = matrix(rows["embedding"])
                at = np.stack([_projected(x, t, PROJECTIONS, width) for t in range(TABLES)], axis=1)
                cells = np.floor(at).astype(np.int64)
                every = np.arange(len(x))[:, None]
                if asked:
                    table, shift, _ = probe_order(at - cells, probes)
                    code = _codes(table, cells[every, table] + shift, int(n))
                else:
                    code = _codes(np.arange(TABLES)[None, :], cells, int(n))
                again = rows.take(pa.array(np.repeat(np.arange(len(x)), code.shape[1])))
                yield pa.RecordBatch.from_arrays([pa.array(code.ravel()), *again.columns], ["bucket", "vec_id", "embedding"])

    schema = "bucket long, vec_id long, embedding array<double>"
    found = cut_lineage(
        _search(distinct.mapInArrow(lambda b: place(b, False), schema), queries.mapInArrow(lambda b: place(b, True), schema), k)
    )
    short = queries.join(found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    if not short.isEmpty():
        whole = F.size("embedding").cast("long").alias("bucket")
        rest = _search(distinct.select(whole, "*"), short.select(whole, "*"), k)
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
