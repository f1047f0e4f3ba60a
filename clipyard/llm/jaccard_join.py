"""Exact Jaccard self-join of documents on word shingles, through a token-group matrix.

Documents that share rare shingles are brought together in bounded blocks. Inside a block, linked
documents form groups that store the union of their shingles (the token-group matrix). A document's
overlap with that union bounds its overlap with every member, so only groups that reach the bound
are opened and compared member by member. One link joins a document to a group, whose members are
connected already, so dense groups of near copies cost one comparison a document, not one a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.components import Links, connected_components, cut_lineage
from clipyard.llm.groups import linked, sharing, told
from clipyard.llm.textops import mix, shingles, text_chunks
from clipyard.tables import read_table

#: Documents in one block; larger groups are compared block by block.
BLOCK_ROWS = 1000
#: A shingle in this many documents may count as frequent and be tried last.
FREQUENT = 4
#: Most frequent shingles whose names are sent to the tasks (8 bytes each).
FREQUENT_LIMIT = 1 << 20

_SET_BYTES = 5


def _packed(tokens: np.ndarray) -> bytes:
    """The low 40 bits of each shingle, enough to compare the sets of two documents."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SET_BYTES].tobytes()


def _unpacked(data: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(data), dtype=np.uint8).reshape(-1, _SET_BYTES)
    out = np.zeros((len(raw), 8), dtype=np.uint8)
    out[:, :_SET_BYTES] = raw
    return out.view("<u8").ravel()


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, int]]:
    """Batch, row, sorted distinct shingles and their fingerprint, for every row."""
    for batch in batches:
        for texts in text_chunks(batch.column("text")):
            tokens, begin = shingles(texts, width)
            for i in range(len(texts)):
                own = np.sort(tokens[begin[i] : begin[i + 1]])
                own = own[np.append(True, own[1:] != own[:-1])] if len(own) else own
                weights = np.arange(1, len(own) + 1, dtype=np.uint64)
                name = int(mix(np.array([(own ^ mix(weights)).sum(dtype=np.uint64)]))[0].astype(np.int64)) if len(own) else 0
                yield batch, texts.first + i, own, name


def frequent_shingles(docs: DataFrame, width: int, least: int = FREQUENT, limit: int = FREQUENT_LIMIT) -> np.ndarray:
    """Sorted shingles that at least ``least`` documents hold, the ``limit`` most frequent ones at most.

    Tasks report shingles that they saw in two documents or more. The result only decides the order
    in which shingles are tried, never which links are found.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            token, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(token[n > 1].view(np.int64)), pa.array(n[n > 1])], ["token", "n"])

        rows = 0
        for _, _, own, _ in _sets(batches, width):
            held.append(own)
            rows += len(own)
            if rows > 4_000_000:
                yield flush()
                rows = 0
        if held:
            yield flush()

    counts = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.filter(F.col("n") >= least).orderBy(F.desc("n"), "token").limit(limit).select("token").toPandas()
    return np.sort(top["token"].to_numpy(dtype=np.int64).view(np.uint64))


def _prefix(own: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """Shingles of which a document shares one with each document that it links to.

    Two linked sets share all but a few shingles, so they share one of the first few in any order
    that all documents keep: here rare and long shingles first, frequent ones last.
    """
    n = len(own) - -(-percent * len(own) // 100) + 1
    if not len(frequent) or not len(own):
        return own[:n]
    often = lambda x: frequent[np.minimum(np.searchsorted(frequent, x), len(frequent) - 1)] == x
    if not often(own[:n]).any():
        return own[:n]
    late = often(own)
    return np.concatenate((own[~late], own[late]))[:n]


def _link_block(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Connected documents of one block, which holds one row for each."""
    names, data = table["name"].to_numpy(), table["tokens"].to_pylist()
    size = np.array([len(x) // _SET_BYTES for x in data])
    row = np.repeat(np.arange(len(names)), size)
    tokens, code, n = np.unique(_unpacked(data), return_inverse=True, return_counts=True)
    open_ = np.ones(len(names), dtype=bool)
    for _ in range(3):  # a document that others in the block don't cover can't link
        covered = np.bincount(row[(n > 1)[code] & open_[row]], minlength=len(names))
        open_ &= 100 * covered >= percent * size
        n = np.bincount(code[open_[row]], minlength=len(tokens))
    links, begin = Links(len(names)), np.concatenate(([0], np.cumsum(size)))
    if open_.sum() > 1:
        column = np.cumsum(n > 1) - 1
        own = {i: column[c[n[c] > 1]] for i in np.flatnonzero(open_) for c in [code[begin[i] : begin[i + 1]]]}
        union, groups = np.zeros((4, int((n > 1).sum())), dtype=bool), []
        mark = np.zeros(union.shape[1], dtype=bool)
        for i in sorted(own, key=lambda k: (size[k], k)):
            mark[own[i]] = True
            bound = union[: len(groups), own[i]].sum(axis=1)
            home = -1
            for g in np.flatnonzero(100 * bound >= percent * size[i]):
                for j in groups[g]:
                    shared = int(mark[own[j]].sum())
                    if 100 * shared >= percent * (size[i] + size[j] - shared):
                        links.join(i, j)
                        home = g if home < 0 else home
                        break
            mark[own[i]] = False
            if home < 0:
                home = len(groups)
                groups.append([])
                if home == len(union):
                    union = np.concatenate((union, np.zeros_like(union)))
            groups[home].append(i)
            union[home, own[i]] = True
    return told(table, links)


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Connected groups of documents whose word shingles have a Jaccard similarity of ``percent`` / 100.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. Words are separated by
    white space, A-Z count as a-z. A document's set holds its distinct shingles of ``width`` words, or
    its whole sequence where it has fewer. Every link counts, however many copies a text has: the
    comparison is exact but for hash collisions (56-bit shingles, 64-bit set names).

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    that links reach. Null, empty and blank texts have no shingles and are linked with nothing, nor
    are rows without a doc_id, whose component is null. Rows that share a doc_id are compared by
    their own texts. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, width))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple] = []
        batch = None
        for batch_, i, own, name in _sets(batches, width):
            if held and (batch_ is not batch or len(held) >= 2000):
                yield flush(held)
                held = []
            batch = batch_
            doc_id = batch["doc_id"][i].as_py()
            first = doc_id is not None and name not in seen and len(own) > 0
            if first:
                seen.add(name)
            held.append((doc_id, len(own), name, _prefix(own, percent, frequent.value).view(np.int64) if first else None))
        if held:
            yield flush(held)

    def flush(held: list[tuple]) -> pa.RecordBatch:
        ids, n, names, prefix = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(n, pa.int64()), pa.array(names, pa.int64()), pa.array(prefix, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "name", "prefix"],
        )

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        names: list[int] = []
        sets: list[bytes] = []
        make = lambda: pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["name", "tokens"])
        for _, _, own, name in _sets(batches, width):
            if len(own) and name not in seen:
                seen.add(name)
                names.append(name)
                sets.append(_packed(own))
            if len(names) >= 2000:
                yield make()
                names.clear()
                sets.clear()
        if names:
            yield make()

    described = cut_lineage(docs.mapInArrow(describe, "doc_id long, n_shingles long, name long, prefix array<long>"))
    near = sharing(described.filter("doc_id is not null").select(F.explode("prefix").alias("key"), "name", F.col("n_shingles").alias("size")), percent)
    sets = docs.filter("doc_id is not null").select("text").mapInArrow(fetch, "name long, tokens binary")
    edges = linked(near, sets, lambda t: _link_block(t, percent), block_rows)
    groups = connected_components(edges)
    labelled = described.drop("prefix").join(groups.withColumnRenamed("node", "name"), "name", "left")
    labelled = labelled.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "name")))
    smallest = labelled.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    whole = labelled.join(smallest, "component", "left")
    return whole.select("doc_id", "n_shingles", F.expr("if(component is null or doc_id is null, doc_id, component_id)").alias("component_id"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of one another (four-word shingles, similarity 0.85)?"""
    return jaccard_components(read_table(spark, tables_dir, "documents"), width=4, percent=85)
