"""Near duplicates among embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.blocks import map_blocks
from clipyard.llm.components import connected_components, cut_lineage
from clipyard.llm.vectors import matrix, usable
from clipyard.tables import read_table

#: Vectors that the cells' centres are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Distinct vectors for each cell on average, most cells, and vectors on either side of one product.
CELL_ROWS, MOST_CELLS, BLOCK_ROWS = 8192, 1024, 2048


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of spherical k-means over unit vectors."""
    rng = np.random.default_rng(7)
    centres = sample[rng.choice(len(sample), size=min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(table: pa.Table, least: float) -> pa.RecordBatch | None:
    """Links of the block's rows to the vectors that live in its cell: how many, and one connection."""
    home, names = table["home"].to_numpy(zero_copy_only=False), table["name"].to_numpy()
    if home.all() or not home.any():
        return None
    x, copies = _unit(matrix(table["embedding"])), table["copies"].to_numpy()
    rows, cols, across = names[~home], names[home], x[~home] @ x[home].T >= least
    across &= rows[:, None] != cols
    links = across @ copies[home]
    if not links.any():
        return None
    left, right, none = rows.copy(), cols.copy(), np.iinfo(np.int64).max
    while True:  # the smallest name spreads along links
        new_left = np.minimum(left, np.where(across, right, none).min(axis=1))
        new_right = np.minimum(right, np.where(across, new_left[:, None], none).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    ids, roots = np.concatenate((rows, cols)), np.concatenate((left, right))
    links = np.concatenate((links, np.zeros(len(cols), dtype=np.int64)))
    told = (links > 0) | (roots != ids)
    return pa.RecordBatch.from_arrays([pa.array(ids[told]), pa.array(roots[told]), pa.array(links[told])], ["name", "root", "links"])


def embedding_groups(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Groups of vectors with the same label whose cosine is at least ``least``, one kept from each.

    ``vectors`` has ``vec_id`` (bigint, one row each), ``embedding`` and ``label``. Equal vectors of a
    label are compared once. Each vector lives in the cell of its nearest centre and visits every
    other cell near enough to hold a vector within the distance that ``least`` allows, so no link is
    lost between cells. Centres are fitted on at most 20,000 vectors.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id that links reach) and ``kept`` (true for that one vector).
    Vectors that are null, zero or hold null or non-finite values, and vectors without a label, link
    with nothing. Only vectors of one length are compared.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    good = vectors.filter(usable()).filter("label is not null and vec_id is not null")
    same = cut_lineage(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("name"), F.count("*").alias("copies")))
    total = same.count()
    dimensions = [r[0] for r in same.select(F.size("embedding")).distinct().limit(100).collect()]
    cells, centres = min(MOST_CELLS, 1 + total // CELL_ROWS), {}
    for n in dimensions:
        sample = same.filter(F.size("embedding") == n).orderBy(F.xxhash64("name")).limit(SAMPLE_ROWS).select("embedding").toArrow()
        centres[n] = fit_centres(_unit(matrix(sample["embedding"])), cells)
    reach = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-9

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch["embedding"].offsets.to_numpy())
            for n in np.unique(size):
                rows = batch.take(pa.array(np.flatnonzero(size == n)))
                c = centres.get(int(n), np.eye(1, int(n)))
                near = _unit(matrix(rows["embedding"])) @ c.T
                own = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * c @ c.T))[own]
                row, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart + 1e-9)
                again = rows.take(pa.array(row))
                code = cell.astype(np.int64) * 1_000_003 + n
                yield pa.RecordBatch.from_arrays([*again.columns, pa.array(code), pa.array(cell == own[row])], [*again.schema.names, "cell", "lives"])

    kind = same.schema["label"].dataType.simpleString()
    placed = same.mapInArrow(assign, f"label {kind}, embedding array<double>, name long, copies long, cell long, lives boolean")
    placed = cut_lineage(placed)
    count = lambda x: F.ceil(F.count(x) / BLOCK_ROWS).cast("int")
    sizes = placed.groupBy("label", "cell").agg(count(F.when(F.col("lives"), 1)).alias("homes"), count(F.lit(1)).alias("rows"))
    dealt = placed.join(sizes, ["label", "cell"])
    part = lambda own, n: F.pmod(F.xxhash64("name"), n).cast("int").alias(own)
    every = lambda other, n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias(other)
    columns = ["name", "embedding", "copies", "label", "cell"]
    rows = dealt.filter("homes > 0").select(*columns, part("r", "rows"), every("h", "homes"), F.lit(False).alias("home"))
    homes = dealt.filter("lives").select(*columns, every("r", "rows"), part("h", "homes"), F.lit(True).alias("home"))
    blocks = rows.unionByName(homes).select(F.xxhash64("label", "cell", "r", "h").alias("block"), "name", "embedding", "copies", "home")
    found = cut_lineage(map_blocks(blocks, lambda t: _compare(t, least), "name long, root long, links long"))
    groups = connected_components(found.select(F.col("name").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "name")
    named = same.join(found.groupBy("name").agg(F.sum("links").alias("links")), "name", "left").join(groups, "name", "left")
    named = named.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "name").alias("component_id"))
    linked = good.join(named, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~usable() | F.col("label").isNull() | F.col("vec_id").isNull()).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_copy_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which vectors are near copies of one another within their label, and which one stays?"""
    return embedding_groups(read_table(spark, tables_dir, "embeddings"))
