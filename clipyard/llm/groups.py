"""Comparing the members of overlapping groups in bounded blocks, without listing their pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.blocks import map_blocks
from clipyard.llm.components import Links, cut_lineage

_TOLD = "name long, root long, leader long, apart boolean"


def sharing(keys: DataFrame, percent: int) -> DataFrame:
    """Groups of names that share a key and are of similar size, as (``leader``, ``name``).

    ``keys`` has ``key``, ``name`` (both bigint) and ``size``. Two names can only be alike if the smaller
    size is at least ``percent`` / 100 of the larger one; a name whose neighbours by size are further
    off drops out of the key's group. The leader is the smallest name left, so the keys that near
    copies have in common lead to one group.
    """
    by_size = "partition by key order by size"
    similar = f"100 * lag(size) over ({by_size}) >= {percent} * size or 100 * size >= {percent} * lead(size) over ({by_size})"
    near = keys.select("key", "name", F.expr(similar).alias("similar")).filter("similar")
    same = "partition by key"
    near = near.select("name", F.expr(f"min(name) over ({same})").alias("leader"), F.expr(f"max(name) over ({same})").alias("last"))
    return near.filter("leader != last").select("leader", "name").distinct()


def told(table: pa.Table, links: Links) -> pa.RecordBatch:
    """What a block found: each row with a smaller connected one, and rows apart from the leader of a large group."""
    names, roots = table["name"].to_numpy(), links.roots()
    leader = table["leader"][0].as_py()
    apart = np.zeros(len(names), dtype=bool)
    if table["many"][0].as_py():
        apart = roots != roots[np.flatnonzero(names == leader)[0]]
    tell = (roots != np.arange(len(names))) | apart
    columns = (names[tell], names[roots][tell], np.full(tell.sum(), leader, dtype=np.int64), apart[tell])
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["name", "root", "leader", "apart"])


def _crossed(members: DataFrame, apart: DataFrame, rows: int) -> DataFrame:
    """Blocks that bring the members apart from their leader's group together with all blocks of the leader."""
    chunks = apart.groupBy("leader").agg(F.ceil(F.count("*") / rows).cast("int").alias("chunks"))
    homes = members.filter("many").join(chunks, "leader")
    home = homes.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    blocks = homes.select("leader", "chunks", "blocks").distinct()
    visit = apart.join(blocks, "leader").withColumn("chunk", F.pmod("name", "chunks").cast("int"))
    visit = visit.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = [F.xxhash64("leader", "part", "chunk").alias("block"), "leader", "name"]
    return home.select(*columns).union(visit.select(*columns)).distinct()


def linked(near: DataFrame, contents: DataFrame, link: Callable[[pa.Table], pa.RecordBatch], block_rows: int) -> DataFrame:
    """Connections (``a``, ``b``) among the members of each group of ``near``.

    ``contents`` has ``name`` and what ``link`` compares; repeated names are the same content. ``link``
    gets a table with one row for each name and ends with ``told``. Groups of more than ``block_rows``
    members are dealt into blocks that all hold the leader. Members that stay apart from the leader's
    connected group then meet all other blocks, so every pair of a group is covered, but members of
    a dense group are compared within one block only.
    """

    def once(table: pa.Table) -> pa.RecordBatch | None:
        names, first = np.unique(table["name"].to_numpy(), return_index=True)
        return link(table.take(pa.array(first))) if len(names) > 1 else None

    sizes = near.groupBy("leader").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    members = near.join(sizes, "leader").withColumn("part", F.pmod("name", "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.union(sizes.filter("blocks > 1").select("leader", F.col("leader").alias("name"), "blocks", every)).distinct()
    members = cut_lineage(members.withColumns({"many": F.expr("blocks > 1"), "block": F.xxhash64("leader", "part")}))
    contents = contents.dropDuplicates(["name"])
    held = members.select("block", "leader", "many", "name").join(contents, "name")
    if not members.filter("many").isEmpty():  # large groups may need their contents twice
        held = cut_lineage(held)
    found = cut_lineage(map_blocks(held, once, _TOLD))
    edges = found.select(F.col("name").alias("a"), F.col("root").alias("b"))
    apart = found.filter("apart").select("leader", "name").distinct()
    if apart.isEmpty():
        return edges
    crossed = _crossed(members, apart, block_rows).withColumn("many", F.lit(False))
    again = crossed.join(held.filter("many").drop("block", "leader", "many").dropDuplicates(["name"]), "name")
    return edges.union(map_blocks(again, once, _TOLD).select("name", "root"))
