"""Streaming bucket batcher: emit a batch whenever a duration bucket has a full one pending.

State per (lane, bucket) is the ids still pending (fewer than one batch) and the number of
batches emitted so far. Within a micro-batch new ids are taken in utt_id order after the
pending ones. ``lanes`` spreads a busy bucket over several keys by hashing utt_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clipyard.operators.batching import assign_buckets

OUTPUT_SCHEMA = "utt_id long, bucket int, batch_no long, batch_size int"
STATE_SCHEMA = "pending array<long>, emitted long"


def _batcher(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    _, bucket = key
    if state.exists:
        pending, emitted = state.get
        pending = list(pending)
    else:
        pending, emitted = [], 0
    size = None
    new_ids = []
    for pdf in pdfs:
        new_ids.extend(pdf["utt_id"].tolist())
        if size is None and len(pdf):
            size = int(pdf["batch_size"].iloc[0])
    queue = pending + sorted(new_ids)
    full = len(queue) // size if size else 0
    if full:
        rows = queue[: full * size]
        yield pd.DataFrame(
            {
                "utt_id": rows,
                "bucket": [int(bucket)] * len(rows),
                "batch_no": [emitted + i // size for i in range(len(rows))],
                "batch_size": [size] * len(rows),
            }
        )
    state.update((queue[full * size :], emitted + full))


def bucket_batch_stream(stream: DataFrame, edges: list[float], batch_sizes: list[int], lanes: int = 1) -> DataFrame:
    """Emitted (utt_id, bucket, batch_no, batch_size) rows of a stream of (utt_id, duration).

    Repeated utt_ids count once (kept in the deduplication state); null durations and rows
    outside the plan are dropped.
    """
    rows = stream.dropDuplicates(["utt_id"]).filter(F.col("duration").isNotNull())
    rows = assign_buckets(rows, edges, batch_sizes).filter(F.col("bucket").isNotNull())
    rows = rows.withColumn("lane", F.pmod(F.xxhash64("utt_id"), F.lit(lanes)).cast("int") if lanes > 1 else F.lit(0))
    return rows.select("lane", "bucket", "utt_id", "batch_size").groupBy("lane", "bucket").applyInPandasWithState(
        _batcher, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
