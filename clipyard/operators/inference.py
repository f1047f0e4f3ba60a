"""Batch inference with a caller-supplied recogniser.

``make_model()`` is called once per task and returns ``model(batch, lengths) -> list[str]``
where ``batch`` is a float32 array (clips x longest clip) of 16 kHz mono samples, zero
padded, and ``lengths`` the unpadded sample counts. Clips that arrive together are sorted by
the length in their header first, so a batch pads little; only one batch is decoded at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clipyard.functions.wav import WavError, parse_header

Model = Callable[[np.ndarray, np.ndarray], list]


def transcribe(df: DataFrame, make_model: Callable[[], Model], batch_size: int = 32, audio: str = "audio",
               sample_rate: int = 16000, out: str = "pred_text") -> DataFrame:
    """Replace the audio by ``out``: the model's hypothesis for each clip; undecodable clips get null."""
    return transcribe_each(df, {out: make_model}, batch_size, audio, sample_rate)


def transcribe_each(df: DataFrame, models: Mapping[str, Callable[[], Model]], batch_size: int = 32, audio: str = "audio",
                    sample_rate: int = 16000) -> DataFrame:
    """Like ``transcribe`` with several models, each named for its column; a clip is decoded once for all."""
    from clipyard.operators.audio import decode_mono

    keep = [f for f in df.schema.fields if f.name != audio and f.name not in models]
    schema = T.StructType(keep + [T.StructField(out, T.StringType()) for out in models])
    names = [f.name for f in keep]
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = [make() for make in models.values()]
        for batch in batches:
            clips = batch.column(audio)
            hyps: list[list] = [[None] * len(clips) for _ in loaded]
            seconds = {}
            for i, data in enumerate(clips):
                try:
                    header = parse_header(data.as_py())
                    seconds[i] = header.num_frames / header.sample_rate
                except WavError:
                    pass
            order = sorted(seconds, key=seconds.get)
            for start in range(0, len(order), batch_size):
                chunk = [(i, decode_mono(clips[i].as_py(), sample_rate)[0]) for i in order[start : start + batch_size]]
                lengths = np.array([x.size for _, x in chunk], dtype=np.int64)
                padded = np.zeros((len(chunk), int(lengths.max())), dtype=np.float32)
                for row, (_, x) in enumerate(chunk):
                    padded[row, : x.size] = x
                for model, found in zip(loaded, hyps, strict=True):
                    for (i, _), text in zip(chunk, model(padded, lengths), strict=True):
                        found[i] = text
            arrays = [batch.column(c) for c in names] + [pa.array(found, pa.string()) for found in hyps]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, schema)
