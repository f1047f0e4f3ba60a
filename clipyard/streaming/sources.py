"""Streaming sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Bytes of files in a micro-batch without a limit on their number; each micro-batch costs the same on top of its rows.
TRIGGER_BYTES = 128 << 20


def stream_table(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of ``folder`` (matching ``file_glob``) as a stream, oldest first.

    A micro-batch takes at most ``max_files_per_trigger`` files, or else files of ``TRIGGER_BYTES`` together.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(TRIGGER_BYTES))
    return reader.parquet(folder)
