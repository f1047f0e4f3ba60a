"""Session helpers: the shared work folder and cluster-safe defaults."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.clipyard.output.dir"

#: Rows with audio or features that a Parquet reader or a Python task takes at once; Spark's own defaults are 4,096 and 10,000.
AUDIO_ROWS = 32
ROWS_AT_ONCE = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def is_mounted_path(path: str) -> bool:
    """True for a plain or ``file:`` path that Python tasks can open directly."""
    return "://" not in path or path.startswith("file:")


def require_mounted(path: str) -> str:
    """The plain path behind ``path``; jobs that write files from Python tasks need one."""
    if not is_mounted_path(path):
        raise ValueError(
            f"{path} is not a mounted path; set {OUTPUT_DIR_CONF} (or pass an output folder) "
            "to shared storage mounted on every executor"
        )
    return _strip_scheme(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``; only a local session without one
    gets a fresh folder of its own, because a machine-local folder is not shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="clipyard-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def audio_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that handles at most ``AUDIO_ROWS`` rows at once.

    Thousands of clips don't fit into a task's memory, while other tables are read faster in large batches, so the
    given session stays as it is. Temporary views of frames made here belong to the new session.
    """
    rows = {name: int(spark.conf.get(name)) for name in ROWS_AT_ONCE}
    if all(0 < n <= AUDIO_ROWS for n in rows.values()):
        return spark
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if own.conf.get(name, None) != value and own.conf.isModifiable(name):
            own.conf.set(name, value)
    for name, n in rows.items():
        own.conf.set(name, n if 0 < n <= AUDIO_ROWS else AUDIO_ROWS)
    return own


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write files (manifests, WAVs, tars, tables).

    ``spark.clipyard.output.dir`` wins; otherwise a folder beside the checkpoints.
    Both must be on storage every executor can reach.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return _strip_scheme(configured)
    return _strip_scheme(checkpoint_dir(spark)).rstrip("/") + "/clipyard-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of a job (created when it is a mounted path)."""
    path = f"{output_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex[:12]}"
    if is_mounted_path(path):
        os.makedirs(path, exist_ok=True)
    return path


def local_session(app: str = "clipyard", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{partitions}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .getOrCreate()
    )
