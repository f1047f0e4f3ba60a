"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with the columns
of ``documents``; the last returns training sequences. ``run`` writes the result of each stage as
Parquet and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.llm.jaccard_join import jaccard_components
from clipyard.llm.line_dedup import remove_repeated_lines
from clipyard.llm.packing import pack_documents
from clipyard.llm.quality import learnable, quality_scores
from clipyard.llm.toxicity import toxicity_scores
from clipyard.session import checkpoint_dir
from clipyard.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't rejected; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them where no label says what good text is."""
    labels = read_table(spark, tables_dir, "labels")
    if learnable(docs, labels).isEmpty():
        return docs
    scores = quality_scores(docs, labels)
    return _without(docs, scores.filter("predicted = 0"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't flag."""
    scores = toxicity_scores(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, scores.filter("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has; those left without words go."""
    cleaned = remove_repeated_lines(docs)
    cleaned = cleaned.filter((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity 0.8)."""
    return _without(docs, jaccard_components(docs).filter("doc_id != component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences that hold every byte of the documents that are left."""
    return pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the training sequences.

    Each stage's result is written below ``folder`` under the stage's name, by default in a new shared folder.
    The sequences name byte ranges of the texts in ``near_copies``, which ``sequence_texts`` joins to them.
    """
    folder = folder or f"{checkpoint_dir(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def sequence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The content of the sequences that ``run`` wrote to ``folder``: a row per piece, with its bytes.

    Returns ``sequence_id``, ``piece`` (place in the sequence, from 0), ``doc_id`` and ``content`` (binary). The last
    piece of a document ends with its text; the end token that follows it has no bytes.
    """
    pieces = spark.read.parquet(f"{folder}/packing").select("sequence_id", F.posexplode("pieces").alias("piece", "span"))
    texts = spark.read.parquet(f"{folder}/near_copies").select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("bytes"))
    found = pieces.select("sequence_id", "piece", "span.*").join(texts, "doc_id")
    content = F.substring("bytes", F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return found.select("sequence_id", "piece", "doc_id", F.coalesce(content, F.lit(b"")).alias("content"))
