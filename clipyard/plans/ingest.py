"""Jobs that land manifests: parse raw lines, summarise quality, merge updates, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.operators import filtering
from clipyard.operators.merge import upsert
from clipyard.operators.ordering import dense_ordinals
from clipyard.plans.sql_parts import DISTINCT_UTTERANCES as DU
from clipyard.plans.sql_parts import WS
from clipyard.session import checkpoint_dir, new_run_dir
from clipyard.sources import versioned
from clipyard.sources.manifest import line_quality, manifest_json, parse_manifest_lines, write_manifest
from clipyard.tables import landed_utterances, read_table

INGEST_COLUMNS = ["file_path", "line_no", "audio_filepath", "duration", "text", "lang", "corrupt_line"]


def ingest_manifests(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type the manifest lines; good rows go to a manifest table, bad lines to quarantine."""
    out = output_dir or new_run_dir(spark, "ingest_manifests")
    parsed = parse_manifest_lines(read_table(spark, tables_dir, "manifest_lines")).checkpoint(eager=True)
    parsed.filter(F.col("corrupt_line").isNull()).drop("corrupt_line").write.mode("errorifexists").parquet(f"{out}/manifest")
    parsed.filter(F.col("corrupt_line").isNotNull()).select("file_path", "line_no", "corrupt_line").write.mode(
        "errorifexists"
    ).parquet(f"{out}/quarantine")
    good = spark.read.parquet(f"{out}/manifest").withColumn("corrupt_line", F.lit(None).cast("string"))
    bad = spark.read.parquet(f"{out}/quarantine")
    return good.unionByName(bad, allowMissingColumns=True).select(*INGEST_COLUMNS)


_PARSED_SQL = f"""(SELECT file_path, line_no, line, body,
    CASE WHEN NOT json_valid(body) THEN false
         WHEN json_type(body) <> 'OBJECT' OR regexp_matches(body, ',{WS}*[}}\\]]') THEN false
         ELSE coalesce(json_type(body, '$.audio_filepath') = 'VARCHAR', false)
           AND coalesce(json_type(body, '$.duration') IN ('NULL', 'DOUBLE', 'UBIGINT', 'BIGINT'), true)
           AND coalesce(json_type(body, '$.text') IN ('NULL', 'VARCHAR'), true)
           AND coalesce(json_type(body, '$.lang') IN ('NULL', 'VARCHAR'), true) END AS good
  FROM (SELECT *, regexp_replace(line, '^\\x{{FEFF}}', '') AS body FROM manifest_lines)
  WHERE NOT regexp_full_match(body, '{WS}*'))"""

INGEST_MANIFESTS_SQL = f"""
SELECT file_path, line_no,
  CASE WHEN good THEN json_extract_string(body, '$.audio_filepath') END AS audio_filepath,
  CASE WHEN good THEN CAST(json_extract(body, '$.duration') AS DOUBLE) END AS duration,
  CASE WHEN good THEN json_extract_string(body, '$.text') END AS text,
  CASE WHEN good THEN json_extract_string(body, '$.lang') END AS lang,
  CASE WHEN NOT good THEN line END AS corrupt_line
FROM {_PARSED_SQL}
"""


def ingest_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_quality(read_table(spark, tables_dir, "manifest_lines"))


INGEST_QUALITY_SUMMARY_SQL = f"""
WITH p AS {_PARSED_SQL},
a AS (SELECT file_path, count(*) AS lines,
        count(*) FILTER (WHERE regexp_full_match(regexp_replace(line, '^\\x{{FEFF}}', ''), '{WS}*')) AS blank
      FROM manifest_lines GROUP BY file_path),
r AS (SELECT file_path, sum(c - 1) AS repeated FROM (SELECT file_path, line, count(*) AS c FROM manifest_lines GROUP BY ALL) GROUP BY file_path),
g AS (SELECT file_path, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE NOT good) AS corrupt,
        count(*) FILTER (WHERE good AND CASE WHEN good THEN CAST(json_extract(body, '$.duration') AS DOUBLE) END IS NULL) AS missing_duration FROM p GROUP BY file_path)
SELECT a.file_path, a.lines, a.blank, coalesce(g.good, 0) AS good, coalesce(g.corrupt, 0) AS corrupt,
  coalesce(g.missing_duration, 0) AS missing_duration, CAST(r.repeated AS BIGINT) AS repeated
FROM a JOIN r USING (file_path) LEFT JOIN g USING (file_path)
"""

UPSERT_COLUMNS = ["utt_id", "audio_filepath", "duration", "text", "lang", "source", "split", "speaker_id", "changed"]


def upsert_manifests(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge the good manifest lines into a versioned copy of the landed utterances.

    The first run seeds the table from ``utterances``; each run writes the merged table as
    the next version. The merge is idempotent: rerunning it leaves the table as it is.
    """
    root = table_root or new_run_dir(spark, "utterance_table")
    target = versioned.read_current(spark, root)
    if target is None:
        seed = read_table(spark, tables_dir, "utterances").dropDuplicates(["utt_id"])
        versioned.write_version(seed.select(*UPSERT_COLUMNS[:-1]), root)
        target = versioned.read_current(spark, root)
    lines = parse_manifest_lines(read_table(spark, tables_dir, "manifest_lines")).filter(F.col("corrupt_line").isNull())
    merged = upsert(target.select(*UPSERT_COLUMNS[:-1]), lines)
    path = versioned.write_version(merged, root)
    return spark.read.parquet(path).select(*UPSERT_COLUMNS)


UPSERT_MANIFESTS_SQL = f"""
WITH t AS (SELECT utt_id, audio_filepath, duration, text, lang, source, split, speaker_id FROM {DU}),
p AS (SELECT * FROM (SELECT file_path, line_no, audio_filepath, duration, text, lang FROM ({INGEST_MANIFESTS_SQL}) WHERE corrupt_line IS NULL)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY audio_filepath ORDER BY file_path DESC, line_no DESC) AS k FROM p) WHERE k = 1)
SELECT t.utt_id, t.audio_filepath,
  CASE WHEN w.audio_filepath IS NOT NULL THEN w.duration ELSE t.duration END AS duration,
  CASE WHEN w.audio_filepath IS NOT NULL THEN w.text ELSE t.text END AS text,
  CASE WHEN w.audio_filepath IS NOT NULL THEN w.lang ELSE t.lang END AS lang,
  t.source, t.split, t.speaker_id,
  w.audio_filepath IS NOT NULL AND (t.duration IS DISTINCT FROM w.duration OR t.text IS DISTINCT FROM w.text OR t.lang IS DISTINCT FROM w.lang) AS changed
FROM t LEFT JOIN w ON t.audio_filepath = w.audio_filepath
UNION ALL
SELECT NULL, w.audio_filepath, w.duration, w.text, w.lang, NULL, NULL, NULL, true FROM w
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.audio_filepath = w.audio_filepath)
"""


def clean_manifest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Turn the landed manifest into one that is fit for training.

    Writes the usable rows as one manifest per source and split (``manifests/source=<s>/split=<p>``) in utt_id order,
    and the others with their reason to the table ``rejected``.
    """
    rows = filtering.repair_manifest(landed_utterances(spark, tables_dir, "source", "split", "lang", "audio_filepath", "duration", "text"))
    checkpoint_dir(spark)
    rows = rows.checkpoint()
    out = output_dir or new_run_dir(spark, "clean_manifest")
    write_manifest(rows.filter("reject is null"), f"{out}/manifests", order_by=("utt_id",), partition_by=("source", "split"))
    versioned.write_version(rows.filter("reject is not null"), f"{out}/rejected")
    return rows.select("utt_id", "source", "split", "lang", "audio_filepath", "duration", "text", "reject")


def export_manifests(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one JSON Lines manifest per (source, split) in utt_id order.

    Each run writes a new version below the output folder (``source=<s>/split=<p>/`` with one
    part file each) and makes it the current one, so a rerun replaces all earlier manifests,
    also those of groups that are gone. The returned table gives every line with its position
    and parsed values.
    """
    rows = read_table(spark, tables_dir, "utterances").select("utt_id", "source", "split", "audio_filepath", "duration", "text", "lang")
    rows = rows.dropDuplicates(["utt_id"])
    ranked = dense_ordinals(rows, ["utt_id"], within=["source", "split"], name="position")
    lines = ranked.withColumn("line", manifest_json())
    version = versioned.next_version(output_dir or new_run_dir(spark, "export_manifests"))
    (
        lines.repartition("source", "split")
        .sortWithinPartitions("source", "split", "position")
        .select("source", "split", "line")
        .write.mode("errorifexists")
        .partitionBy("source", "split")
        .text(version)
    )
    versioned.make_current(version)
    return lines.select("source", "split", "position", "audio_filepath", "duration", "text", "lang", "line")
