"""Tokenizer jobs: train per-language BPE, combine vocabularies, encode and decode text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.durations import e4
from clipyard.functions.text import joined_words, words
from clipyard.operators import text_stats, tokenizer
from clipyard.operators.bpe_training import WORD_START, BpeModel, encode_trained, read_model, shortened, write_models
from clipyard.session import new_run_dir, require_mounted
from clipyard.tables import landed_utterances, read_table

# Imported vocabularies in id-space order: English first, then Hindi.
IMPORTED_ORDER = [("en_1024", "en"), ("hi_256", "hi")]
BPE_SIZES = {"en": 1024, "hi": 256}


def aggregate_vocab(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """English then Hindi imported vocabularies in one id space, written as a table."""
    pieces = read_table(spark, tables_dir, "tokenizer_pieces")
    combined = tokenizer.aggregate_vocab(pieces, IMPORTED_ORDER)
    out = output_dir or new_run_dir(spark, "aggregate_vocab")
    combined.orderBy("global_id").write.mode("errorifexists").parquet(f"{out}/vocabulary")
    return spark.read.parquet(f"{out}/vocabulary")


AGGREGATE_VOCAB_SQL = """
SELECT lang, piece_id AS local_id, CAST(piece_id + CASE WHEN tokenizer = 'en_1024' THEN 0 ELSE
  (SELECT count(*) FROM tokenizer_pieces WHERE tokenizer = 'en_1024') END AS INTEGER) AS global_id, piece
FROM tokenizer_pieces WHERE tokenizer IN ('en_1024', 'hi_256')
"""


def _training_inputs(spark, tables_dir, split=None):
    rows = landed_utterances(spark, tables_dir, "lang", "split", "text")
    if split is not None:
        rows = rows.filter(F.col("split") == split)
    counts = text_stats.word_counts(rows)
    return counts, text_stats.character_coverage(counts, 0.99)


def _train(spark, tables_dir, out, split=None) -> dict[str, BpeModel]:
    """Learn a model per language and write its tokenizer files."""
    counts, coverage = _training_inputs(spark, tables_dir, split)
    models = tokenizer.learn_bpe(counts.checkpoint(eager=True), coverage, BPE_SIZES)
    write_models(models, require_mounted(out))
    return models


def train_bpe(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """BPE per language ('en' 1,024 pieces, 'hi' 256) over the corpus words; files written per language."""
    return tokenizer.vocabulary_table(spark, _train(spark, tables_dir, output_dir or new_run_dir(spark, "train_bpe")))


def tokenize_corpus(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every transcript as the trainer needs it: token ids of the corpus's own tokenizers, English ids before Hindi ones.

    Reads the tokenizer files in ``tokenizer_dir`` (as ``train_bpe`` writes them), or trains them first. Tags must be
    exactly 'en' or 'hi'; other rows have null tokens.
    """
    if tokenizer_dir is None:
        tokenizer_dir = new_run_dir(spark, "tokenize_corpus")
        _train(spark, tables_dir, tokenizer_dir)
    models = [read_model(require_mounted(tokenizer_dir), lang) for lang in BPE_SIZES]
    rows = landed_utterances(spark, tables_dir, "lang", "text")
    return encode_trained(rows, models).select("utt_id", "lang", "token_ids", "unknown")


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Do the trained tokenizers give back the words that they encoded? Counts per language tag."""
    if tokenizer_dir is None:
        tokenizer_dir = new_run_dir(spark, "bpe_round_trip")
        _train(spark, tables_dir, tokenizer_dir)
    models = [read_model(require_mounted(tokenizer_dir), lang) for lang in BPE_SIZES]
    rows = encode_trained(landed_utterances(spark, tables_dir, "lang", "text"), models)
    pieces = F.array(*[F.lit(p) for m in models for p in m.pieces])
    spelled = F.array_join(F.transform("token_ids", lambda i: F.element_at(pieces, i + 1)), "")
    decoded = F.regexp_replace(F.replace(spelled, F.lit(WORD_START), F.lit(" ")), "^ ", "")
    covered = F.col("unknown") == 0
    count = lambda c: F.sum(c.cast("long"))
    return rows.groupBy("lang").agg(
        F.count("*").alias("utterances"),
        count(covered).alias("covered"),
        count(covered & (decoded == joined_words("text"))).alias("round_tripped"),
        count(F.when(F.col("token_ids").isNotNull(), F.size("token_ids"))).alias("tokens"),
        count(F.col("unknown")).alias("unknown_tokens"),
    )


#: Durations that a CTC model is trained on, and feature frames (one every 10 ms) in one frame of its encoder.
CTC_SECONDS, CTC_SUBSAMPLING = (0.1, 16.7), 8


def _needed_frames() -> Column:
    """Frames that the shortest alignment takes: one for each token, and a blank between equal neighbours."""
    return F.size("token_ids") + F.expr("size(filter(token_ids, (x, i) -> i > 0 and x = token_ids[i - 1]))")


def _encoder_frames() -> Column:
    return F.ceil((1 + F.floor(e4("duration") / 100)) / CTC_SUBSAMPLING).cast("int")


def infeasible() -> Column:
    """Whether a row of the trained durations has more tokens than its encoder frames can hold."""
    return F.coalesce(F.col("duration").between(*CTC_SECONDS) & (_needed_frames() > _encoder_frames()), F.lit(False))


def ctc_infeasible_utterances(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training utterances whose tokens don't fit into the encoder's frames, so that CTC can't align them."""
    rows = landed_utterances(spark, tables_dir, "split", "duration").filter(F.col("split") == "train").select("utt_id", "duration")
    rows = tokenize_corpus(spark, tables_dir, tokenizer_dir).join(rows, "utt_id").filter(infeasible())
    return rows.select("utt_id", "lang", "duration", F.size("token_ids").alias("tokens"), _needed_frames().alias("needed"), _encoder_frames().alias("frames"))


def compare_vocab_sizes(spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = (256, 512, 1024)) -> DataFrame:
    """How long do transcripts get, how many pieces are unused and what can't CTC align, per language and vocabulary size?

    Smaller vocabularies are the beginnings of the largest, so each language is trained once.
    """
    counts, coverage = _training_inputs(spark, tables_dir)
    models = tokenizer.learn_bpe(counts.checkpoint(eager=True), coverage, dict.fromkeys(BPE_SIZES, max(sizes)))
    rows = landed_utterances(spark, tables_dir, "lang", "split", "duration", "text").filter(F.col("lang").isin(*BPE_SIZES))
    rows = rows.checkpoint()
    reports = []
    for size in sizes:
        chosen = [shortened(models[lang], size) for lang in BPE_SIZES]
        encoded = encode_trained(rows, chosen).withColumn("words", F.size(words("text"))).checkpoint()
        totals = encoded.groupBy("lang").agg(
            F.sum("words").cast("long").alias("words"),
            F.sum(F.size("token_ids")).cast("long").alias("tokens"),
            F.count(F.when((F.col("split") == "train") & infeasible(), 1)).alias("infeasible"),
        )
        used = encoded.select("lang", F.explode("token_ids").alias("id")).distinct().groupBy("lang").agg(F.count("*").alias("used"))
        pieces = spark.createDataFrame([(m.lang, len(m.pieces)) for m in chosen], "lang string, pieces int")
        reports.append(totals.join(pieces, "lang").join(used, "lang", "left").select(
            "lang",
            F.lit(size).alias("size"),
            "pieces",
            "words",
            "tokens",
            F.try_divide(F.col("tokens").cast("double"), F.col("words")).alias("tokens_per_word"),
            (F.col("pieces") - F.coalesce("used", F.lit(0))).cast("int").alias("unused_pieces"),
            "infeasible",
        ))
    return reduce(DataFrame.unionByName, reports)


def _combined_vocab(spark, tables_dir):
    pieces = read_table(spark, tables_dir, "tokenizer_pieces")
    combined = tokenizer.aggregate_vocab(pieces, IMPORTED_ORDER)
    scores = pieces.select("lang", F.col("piece_id").alias("local_id"), "score")
    return combined.join(scores, ["lang", "local_id"])


#: Three-letter language tags and what they stand for.
LANG_ALIASES = {"hin": "hi", "eng": "en"}


def _canonical_lang():
    tag = F.lower(F.trim(F.col("lang")))
    return F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in LANG_ALIASES.items() for x in pair]), tag), tag)


def encode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transcript as global token ids with the imported vocabulary of its language.

    Tags are compared trimmed and lower-cased, and three-letter tags count as two-letter ones.
    Rows without a vocabulary have null tokens and counts, and ``reason`` says so.
    """
    rows = landed_utterances(spark, tables_dir, "lang", "text").withColumn("lang", _canonical_lang())
    covered = F.coalesce(F.col("lang").isin("hi", "en"), F.lit(False))
    enc = tokenizer.encode_text(rows.filter(covered), _combined_vocab(spark, tables_dir))
    enc = enc.select("utt_id", "lang", "token_ids", "n_tokens", "n_unknown", F.lit(None).cast("string").alias("reason"))
    empty = [F.lit(None).cast(enc.schema[c].dataType).alias(c) for c in ("token_ids", "n_tokens", "n_unknown")]
    return enc.union(rows.filter(~covered).select("utt_id", "lang", *empty, F.lit("no vocabulary for the language")))


def decode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the transcripts, then map the id sequences back to text and piece languages."""
    encoded = encode_text(spark, tables_dir)
    vocab = tokenizer.aggregate_vocab(read_table(spark, tables_dir, "tokenizer_pieces"), IMPORTED_ORDER)
    columns = ["utt_id", "lang", "token_ids", "decoded_text", "piece_lang", "piece_langs"]
    dec = tokenizer.decode_tokens(encoded.filter("reason is null"), vocab).select(columns)
    empty = [F.lit(None).cast(dec.schema[c].dataType).alias(c) for c in columns[3:]]
    return dec.union(encoded.filter("reason is not null").select(*columns[:3], *empty))


def build_tokenizers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train BPE on the training split per language, then combine with the imported vocabularies.

    The trained vocabularies follow the imported ones in the id space (English imported,
    Hindi imported, then trained English, trained Hindi), so imported ids do not move.
    """
    out = output_dir or new_run_dir(spark, "build_tokenizers")
    trained = tokenizer.vocabulary_table(spark, _train(spark, tables_dir, out, split="train"))
    imported = read_table(spark, tables_dir, "tokenizer_pieces").select("tokenizer", "lang", "piece_id", "piece")
    mine = trained.select(F.concat(F.lit("trained_"), F.col("lang")).alias("tokenizer"), "lang", "piece_id", "piece")
    order = IMPORTED_ORDER + [(f"trained_{lang}", lang) for lang in sorted(BPE_SIZES)]
    combined = tokenizer.aggregate_vocab(imported.unionByName(mine), order)
    first_trained = imported.filter(F.col("tokenizer").isin(*[name for name, _ in IMPORTED_ORDER])).count()
    origin = F.when(F.col("global_id") < first_trained, "imported").otherwise("trained")
    combined = combined.withColumn("origin", origin)
    combined.write.mode("errorifexists").parquet(f"{out}/vocabulary")
    return spark.read.parquet(f"{out}/vocabulary")
