"""Subword vocabularies: training, combined id spaces, encoding with piece scores, decoding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.operators.bpe_training import UNK, WORD_START, BpeModel, learn_merges
from clipyard.operators.text_stats import characters


def initial_words(counts: DataFrame, coverage: DataFrame, langs: list[str]) -> DataFrame:
    """(lang, symbols, count): '▁' then each code point, uncovered ones as '<unk>'.

    The covered alphabet (a few hundred characters per language) is inlined as a map.
    """
    covered = [(r["lang"], r["char"]) for r in coverage.filter(F.col("covered") & F.col("lang").isin(*langs)).select("lang", "char").collect()]
    cmap = F.create_map(*[x for lang, ch in covered for x in (F.lit(f"{lang}\u0000{ch}"), F.lit(True))]) if covered else None
    chars = characters("word")
    if cmap is None:
        mapped = F.transform(chars, lambda c: F.lit(UNK))
    else:
        mapped = F.transform(
            chars, lambda c: F.when(F.coalesce(F.element_at(cmap, F.concat(F.col("lang"), F.lit("\u0000"), c)), F.lit(False)), c).otherwise(F.lit(UNK))
        )
    symbols = F.concat(F.array(F.lit(WORD_START)), mapped)
    words = counts.filter(F.col("lang").isin(*langs)).select("lang", symbols.alias("symbols"), "count")
    return words.groupBy("lang", "symbols").agg(F.sum("count").cast("long").alias("count"))


def learn_bpe(counts: DataFrame, coverage: DataFrame, sizes: dict[str, int], **options: int) -> dict[str, BpeModel]:
    """One BPE model per language from (lang, word, count) and character coverage; ``options`` as in ``learn_merges``."""
    langs = sorted(sizes)
    alphabets: dict[str, set[str]] = {lang: set() for lang in langs}
    for r in coverage.filter(F.col("covered") & F.col("lang").isin(*langs)).select("lang", "char").collect():
        alphabets[r["lang"]].add(r["char"])
    words = initial_words(counts, coverage, langs).checkpoint(eager=True)
    return learn_merges(words, alphabets, sizes, **options)


def vocabulary_table(spark: SparkSession, models: dict[str, BpeModel]) -> DataFrame:
    """(lang, piece_id, piece, kind, left, right, frequency): '<unk>' is id 0, then the covered
    characters and '▁' by code point, then merges in order.
    """
    rows = []
    for lang, model in models.items():
        made: dict[str, tuple] = {}
        for left, right, frequency in model.merges:
            made.setdefault(left + right, (left, right, frequency))
        for i, piece in enumerate(model.pieces):
            kind = "unk" if i == 0 else "merge" if piece in made else "char"
            rows.append((lang, i, piece, kind, *made.get(piece, (None, None, None))))
    return spark.createDataFrame(rows, "lang string, piece_id int, piece string, kind string, left string, right string, frequency long")


def train_bpe(counts: DataFrame, coverage: DataFrame, sizes: dict[str, int], **options: int) -> DataFrame:
    """Learn one BPE vocabulary per language, as ``vocabulary_table`` shows it."""
    return vocabulary_table(counts.sparkSession, learn_bpe(counts, coverage, sizes, **options))


def aggregate_vocab(pieces: DataFrame, order: list[tuple[str, str]]) -> DataFrame:
    """Combine vocabularies (tokenizer, lang) in the given order into disjoint global ids.

    ``pieces`` holds (tokenizer, lang, piece_id, piece); offset(lang) is the total size of
    the vocabularies before it. Equal pieces in two languages keep separate ids.
    """
    sizes = {r["tokenizer"]: r["n"] for r in pieces.groupBy("tokenizer").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for tok, lang in order:
        offsets.append((tok, lang, total))
        total += sizes.get(tok, 0)
    table = pieces.sparkSession.createDataFrame(offsets, "tokenizer string, _lang string, _offset long")
    joined = pieces.join(F.broadcast(table), "tokenizer")
    return joined.select(
        F.col("_lang").alias("lang"),
        F.col("piece_id").cast("int").alias("local_id"),
        (F.col("_offset") + F.col("piece_id")).cast("int").alias("global_id"),
        "piece",
    )


def _segment(word: str, scores: dict, max_len: int, unk_id: int, ids: dict) -> list[int]:
    """Best-scoring split of one '▁'-prefixed word into pieces; unknown code points give <unk>."""
    n = len(word)
    best = np.full(n + 1, -np.inf)
    best[0] = 0.0
    back = [(0, unk_id)] * (n + 1)
    for end in range(1, n + 1):
        for start in range(max(0, end - max_len), end):
            if best[start] == -np.inf:
                continue
            piece = word[start:end]
            if piece in scores:
                s = best[start] + scores[piece]
            elif end - start == 1:
                s = best[start] - 1e6  # unknown single character
            else:
                continue
            if s > best[end]:
                best[end] = s
                back[end] = (start, ids.get(piece, unk_id))
    out, pos = [], n
    while pos > 0:
        start, pid = back[pos]
        out.append(pid)
        pos = start
    return out[::-1]


ENCODED = T.StructType(
    [
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("n_unknown", T.IntegerType()),
    ]
)


def encode_text(df: DataFrame, vocab: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Tokenise each transcript with its language's pieces, giving global ids and counts.

    ``vocab`` is a combined vocabulary (lang, global_id, piece, score). Words are split on
    White_Space and segmented by best total piece score (the unigram rule); characters
    with no piece become '<unk>'. A language without a vocabulary is an error. The
    vocabulary (bounded by its declared size) is shipped to each task once.
    """
    from clipyard.functions.text import words

    rows = vocab.select("lang", "global_id", "piece", "score").collect()
    tables: dict[str, tuple[dict, dict, int, int]] = {}
    for lang_name in sorted({r["lang"] for r in rows}):
        mine = [r for r in rows if r["lang"] == lang_name]
        scores = {r["piece"]: float(r["score"] or 0.0) for r in mine if r["piece"] != UNK}
        ids = {r["piece"]: int(r["global_id"]) for r in mine}
        unk = next(int(r["global_id"]) for r in mine if r["piece"] == UNK)
        tables[lang_name] = (scores, ids, unk, max(len(p) for p in scores) if scores else 1)
    bc = df.sparkSession.sparkContext.broadcast(tables)

    @F.pandas_udf(ENCODED)
    def encode(word_lists: pd.Series, langs: pd.Series) -> pd.DataFrame:
        t = bc.value
        out_ids, n_tok, n_unk = [], [], []
        for ws, lg in zip(word_lists, langs):
            if lg not in t:
                raise ValueError(f"no tokenizer for language {lg!r}")
            scores, ids, unk, max_len = t[lg]
            seq: list[int] = []
            for w in ws if ws is not None else []:
                seq.extend(_segment(WORD_START + w, scores, max_len, unk, ids))
            out_ids.append(seq)
            n_tok.append(len(seq))
            n_unk.append(sum(1 for x in seq if x == unk))
        return pd.DataFrame({"token_ids": out_ids, "n_tokens": n_tok, "n_unknown": n_unk})

    return df.withColumn("_enc", encode(words(text), F.col(lang))).select(
        "*", "_enc.token_ids", "_enc.n_tokens", "_enc.n_unknown"
    ).drop("_enc")


def decode_tokens(df: DataFrame, vocab: DataFrame, ids: str = "token_ids", max_vocab: int = 200_000) -> DataFrame:
    """Text of global id sequences ('▁' becomes a space) and the language(s) of their pieces.

    The vocabulary is inlined as two arrays (piece and language by global id), checked to
    be at most ``max_vocab`` entries.
    """
    rows = vocab.select("global_id", "piece", "lang").orderBy("global_id").collect()
    if len(rows) > max_vocab:
        raise ValueError(f"vocabulary of {len(rows)} entries exceeds {max_vocab}")
    if [r["global_id"] for r in rows] != list(range(len(rows))):
        raise ValueError("global ids must run from 0 without gaps")
    pieces = F.array(*[F.lit(r["piece"]) for r in rows])
    langs = F.array(*[F.lit(r["lang"]) for r in rows])
    text = F.trim(F.replace(F.array_join(F.transform(ids, lambda i: F.element_at(pieces, i + 1)), ""), F.lit(WORD_START), F.lit(" ")))
    seen = F.array_distinct(F.transform(ids, lambda i: F.element_at(langs, i + 1)))
    piece_lang = F.when(F.size(seen) == 0, F.lit(None)).when(F.size(seen) == 1, F.element_at(seen, 1)).otherwise(F.lit("mixed"))
    return df.withColumn("decoded_text", text).withColumn("piece_langs", F.array_sort(seen)).withColumn("piece_lang", piece_lang)
