"""Per-row word and character edit distance.

Distances use the bit-parallel Levenshtein algorithm of Myers, in Hyyrö's formulation for
global distance: one pass over the hypothesis with big-integer bit vectors as wide as the
reference, so a pair costs O(len(hyp)) word operations instead of a full table. It runs
inside Arrow batches; words are split in the JVM first. ``word_edit_distance`` is the
pure-JVM alternative built on Spark's ``levenshtein``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipyard.functions.joins import spread_for_cpu
from clipyard.functions.text import code_point_char, words

_WORD_BASE = 0x10000


def levenshtein(a, b) -> int:
    """Edit distance of two sequences (strings or lists) by bit-parallel dynamic programming."""
    m = len(a)
    if m == 0:
        return len(b)
    if len(b) == 0:
        return m
    peq: dict = {}
    for i, c in enumerate(a):
        peq[c] = peq.get(c, 0) | (1 << i)
    full = (1 << m) - 1
    pv, mv, score, top = full, 0, m, 1 << (m - 1)
    for c in b:
        eq = peq.get(c, 0)
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph = (mv | ~(xh | pv)) & full
        mh = pv & xh
        if ph & top:
            score += 1
        elif mh & top:
            score -= 1
        ph = ((ph << 1) | 1) & full
        mh = (mh << 1) & full
        pv = (mh | ~(xv | ph)) & full
        mv = ph & xv
    return score


COUNTS_TYPE = T.StructType(
    [
        T.StructField("ref_words", T.IntegerType()),
        T.StructField("word_errors", T.IntegerType()),
        T.StructField("ref_chars", T.IntegerType()),
        T.StructField("char_errors", T.IntegerType()),
    ]
)


@F.pandas_udf(COUNTS_TYPE)
def edit_counts(ref_words: pd.Series, hyp_words: pd.Series) -> pd.DataFrame:
    """Reference lengths and word and character edit distances per row (chars of single-spaced words)."""
    rw, we, rc, ce = [], [], [], []
    for r, h in zip(ref_words, hyp_words):
        r = list(r) if r is not None else []
        h = list(h) if h is not None else []
        rs, hs = " ".join(r), " ".join(h)
        rw.append(len(r))
        we.append(levenshtein(r, h))
        rc.append(len(rs))
        ce.append(levenshtein(rs, hs))
    return pd.DataFrame({"ref_words": rw, "word_errors": we, "ref_chars": rc, "char_errors": ce})


@F.pandas_udf(T.IntegerType())
def word_errors(ref_words: pd.Series, hyp_words: pd.Series) -> pd.Series:
    """Word edit distance only, for views that do not need character counts."""
    return pd.Series(
        [levenshtein(list(r) if r is not None else [], list(h) if h is not None else []) for r, h in zip(ref_words, hyp_words)],
        dtype="int32",
    )


def _encode(arr: Column, vocab: Column) -> Column:
    return F.array_join(F.transform(arr, lambda w: code_point_char(F.array_position(vocab, w) + _WORD_BASE)), "")


def word_edit_distance(ref_words: Column, hyp_words: Column, vocab: Column | None = None) -> Column:
    """Word-level distance with Spark's ``levenshtein``: each distinct word of the row
    becomes one supplementary-plane code point. Pass column references, not expressions,
    so the arrays are computed once per row.
    """
    if vocab is None:
        vocab = F.array_distinct(F.concat(ref_words, hyp_words))
    return F.levenshtein(_encode(ref_words, vocab), _encode(hyp_words, vocab))


def with_scores(df: DataFrame, ref: str = "text", hyp: str = "pred_text", keep_words: bool = False,
                chars: bool = True) -> DataFrame:
    """Add ref_words, word_errors, ref_chars, char_errors, wer and cer (rates null for an empty reference).

    With ``chars=False`` only the word columns and wer are added.
    """
    out = spread_for_cpu(df).withColumn("_rw", words(ref)).withColumn("_hw", words(hyp))
    if not chars:
        out = out.withColumn("ref_words", F.size("_rw").cast("int")).withColumn("word_errors", word_errors(F.col("_rw"), F.col("_hw")))
        out = out.withColumn("wer", F.try_divide(F.col("word_errors").cast("double"), F.col("ref_words")))
        return out if keep_words else out.drop("_rw", "_hw")
    out = out.withColumn("_ec", edit_counts(F.col("_rw"), F.col("_hw")))
    out = out.withColumns({c: F.col(f"_ec.{c}") for c in ("ref_words", "word_errors", "ref_chars", "char_errors")}).drop("_ec")
    out = out.withColumns(
        {
            "wer": F.try_divide(F.col("word_errors").cast("double"), F.col("ref_words")),
            "cer": F.try_divide(F.col("char_errors").cast("double"), F.col("ref_chars")),
        }
    )
    return out if keep_words else out.drop("_rw", "_hw")
