"""Word alignment with a fixed backtrace preference, run per row inside Arrow batches.

The edit-distance table is filled one reference word at a time with NumPy; the insertion
term is a running minimum, so each row of the table is vectorised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

MATCH, SUBSTITUTION, DELETION = 0, 1, 2

ALIGNMENT_TYPE = T.StructType(
    [
        T.StructField("substitutions", T.IntegerType()),
        T.StructField("deletions", T.IntegerType()),
        T.StructField("insertions", T.IntegerType()),
        T.StructField("ref_status", T.ArrayType(T.IntegerType())),
    ]
)


def edit_table(ref: list, hyp: list) -> np.ndarray:
    """The full (len(ref)+1) x (len(hyp)+1) Levenshtein table."""
    n, m = len(ref), len(hyp)
    table = np.empty((n + 1, m + 1), dtype=np.int32)
    table[0] = np.arange(m + 1)
    if n == 0:
        return table
    hyp_arr = np.array(hyp, dtype=object)
    steps = np.arange(m + 1)
    for i in range(1, n + 1):
        prev = table[i - 1]
        cost = (hyp_arr != ref[i - 1]).astype(np.int32) if m else np.empty(0, np.int32)
        best = np.empty(m + 1, dtype=np.int64)
        best[0] = i
        best[1:] = np.minimum(prev[1:] + 1, prev[:-1] + cost)
        table[i] = np.minimum.accumulate(best - steps) + steps
    return table


def heard_positions(ref: list, hyp: list) -> list[int | None]:
    """For each reference word, the hypothesis word that it is aligned with; None where it is deleted.

    Backtracking from the end prefers, among optimal moves, match, then substitution,
    then deletion, then insertion.
    """
    table = edit_table(ref, hyp)
    i, j = len(ref), len(hyp)
    heard: list[int | None] = [None] * len(ref)
    while i > 0 or j > 0:
        here = table[i, j]
        if i > 0 and j > 0 and here == table[i - 1, j - 1] + (ref[i - 1] != hyp[j - 1]):
            heard[i - 1] = j - 1
            i, j = i - 1, j - 1
        elif i > 0 and here == table[i - 1, j] + 1:
            i -= 1
        else:
            j -= 1
    return heard


def align(ref: list, hyp: list) -> tuple[int, int, int, list[int]]:
    """Substitutions, deletions, insertions and the status of each reference word."""
    heard = heard_positions(ref, hyp)
    status = [DELETION if at is None else MATCH if hyp[at] == word else SUBSTITUTION for word, at in zip(ref, heard)]
    deleted = status.count(DELETION)
    return status.count(SUBSTITUTION), deleted, len(hyp) - (len(ref) - deleted), status


@F.pandas_udf(T.ArrayType(T.StringType()))
def heard_words(ref_words: pd.Series, hyp_words: pd.Series) -> pd.Series:
    """For each reference word, the hypothesis word aligned with it, or null where it is deleted."""
    return pd.Series([[None if at is None else h[at] for at in heard_positions(list(r), list(h))] for r, h in zip(ref_words, hyp_words)])


@F.pandas_udf(ALIGNMENT_TYPE)
def align_words(ref_words: pd.Series, hyp_words: pd.Series) -> pd.DataFrame:
    """Arrow-batched alignment of word arrays (null arrays count as empty)."""
    out = [align(list(r) if r is not None else [], list(h) if h is not None else []) for r, h in zip(ref_words, hyp_words)]
    return pd.DataFrame(
        {
            "substitutions": [o[0] for o in out],
            "deletions": [o[1] for o in out],
            "insertions": [o[2] for o in out],
            "ref_status": [o[3] for o in out],
        }
    )
