"""Fragments for the DuckDB oracle SQL of the jobs."""

from __future__ import annotations

# Unicode White_Space code points as an RE2 class.
WS = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def words(expr: str) -> str:
    """DuckDB list of the White_Space-separated words of ``expr`` (null gives [])."""
    return f"list_filter(regexp_split_to_array(coalesce({expr}, ''), '{WS}+'), lambda w: w <> '')"


def chars(expr: str) -> str:
    """DuckDB list of the code points of ``expr`` as one-character strings."""
    return f"list_transform(range(1, length({expr}) + 1), lambda k: substring({expr}, k, 1))"


def edit_distance(ref: str, hyp: str) -> str:
    """Levenshtein distance of two DuckDB lists, as a list-reduce over table rows."""
    return (
        f"list_reduce({ref}, lambda prev, x, i: list_reduce(range(1, len({hyp}) + 1), "
        f"lambda cur, j: list_append(cur, least(prev[j + 1] + 1, prev[j] + CASE WHEN x = ({hyp})[j] THEN 0 ELSE 1 END, cur[j] + 1)), [i]), "
        f"range(0, len({hyp}) + 1))[len({hyp}) + 1]"
    )


def e4(expr: str = "duration") -> str:
    return f"CAST(round({expr} * 10000) AS BIGINT)"


DISTINCT_UTTERANCES = "(SELECT DISTINCT ON (utt_id) * FROM utterances)"
