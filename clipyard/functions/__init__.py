"""Column expressions shared by the operators: words, durations, seeded hashes."""

from clipyard.functions.durations import e4, in_duration_range
from clipyard.functions.hashing import seeded_hash
from clipyard.functions.text import char_count, code_points, joined_words, words

__all__ = [
    "e4",
    "in_duration_range",
    "seeded_hash",
    "words",
    "joined_words",
    "code_points",
    "char_count",
]
