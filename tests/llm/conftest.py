import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, block long"


@pytest.fixture(scope="session")
def words():
    """Made-up words, the same in every run."""
    rng = random.Random(4)
    return ["".join(rng.choice("abdeiklmnoprstu") for _ in range(rng.randint(3, 9))) for _ in range(4000)]


@pytest.fixture(scope="session")
def documents(spark, words):
    """Builds a table of documents, with extra columns whose names clash with those of results."""

    def make(texts, first=0):
        rows = [(first + i if not isinstance(t, tuple) else t[0], t if not isinstance(t, tuple) else t[1]) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, "a", len(t or ""), 0.5, 1) for i, t in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def odd_texts(words):
    """Null, empty, blank and very long texts, repeats, and characters of every length."""
    long = " ".join(words[i * 7 % 4000] for i in range(60_000))
    return [None, "", "  \n\t ", "a", "same text here", "same text here", long, "Ünïcode 日本語 🎉 x y", "<|endoftext|>a <|endoftext|>", "\n\nline\n\n", " " * 500, "a" * 3000]
