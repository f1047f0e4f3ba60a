"""Finding licence notices in texts with a positional index of rare words.

Each notice is known by its words. Counts over the corpus tell which of them is the rarest; wherever a
text holds that word, the notice would start at a known distance before it. The other words are then
looked up at their places relative to that start, and a notice counts only if its key phrase stands
there in full. All steps are Spark expressions over one row, so no text is shuffled.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.tables import read_table


class Notice(NamedTuple):
    """A notice's label, its words, and the phrase among them that must be there."""

    label: str
    words: str
    key: str


#: Short phrases whose places are counted: every word is required.
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]
#: Opening words of common licence notices.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify and or distribute"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
]
#: Share of a notice's weight that must stand in place.
LEAST_SHARE = 0.6


def text_words(text: str = "text") -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    # the Kelvin sign is the one character beyond ASCII that would become an ASCII letter by itself
    lower = F.lower(F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lower, r"[\x00-/:-`{-\x7F]+"), "")


def word_rarity(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary`` over the column ``words``."""
    known = F.array(*map(F.lit, vocabulary))
    found = F.explode(F.concat(F.array_intersect("words", known), F.array(F.lit("")))).alias("word")  # "" counts all texts
    counts = {r.word: r.n for r in words.select(found).groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {w: log((counts.get("", 0) + 2) / (counts.get(w, 0) + 1)) for w in vocabulary}


def _places(notice: Notice, rarity: dict[str, float]) -> Column:
    """Where the notice stands in a text: an array of (``start``, ``share`` of its weight in place)."""
    words, key = notice.words.split(), notice.key.split()
    at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
    rarest = max(range(at, at + len(key)), key=lambda i: (rarity[words[i]], -i))
    starts = F.transform(F.filter("hits", lambda h: h.word == words[rarest]), lambda h: h.at - rarest)
    phrase = F.array(*map(F.lit, key))
    verified = F.filter(starts, lambda s: (s + at >= 0) & (F.slice("words", F.greatest(s + at, F.lit(0)) + 1, len(key)) == phrase))
    total = sum(rarity[w] for w in words) or 1.0

    def share(start: Column) -> Column:
        there = [F.when((start + i >= 0) & (F.get("words", start + i) == w), rarity[w]).otherwise(0.0) for i, w in enumerate(words)]
        return F.least(sum(there[1:], there[0]) / total, F.lit(1.0))

    whole = words == key
    return F.transform(verified, lambda s: F.struct(s.cast("long").alias("start"), (F.lit(1.0) if whole else share(s)).alias("share")))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Find licence notices and phrases in every text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``; ``n_words``; ``n_base``, how often the short phrases
    occur; ``first_word`` and ``last_word``, the smallest and largest word number (from 0) at which one
    starts, or null; ``base_labels`` and ``labels``, sorted and joined by commas, of the phrases and of
    phrases and notices together; and ``score``, the largest share of a notice or phrase found in
    place, weighted by how rare its words are in the corpus (0 without any). A null text counts as an
    empty one: no words, no labels.
    """
    vocabulary = sorted({w for n in PHRASES + NOTICES for w in n.words.split()})
    worded = docs.select("doc_id", text_words().alias("words"))
    rarity = word_rarity(worded, vocabulary)
    keys = sorted({w for n in PHRASES + NOTICES for w in n.key.split()})
    placed = F.transform("words", lambda w, i: F.when(w.isin(keys), F.struct(w.alias("word"), i.alias("at"))))
    rows = worded.withColumn("hits", F.filter(placed, lambda h: h.isNotNull()))
    names = {n.label: F.when(F.size("hits") > 0, _places(n, rarity)).otherwise(F.array()) for n in PHRASES + NOTICES}
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), *(c.alias(n) for n, c in names.items()))
    base = F.concat(*(F.col(f"`{n.label}`") for n in PHRASES))
    notices = {n.label: F.filter(f"`{n.label}`", lambda p: p.share >= LEAST_SHARE) for n in NOTICES}
    label = lambda name, places: F.when(F.size(places) > 0, F.lit(name))
    own = [label(n.label, f"`{n.label}`") for n in PHRASES]
    joined = lambda parts: F.array_join(F.array_sort(F.array_compact(F.array(*parts))), ",")
    return rows.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).start.alias("first_word"),
        F.array_max(base).start.alias("last_word"),
        joined(own).alias("base_labels"),
        joined(own + [label(n, p) for n, p in notices.items()]).alias("labels"),
        F.aggregate(F.concat(base, *notices.values()), F.lit(0.0), lambda m, p: F.greatest(m, p.share)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licence does each document name, and where?"""
    return find_licenses(read_table(spark, tables_dir, "documents"))
