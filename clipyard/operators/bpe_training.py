"""Exact byte-pair-encoding training in few Spark jobs, and encoding with what was learned.

The next merges are guessed from the most frequent words, which the driver holds. One job then applies the
guesses to all words and reports how each would change the number of every pair of symbols. With these exact
numbers the driver accepts guesses as long as each is the most frequent pair at its turn. The first guess
always is, and most others are when the sampled words carry most of the text. The result is that of
sequential training, whatever was guessed.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.functions.text import words as words_of

UNK = "<unk>"
WORD_START = "▁"  # U+2581, marks the start of a word

#: Words that the driver holds to guess merges.
SAMPLED_WORDS = 50_000
#: Merges guessed for one job.
GUESSES = 512
#: Distinct words that a task merges at once.
MERGED_WORDS = 100_000
#: Encoded words that a task remembers.
REMEMBERED_WORDS = 200_000

Pair = tuple[str, str]


@dataclass
class BpeModel:
    """A vocabulary (by id) and all merges in the order learned, with the pair's frequency when taken.

    Several merges can make the same piece; it has one id.
    """

    lang: str
    pieces: list[str]
    merges: list[tuple[str, str, int | None]] = field(default_factory=list)


class MergedWords:
    """Words as symbols, with an index from pairs of neighbours to words, so that a merge touches only words that have its pair."""

    def __init__(self, words: list[list[str]], counts: list[int] | None = None) -> None:
        self.words, self.counts = list(words), counts or [1] * len(words)
        self.holders: defaultdict[Pair, set[int]] = defaultdict(set)
        for i, word in enumerate(words):
            for pair in pairwise(word):
                self.holders[pair].add(i)

    def pairs(self) -> Counter[Pair]:
        """How often each pair occurs, without those of unknown characters."""
        found: Counter[Pair] = Counter()
        for word, n in zip(self.words, self.counts, strict=True):
            for pair in pairwise(word):
                found[pair] += n
        return Counter({p: n for p, n in found.items() if UNK not in p})

    def merge(self, left: str, right: str) -> Counter[Pair]:
        """Join the pair wherever it occurs, from the left and without overlap; returns how the numbers of pairs change."""
        changes: Counter[Pair] = Counter()
        for i in self.holders.pop((left, right), ()):
            old, new, n = self.words[i], [], self.counts[i]
            for symbol in old:
                if new and new[-1] == left and symbol == right:
                    new[-1] = left + right
                else:
                    new.append(symbol)
            for pair in pairwise(old):
                changes[pair] -= n
            for pair in pairwise(new):
                changes[pair] += n
                self.holders[pair].add(i)
            self.words[i] = new
        return Counter({p: n for p, n in changes.items() if n and UNK not in p})


class PairCounts:
    """Numbers of pairs, with the most frequent one at hand; ties go to the smaller pair in code point order."""

    def __init__(self, counts: dict[Pair, int]) -> None:
        self.counts = dict(counts)
        self.heap = [(-n, *pair) for pair, n in self.counts.items()]
        heapify(self.heap)

    def change(self, changes: dict[Pair, int]) -> None:
        for pair, n in changes.items():
            self.counts[pair] = self.counts.get(pair, 0) + n
            heappush(self.heap, (-self.counts[pair], *pair))

    def top(self) -> tuple[str, str, int] | None:
        while self.heap:
            n, left, right = self.heap[0]
            if n < 0 and self.counts[left, right] == -n:
                return left, right, -n
            heappop(self.heap)
        return None


class Training:
    """The state of one language: what is learned so far, exact numbers of pairs, and sampled words."""

    def __init__(self, model: BpeModel, size: int, sample: list[tuple[list[str], int]], counts: dict[Pair, int], guesses: int) -> None:
        self.model, self.size, self.sample, self.exact, self.most = model, size, sample, PairCounts(counts), guesses
        self.known, self.ahead = set(model.pieces), guesses
        self.guessed: list[Pair] = []
        self._follow()

    def _follow(self) -> None:
        """Bring the sampled words to the state of the merges learned."""
        self.words = MergedWords([w for w, _ in self.sample], [n for _, n in self.sample])
        for left, right, _ in self.model.merges:
            self.words.merge(left, right)

    def guess(self) -> list[Pair]:
        """The merges that would come next if the other words changed nothing."""
        counts, known, self.guessed = PairCounts(self.exact.counts), set(self.known), []
        while len(self.guessed) < self.ahead and len(known) < self.size and (top := counts.top()):
            pair = top[:2]
            self.guessed.append(pair)
            known.add("".join(pair))
            counts.change({p: n for p, n in self.words.merge(*pair).items() if p != pair} | {pair: -top[2]})
        return self.guessed

    def accept(self, effects: dict[int, dict[Pair, int]]) -> None:
        """Take the guesses that the exact numbers confirm."""
        right = 0
        for step, pair in enumerate(self.guessed):
            top = self.exact.top()
            if top is None or top[:2] != pair:
                break
            self.model.merges.append(top)
            if (piece := "".join(pair)) not in self.known:
                self.known.add(piece)
                self.model.pieces.append(piece)
            self.exact.change(effects.get(step, {}))
            right += 1
        if right < len(self.guessed):
            self._follow()
        self.ahead = min(self.most, 2 * right + 16)


def _effects(words: DataFrame, learned: dict[str, list[Pair]], guessed: dict[str, list[Pair]]) -> dict[str, dict[int, dict[Pair, int]]]:
    """Per language and guess, the changes in the numbers of pairs; without guesses, the numbers themselves as step 0."""
    shared = words.sparkSession.sparkContext.broadcast((learned, guessed))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, guessed = shared.value
        found: Counter[tuple[str, int, str, str]] = Counter()
        held: defaultdict[str, list[tuple[list[str], int]]] = defaultdict(list)

        def merge() -> None:
            for lang, rows in held.items():
                merged = MergedWords([w for w, _ in rows], [n for _, n in rows])
                for pair in learned[lang]:
                    merged.merge(*pair)
                steps = (merged.merge(*pair) for pair in guessed[lang]) if guessed[lang] else [merged.pairs()]
                for step, changes in enumerate(steps):
                    for pair, n in changes.items():
                        found[lang, step, *pair] += n
            held.clear()

        for batch in batches:
            for lang, symbols, n in zip(*(batch[c].to_pylist() for c in ("lang", "symbols", "count")), strict=True):
                held[lang].append((symbols, n))
            if sum(map(len, held.values())) >= MERGED_WORDS:
                merge()
        merge()
        columns = [*zip(*found, strict=True), found.values()] if found else [[]] * 5
        kinds = pa.string(), pa.int32(), pa.string(), pa.string(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(map(list, columns), kinds, strict=True)], ["lang", "step", "left", "right", "n"])

    words = words.filter(F.col("lang").isin(*guessed)).select("lang", "symbols", "count")
    changes = words.mapInArrow(run, "lang string, step int, left string, right string, n long")
    effects: dict[str, dict[int, dict[Pair, int]]] = {lang: defaultdict(dict) for lang in guessed}
    # bounded by the merges guessed and the pairs that a vocabulary of this size can form
    for lang, step, left, right, n in changes.groupBy("lang", "step", "left", "right").agg(F.sum("n").alias("n")).collect():
        effects[lang][step][left, right] = n
    return effects


def _frequent(words: DataFrame, langs: list[str], most: int) -> dict[str, list[tuple[list[str], int]]]:
    """At most so many words of each language: all from a power of two of occurrences on."""
    level = F.floor(F.log2("count")).cast("int")
    levels: defaultdict[str, dict[int, int]] = defaultdict(dict)
    for lang, at, n in words.groupBy("lang", level.alias("level")).agg(F.count("*")).collect():
        levels[lang][at] = n
    sample: dict[str, list[tuple[list[str], int]]] = {lang: [] for lang in langs}
    wanted = F.lit(False)
    for lang, sizes in levels.items():
        fits = [at for at in sizes if sum(n for other, n in sizes.items() if other >= at) <= most]
        if fits:
            wanted |= (F.col("lang") == lang) & (level >= min(fits))
    for lang, symbols, n in words.filter(wanted).select("lang", "symbols", "count").toLocalIterator():
        sample[lang].append((symbols, n))
    return sample


def learn_merges(words: DataFrame, alphabets: dict[str, set[str]], sizes: dict[str, int], sampled: int = SAMPLED_WORDS, guesses: int = GUESSES) -> dict[str, BpeModel]:
    """One model per language from ``words`` (``lang``, ``symbols`` and ``count``), which should be cheap to read again.

    A vocabulary holds '<unk>', the alphabet with '▁' by code point, and merges, up to the language's size. Each
    merge takes the most frequent pair, ties by the left and then the right symbol. ``sampled`` and ``guesses``
    only decide how many jobs it takes.
    """
    langs = sorted(sizes)
    models = {lang: BpeModel(lang, [UNK, *sorted(alphabets.get(lang, set()) | {WORD_START})]) for lang in langs}
    first = _effects(words, {lang: [] for lang in langs}, {lang: [] for lang in langs})
    sample = _frequent(words, langs, sampled)
    training = {lang: Training(models[lang], sizes[lang], sample[lang], first[lang].get(0, {}), guesses) for lang in langs}
    while guessed := {lang: found for lang, state in training.items() if (found := state.guess())}:
        effects = _effects(words, {lang: [m[:2] for m in models[lang].merges] for lang in guessed}, guessed)
        for lang in guessed:
            training[lang].accept(effects[lang])
    return models


def shortened(model: BpeModel, size: int) -> BpeModel:
    """The model that training for a smaller vocabulary would have given: it stops with the merge that fills it."""
    known, merges = set(model.pieces) - {left + right for left, right, _ in model.merges}, []
    for left, right, frequency in model.merges:
        if len(known) >= size:
            break
        merges.append((left, right, frequency))
        known.add(left + right)
    return BpeModel(model.lang, model.pieces[: len(known)], merges)


def write_models(models: dict[str, BpeModel], folder: str) -> None:
    """``tokenizer_<lang>/vocab.txt`` (a piece per line, by id) and ``merges.txt`` (two symbols per line, in order)."""
    for lang, model in models.items():
        os.makedirs(os.path.join(folder, f"tokenizer_{lang}"), exist_ok=True)
        lines = {"vocab.txt": model.pieces, "merges.txt": [f"{left} {right}" for left, right, _ in model.merges]}
        for name, content in lines.items():
            with open(os.path.join(folder, f"tokenizer_{lang}", name), "w", encoding="utf-8", newline="\n") as file:
                file.writelines(f"{line}\n" for line in content)


def read_model(folder: str, lang: str) -> BpeModel:
    """The model of a language from the files that ``write_models`` writes."""
    lines = []
    for name in ("vocab.txt", "merges.txt"):
        with open(os.path.join(folder, f"tokenizer_{lang}", name), encoding="utf-8", newline="\n") as file:
            lines.append(file.read().split("\n")[:-1])
    return BpeModel(lang, lines[0], [(*line.split(" "), None) for line in lines[1]])


class WordEncoder:
    """Encodes words by replaying a model's merges in order; remembers words it has seen."""

    def __init__(self, model: BpeModel, offset: int) -> None:
        self.ids = {piece: offset + i for i, piece in enumerate(model.pieces)}
        self.merges = [m[:2] for m in model.merges]
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[list[str]]) -> list[list[int]]:
        """Token ids of each list of words."""
        new = list({word for text in texts for word in text}.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list({word for text in texts for word in text})
        merged = MergedWords([[WORD_START, *(c if c in self.ids else UNK for c in word)] for word in new])
        for pair in self.merges:
            if pair in merged.holders:
                merged.merge(*pair)
        self.known.update((word, [self.ids[s] for s in symbols]) for word, symbols in zip(new, merged.words, strict=True))
        return [[i for word in text for i in self.known[word]] for text in texts]


def encode_trained(df: DataFrame, models: list[BpeModel], text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``token_ids`` (array<int>) and ``unknown`` (tokens of characters outside the alphabet).

    The models share one id space in the order given. Each distinct word of a batch is merged once, in the task
    that holds its texts, so no text is shuffled. Texts without words have no tokens; rows whose language has no
    model have null in both columns.
    """
    offsets, total = {}, 0
    for model in models:
        offsets[model.lang] = total
        total += len(model.pieces)
    shared = df.sparkSession.sparkContext.broadcast((models, offsets))
    encoders: dict[str, WordEncoder] = {}

    @F.pandas_udf("token_ids array<int>, unknown int")
    def encode(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        models, offsets = shared.value
        out = pd.DataFrame({"token_ids": [None] * len(texts), "unknown": pd.array([None] * len(texts), dtype="Int32")})
        for model in models:
            rows = [i for i, tag in enumerate(langs) if tag == model.lang]
            encoder = encoders.setdefault(model.lang, WordEncoder(model, offsets[model.lang]))
            unknown = encoder.ids[UNK]
            for i, ids in zip(rows, encoder.encode([list(texts.iloc[i]) for i in rows]), strict=True):
                out.at[i, "token_ids"], out.at[i, "unknown"] = ids, ids.count(unknown)
        return out

    return df.withColumn("_encoded", encode(words_of(text), F.col(lang))).select(*df.columns, "_encoded.token_ids", "_encoded.unknown")
