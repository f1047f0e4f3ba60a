"""Encoding and decoding with a byte-level BPE tokenizer, by speculation and verification.

For every word not seen before, greedy longest matching proposes tokens. A proposal is the exact
encoding if no merge could cross any boundary between adjacent tokens; that is tested for all pairs
of all new words at once. Only words that fail are merged pair by pair. Words are remembered by
each Python worker, so common ones are encoded once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from clipyard.tables import read_table

#: How the tokenizer cuts text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of remembered words, with about WORD_COST for the objects of each; a worker that holds more starts anew.
REMEMBERED_BYTES, WORD_COST = 64 << 20, 250
#: Characters split into words at once.
SLICE_CHARS = 1 << 20


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, as character to byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}

#: Longest word, in bytes, that is merged together with others.
TABLE_WIDTH = 64
_NEVER = np.iinfo(np.int64).max


class ByteBpe:
    """Vocabulary and merges of one tokenizer file, with the tables that verification needs."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        to_byte = byte_characters()
        raw = lambda piece: bytes(to_byte[c] for c in piece)
        model = spec["model"]
        self.ids = {raw(piece): i for piece, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = regex.compile(f"({'|'.join(map(regex.escape, self.special))})") if self.special else None
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.bytes: list[bytes] = [b""] * size
        for piece, i in self.ids.items():
            self.bytes[i] = piece
        for text, i in self.special.items():
            self.bytes[i] = text.encode()
        # how each token is made: its merge's rank and its two parts; bytes have neither
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = (self.ids[raw(x)] for x in (merge if isinstance(merge, list) else merge.split(" ")))
            made = self.ids[self.bytes[a] + self.bytes[b]]
            self.merges.setdefault((a, b), (rank, made))
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, a, b
        keys = np.array([(a << 32) | b for a, b in self.merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], dtype=np.int64)[order]
        self.pair_made = np.array([m for _, m in self.merges.values()], dtype=np.int64)[order]
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        # tokens that their own bytes don't lead to are never proposed
        self.proposed = {p: i for p, i in self.ids.items() if len(p) == 1 or self.merge_exactly(p) == [i]}
        self.longest = max(map(len, self.proposed))
        self.words: dict[str, bytes] = {}
        self.held = 0

    def merge_exactly(self, word: bytes) -> list[int]:
        """Textbook BPE: apply the merge of lowest rank, leftmost first, until none is left."""
        parts = [self.ids[word[i : i + 1]] for i in range(len(word))]
        while len(parts) > 1:
            found = [self.merges.get(pair) for pair in zip(parts, parts[1:], strict=False)]
            best = min((f for f in found if f), default=None)
            if best is None:
                break
            out, i = [], 0
            while i < len(parts):
                if i < len(found) and found[i] == best:
                    out.append(best[1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def _merge_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; pairs that don't merge have the rank _NEVER."""
        keys = (a.astype(np.int64) << 32) | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (b >= 0), self.pair_ranks[at], _NEVER), self.pair_made[at]

    def merge_together(self, words: list[bytes]) -> list[list[int]]:
        """``merge_exactly`` for many words of similar length: one merge in each word at a time."""
        width = max(map(len, words)) + 1
        data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)
        size = np.array([len(w) for w in words])
        tokens = np.where(np.arange(width) < size[:, None], self.byte_ids[data], -1)
        ranks = np.full(tokens.shape, _NEVER)
        ranks[:, :-1] = self._merge_of(tokens[:, :-1], tokens[:, 1:])[0]
        done, rows, step = tokens.copy(), np.arange(len(words)), np.arange(width)
        while True:
            at = ranks.argmin(axis=1)
            more = ranks[np.arange(len(at)), at] < _NEVER
            done[rows[~more]] = tokens[~more]
            if not more.any():
                return [row[row >= 0].tolist() for row in done]
            rows, tokens, ranks, at = rows[more], tokens[more], ranks[more], at[more]
            own = np.arange(len(at))
            made = self._merge_of(tokens[own, at], tokens[own, at + 1])[1]
            after = np.minimum(step + (step > at[:, None]), width - 1)
            tokens, ranks = np.take_along_axis(tokens, after, axis=1), np.take_along_axis(ranks, after, axis=1)
            tokens[own, at] = made
            ranks[own, at] = self._merge_of(made, tokens[own, at + 1])[0]
            inner = at > 0
            ranks[own[inner], at[inner] - 1] = self._merge_of(tokens[own[inner], at[inner] - 1], made[inner])[0]

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        out, i, n, known = [], 0, len(word), self.proposed
        while i < n:
            j = min(n, i + self.longest)
            while (token := known.get(word[i:j])) is None:
                j -= 1
            out.append(token)
            i = j
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of a and b together leaves the boundary between them.

        Undo both tokens' merges from the last to the first. At each step the parts that touch the
        boundary existed together until one of them was merged on; a merge of the two with a lower
        rank (or the same, where it comes first from the left) would have crossed the boundary.
        """
        good, live = np.ones(len(a), dtype=bool), np.arange(len(a))
        x, y = a.copy(), b.copy()
        until = np.full(len(a), np.iinfo(np.int64).max)
        while len(live):
            keys = (x << 32) | y
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            crossed = (self.pair_keys[at] == keys) & (self.pair_ranks[at] < until)
            good[live[crossed]] = False
            rx, ry = self.rank[x], self.rank[y]
            on = ~crossed & (np.maximum(rx, ry) >= 0)
            live, x, y, rx, ry = live[on], x[on], y[on], rx[on], ry[on]
            # equal ranks: the left token's merge came first, so the right one is undone first
            undo_left = rx > ry
            until = np.where(undo_left, rx, ry + 1)
            x, y = np.where(undo_left, self.right[x], x), np.where(undo_left, y, self.left[y])
        return good

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        data = [w.encode("utf-8", "surrogatepass") for w in words]
        found = [self.propose(w) for w in data]
        size = np.array([len(f) for f in found])
        flat = np.array([t for f in found for t in f], dtype=np.int64)
        owner = np.repeat(np.arange(len(words)), size)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique((flat[inner] << 32) | flat[inner + 1], return_inverse=True)
        wrong = ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        failed = sorted(np.unique(owner[inner[wrong]]).tolist(), key=lambda k: len(data[k]))
        short = [k for k in failed if len(data[k]) <= TABLE_WIDTH]
        for i in range(0, len(short), 20_000):
            part = short[i : i + 20_000]
            for k, tokens in zip(part, self.merge_together([data[k] for k in part]), strict=True):
                found[k] = tokens
        for k in failed[len(short) :]:
            found[k] = self.merge_exactly(data[k])
        for w, f in zip(words, found, strict=True):
            self.words[w] = np.array(f, dtype=np.int32).tobytes()
            self.held += WORD_COST + 4 * (len(w) + len(f))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as the bytes of 32-bit integers."""
        split = word_pattern().findall
        if self.special_pattern is None:
            plans = [[split(text)] for text in texts]
        else:  # special tokens stand between ordinary parts
            parts = [self.special_pattern.split(text) for text in texts]
            plans = [[x if i % 2 else split(x) for i, x in enumerate(part)] for part in parts]
        if self.held > REMEMBERED_BYTES:
            self.words.clear()
            self.held = 0
        new = set().union(*(words for plan in plans for words in plan[::2])).difference(self.words)
        if new:
            self.learn(list(new))
        known = self.words.__getitem__
        name = lambda x: b"".join(map(known, x)) if isinstance(x, list) else np.int32(self.special[x]).tobytes()
        return [b"".join(map(name, plan)) for plan in plans]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def word_pattern() -> regex.Pattern:
    return regex.compile(WORD_PATTERN)


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def slices(texts: pa.Array, limit: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Row number and texts of runs of about ``limit`` characters."""
    first, held, chars = 0, [], 0
    for text in texts:
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= limit:
            yield first, held
            first, held, chars = first + len(held), [], 0
    if held:
        yield first, held


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every whole text, as the tokenizer itself gives them.

    ``docs`` has ``doc_id`` and ``text``; ``definition`` is the text of a byte-level BPE tokenizer in
    the JSON format of the ``tokenizers`` library. Strings of special tokens in a text become those
    tokens; none is added. Returns ``doc_id`` (as it came) and ``ids`` (array<int>), one row per input
    row; null and empty texts have no ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for first, texts in slices(batch["text"]):
                ids = tokenizer.encode(texts)
                ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """The text of each row's ``ids``, as an added column ``text``; null ids give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            lists = batch["ids"]
            texts = [tokenizer.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else "" for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    return encoded.mapInArrow(decode, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, text string")


def digest_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Digests of every text's tokens, and of the text decoded from them.

    Encodes as ``encode_documents`` does and decodes in the same task, so no tokens leave it. Returns ``doc_id`` (as
    it came), ``n_tokens``, ``ids_sha256`` (of the ids, joined by commas) and ``decoded_sha256``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for first, texts in slices(batch["text"]):
                ids = [np.frombuffer(x, dtype=np.int32) for x in tokenizer.encode(texts)]
                named = [sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in ids]
                decoded = [sha256(tokenizer.decode(x).encode()).hexdigest() for x in ids]
                columns = [batch["doc_id"].slice(first, len(texts)), pa.array([len(x) for x in ids], pa.int64()), pa.array(named), pa.array(decoded)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the text decoded from them.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return digest_documents(read_table(spark, tables_dir, "documents"), definition)
