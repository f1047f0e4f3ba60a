"""Alignment of two tokenizers on the same texts: which tokens of one stand where tokens of the other do.

Byte offsets where tokens of both end cut a text into groups. A very long text is cut into byte ranges that
separate tasks tokenize. What a range knows is a fragment: tokens up to the first common end (they may
continue a group of the range before), closed groups, and tokens after the last common end. Joining
neighbouring fragments is associative, so Spark joins them in a tree.
"""

from __future__ import annotations

import json
import os
import pickle
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipyard.functions.joins import broadcast_if_small
from clipyard.llm.blocks import map_blocks
from clipyard.llm.bpe import WORD_PATTERN, byte_characters, slices
from clipyard.llm.components import cut_lineage
from clipyard.session import checkpoint_dir
from clipyard.tables import read_table

#: Bytes of text in one range; longer texts are cut.
RANGE_BYTES = 1 << 16
#: A text isn't cut where both tokenizers need more bytes than this around the cut.
CONTEXT_BYTES = 1 << 12
#: Neighbouring fragments joined by one task at a time.
FAN = 16
#: Bytes of short texts that are aligned together.
CHUNK_BYTES = 1 << 20
#: Pairs of tokens within one group that are listed one by one; larger groups are counted by distinct tokens.
LISTED = 4096
#: Distinct pairs of tokens that are sent to all tasks (about 50 MB); more are joined by a shuffle.
SENT_PAIRS = 1_000_000

#: No token of either tokenizer reaches over the start of a blank between a visible character and a letter.
CUT = regex.compile(r"(?<=\S) (?=\p{L})")

_DOCUMENT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a array<int>, b array<int>, n array<bigint>"
)
_RANGE = "text_no long, doc_id long, part int, low long, high long, piece string"
_FRAGMENT = "text_no long, doc_id long, part int, fragment binary"


NO_IDS = np.zeros(0, dtype=np.int64)


class Tokens(NamedTuple):
    """Token ids and the byte offsets at which they end."""

    ids: np.ndarray
    ends: np.ndarray

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end after ``low`` and not after ``high``."""
        a, b = np.searchsorted(self.ends, (low, high), side="right")
        return Tokens(self.ids[a:b], self.ends[a:b])


class Aligned(NamedTuple):
    """Closed groups: tokens of both, groups and links; the groups as text; distinct linked pairs and how often they are linked."""

    counts: np.ndarray
    groups: str
    pairs: np.ndarray
    times: np.ndarray


class Fragment(NamedTuple):
    """A byte range without its borders' groups; an open one has no common end, and all its tokens in ``head``."""

    open: bool
    head: tuple[np.ndarray, np.ndarray]
    closed: Aligned
    tail: tuple[np.ndarray, np.ndarray]


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B) that puts a blank before each text."""

    def __init__(self, definition: str, model: bytes) -> None:
        spec, to_byte = json.loads(definition)["model"], byte_characters()
        ranks = {bytes(to_byte[c] for c in piece): i for piece, i in spec["vocab"].items()}
        merged = [spec["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level tokenizer don't follow its merges")
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for piece, i in ranks.items():
            self.size_a[i] = len(piece)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.size_b = np.array([len(p) for p in self.bytes_b])
        self.base = len(pieces)
        most = max(len(self.size_a), self.base)
        #: the text of an id before another of its side, before the other side, and before the next group
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
        self.most = most

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens, np.ndarray, np.ndarray]:
        """Tokens of all texts (each begins with a blank) as one stream, where each text ends in it, and which texts B gives back.

        Those that it doesn't give back have no tokens.
        """
        a, b, size = [], [], np.zeros(len(texts), dtype=np.int64)
        for i, (text, found) in enumerate(zip(texts, self.b.encode([t[1:] for t in texts], num_threads=1), strict=True)):
            data = text.encode("utf-8", "replace")
            if found and b"".join(map(self.bytes_b.__getitem__, found)) == data:
                a.append(self.a.encode_ordinary(text))
                b.append(found)
                size[i] = len(data)
        ids = [np.fromiter((t for x in side for t in x), dtype=np.int64, count=sum(map(len, side))) for side in (a, b)]
        streams = [Tokens(x, np.cumsum(lengths[x])) for x, lengths in zip(ids, (self.size_a, self.size_b), strict=True)]
        return *streams, np.cumsum(size), size > 0

    def align(self, a: Tokens, b: Tokens, ends: np.ndarray) -> list[Aligned]:
        """The groups of each text; ``ends`` says where the texts end, and both tokenizers' tokens end there."""
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
        n_a, n_b = np.bincount(group_a, minlength=len(common)), np.bincount(group_b, minlength=len(common))
        upto_a, upto_b = np.cumsum(n_a), np.cumsum(n_b)
        text = np.searchsorted(ends, common)
        links = n_a * n_b
        # every A token of an ordinary group with each B token of the group
        listed = np.flatnonzero((links <= LISTED)[group_a])
        times = n_b[group_a[listed]]
        left = np.repeat(listed, times)
        right = np.arange(len(left)) + np.repeat((upto_b - n_b)[group_a[listed]] - np.cumsum(times) + times, times)
        space = len(self.size_a) * self.base
        keys = text[group_a[left]] * space + a.ids[left] * self.base + b.ids[right]
        keys, times = np.unique(keys, return_counts=True)
        for g in np.flatnonzero(links > LISTED):
            (x, nx), (y, ny) = (np.unique(s.ids[u[g] - n[g] : u[g]], return_counts=True) for s, u, n in ((a, upto_a, n_a), (b, upto_b, n_b)))
            keys = np.concatenate((keys, text[g] * space + (x[:, None] * self.base + y).ravel()))
            times = np.concatenate((times, (nx[:, None] * ny).ravel()))
        if (links > LISTED).any():
            keys, times = add_up(keys, times)
        # tokens in the order of the groups' text: a group's A tokens, then its B tokens
        names = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
        last_a, last_b = np.zeros(len(a.ids), dtype=np.int64), np.zeros(len(b.ids), dtype=np.int64)
        last_a[upto_a - 1], last_b[upto_b - 1] = 1, 2
        names[np.arange(len(a.ids)) + (upto_b - n_b)[group_a]] = a.ids + last_a * self.most
        names[np.arange(len(b.ids)) + upto_a[group_b]] = b.ids + last_b * self.most
        totals = [np.concatenate(([0], np.cumsum(x)))[np.searchsorted(text, np.arange(len(ends) + 1))] for x in (n_a, n_b, np.ones_like(n_a), links)]
        place, pair = totals[0] + totals[1], np.searchsorted(keys, np.arange(len(ends) + 1) * space)
        counts = np.diff(totals, axis=1).T
        out = []
        for i in range(len(ends)):
            groups = "".join(map(self.names.__getitem__, names[place[i] : place[i + 1]].tolist()))
            out.append(Aligned(counts[i], groups, keys[pair[i] : pair[i + 1]] - i * space, times[pair[i] : pair[i + 1]]))
        return out

    def group(self, a: np.ndarray, b: np.ndarray) -> Aligned:
        """One closed group of these ids; without ids, no group."""
        if not len(a) and not len(b):
            return Aligned(np.zeros(4, dtype=np.int64), "", NO_IDS, NO_IDS)
        end = len(a) + len(b)
        ends = [np.append(np.arange(1 + offset, len(x) + offset), end) for x, offset in ((a, 0), (b, len(a)))]
        return self.align(Tokens(a, ends[0]), Tokens(b, ends[1]), np.array([end]))[0]

    def fragment(self, a: Tokens, b: Tokens) -> Fragment:
        """What a byte range knows from the tokens that end in it."""
        common = np.intersect1d(a.ends, b.ends, assume_unique=True)
        nothing = self.group(NO_IDS, NO_IDS)
        if not len(common):
            return Fragment(True, (a.ids, b.ids), nothing, (NO_IDS, NO_IDS))
        first, last = common[0], common[-1]
        inner = [Tokens(s.ids, s.ends - first) for s in (a.between(first, last), b.between(first, last))]
        closed = self.align(*inner, np.array([last - first]))[0] if last > first else nothing
        return Fragment(False, tuple(s.between(-1, first).ids for s in (a, b)), closed, tuple(s.ids[s.ends > last] for s in (a, b)))

    def join(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        both = lambda u, v: tuple(np.concatenate(pair) for pair in zip(u, v, strict=True))
        if x.open:
            return y._replace(head=both(x.head, y.head))
        if y.open:
            return x._replace(tail=both(x.tail, y.head))
        return Fragment(False, x.head, together(x.closed, self.group(*both(x.tail, y.head)), y.closed), y.tail)

    def finish(self, whole: Fragment) -> Aligned:
        """The groups of a whole text, which begins and ends with a group."""
        return together(self.group(*whole.head), whole.closed)


def add_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their times."""
    distinct, back = np.unique(keys, return_inverse=True)
    total = np.zeros(len(distinct), dtype=np.int64)
    np.add.at(total, back, times)
    return distinct, total


def together(*parts: Aligned) -> Aligned:
    """Neighbouring closed groups as one."""
    pairs, times = add_up(np.concatenate([p.pairs for p in parts]), np.concatenate([p.times for p in parts]))
    return Aligned(sum(p.counts for p in parts), "".join(p.groups for p in parts), pairs, times)


@lru_cache(maxsize=2)
def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def _documents(ids: pa.Array, found: list[Aligned], base: int) -> pa.RecordBatch:
    """Rows of aligned documents; ``groups`` becomes a digest."""
    counts = np.array([x.counts for x in found], dtype=np.int64).reshape(-1, 4)
    digests = [sha256(x.groups[:-1].encode()).hexdigest() if x.groups else "" for x in found]
    ends = pa.array(np.cumsum([0] + [len(x.pairs) for x in found]), pa.int32())
    pairs, times = (np.concatenate([np.zeros(0, dtype=np.int64), *(x[i] for x in found)]) for i in (2, 3))
    lists = [pa.ListArray.from_arrays(ends, pa.array(v, t)) for v, t in ((pairs // base, pa.int32()), (pairs % base, pa.int32()), (times, pa.int64()))]
    columns = [ids, *(pa.array(c) for c in counts.T), pa.array(digests, pa.string()), *lists]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b", "n"])


def _ranges(text: str, size: int) -> Iterator[tuple[int, int, str]]:
    """Byte ranges of a long text that begins with a blank: where each begins and ends in the piece that decides its tokens, and the piece."""
    data = text.encode("utf-8", "replace")
    starts = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
    cuts = np.concatenate(([0], starts[[m.start() for m in CUT.finditer(text)]], [len(data)])).astype(np.int64)
    borders = np.arange(size, len(data), size)
    before = cuts[np.searchsorted(cuts, borders, side="right") - 1]
    after = cuts[np.searchsorted(cuts, borders)]
    near = after - before <= CONTEXT_BYTES
    low, high = np.append(0, borders[near]), np.append(borders[near], len(data))
    for a, b, first, last in zip(low, high, np.append(0, before[near]), np.append(after[near], len(data)), strict=True):
        yield int(a - first), int(b - first), data[first:last].decode()


def _short_documents(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Aligned documents of one byte range each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*tokenizers.value)
        for batch in batches:
            for first, texts in slices(batch["text"], CHUNK_BYTES):
                a, b, ends, _ = pair.encode([" " + t for t in texts])
                yield _documents(batch["doc_id"].slice(first, len(texts)), pair.align(a, b, ends), pair.base)

    return docs.mapInArrow(run, _DOCUMENT)


def _long_documents(docs: DataFrame, tokenizers: Broadcast, longest: int) -> DataFrame:
    """Aligned documents of several byte ranges, each document read by many tasks."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, doc, text in zip(batch["text_no"], batch["doc_id"], batch["text"], strict=True):
                low, high, pieces = zip(*_ranges(" " + text.as_py(), RANGE_BYTES), strict=True)
                n = len(pieces)
                columns = [pa.array([number.as_py()] * n), pa.array([doc.as_py()] * n, pa.int64()), pa.array(np.arange(n, dtype=np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(low), pa.array(high), pa.array(pieces)], ["text_no", "doc_id", "part", "low", "high", "piece"])

    def row(like: pa.RecordBatch | pa.Table, i: int, part: int, fragment: Fragment | None) -> pa.RecordBatch:
        values = [like["text_no"][i].as_py()], [like["doc_id"][i].as_py()], [part], [pickle.dumps(fragment)]
        kinds = pa.int64(), pa.int64(), pa.int32(), pa.binary()
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], ["text_no", "doc_id", "part", "fragment"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*tokenizers.value)
        for batch in batches:
            for i in range(len(batch)):
                low, high = batch["low"][i].as_py(), batch["high"][i].as_py()
                a, b, _, given_back = pair.encode([batch["piece"][i].as_py()])
                yield row(batch, i, batch["part"][i].as_py(), pair.fragment(a.between(low, high), b.between(low, high)) if given_back[0] else None)

    def join(table: pa.Table) -> pa.RecordBatch:
        pair = _tokenizers(*tokenizers.value)
        order = np.argsort(table["part"].to_numpy())
        fragments = [pickle.loads(table["fragment"][int(i)].as_py()) for i in order]
        whole = None if any(f is None for f in fragments) else reduce(pair.join, fragments)
        return row(table, 0, int(table["part"][int(order[0])].as_py()) // FAN, whole)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(*tokenizers.value)
        for batch in batches:
            wholes = [pickle.loads(x.as_py()) for x in batch["fragment"]]
            yield _documents(batch["doc_id"], [pair.group(NO_IDS, NO_IDS) if w is None else pair.finish(w) for w in wholes], pair.base)

    ranges = docs.withColumn("text_no", F.monotonically_increasing_id()).mapInArrow(cut, _RANGE)
    fragments = ranges.repartition("text_no", "part").mapInArrow(read, _FRAGMENT)
    parts = longest // RANGE_BYTES + 1
    while parts > 1:
        fragments = map_blocks(fragments.withColumn("block", F.xxhash64("text_no", F.expr(f"part div {FAN}"))), join, _FRAGMENT)
        parts = -(-parts // FAN)
    return fragments.mapInArrow(finish, _DOCUMENT)


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers cover the same texts, and how usual each pair of them is in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``definition`` is the text of a byte-level BPE
    tokenizer (A) in the JSON format of the ``tokenizers`` library, ``model`` a sentencepiece model (B). Both read a
    blank and the text; strings of special tokens are ordinary text. Byte offsets where tokens of both end cut the
    text into groups, and every A token of a group is linked with each of its B tokens.

    Returns one row per input row: ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links, ``n_best``
    (links whose pair no other pair of the same A token exceeds in documents that have it), ``count_sum`` (the
    documents that have the pair, summed over links) and ``groups_sha256``. Null and empty texts, and those that B
    changes (for example by composing characters), have no tokens: their numbers are 0 and their digest is empty.
    Rows that repeat a document count each.
    """
    tokenizers = docs.sparkSession.sparkContext.broadcast((definition, model))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    longest = docs.agg(F.max(F.octet_length("text"))).first()[0] or 0
    aligned = _short_documents(docs.filter(F.octet_length("text") < RANGE_BYTES), tokenizers)
    if longest >= RANGE_BYTES:
        aligned = aligned.union(_long_documents(docs.filter(F.octet_length("text") >= RANGE_BYTES), tokenizers, longest + 1))
    # written down once: pairs are counted over all documents, then looked up
    folder = f"{checkpoint_dir(docs.sparkSession)}/token-alignment-{uuid.uuid4().hex}"
    aligned.withColumn("text_no", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)
    links = aligned.select("text_no", F.explode(F.arrays_zip("a", "b", "n")).alias("link")).select("text_no", "link.*")
    links = links.select("text_no", F.expr("shiftleft(cast(a as bigint), 32) | b").alias("pair"), "n")
    counts = cut_lineage(links.groupBy("pair").agg(F.count("*").alias("documents")))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    counts = counts.withColumn("a", F.shiftright("pair", 32)).join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    found = links.join(broadcast_if_small(counts, SENT_PAIRS), "pair").groupBy("text_no")
    found = found.agg(F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(found, "text_no", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *numbers, "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How do a byte-level and a sentencepiece vocabulary cut each document, compared with the whole corpus?

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return align_tokens(read_table(spark, tables_dir, "documents"), a.read(), b.read())
