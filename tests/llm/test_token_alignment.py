import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from clipyard.llm import token_alignment
from clipyard.llm.bpe import byte_characters
from clipyard.llm.token_alignment import align_tokens


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_alignment(texts, files):
    """Token by token, with the libraries that define the tokenizers."""
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    to_byte = byte_characters()
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    all_groups = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a, bytes_b = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in ids_a], [piece(i) for i in ids_b]
        groups = []
        if text and b"".join(bytes_a) == whole == b"".join(bytes_b):
            i = j = end_a = end_b = 0
            group = ([], [])
            while i < len(ids_a) or j < len(ids_b):
                if end_a <= end_b:
                    group[0].append(ids_a[i])
                    end_a, i = end_a + len(bytes_a[i]), i + 1
                else:
                    group[1].append(ids_b[j])
                    end_b, j = end_b + len(bytes_b[j]), j + 1
                if end_a == end_b:
                    groups.append(group)
                    group = ([], [])
        all_groups.append(groups)
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in all_groups]
    count = Counter(pair for found in links for pair in found)
    most = {}
    for (x, _), n in count.items():
        most[x] = max(n, most.get(x, 0))
    for groups, found in zip(all_groups, links, strict=True):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best, total = sum(n for p, n in found.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in found.items())
        yield (*(sum(len(g[k]) for g in groups) for k in (0, 1)), len(groups), sum(found.values()), best, total, hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("range_bytes", [1 << 16, 100])
def test_alignment_equals_a_plain_walk(documents, odd_texts, words, files, monkeypatch, range_bytes):
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(token_alignment, "FAN", 3)
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", range_bytes)
    texts = odd_texts + [" ".join(words[i * 9 : i * 9 + i]) for i in range(80)]
    texts += ["ab" * 6000, "!" * 999 + " a", "日本語 " * 90, "é composed", " a　 b \t\n c", "▁ already", "naïve café’s I'll 12345 -- x" * 9]
    found = align_tokens(documents(texts), *files)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r)[1:] for r in sorted(found.collect())] == list(plain_alignment(texts, files))


def test_rows_without_ids_repeats_and_empty_tables(documents, files):
    rows = align_tokens(documents([(None, "one text"), (3, "one text"), (3, "one text"), (4, None)]), *files).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.n_a > 0) for r in rows if r.doc_id is not None) == [(False, 3, True), (False, 3, True), (False, 4, False)]
    assert {r.count_sum / r.n_links for r in rows if r.n_links} == {3.0}
    assert len(rows) == 4 and align_tokens(documents([]), *files).count() == 0
