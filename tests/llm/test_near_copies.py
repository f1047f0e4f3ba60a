import random
import re

import numpy as np
import pyarrow as pa

from clipyard.functions.scoring import levenshtein
from clipyard.llm.components import connected_components
from clipyard.llm.jaccard_join import jaccard_components
from clipyard.llm.vector_copies import embedding_groups


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def shingle_set(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = smallest_reachable({x for e in edges for x in e}, edges)
    assert found == {k: v for k, v in want.items()}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_jaccard_groups_match_all_pairs(documents, words, odd_texts):
    rng = random.Random(1)
    texts = list(odd_texts)
    shared = " ".join(words[:60])
    for i in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            base = [rng.choice(words) if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(base) + (" " + shared if i % 5 == 0 else ""))
    sets = {i: shingle_set(t, 4) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    # blocks of eight documents make large groups meet block by block
    for block_rows in (1000, 8):
        found = jaccard_components(documents(texts), width=4, percent=85, block_rows=block_rows).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), want[i]) for i in sets}


def test_jaccard_groups_of_odd_tables(documents, words):
    text = " ".join(words[:30])
    found = jaccard_components(documents([(None, text), (5, text), (5, text), (3, text), (9, None)])).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in found) == [(-1, None), (3, 3), (5, 3), (5, 3), (9, 9)]
    near = documents([(None, text), (5, text), (6, f"{text} more")]).coalesce(1)
    assert {r.doc_id: r.component_id for r in jaccard_components(near).collect()} == {None: None, 5: 5, 6: 5}
    assert jaccard_components(documents([])).count() == 0


def test_vector_groups_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 12))
    rows = [(i, base[i % 40] + rng.normal(scale=0.02 * (i % 3), size=12), i % 2) for i in range(200)]
    x = np.array([v / np.linalg.norm(v) for _, v, _ in rows])
    alike = (x @ x.T >= 0.98) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2) & ~np.eye(200, dtype=bool)
    odd = [(300, None, 0), (301, [0.0] * 12, 0), (302, [float("nan")] * 12, 0), (303, [None, 1.0], 0), (304, base[0].tolist(), None), (305, [1.0, 2.0], 0)]
    table = spark.createDataFrame([(i, v.tolist(), g) for i, v, g in rows] + odd, "vec_id long, embedding array<double>, label int")
    want = smallest_reachable(range(200), [(int(a), int(b)) for a, b in np.argwhere(alike)])
    found = {r.vec_id: r for r in embedding_groups(table).collect()}
    assert len(found) == 206
    for i in range(200):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (alike[i].sum(), want[i], want[i] == i)
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(300, 306))
    assert embedding_groups(table.limit(0)).count() == 0
