"""Near copies against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

from hourwise.llm import near_copies
from tests.llm.rows import changed, jaccard, prose, shingled

SCHEMA = "doc_id long, text string, row string, label int"


def test_classes_equal_all_pairs(spark):
    rng = random.Random(3)
    texts: list[str | None] = []
    for group in range(12):
        base = prose(rng, 120)
        texts += [" ".join(changed(rng, base, rng.randrange(0, 5))) for _ in range(8)]
    base = prose(rng, 200)
    texts += [" ".join(changed(rng, base, 1)) for _ in range(60)]  # one large group, split into blocks
    texts += [None, "", "one two", "one  two\n", " ".join(prose(rng, 30_000))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in near_copies.near_copies(docs, small=8, block=16).collect()}

    sets = [frozenset(shingled(t)) for t in texts]
    root = list(range(len(texts)))
    links: list[set] = [set() for _ in texts]
    for a, b in combinations(range(len(texts)), 2):
        if jaccard(sets[a], sets[b]) >= 0.8:
            if sets[a] != sets[b]:
                links[a].add(sets[b])
                links[b].add(sets[a])
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    assert len(got) == len(texts)
    assert [got[i].class_id for i in range(len(texts))] == root
    found, all_links = sum(r.n_links for r in got.values()), sum(map(len, links))
    assert all(got[i].n_links <= len(links[i]) for i in got)
    assert found >= 0.98 * all_links
    assert [got[i].n_copies for i in (len(texts) - 5, len(texts) - 3, len(texts) - 2)] == [0, 1, 1]


def test_one_document_of_every_class_stays(spark):
    text = " ".join(prose(random.Random(5), 80))
    rows = [(7, text, "x", 1), (3, text, "x", 2), (3, text, "x", 2), (None, text, None, None), (8, None, "x", 1), (9, "", "x", 1), (None, "alone here", "x", 1)]
    kept = near_copies.one_per_class(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "row", "label"]
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 8, 9]


def test_empty_table(spark):
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
