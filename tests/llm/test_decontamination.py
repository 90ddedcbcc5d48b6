"""Benchmark passages against a search through all windows. All texts are made up."""

from __future__ import annotations

import math
import random

import pytest

from hourwise.llm import decontamination
from tests.llm.rows import changed, jaccard, prose, shingled


def test_passages_equal_all_windows(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (12, 40, 40, 75)]
    docs = [prose(rng, 150) for _ in range(30)]
    for i in range(24):
        item = items[i % 4]
        at = rng.randrange(0, 60)
        docs[i][at:at + len(item)] = changed(rng, item, i // 8)
    docs.append(changed(rng, items[3], 0)[:60])  # shorter than the item
    texts = [" ".join(d) for d in docs] + [None, ""]
    found = decontamination.benchmark_passages(
        spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int"),
        spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (8, None), (9, "too few words")], "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    want = {}
    for i, doc in enumerate(docs):
        for j, item in enumerate(items):
            windows = [doc[k:k + len(item)] for k in range(max(1, len(doc) - len(item) + 1))]
            best = max(jaccard(shingled(" ".join(w)), shingled(" ".join(item))) for w in windows)
            if best >= 0.8:
                want[i, j] = best
    assert got == pytest.approx(want)
    assert len(want) >= 10


def test_repeated_and_similar_items_keep_their_near_copies(spark):
    rng = random.Random(12)
    item, start = prose(rng, 15), prose(rng, 12)
    texts = [item] * 60 + [start + prose(rng, 8) for _ in range(20)] + [prose(rng, 15) for _ in range(120)]
    items = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = [(1, " ".join([*item[:-1], "changed"])), (2, " ".join([*texts[60][:-1], "changed"]))]
    found = decontamination.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.item_id for r in found if r.doc_id == 1} == set(range(60))
    assert [r.similarity for r in found if r.doc_id == 1] == pytest.approx([10 / 12] * 60)
    # 16 shingles: 8 are in 20 items, 7 in this one only, and the last one differs.
    often, once = math.log1p(141 / 20), math.log1p(141)
    want = (8 * often + 7 * once) / (8 * often + 9 * once)
    assert {r.item_id: r.similarity for r in found if r.doc_id == 2} == {60: pytest.approx(want)}


def test_leaked_documents_go_and_others_stay(spark):
    rng = random.Random(7)
    item = " ".join(prose(rng, 30))
    rows = [(1, "so: " + item, "a"), (1, "so: " + item, "a"), (2, " ".join(prose(rng, 50)), None), (None, None, "a"), (3, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, item), (2, item)], "item_id long, text string")
    kept = decontamination.without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3]
    assert decontamination.benchmark_passages(docs, items).count() == 2  # equal rows are one document, equal items are two
    assert decontamination.without_benchmark(docs, items.limit(0)).count() == 5
    assert decontamination.without_benchmark(docs.limit(0), items).count() == 0
