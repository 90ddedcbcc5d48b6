"""Mixing against a plain sharing of the budget. All sources are made up."""

from __future__ import annotations

from collections import defaultdict

import pytest

from hourwise.llm import mixing


def plain_targets(sizes: dict) -> dict:
    """Share out by weight; whoever is above three times its size stops there, and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    left, open_, out = float(sum(sizes.values())), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            return out | share
        for s in above:
            out[s] = 3.0 * sizes[s]
            left -= out[s]
        open_ -= above
    return out


@pytest.mark.parametrize("sizes", [{"hot": 900, "b": 40, "c": 5, "d": 60, None: 10}, {"a": 100}, {"a": 10, "b": 10, "c": 10, "é": 4000, "": 1}])
def test_mix_meets_its_targets(spark, sizes):
    rows = [(i, "w " * (1 + i % 7), s, 0) for s, n in sizes.items() for i in range(n)]
    rows += [(None, None, "hot" if "hot" in sizes else "a", 0), (1, "", None if None in sizes else "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    out = mixing.mix_by_weight(docs).collect()
    assert len(out) == len(rows)
    total, taken = defaultdict(int), defaultdict(int)
    for r in out:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size
        total[r.source] += r.size
        taken[r.source] += r.taken
    want = plain_targets(total)
    for r in out:
        assert r.source_size == total[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 7 for s in total)
    again = mixing.mix_by_weight(docs.repartition(5)).collect()
    key = lambda r: (r.doc_id or -1, r.source or "", r.text or "", r.taken)
    assert sorted(map(key, out)) == sorted(map(key, again))


def test_empty_tables(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_by_weight(spark.createDataFrame([], schema)).count() == 0
    assert [r.taken for r in mixing.mix_by_weight(spark.createDataFrame([(1, None, None)], schema)).collect()] == [0]
