"""Language model scores, token counts and toxicity grades. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from hourwise.llm import language_model, token_counts, toxicity
from tests.llm.rows import prose


def plain_score(texts: list[str | None], i: int) -> float | None:
    own = (texts[i] or "").split()
    if len(own) < 2:
        return None
    others = [(t or "").split() for j, t in enumerate(texts) if j != i]
    words = Counter(w for t in others for w in t)
    pairs = Counter(p for t in others for p in zip(t, t[1:]))
    total = max(1, sum(words.values()))
    known = lambda w: words[w] or 0.5
    return sum(math.log(pairs[a, b] / known(a) if pairs[a, b] else 0.4 * known(b) / total) for a, b in zip(own, own[1:])) / (len(own) - 1)


def test_language_model_equals_plain_counts(spark):
    rng = random.Random(10)
    texts = [" ".join(prose(rng, rng.randrange(2, 60), 12)) for _ in range(30)]
    texts += [None, "", "single", "never seen pair", texts[0]]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    for block_words in (language_model.BLOCK_WORDS, 100):  # one block, and many
        out = language_model.score_documents(docs, block_words).orderBy("doc_id").collect()
        assert len(out) == len(texts)
        for i, r in enumerate(out):
            assert r.n_words == len((texts[i] or "").split())
            assert r.mean_log_score == pytest.approx(plain_score(texts, i))
    assert language_model.score_documents(docs.limit(0)).count() == 0


def test_language_model_keeps_repeated_rows_and_null_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b d"), (None, None), (2 ** 60 + 1, "b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = language_model.score_documents(docs, 2).collect()
    got = sorted(((r.doc_id or 0, r.n_words, r.mean_log_score) for r in out), key=lambda r: r[:2])
    assert [r[:2] for r in got] == [(0, 0), (0, 3), (1, 3), (1, 3), (2 ** 60 + 1, 2)]
    texts = [None, "a b d", "a b c", "a b c", "b c"]
    assert [r[2] for r in got] == [pytest.approx(plain_score(texts, i)) for i in range(5)]


def plain_tokens(word: str, pieces: dict[str, float], fallback: float) -> int:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        n = len(word[end - 1].encode())
        options = [] if word[end - 1] in pieces else [(best[end - 1][0] + n * fallback, best[end - 1][1] + n)]
        options += [(best[s][0] + pieces[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in pieces]
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_token_counts_equal_a_search_per_word(spark):
    rng = random.Random(11)
    pieces = {"".join(rng.choice("▁abcé") for _ in range(rng.randrange(1, 5))): -20 * rng.random() for _ in range(120)}
    words = ["".join(rng.choice("abcéz") for _ in range(rng.randrange(1, 12))) for _ in range(400)]
    counter = token_counts.TrieCounter(pieces)
    want = {w: plain_tokens("▁" + w, pieces, counter.fallback) for w in words}
    assert counter.counts(words) == want
    rows = [(1, " ".join(words), 0), (2, None, 0), (None, "", 0), (3, words[0] + "\n\t" + words[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(docs, pieces).collect()}
    assert got == {1: (400, sum(want[w] for w in words)), 2: (0, 0), None: (0, 0), 3: (2, 2 * want[words[0]])}


def test_held_out_toxic_documents_are_graded(spark):
    rng = random.Random(12)
    bad = [f"nasty{c}" for c in "abcdefgh"]  # stand-ins for insults
    rows = []
    for i in range(600):
        words = [f"plain{c}" for c in rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(20, 60))]
        for _ in range(rng.randrange(1, 8) if i % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        rows.append((i, " ".join(words), i % 2))
    rows += [(None, None, 0), (601, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    grades = {r.doc_id: r for r in toxicity.grade_toxicity(docs, model).collect()}
    assert len(grades) == len(rows)
    held_out = range(400, 600)
    assert sum(grades[i].toxic == (i % 5 == 0) for i in held_out) >= 0.97 * len(held_out)
    count = {i: sum(w in bad for w in rows[i][1].split()) for i in held_out if i % 5 == 0}
    mean = lambda chosen: np.mean([grades[i].expected_severity for i in count if chosen(count[i])])
    assert mean(lambda n: n >= 5) > mean(lambda n: n <= 2)
    assert not grades[None].toxic and not grades[601].toxic


def test_no_toxicity_model_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = toxicity.fit_severity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert model is None
    assert toxicity.grade_toxicity(docs, model).first().expected_severity == 0
