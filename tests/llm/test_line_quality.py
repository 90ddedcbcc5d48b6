"""Line labels against a sum over all labellings, and document scores on held-out documents. All texts are made up."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourwise.llm import line_quality
from tests.llm.rows import prose


def test_marginals_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(40)
    counts, moves = np.array([3, 1, 6, 2, 6]), rng.normal(size=(2, 2))
    scores = rng.normal(size=counts.sum()) * 2
    chances, expected = line_quality.Chains(counts).marginals(scores, moves)
    want, want_moves, start = [], np.zeros((2, 2)), 0
    for n in counts:
        good, pairs, total = np.zeros(n), np.zeros((2, 2)), 0.0
        for labels in itertools.product((0, 1), repeat=int(n)):
            steps = list(zip(labels, labels[1:]))
            weight = np.exp(np.dot(labels, scores[start:start + n]) + sum(moves[s] for s in steps))
            total += weight
            good += weight * np.array(labels)
            for s in steps:
                pairs[s] += weight
        want.extend(good / total)
        want_moves += pairs / total
        start += n
    assert chances == pytest.approx(want)
    assert expected == pytest.approx(want_moves)


def test_lines_are_described_by_their_own_text():
    texts = ["The THE the\n\nab12 |# x!", None, "a b c d e f a b c d e", "a b c d e", "é漢😀 é漢😀", "end\n"]
    lines = line_quality.describe_lines(texts)
    assert lines.counts.tolist() == [3, 1, 1, 1, 1, 2]
    assert lines.chars.tolist() == [11, 0, 10, 0, 21, 9, 7, 3, 0]
    capital, digit, stop, sign, twice, again, letter, marked = lines.features[:, :8].T
    assert capital[0] == pytest.approx(4 / 9) and digit[2] == pytest.approx(0.2) and sign[2] == pytest.approx(0.3)
    assert again[4] == pytest.approx(10 / 11) and again[5] == 0  # the next text does not count
    assert twice[6] == pytest.approx(0.5) and twice[5] == 0
    assert letter[5] == 1 and marked[2] == pytest.approx(2 / 3) and not stop.any()
    each = [line_quality.describe_lines([t]).features for t in texts]
    assert np.array_equal(np.concatenate(each), lines.features)


def made_up(rng: random.Random, bad: bool) -> str:
    lines = [" ".join(prose(rng, rng.randrange(5, 20))) + "." for _ in range(rng.randrange(1, 6))]
    for i in range(rng.randrange(1, 4) if bad else 0):
        junk = [" | ".join(prose(rng, 12)), " ".join(prose(rng, 1) * 15), " ".join(prose(rng, 12)).upper() + " $$$"]
        lines.insert(rng.randrange(len(lines) + 1), junk[i % 3])
    return "\n".join(lines)


def test_held_out_documents_are_scored(spark):
    rng = random.Random(41)
    rows = [(i, made_up(rng, i % 4 == 0), 9) for i in range(1200)]
    rows += [(None, None, 9), (5000, "", 9), (5001, "word " * 100_000, 9), (5002, "\n" * 3000, 9), *rows[:4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")  # a column name that clashes
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(1200)] + [(7, None), (None, 1)], "doc_id long, quality int")
    model = line_quality.fit_quality(docs, labels.where(~line_quality.is_held_out(F.col("doc_id"))))
    out = line_quality.score_quality(docs, model).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in out)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in out)
    held = [r for r in out if r.held_out and r.doc_id < 1200]
    assert len(held) > 300
    assert sum(r.predicted == int(r.doc_id % 4 != 0) for r in held) >= 0.97 * len(held)
    assert line_quality.score_quality(docs.limit(0), model).count() == 0


def test_training_rows_are_bounded_and_one_label_gives_no_model(spark):
    docs = spark.createDataFrame([(1, "a b")] * 50 + [(2, "c")] * 50, "doc_id long, text string")
    both = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    assert 0 <= line_quality.fit_quality(docs, both, max_labelled=20).offset <= 1  # one id's rows fill the sample
    model = line_quality.fit_quality(docs, both.where("quality = 1"))
    assert [r.score for r in line_quality.score_quality(docs, model).distinct().collect()] == [1.0, 1.0]
    none = line_quality.fit_quality(docs, both.limit(0))
    assert line_quality.score_quality(docs, none).first().score == 0.5
