"""Repeated line runs. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from hourwise.llm import line_dedup
from tests.llm.rows import prose


def lines(rng: random.Random, n: int, width: int = 9) -> list[str]:
    return [" ".join(prose(rng, rng.randrange(1, width))) for _ in range(n)]


def test_every_long_shared_run_shares_a_fingerprint():
    rng = np.random.default_rng(1)
    for _ in range(300):
        shared, prints = rng.integers(-2**31, 2**31, 50), []
        for _ in range(2):
            before, after = rng.integers(0, 200, 2)
            h = np.concatenate([rng.integers(-2**31, 2**31, before), shared, rng.integers(-2**31, 2**31, after)])
            prints.append(set(line_dedup.stretches(h.astype(np.int32))[0].tolist()))
        assert prints[0] & prints[1]


def test_words_are_hashed_by_their_letters():
    text = "\n\n na  caf\u00e9\tna \u4f60\u597d\u00a0x\r\nna\x00 " + "long " * 40_000
    hashes, found = line_dedup.word_hashes(text), re.findall(r"[^\x20\x09-\x0D]+", text)
    assert len(hashes) == len(found) and len(set(zip(hashes.tolist(), found))) == len(set(found)) == len(set(hashes.tolist()))
    assert not len(line_dedup.word_hashes(None)) and not len(line_dedup.word_hashes(" \n"))


def test_passages_within_lines_are_deleted(spark):
    rng = random.Random(8)
    passage, own = prose(rng, 55), [prose(rng, 30) for _ in range(6)]
    broken = " ".join(passage[:20]) + "\n" + " ".join(passage[20:])
    texts = {1: " ".join(own[0] + passage + own[1]), 2: " ".join(own[2] + passage + own[3]),
             3: " ".join(own[4]) + " " + broken + "\n" + " ".join(own[5]), 4: " ".join(["and"] * 300), 5: " ".join(["and"] * 200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert out[1] == texts[1]
    assert out[2] == " ".join(own[2] + own[3])
    assert out[3] == " ".join(own[4]) + "\n" + " ".join(own[5])
    assert 0 < len(out[4].split()) < 50 and len(out[5].split()) < 50


def test_later_runs_are_deleted_whole(spark):
    rng = random.Random(2)
    shared, short = lines(rng, 20), [" ".join(prose(rng, 20))]
    own = [lines(rng, 6) for _ in range(4)]
    texts = {1: own[0] + shared + short, 2: own[1] + [""] + shared, 3: shared[:19] + own[2], 4: own[3] + short}
    rows = [(i, "\n".join(t), "x", 0) for i, t in texts.items()] + [(5, None, "x", 0), (6, "", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_removed int")
    out = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert out[1].text == "\n".join(texts[1]) and out[1].n_removed == 0
    assert out[2].text == "\n".join(own[1] + [""]) and out[2].n_removed == 20
    assert out[3].text == "\n".join(own[2]) and out[3].n_removed == 19
    assert out[4].text == "\n".join(texts[4])  # 20 shared words are too few
    assert out[5].text is None and out[6].text == ""


def test_repeats_within_a_document_and_repeated_rows(spark):
    rng = random.Random(4)
    passage, end = lines(rng, 20), lines(rng, 3)
    text = "\n".join(passage + end + passage)
    docs = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")
    out = [r.text for r in line_dedup.without_repeated_lines(docs).collect()]
    assert sorted(t or "" for t in out) == ["", *["\n".join(passage + end)] * 2]


def test_passages_are_found_behind_common_phrases(spark):
    rng = random.Random(13)
    rows, want = [], {}
    for i in range(0, 120, 3):
        passage, own = prose(rng, 60), [prose(rng, 30) for _ in range(5)]
        at = rng.randrange(0, 40)
        texts = [own[0] + passage[at:at + 20] + own[1], own[2] + passage, passage + own[3]]
        rows += [(i + k, " ".join(t)) for k, t in enumerate(texts)]
        want |= {i: rows[-3][1], i + 1: rows[-2][1], i + 2: " ".join(own[3])}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == want


def test_equals_a_comparison_of_all_runs(spark):
    rng = random.Random(21)
    phrases, rows = [prose(rng, rng.choice([12, 40, 52, 90, 200])) for _ in range(12)] + [["la"] * 70, ["na", "nu"] * 45], []
    for i in range(150):
        parts = [rng.choice(phrases) if rng.random() < 0.6 else prose(rng, rng.randrange(30)) for _ in range(rng.randrange(6))]
        parts = [p[rng.randrange(5):] if rng.random() < 0.3 else p for p in parts]
        rows.append((i, " ".join(sum(parts, []))))
    seen, want = set(), {}
    for i, text in rows:
        w, gone = text.split(), set()
        for at in range(len(w) - 49):
            run = tuple(w[at:at + 50])
            gone |= set(range(at, at + 50)) if run in seen else set()
            seen.add(run)
        want[i] = [word for k, word in enumerate(w) if k not in gone]
    out = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split() for r in out} == want


def test_short_phrases_side_by_side_stay(spark):
    rng = random.Random(14)
    phrases = [prose(rng, 15) for _ in range(4)]
    texts = [prose(rng, 40) + p + prose(rng, 40) for p in phrases] + [prose(rng, 20) + sum(phrases, []) + prose(rng, 20)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r.n_removed for r in line_dedup.without_repeated_lines(docs).collect()] == [0] * 5


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
