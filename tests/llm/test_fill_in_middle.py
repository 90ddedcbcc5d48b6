"""Fill-in-the-middle texts against a plain search for lines. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hourwise.llm import fill_in_middle


def plain_cuts(text: str, first: int, second: int) -> tuple[int, int, int]:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    return len(lines), len("".join(lines[:low])), len("".join(lines[low:high]))


def test_cuts_equal_a_plain_search():
    rng = random.Random(20)
    texts = ["".join(rng.choices("a\n\r\x0b\x8aĊéß漢😀 ", k=rng.randrange(60))) for _ in range(3000)]
    texts += ["", "\n", "\n\n\n", "no break", "x" * 100_000 + "\n" + "é" * 100_000, None]
    draws = np.array([[rng.randrange(2 ** 32) for _ in texts] for _ in range(2)])
    want = [plain_cuts(t or "", int(a), int(b)) for t, a, b in zip(texts, *draws)]
    for kind in (pa.string(), pa.large_string()):
        assert list(zip(*(c.tolist() for c in fill_in_middle.cut_lines(pa.array(texts, kind), *draws)))) == want
    part = fill_in_middle.cut_lines(pa.array(texts)[1000:2000], *draws[:, 1000:2000])
    assert list(zip(*(c.tolist() for c in part))) == want[1000:2000]
    assert [len(c) for c in fill_in_middle.cut_lines(pa.array([], pa.string()), *np.zeros((2, 0), int))] == [0, 0, 0]


def test_texts_are_reordered_and_come_back(spark):
    rng = random.Random(21)
    rows = [(i, "".join(rng.choices("ab\né😀<>PSM", k=rng.randrange(1, 80))), "x") for i in range(400)]
    rows += [(1000, None, "x"), (1001, "", "x"), (None, "a\nb", "x"), (1002, "a <S> b\nc\n", "x"), (1003, "long\n" * 50_000, "x")]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")  # a column name that clashes
    moved = fill_in_middle.fill_in_middle(docs)
    out = moved.withColumn("restored", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    assert len(out) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in out:
        text = texts[r.doc_id]
        digest = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        n, before, between = plain_cuts(text, *draws[:2])
        prefix, middle, suffix = text[:before], text[before:before + between], text[before + between:]
        if not text or re.search("<[PSM]>", text):
            want = ("plain", None, None, text)
        elif draws[3] % 100 < 50:
            want = ("spm", before, between, f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", before, between, f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (n, *want)
        assert r.restored == text
    assert {r.form for r in out} == {"plain", "spm", "psm"}


def test_shares_of_forms_and_no_documents(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a\nb\nc' AS text")
    forms = {r.form: r["count"] for r in fill_in_middle.fill_in_middle(docs, 40, 25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 1200) < 100 and abs(forms["spm"] - 200) < 60
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
