"""Spelling variants against a comparison of all words. All texts are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from hourwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(rows: list[tuple]) -> dict[str, tuple]:
    counts: Counter = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if draw % 97 == 0:
                run = run[:draw % len(run)] + run[draw % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(30)
    stems = ["".join(rng.choices("abé", k=rng.randrange(4, 8))) for _ in range(60)]
    stems += ["aaaaa", "aaaaaa", "aaaaaaa", "baaaaa", "aaaaab", "Éaaaa", "éaaaa"]
    weights = [rng.random() ** 6 + 0.01 for _ in stems]
    rows = [(i, " ".join(w.upper() if w.isascii() and rng.random() < 0.2 else w for w in rng.choices(stems, weights, k=rng.randrange(80))))
            for i in range(300)]
    rows += [(None, "aaaaa-aaaaa_ÀÿÀÿÀ"), (1000, None), (1001, ""), (1002, "long " * 20_000), (1003, "x" * 30_000 + " aaaaaĀaaaaa")]
    rows += rows[:5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int")  # a column name that clashes
    out = spelling.spelling_variants(docs)
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = {r.word: tuple(r)[1:] for r in out.collect()}
    want = plain_variants(rows)
    assert got == want
    assert any(root not in (word, form) for word, (form, root, *_) in want.items())  # some forms have forms
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_forms_are_followed_to_the_end(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(37)] + [("x", "w0")], "word string, form string")
    assert {r.root for r in spelling.final_forms(chain).collect()} == {"w37"}
