"""Quality counts against plain loops, and lines that a host repeats. All texts are made up."""

from __future__ import annotations

import random

from hourwise.llm import quality
from tests.llm.rows import prose

SCHEMA = "doc_id long, text string, source string, kept string"


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in text.replace("\t", " ").replace("\n", " ").split(" ") if w]
    seen: set[str] = set()
    dup = 0
    for line in text.split("\n"):
        if line.strip():
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(repeated)


def test_counts_equal_plain_loops(spark):
    rng = random.Random(8)
    texts = [None, "", "é \t ñ\n\n#*", "a b c d e " * 3, "x\nx\n x\nx", "  word"]
    for _ in range(40):
        texts.append("".join(rng.choice(["a", "b", "cc", "é", "<"]) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(rng.randrange(1, 60))))
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)], SCHEMA)
    out = quality.quality_rules(docs).orderBy("doc_id").collect()
    for r, text in zip(out, texts, strict=True):
        counts = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, text
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])


def test_documents_of_shared_lines_are_rejected(spark):
    rng = random.Random(9)
    banner = "All rights reserved by the made up company of this test"
    rows = [(i, banner.upper() + "\n" + " ".join(prose(rng, 40)), "host", "x") for i in range(60)]
    rows += [(100 + i, f"{banner}\nshort end {i}", "host", "x") for i in range(3)]
    rows += [(200, f"{banner}\nshort end", "other host", "x"), (201, None, None, None), (202, "", "host", "x")]
    rows += [rows[0]]
    kept = quality.good_documents(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "kept"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, *range(1, 60), 200]


def test_copies_of_one_document_do_not_make_its_lines_frequent(spark):
    text = "\n".join(" ".join(prose(random.Random(i), 12)) for i in range(5))
    docs = spark.createDataFrame([(i, text, "host", "x") for i in range(100)], SCHEMA)
    assert quality.good_documents(docs).count() == 100


def test_copies_do_not_raise_the_limit(spark):
    rng = random.Random(10)
    banner, text = " ".join(prose(rng, 12)), " ".join(prose(rng, 40))
    rows = [(i, text, "host", "x") for i in range(900)]
    rows += [(1000 + i, " ".join(prose(rng, 40)) + (f"\n{banner}" if i < 40 else ""), "host", "x") for i in range(97)]
    rows += [(2000 + i, f"{banner}\nshort end {i}", "host", "x") for i in range(3)]
    kept = quality.good_documents(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == [*range(900), *range(1000, 1097)]


def test_pages_of_one_notice_with_few_own_words_are_rejected(spark):
    rng = random.Random(11)
    notice = "\n".join(" ".join(prose(rng, 15)) for _ in range(20))
    rows = [(i, notice + "\n" + " ".join(prose(rng, 6)), "host", "x") for i in range(600)]
    rows += [(1000, notice + "\n" + " ".join(prose(rng, 12)), "host", "x")]
    kept = quality.good_documents(spark.createDataFrame(rows, SCHEMA))
    assert [r.doc_id for r in kept.collect()] == [1000]


def test_empty_table(spark):
    assert quality.quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
