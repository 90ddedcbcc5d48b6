"""The corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from hourwise.session import work_dir
from tests.llm.rows import prose


def test_every_stage_takes_effect(spark):
    rng = random.Random(13)
    item, passage = prose(rng, 60), "\n".join(" ".join(prose(rng, 10)) for _ in range(8))
    clean = {i: " ".join(prose(rng, 100)) for i in range(40)}
    near = clean[0].split()
    near[33] = near[66] = "new"  # leaves no run of 50 words, which the line stage would cut
    rows = {**clean, 50: "too short", 51: " ".join(near), 52: "intro " + " ".join(item), 60: "first holder\n" + passage,
            61: " ".join(prose(rng, 50)) + "\n" + passage, 62: None}
    folder = work_dir(spark, "pipeline-test")
    (spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in rows.items()],
                           "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        left.append({r.doc_id: r for r in docs.collect()})
    assert set(rows) - set(left[0]) == {50, 62}
    assert set(left[1]) == set(left[0])
    assert passage in left[1][60].text and passage not in left[1][61].text
    assert left[1][61].n_chars == len(left[1][61].text)
    assert set(left[1]) - set(left[2]) == {51}
    assert set(left[2]) - set(left[3]) == {52}
    mixed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mixed.collect()} <= set(left[3])
    assert mixed.where("taken <= 0").count() == 0
