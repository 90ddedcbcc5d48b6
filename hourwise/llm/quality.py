"""Quality rules: repetition within a document, and lines that many documents of a host share.

Line frequency is counted across documents: every line is normalised and hashed together with
its host, the distinct documents per hash are counted, and lines above the limit are taken off.
A document of which too little remains is rejected. Copies of one document count as one, both for
a line and for the host: a document is identified by all its words, without regard to case and gaps.
Documents that share most of their lines but not all words are different ones.

Nulls and empty texts have no words and fail. A null source is a host of its own. Equal rows get
equal verdicts. Only ``doc_id``, ``text`` and ``source`` are read, so other columns cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.text import GAP_CHARS, let, row_key, shingles, stored, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5


def repeated_words(hashes: Column) -> Column:
    """Words that lie in five-word windows found at least twice in the text, the first one included."""
    def covered(h: Column) -> Column:
        at = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(at, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"])
                                           | (x["h"] == F.get(s, i + 1)["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda p: F.aggregate(
            F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda total, x: total + x))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, its identity among copies, and its lines as (hash with host, words)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    squeezed = F.translate(text, GAP_CHARS, "")
    full_lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, GAP_CHARS, "")) > 0)
    rows = (docs.select("doc_id", "text", "source", row_key("doc_id", "source", "text").alias("row"),
                        words(F.col("text")).alias("w"), full_lines.alias("l"))
            .withColumn("h", F.when(F.size("w") >= WINDOW, shingles(F.col("w"), WINDOW))
                        .otherwise(F.array().cast("array<bigint>"))))
    host = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    lines = F.transform("l", lambda x: F.struct(
        F.xxhash64(host, F.lower(F.array_join(words(x), " "))).alias("line"), F.size(words(x)).alias("words")))
    return rows.select(
        "doc_id", "row", host.alias("host"),
        F.size("w").cast("long").alias("n_words"),
        F.length(squeezed).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("h")).cast("long").alias("n_repeat_words"),
        F.xxhash64(F.lower(F.array_join("w", " "))).alias("identity"), lines.alias("lines"))


def quality_rules(docs: DataFrame, max_share: float = 0.05, min_documents: int = 20,
                  min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and the verdict ``kept``.

    A line is boilerplate if more than ``max_share`` of a host's different documents, and more than
    ``min_documents`` of them, hold it. A document is rejected if it has fewer than ``min_words``
    words, if more than ``max_repeat_percent`` of them repeat, or if fewer than ``min_words``
    remain without boilerplate.
    """
    base = stored(measured(docs), "quality")
    lines = (base.dropDuplicates(["row"]).select("host", "row", "identity", F.explode("lines").alias("l"))
             .select("host", "row", "identity", "l.line", "l.words"))
    limits = base.select("host", "identity").distinct().groupBy("host").agg(F.greatest(F.count("*") * max_share, F.lit(min_documents)).alias("limit"))
    seen = (lines.select("host", "line", "identity").distinct()
            .groupBy("host", "line").agg(F.count("*").alias("documents")))
    frequent = seen.join(limits, "host").where("documents > limit").select("line")
    lost = lines.join(frequent, "line").groupBy("row").agg(F.sum("words").alias("lost"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (base.drop("lines").join(lost, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (left >= min_words)).alias("kept"), "row"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass :func:`quality_rules`, with all their columns."""
    rejected = quality_rules(docs).where(~F.col("kept")).select(F.col("row").alias("rejected")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key("doc_id", "source", "text").alias("key"))
    return rows.join(rejected, rows["key"] == rejected["rejected"], "left_anti").select("doc.*")
