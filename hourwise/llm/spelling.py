"""Spelling variants: words that differ from a much more frequent word by one letter.

A word with an end mark can be rotated to start at any letter. If its rotation ends in the letter that differs,
everything before that letter is the same for both words: ``hause`` and ``house`` share ``use|h``, and so does
``huse``, whose whole rotation it is. So all words are rotated, the rotations are sorted by what stands before
their last letter, and neighbours stand side by side. Such a group holds each word once and at most one per
letter of the alphabet, whatever the texts hold. It is scanned for the most frequent neighbour of each
member, without listing pairs.

Words are runs of Latin letters (A to Z, and U+00C0 to U+00FF) over all documents. Null texts have none. A
share of the occurrences loses a letter, drawn by a hash of document and word, as typing does, so that there are
always variants to group. Repeated rows count as often as they occur; null ids act as an empty id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.text import stored

WORD = r"[A-Za-zÀ-ÿ]+"
END = "|"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, slip_every: int = 97) -> DataFrame:
    """``word`` and ``n``, its occurrences, after one in ``slip_every`` pairs of document and word lost a letter."""
    runs = F.regexp_extract_all(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    draw = F.crc32(F.concat("id", F.lit(":"), "run"))
    at = (draw % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return found.select(F.when(draw % slip_every == 0, slipped).otherwise(F.col("run")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """One row per rotation of every marked ``word``, ``whole`` and without its last letter, with its letters as ``key``.

    ``fresh`` is false where the letter left out repeats the one before it. Leaving out either gives the same
    word, which must count once.
    """
    # Places come first, so that no row holds more than one rotation, however long the word is.
    turned = (words.withColumn("place", F.explode(F.sequence(F.lit(1), F.length("word") + 1)))
              .withColumn("whole", F.explode(F.array(F.lit(True), F.lit(False))))
              .where(F.col("whole") | (F.col("place") <= F.length("word"))))
    word, place, whole = F.col("word"), F.col("place"), F.col("whole")
    start = F.when(whole, place).otherwise(place + 1)
    key = F.concat(F.substring(word, start, F.length(word)), F.lit(END), F.substring(word, F.lit(1), place - 1))
    repeats = (place > 1) & (F.substring(word, place - 1, F.lit(1)) == F.substring(word, place, F.lit(1)))
    return turned.select(*words.columns, key.alias("key"), "whole", (whole | ~repeats).alias("fresh"))


def nearest_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near``, and as ``best`` the most frequent of its near words, ties in code-point order."""
    turned = rotations(counts.select("word", "n"))
    group = Window.partitionBy("key")
    ranked = group.orderBy(F.desc("n"), "word")
    everyone = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct("n", "word")
    first, second = F.first(entry).over(everyone), F.nth_value(entry, 2).over(everyone)
    # A group has at most one whole rotation: an inserted letter leads from it to the others, a replaced one from one of these to the next.
    cut = (~F.col("whole")).cast("int")
    cuts, fresh, wholes = (F.sum(c).over(everyone) for c in (cut, cut * F.col("fresh").cast("int"), F.col("whole").cast("int")))
    near = F.when(F.col("whole"), fresh).otherwise(cuts - 1 + F.when(F.col("fresh"), wholes).otherwise(0))
    scanned = turned.select("word", "n", near.alias("near"), first.alias("first"), second.alias("second"))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    # The smallest pair of negated count and word is the most frequent word, first in order.
    best = F.min(F.when(other.isNotNull(), F.struct((-other["n"]).alias("n"), other["word"].alias("word"))))
    return (scanned.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.when(F.col("best").isNotNull(), F.struct((-F.col("best.n")).alias("n"), "best.word")).alias("best")))


def final_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, given each word's ``form``: forms are followed until a word has none.

    Every round doubles the steps taken. A form is at least twice as frequent as its word, so six rounds do for
    any count.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "forms")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2, slip_every: int = 97) -> DataFrame:
    """One row per word of ``min_letters`` letters and ``min_count`` occurrences or more.

    ``form`` is its most frequent near word, if that occurs ``times`` times as often or more, with ``form_n``
    occurrences; ``root`` is where following the forms ends; ``n_near`` counts the near words.
    """
    counts = stored(count_words(docs, slip_every).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    chosen = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    near = stored(nearest_words(counts).select("word", chosen["word"].alias("form"), "n", "n_near", chosen["n"].alias("form_n")), "near")
    roots = final_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
