"""Mixing sources to target weights.

Every document gets a hash-random key. Keys are ordered within each source by ranges, the words per
range are summed, and running sums find the range and then the key at which the source's budget ends.
No task sees more of a source than one range. A source whose target exceeds its size is repeated in
whole epochs, and the document at the cut gives only the words that are still missing.

A null text has no words. A null source is a source of its own, after all others. Equal rows share a
key and share what the cut leaves. An empty table gives an empty mix. Result columns replace input
columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.text import row_key, stored, words

RANGE_BITS = 12
#: Budgets of up to so many sources are broadcast; with more, no single source fills a task for long.
BROADCAST_SOURCES = 100_000


def _source() -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Adds ``target``: the words that each source gives to a mix as large as all sources together.

    ``sources`` has one row per source with ``src`` and ``source_size``. Weights repeat in source order.
    A target stops at ``max_epochs`` times the source's size, and what is above goes to the others by
    weight. In order of cap over weight the stopped sources come first. The level, words per unit of
    weight for the rest, grows with each stopped source and is highest at the first one that doesn't stop.
    """
    in_order = Window.orderBy(F.col("src") == "", "src")
    by_ratio = Window.orderBy("ratio", "src")
    before, rest = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    place = (F.row_number().over(in_order) - 1) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place)
    cap = F.col("source_size") * float(max_epochs)
    levels = (sources.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(rest))
              .withColumn("level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(every)))
    return levels.select("src", "source_size",
                         F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target"))


def _cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole epochs, the key at which the last epoch ends, and the words left for that key."""
    budgets = targets.withColumn("budget", F.round("target").cast("long")).select(
        "*", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0).alias("epochs"))
    budgets = budgets.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))
    so_far = Window.partitionBy("src").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy("src", "range").agg(F.sum("size").alias("words"))
              .withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
              .join(budgets.select("src", "rest"), "src")
              .where("rest >= before AND rest < before + words").select("src", "range", "before", "rest"))
    within = Window.partitionBy("src", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    keys = (rows.join(ranges, ["src", "range"])
            .groupBy("src", "range", "key", "before", "rest").agg(F.sum("size").alias("words"), F.count("*").alias("ties"))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(within), F.lit(0)))
            .where("rest >= before AND rest < before + words")
            .select("src", F.col("key").alias("cut"), F.floor((F.col("rest") - F.col("before")) / F.col("ties")).alias("part")))
    return budgets.join(keys, "src", "left").select("src", "source_size", "target", "epochs", "cut", "part")


def mix_by_weight(docs: DataFrame, columns: list[str] | None = None, weights: tuple[int, ...] = (1, 2, 3),
                  max_epochs: int = 3) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and the words ``taken``, repeats counted.

    ``columns`` names the input columns to return, all by default.
    """
    new = ["size", "source_size", "target", "taken"]
    payload = [F.col(c) for c in columns or docs.columns if c not in new]
    key = row_key("doc_id", "source", "text")
    sized = docs.select(F.struct(*payload).alias("doc"), _source().alias("src"),
                        F.size(words(F.col("text"))).cast("long").alias("size"), key.alias("key"))
    rows = stored(sized.select("src", "size", "key"), "mixing").withColumn(
        "range", F.shiftright("key", 64 - RANGE_BITS))
    targets = source_targets(rows.groupBy("src").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    extra = (F.when(F.col("key") < F.col("cut"), F.col("size")).when(F.col("key") == F.col("cut"), F.col("part")).otherwise(0))
    cuts = stored(_cuts(rows, targets), "budgets")
    if cuts.count() <= BROADCAST_SOURCES:
        cuts = F.broadcast(cuts)
    return sized.join(cuts, "src").select(
        "doc.*", "size", "source_size", "target", (F.col("epochs") * F.col("size") + extra).cast("long").alias("taken"))
