"""Passages of benchmark items in documents, by SimHash of item-sized windows.

A window can only be similar to an item if the two share a five-word shingle, so windows as long as the
item are laid where a shared shingle puts it. Each window's shingles give a 64-bit SimHash. The
fingerprint is cut into eight blocks of eight bits, and windows meet the items of their size with a
block at most two bits away: no fingerprint within ``RADIUS`` bits is missed. The candidates'
similarity is then computed exactly on shingles weighted by how few different item texts hold them.

Equal windows are compared once. Items of fewer than five words, null and empty ones match nothing, and
equal items are all reported. Null and empty documents have no windows. Equal rows are one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.text import row_key, shingles, stored, words

WORDS = 5
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 8, 8, 2
#: By the pigeonhole principle one of the blocks is then within BLOCK_RADIUS.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Every change of at most BLOCK_RADIUS bits of a block.
CHANGES = [m for m in range(2 ** BLOCK_BITS) if m.bit_count() <= BLOCK_RADIUS]
#: Shingles of all items that are broadcast at most; a larger table is shuffled.
BROADCAST_ROWS = 1_000_000


def simhash(hashes: Column) -> Column:
    """64 bits, each set if most of the hashes have it set."""
    def bit(i: int) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, F.lit(i)).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.lit(1 << i if i < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long"))
    return reduce(lambda a, b: a.bitwiseOR(b), [bit(i) for i in range(64)])


def _block(fingerprint: str, number: Column) -> Column:
    return F.expr(f"shiftrightunsigned({fingerprint}, cast(block * {BLOCK_BITS} as int))").bitwiseAND(2 ** BLOCK_BITS - 1)


def benchmark_passages(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document and item found in it: where the most similar window starts, and how similar it is."""
    items = items.select("item_id", shingles(words(F.col("text")), WORDS).alias("s"), F.size(words(F.col("text"))).alias("n")).where(F.col("n") >= WORDS)
    items = stored(items.select("item_id", "n", "s", simhash(F.col("s")).alias("print")), "items")
    places = items.select("n", F.posexplode("s").alias("at", "h")).distinct()
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)

    texts = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    hits = texts.select("row", F.posexplode(shingles(words(F.col("text")), WORDS)).alias("pos", "h")).join(places, "h")
    starts = (hits.select("row", "n", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start")).distinct()
              .groupBy("row").agg(F.collect_list(F.struct("n", "start")).alias("starts")))
    found = (texts.join(starts, "row").select("doc_id", "row", "starts", shingles(words(F.col("text")), WORDS).alias("s"))
             .select("doc_id", "row", F.explode(F.transform("starts", lambda w: F.struct(
                 w["n"].alias("n"), w["start"].alias("start"), F.slice("s", w["start"] + 1, w["n"] - (WORDS - 1)).alias("s")))).alias("w")))
    windows = stored(found.select("doc_id", "row", "w.*").withColumn("window", F.xxhash64("n", "s")), "windows")

    different = windows.select("window", "n", "s").dropDuplicates(["window"])
    different = stored(different.withColumn("print", simhash(F.col("s"))), "prints")
    numbers = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    theirs = (items.select("item_id", "n", "print", numbers)
              .withColumn("change", F.explode(F.array(*[F.lit(c) for c in CHANGES])))
              .select("item_id", "n", "block", _block("print", F.col("block")).bitwiseXOR(F.col("change").cast("long")).alias("bits"), F.col("print").alias("other")))
    ours = different.select("window", "n", "print", numbers).withColumn("bits", _block("print", F.col("block")))
    near = (ours.join(theirs, ["n", "block", "bits"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= RADIUS)
            .select("window", "item_id").distinct())

    item_texts = items.select("s").distinct()
    n_texts = float(item_texts.count())
    held = item_texts.select(F.explode(F.array_distinct("s")).alias("h")).groupBy("h").agg(F.count("*").alias("texts"))
    # A shingle that no item holds weighs as much as one that a single item text holds.
    weight = F.log1p(F.lit(n_texts) / F.coalesce("texts", F.lit(1)))

    def weighted(rows: DataFrame, key: str) -> DataFrame:
        return (rows.select(key, F.explode(F.array_distinct("s")).alias("h")).join(held, "h", "left")
                .groupBy(key).agg(F.collect_list(F.struct("h", weight.alias("weight"))).alias("shingles"), F.sum(weight).alias(f"{key}_weight")))

    near = stored(near, "near")
    compared = different.join(near.select("window").distinct(), "window", "left_semi")
    shared = F.aggregate(F.filter("shingles", lambda x: F.array_contains("s", x["h"])), F.lit(0.0), lambda a, x: a + x["weight"])
    similar = (near.join(weighted(items, "item_id"), "item_id")
               .join(weighted(compared, "window").drop("shingles").join(compared.select("window", "s"), "window"), "window")
               .withColumn("shared", shared)
               .select("window", "item_id", (F.col("shared") / (F.col("item_id_weight") + F.col("window_weight") - F.col("shared"))).alias("similarity"))
               .where(F.round(F.col("similarity") * 100, 9) >= percent))
    return (windows.select("doc_id", "row", "window", "start", "n").join(similar, "window")
            .groupBy("doc_id", "row", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("word_start"), F.col("best.n").alias("n_words"), "best.similarity", "row"))


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item, all columns kept."""
    leaks = benchmark_passages(docs, items).select("row").distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text").alias("row"))
    return rows.join(leaks, "row", "left_anti").select("doc.*")
