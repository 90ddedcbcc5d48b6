"""Near copies by a chosen-path join on word shingles.

Every text is the set of its five-word shingles. Each run splits all sets on sampled tokens: a set goes
to the buckets of the two tokens that a hash of the path so far puts first, so sets that share most
tokens share buckets. Buckets above ``small`` sets are split again by the next tokens on the path. All
pairs of a final bucket are compared exactly. ``RUNS`` independent runs find a pair of similarity 0.8
with a chance above 0.99, and more similar ones nearly always.

Texts with equal sets form one set. The pairs of a large final bucket, as near copies in the thousands
make, are compared in blocks by many tasks, and only counts and one link per set leave a task.

Texts of fewer than five words are one shingle. Null and empty texts are alone in their class. Null ids
take part, and a class is named by its smallest id, so null if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.components import connected_components
from hourwise.llm.text import row_key, shingles, stored, words

RUNS, DEPTH = 3, 3
NODES = 2 ** (DEPTH + 1) - 2  # of one run, by depth; node i >= 2 lies below node (i - 2) // 2
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash(tokens: np.ndarray, path: np.uint64) -> np.ndarray:
    x = (tokens ^ path) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def chosen_paths(tokens: np.ndarray) -> list[int | None]:
    """The buckets of a set in all runs, by run and depth; None where a set has no second token."""
    tokens, out = tokens.astype(np.uint64), []
    with np.errstate(over="ignore"):
        for run in range(RUNS):
            nodes: list[np.uint64 | None] = []
            for i in range(0, NODES, 2):
                path = nodes[i // 2 - 1] if i else np.uint64(run + 1)
                if path is None:
                    nodes += [None, None]
                    continue
                order = _hash(tokens, path)
                first = order.min()
                rest = order[order > first]
                nodes += [first, rest.min() if len(rest) else None]
            out += [None if x is None else int(x.astype(np.int64)) for x in nodes]
    return out


def _matrix(lists: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """0/1 matrices of which list holds which value, for the values that several lists hold, in blocks."""
    values, inverse, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    shared = counts > 1
    place = np.cumsum(shared) - 1
    keep = shared[inverse]
    owner, at = owner[keep], place[inverse[keep]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(at, [low, low + 4096])
        block = np.zeros((len(lists), 4096), dtype=np.float32)
        block[owner[a:b], at[a:b] - low] = 1
        yield block


def _shared(lists: Sequence[np.ndarray]) -> np.ndarray:
    """How many values each pair of lists has in common."""
    total = np.zeros((len(lists), len(lists)), dtype=np.float32)
    if sum(map(len, lists)):
        for block in _matrix(lists):
            total += block @ block.T
    return total


def compared(bucket: int, sides: np.ndarray, ids: np.ndarray, tokens: Sequence[np.ndarray],
             buckets: Sequence[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links per set, and the smallest set that its links lead to within this bucket.

    A pair that meets in several buckets counts in the smallest one only. Sets of side 1 are compared
    with those of side 2, and sets of side 0 with each other.
    """
    sizes = np.array([len(t) for t in tokens])
    common = _shared(tokens)
    alike = (100 + percent) * common >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(alike, False)
    if sides.any():
        alike &= sides[:, None] != sides
    if alike.any():
        alike &= _shared([b[b < bucket] for b in buckets]) == 0
    label = ids.copy()
    while alike.any():
        low = np.minimum(label, np.where(alike, label, np.iinfo(np.int64).max).min(axis=1))
        if (low == label).all():
            break
        label = low
    return alike.sum(axis=1), label


def _compare(percent: int):
    """Reads rows sorted by group, and compares the sets of one group at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["bucket", "side", "set", "tokens", "buckets"]
        held: list[tuple] = []
        found: list[tuple] = []
        last = None

        def close() -> None:
            if len(held) > 1:
                bucket, sides, ids, tokens, buckets = zip(*held)
                ids = np.array(ids)
                links, label = compared(bucket[0], np.array(sides), ids, tokens, buckets, percent)
                found.extend(zip(*(x[links > 0].tolist() for x in (ids, label, links))))
            held.clear()

        for batch in batches:
            for group, row in zip(batch["group"], zip(*(batch[c] for c in names))):
                if group != last:
                    close()
                    last = group
                held.append(row)
            yield pd.DataFrame(found, columns=["a", "b", "links"])
            found.clear()
        close()
        yield pd.DataFrame(found, columns=["a", "b", "links"])
    return run


def _sets(docs: DataFrame) -> DataFrame:
    """Every row with its sorted distinct shingles, cut to 32 bits once the set's own key is taken."""
    tokens = F.sort_array(F.array_distinct(shingles(words(F.col("text")))))
    row = row_key("doc_id", "text")
    return docs.select("doc_id", row.alias("row"), tokens.alias("tokens"))


def near_copies(docs: DataFrame, percent: int = 80, small: int = 100, block: int = 400) -> DataFrame:
    """One row per document: ``class_id``, its number of links to different texts, and of exact copies.

    ``row`` is the key of the document's row and ``first`` the one of the class's first document.
    """
    @F.pandas_udf("array<bigint>")
    def paths(tokens: pd.Series) -> pd.Series:
        return pd.Series([chosen_paths(t) if len(t) else [] for t in tokens])

    own = F.when(F.size("tokens") > 0, F.xxhash64("tokens")).otherwise(F.col("row"))
    rows = stored(_sets(docs).select("doc_id", "row", own.alias("set"), paths("tokens").alias("nodes")), "sets")
    sets = rows.where(F.size("nodes") > 0).groupBy("set").agg(F.min(F.struct("row", "nodes")).alias("s")).select("set", "s.*")
    place = F.col("pos") % NODES
    nodes = (sets.select("set", "row", "nodes", F.posexplode("nodes").alias("pos", "node")).where("node IS NOT NULL")
             .select("set", "row", "node", F.when(place >= 2, F.get("nodes", F.col("pos") - place + F.floor((place - 2) / 2).cast("int"))).alias("parent"),
                     (place >= NODES - 2 ** DEPTH).alias("last")))
    sizes = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("parent").alias("parent"), F.max("last").alias("last")).where("n > 1")
    sizes = stored(sizes, "buckets")
    above = sizes.where(F.col("n") > small).select(F.col("node").alias("parent"))
    final = sizes.where((F.col("n") <= small) | F.col("last"))
    final = final.where("parent IS NULL").unionByName(final.join(above, "parent")).select("node", "n")
    members = stored(nodes.select("set", "row", "node").join(final, "node").groupBy("set", "row")
                     .agg(F.collect_set(F.struct("node", "n")).alias("buckets")), "members")
    texts = _sets(docs).select("row", F.transform("tokens", lambda t: t.bitwiseAND(0x7FFFFFFF).cast("int")).alias("tokens"))
    full = members.join(texts, "row").dropDuplicates(["set"])
    blocks = F.ceil(F.col("b.n") / block).cast("int")
    mine = F.pmod(F.col("set"), blocks).cast("int")
    grouped = (full.select("set", "tokens", F.col("buckets.node").alias("buckets"), F.explode("buckets").alias("b"))
               .select("set", "tokens", "buckets", F.col("b.node").alias("bucket"), mine.alias("mine"),
                       F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
               .select("set", "tokens", "buckets", "bucket", F.when(F.col("mine") < F.col("other"), 1).when(F.col("mine") > F.col("other"), 2).otherwise(0).alias("side"),
                       F.xxhash64("bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("group")))
    links = stored(grouped.repartition("group").sortWithinPartitions("group")
                   .mapInPandas(_compare(percent), "a long, b long, links long"), "links")
    labels = connected_components(links.where("a <> b"))
    counts = links.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("n_links"))
    named = (rows.select("doc_id", "row", "set").join(labels.withColumnRenamed("node", "set"), "set", "left")
             .join(counts, "set", "left").withColumn("label", F.coalesce("label", "set")))
    classes = named.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("first"))
    copies = rows.groupBy("set").agg((F.count("*") - 1).alias("n_copies"))
    return (named.join(classes, "label").join(copies, "set")
            .select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies", "row", "first"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of every class of near copies, all columns kept."""
    first = near_copies(docs).select(F.col("first").alias("row")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key("doc_id", "text").alias("row"))
    return rows.join(first, "row").dropDuplicates(["row"]).select("doc.*")
