"""Removal of passages that repeat across documents, found by winnowing.

Documents break the same passage into lines at different places, or hold it in the middle of a line. So
the units are the words of the lines, and a repeat may start and end within a line. A word is deleted if
it lies in a run of ``shortest`` words that one earlier document, or an earlier part of the same one, holds
as a whole. Longer repeats consist of such runs, and short phrases side by side do not make one.

Comparing all runs would take one row per word of the corpus. A gram is a run of ``GRAM`` words, and the
smallest hash among the grams of a run is its fingerprint. Neighbouring runs mostly share theirs. Such a stretch
of runs is the match of its fingerprint extended both ways, as far as the fingerprint holds, and is one row. Equal
runs have equal fingerprints. So a stretch that stands earlier as well goes as a whole. Only where a fingerprint has
different stretches, at the ends of passages, is the first copy of each compared run by run.

Documents are ordered by ``doc_id`` (null first), then by a hash of the row; the first copy keeps its words. Equal rows
count as one document. Null and empty texts stay as they are, and so do blank lines outside of a deleted run.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.text import row_key, stored

GRAM, SURE = 15, 50
#: Keys of documents that are broadcast at most; more are shuffled.
BROADCAST_ROWS = 1_000_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    with np.errstate(over="ignore"):
        return np.cumprod(np.full(n, _BASE, np.uint64)), np.cumprod(np.full(n, _INVERSE, np.uint64))


_POWERS = _powers(1 << 15)


def span_keys(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of the words of every span; equal words give equal keys, wherever they stand."""
    n = len(hashes)
    up, down = _POWERS if n <= len(_POWERS[0]) else _powers(n)
    sums = np.zeros(n + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(hashes.astype(np.uint64) * up[:n], out=sums[1:])
        keys = (sums[ends] - sums[starts]) * down[starts]
        keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(_BASE)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word, from the bytes of the whole text at once."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    gap = (data == 0x20) | (data - np.uint8(0x09) < 5)
    edges = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    return span_keys(data + np.uint8(1), edges[::2], edges[1::2])


def run_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """The key of every run of ``size`` words."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return span_keys(hashes, starts, starts + size)


def smallest_grams(grams: np.ndarray, shortest: int = SURE) -> np.ndarray:
    """The fingerprint of every run of ``shortest`` words, given the keys of all grams."""
    size, reach = shortest - GRAM + 1, 1
    if len(grams) < size:
        return np.zeros(0, np.int64)
    while 2 * reach <= size:
        grams, reach = np.minimum(grams[:-reach], grams[reach:]), 2 * reach
    return np.minimum(grams[:len(grams) - (size - reach)], grams[size - reach:])


def stretches(hashes: np.ndarray, shortest: int = SURE) -> tuple[np.ndarray, ...]:
    """The stretches of runs with one fingerprint each.

    Returns the fingerprint, the key of all words of the stretch, its first run, its number of runs, and whether the
    document holds the fingerprint's gram again.
    """
    grams = run_keys(hashes, GRAM)
    smallest = smallest_grams(grams, shortest)
    if not len(smallest):
        return smallest, smallest, smallest.astype(np.int32), smallest.astype(np.int32), smallest.astype(bool)
    at = np.concatenate([[0], np.flatnonzero(np.diff(smallest)) + 1])
    ends = np.append(at[1:], len(smallest))
    found, grams = smallest[at], np.sort(grams)
    again = np.searchsorted(grams, found, "right") - np.searchsorted(grams, found) > 1
    return found, span_keys(hashes, at, ends - 1 + shortest), at.astype(np.int32), (ends - at).astype(np.int32), again


def without_runs(text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """The text without the words from each start to before its end, and how many lines lost words."""
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.zeros(len(spans) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    turns = np.flatnonzero(np.diff(np.cumsum(edges) > 0, prepend=False))
    out, done, lines = [], 0, 0
    for low, high in zip(turns[::2].tolist(), turns[1::2].tolist()):
        start, end = spans[low][0], spans[high - 1][1]
        lines += sum(1 for line in text[start:end].split("\n") if _WORD.search(line))
        before = spans[low - 1][1] if low else 0
        after = spans[high][0] if high < len(spans) else len(text)
        # One of the two gaps goes as well, of blank lines just one line break. A line that loses its end keeps its break.
        if high == len(spans) or (low and "\n" in text[end:after] and "\n" not in text[before:start]):
            start = max(before, text.rfind("\n", before, start))
        else:
            end = (text.find("\n", end, after) + 1) or after
        out.append(text[done:max(done, start)])
        done = end
    return "".join(out) + text[done:], lines


def _stretches_of(texts: DataFrame, shortest: int) -> DataFrame:
    """One row per stretch of every document."""
    @F.pandas_udf("gram array<long>, key array<long>, at array<int>, n array<int>, again array<boolean>")
    def found(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([stretches(word_hashes(t), shortest) for t in text], columns=["gram", "key", "at", "n", "again"])

    fields = F.arrays_zip(*[f"s.{c}" for c in ("gram", "key", "at", "n", "again")])
    return (texts.select("doc_id", "row", found("text").alias("s"))
            .select("doc_id", "row", F.explode(fields).alias("s")).select("doc_id", "row", "s.*"))


def _runs_of(texts: DataFrame, chosen: DataFrame, shortest: int) -> DataFrame:
    """One row per run of the chosen stretches."""
    @F.pandas_udf("key array<long>, at array<int>")
    def runs(text: pd.Series, at: pd.Series, n: pd.Series) -> pd.DataFrame:
        out = []
        for t, first, size in zip(text, at, n):
            starts = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            out.append((span_keys(word_hashes(t), starts, starts + shortest), starts.astype(np.int32)))
        return pd.DataFrame(out, columns=["key", "at"])

    chosen = stored(chosen.groupBy("row").agg(F.collect_list(F.struct("at", "n")).alias("s")), "chosen")
    holders = chosen.select("row")
    if holders.count() <= BROADCAST_ROWS:
        holders = F.broadcast(holders)
    return (texts.join(holders, "row", "left_semi").join(chosen, "row")
            .select("doc_id", "row", runs("text", "s.at", "s.n").alias("r"))
            .select("doc_id", "row", F.explode(F.arrays_zip("r.key", "r.at")).alias("r")).select("doc_id", "row", "r.*"))


def _first_places(places: DataFrame, *more: Column) -> DataFrame:
    """The first place of every key."""
    return places.groupBy("key").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"), F.count("*").alias("places"), *more)


def _later_places(places: DataFrame, first: DataFrame) -> DataFrame:
    """All places of keys but the first ones."""
    several = first.where("places > 1").select("key", F.col("first.row").alias("from"), F.col("first.at").alias("from_at"))
    return places.join(several, "key").where("row != from OR at != from_at")


def repeated_runs(docs: DataFrame, shortest: int = SURE) -> DataFrame:
    """``row``, the key of a document, and ``starts`` and ``ends`` of its words that stand earlier as well."""
    texts = docs.select("doc_id", row_key("doc_id", "text").alias("row"), "text")
    found = stored(_stretches_of(texts, shortest), "stretches")
    several = (found.groupBy("gram").agg(F.count("*").alias("places"), F.min("key").alias("low"), F.max("key").alias("high"),
                                         F.max("again").alias("again"))
               .where("places > 1 OR again").select("gram", F.expr("low != high OR again").alias("differ")))
    shared = stored(found.drop("again").join(several, "gram").drop("gram"), "shared")
    first = stored(_first_places(shared, F.first("n").alias("n"), F.first("differ").alias("differ")), "first")
    runs = stored(_runs_of(texts, first.where("differ").select("first.row", "first.at", "n"), shortest), "runs")
    later = (_later_places(shared, first).select("row", "at", "n")
             .union(_later_places(runs, _first_places(runs)).select("row", "at", F.lit(1))))
    return later.groupBy("row").agg(F.collect_set(F.struct("at", (F.col("at") + F.col("n") + (shortest - 1)).alias("end"))).alias("s")) \
        .select("row", F.col("s.at").alias("starts"), F.col("s.end").alias("ends"))


def without_repeated_lines(docs: DataFrame, shortest: int = SURE) -> DataFrame:
    """``docs`` with later repeats deleted from ``text``; ``n_removed`` counts the lines that lost words."""
    @F.pandas_udf("text string, n_removed int")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if s is None else without_runs(t, s, e) for t, s, e in zip(texts, starts, ends)],
                            columns=["text", "n_removed"])

    rows = docs.select(F.struct(*[c for c in docs.columns if c != "n_removed"]).alias("doc"), row_key("doc_id", "text").alias("row"))
    joined = rows.join(repeated_runs(docs, shortest), "row", "left")
    text = F.when(F.col("starts").isNotNull(), F.col("doc.text"))
    joined = joined.select("doc", cut(text, "starts", "ends").alias("cut"))
    left = F.when(F.col("cut.n_removed") > 0, F.col("cut.text")).otherwise(F.col("doc.text"))
    fields = [left.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*fields, F.col("cut.n_removed").alias("n_removed"))
