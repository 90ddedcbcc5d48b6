"""Stupid-backoff scores of documents under an n-gram model of all the others.

Words and word pairs are counted in tables partitioned by hash, and the counts are joined back to each
document's own n-grams and summed. A pair scores count(pair) / count(first word); one that no other
document holds scores ``BACKOFF`` times the second word's share of all words. A document's own counts are
taken off, so it isn't judged by itself. A word that no other document holds counts as half an occurrence.

One row per n-gram and document would be many times the corpus. So documents are dealt into blocks, and
a block sends every n-gram once to the shard of the count table that its hash falls in. Blocks and
shards are sized by the number of words, and a frequent n-gram reaches its shard once per block.

Documents of fewer than two words have no pairs and a null score. Equal rows are documents of their own,
with the same score. Every word and pair of the corpus counts; there is no vocabulary limit.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.text import GAP_CHARS, words

BACKOFF = 0.4
BLOCK_WORDS = 600_000
_SPACES = str.maketrans(GAP_CHARS, " " * len(GAP_CHARS))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, all lowest bytes first, so that unused high bytes compress to nothing."""
    return np.ascontiguousarray(numbers, dtype="<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


@dataclass
class Block:
    """The n-grams of some documents: for every word and pair its place among the block's sorted ``keys``."""

    sizes: np.ndarray
    document: np.ndarray  # of every word
    word: np.ndarray
    starts: np.ndarray  # words that another one of the same document follows
    pair: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def block_of(texts: Iterable[str | None]) -> Block:
    """Splits texts into words and hashes their words and pairs to 64-bit keys."""
    split = [[w for w in (t or "").translate(_SPACES).split(" ") if w] for t in texts]
    sizes = np.array([len(w) for w in split], dtype=np.int64)
    document = np.repeat(np.arange(len(split)), sizes)
    codes, known = pd.factorize(np.array([w for ws in split for w in ws], dtype=object))
    hashed = pd.util.hash_array(known, categorize=False)[codes] if len(codes) else np.zeros(0, dtype=np.uint64)
    starts = np.flatnonzero(document[:-1] == document[1:])
    with np.errstate(over="ignore"):
        pairs = (hashed[starts] ^ (hashed[starts] >> np.uint64(29))) * _MIX + hashed[starts + 1]
        pairs = (pairs ^ (pairs >> np.uint64(32))) * _MIX
    keys, place, counts = np.unique(np.concatenate([hashed, pairs]), return_inverse=True, return_counts=True)
    return Block(sizes, document, place[:len(hashed)], starts, place[len(hashed):], keys, counts)


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each of ``shards`` equal ranges of the key space begins among sorted keys, and their end."""
    edges = [(i << 64) // shards for i in range(shards)]
    return np.append(np.searchsorted(keys, np.array(edges, dtype=np.uint64)), len(keys))


def mean_log_scores(block: Block, totals: np.ndarray, corpus_words: int) -> np.ndarray:
    """The mean logarithm of the pairs' scores by document, given the corpus counts of the block's keys."""
    def own(document: np.ndarray, place: np.ndarray) -> np.ndarray:
        _, at, n = np.unique(document * len(block.keys) + place, return_inverse=True, return_counts=True)
        return n[at]

    document = block.document[block.starts]
    elsewhere = np.maximum(totals[block.word] - own(block.document, block.word), 0.5)
    others = totals[block.pair] - own(document, block.pair)
    rest = np.maximum(corpus_words - block.sizes[document], 1)
    score = np.log(np.where(others > 0, others / elsewhere[block.starts], BACKOFF * elsewhere[block.starts + 1] / rest))
    n = np.bincount(document, minlength=len(block.sizes))
    sums = np.bincount(document, weights=score, minlength=len(block.sizes))
    return np.where(n > 0, sums / np.maximum(n, 1), np.nan)


def _total_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Counts of one shard over all blocks, returned to every block in the order of its keys."""
    keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in rows["keys"]]
    counts = np.concatenate([unpacked(c) for c in rows["counts"]])
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=counts)[place].astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return pd.DataFrame({"block": rows["block"], "shard": rows["shard"], "totals": [packed(t) for t in np.split(totals, ends)]})


def score_documents(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id``, its number of words, and the mean natural logarithm of its pairs' scores."""
    corpus_words = docs.agg(F.coalesce(F.sum(F.size(words(F.col("text")))), F.lit(0))).first()[0]
    blocks = 1 + corpus_words // block_words
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
                        F.col("doc_id").cast("string").alias("doc_id"), "text")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        block = block_of(rows["text"])
        bounds = shard_bounds(block.keys, blocks)
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
        return pd.DataFrame({"block": rows["block"].iloc[0], "shard": [i for i, _, _ in parts],
                             "keys": [packed(np.diff(block.keys[a:b], prepend=np.uint64(0))) for _, a, b in parts],
                             "counts": [packed(block.counts[a:b]) for _, a, b in parts]})

    def score(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        block = block_of(rows["text"])
        answers = [unpacked(t) for t in found.sort_values("shard")["totals"]]
        totals = np.concatenate(answers).astype(np.int64) if answers else np.zeros(0, dtype=np.int64)
        return pd.DataFrame({"doc_id": rows["doc_id"], "n_words": block.sizes,
                             "mean_log_score": mean_log_scores(block, totals, corpus_words)})

    table = (texts.groupBy("block").applyInPandas(count, "block long, shard long, keys binary, counts binary")
             .groupBy("shard").applyInPandas(_total_counts, "block long, shard long, totals binary"))
    scores = texts.groupBy("block").cogroup(table.groupBy("block")).applyInPandas(
        score, "doc_id string, n_words long, mean_log_score double")
    return scores.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
