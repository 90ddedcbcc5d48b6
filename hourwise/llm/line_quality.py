"""Document quality from a conditional random field over lines.

Every line of a document is good or bad. What counts is its make-up (letters, capitals, signs, repeated words), that of
the lines before and after it, and which labels follow each other. The chance of a good line comes from
the forward and the backward pass over the whole document. The mean over all lines, weighted by length, is the
share of good text, and a logistic curve turns that into the chance that the document is good.

Labels are known for documents only. All lines of a bad document start as bad. After each fit, those that
surely look good are called good, but the worst line of a bad document stays bad.

The model is fitted on a bounded sample of labelled documents; every document is scored on its whole text. Null
and empty texts score as one empty line. Repeated rows each get a row, with the same score. Without labels of both
kinds there is no model, and every score is the share of good labels, or 0.5 without any.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a window that is looked for again in the same document.
WINDOW = 5
#: Steps at which a share also counts as present.
STEPS = (0.02, 0.1, 0.3)
SMALL, CAPITAL, DIGIT, SPACE, STOP, SIGN = range(6)
#: Chance from which a line of a bad document counts as good in the next fit.
SURE = 0.8
_ROUNDS, _FIT_STEPS = 3, 120


@cache
def _kinds() -> np.ndarray:
    """The kind of every character of the basic plane; the last place stands for all others."""
    def kind(char: str) -> int:
        category = unicodedata.category(char)
        if category in ("Lu", "Lt"):
            return CAPITAL
        if category[0] in "LM":
            return SMALL
        if category[0] == "N":
            return DIGIT
        if category[0] in "ZC":
            return SPACE
        return STOP if char in ".,;:?'\"-()" else SIGN

    return np.array([kind(chr(i)) for i in range(0xFFFF)] + [SIGN], dtype=np.int8)


@dataclass
class Lines:
    """The lines of some texts one after the other: features, lengths, and how many lines each text has."""

    features: np.ndarray
    chars: np.ndarray
    counts: np.ndarray


def describe_lines(texts: list[str | None]) -> Lines:
    """Shares of each line's characters and words. Every text has one line at least."""
    counts = np.array([(t or "").count("\n") + 1 for t in texts], dtype=np.int64)
    codes = np.frombuffer("".join((t or "") + "\n" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(codes == 10)
    n = len(ends)
    line = np.repeat(np.arange(n), np.diff(ends, prepend=-1))
    kind = _kinds()[np.minimum(codes, 0xFFFF)]
    kinds = np.bincount(line * 6 + kind, minlength=6 * n).reshape(n, 6).astype(float)
    kinds[:, SPACE] -= 1  # the line break itself
    chars = kinds.sum(axis=1)

    inked = kind != SPACE
    first = np.flatnonzero(inked & ~np.concatenate([[False], inked[:-1]]))
    after = np.flatnonzero(inked & ~np.concatenate([inked[1:], [False]])) + 1
    word_line = line[first]
    words = np.bincount(word_line, minlength=n).astype(float)
    text_of = np.repeat(np.arange(len(texts)), counts)[word_line]
    keys = _word_keys(codes, inked, first)
    twice = np.zeros(len(first))
    twice[1:] = (keys[1:] == keys[:-1]) & (text_of[1:] == text_of[:-1])
    shares = [kinds[:, CAPITAL] / np.maximum(kinds[:, CAPITAL] + kinds[:, SMALL], 1), kinds[:, DIGIT] / np.maximum(chars, 1),
              kinds[:, STOP] / np.maximum(chars, 1), kinds[:, SIGN] / np.maximum(chars, 1)]
    marked = kind[after - 1] == SIGN if len(first) else np.zeros(0)
    for found in (twice, _found_again(keys, text_of), after - first == 1, marked):
        shares.append(np.bincount(word_line, found, n) / np.maximum(words, 1))
    features = np.stack([*shares, np.log1p(words) / 5, chars / np.maximum(words, 1) / 10], axis=1)
    return Lines(features.astype(np.float32), chars, counts)


def _word_keys(codes: np.ndarray, inked: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(codes)) - np.repeat(np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(codes)]])))
    factor = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
    mixed = np.where(inked, codes.astype(np.uint64) * factor[place & 4095], np.uint64(0))
    keys = np.add.reduceat(mixed, first)
    return (keys ^ (keys >> np.uint64(31))) * factor[0]


def _found_again(keys: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of words that its text holds twice."""
    again = np.zeros(len(keys))
    n = len(keys) - WINDOW + 1
    if n < 1:
        return again
    windows = text_of[:n].astype(np.uint64)
    for i in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + keys[i:n + i]
    windows[text_of[:n] != text_of[WINDOW - 1:]] = 0  # a window over two texts is none
    _, at, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = (times[at] > 1) & (windows != 0)
    for i in range(WINDOW):
        again[i:n + i] += repeated
    return again > 0


def with_neighbours(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's features and their steps, then those of the lines before and after it in the same text."""
    own = np.concatenate([features, *(features[:, :8] > s for s in STEPS)], axis=1).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    ends = np.cumsum(counts)
    before[ends - counts], after[ends - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1), np.float32)], axis=1)


class Chains:
    """Forward and backward passes over many texts at once, line by line."""

    def __init__(self, counts: np.ndarray) -> None:
        order = np.argsort(-counts, kind="stable")
        starts, lengths = (np.cumsum(counts) - counts)[order], counts[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        self.steps = [starts[:k] + t for t, k in enumerate(active)]
        self.n = int(counts.sum())

    def marginals(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance that each line is good, and the expected number of moves between labels.

        ``scores`` are log odds of good lines by themselves, ``moves`` the log weights of one label after another.
        """
        pull = np.stack([np.ones(self.n), np.exp(np.clip(scores, -30, 30))], axis=1)
        pull /= pull.sum(axis=1, keepdims=True)
        weight = np.exp(moves)
        ahead, behind = pull.copy(), np.ones((self.n, 2))
        for last, at in zip(self.steps, self.steps[1:]):
            ahead[at] *= ahead[last[:len(at)]] @ weight
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for last, at in zip(self.steps[-2::-1], self.steps[:0:-1]):
            come = pull[at] * behind[at]
            back = come @ weight.T
            pairs = ahead[last[:len(at)]].T @ (come / (ahead[last[:len(at)]] * back).sum(axis=1, keepdims=True))
            expected += pairs * weight
            behind[last[:len(at)]] = back / back.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), expected

    def moves(self, labels: np.ndarray) -> np.ndarray:
        """How often one label follows another."""
        seen = np.zeros((2, 2))
        for last, at in zip(self.steps, self.steps[1:]):
            np.add.at(seen, (labels[last[:len(at)]], labels[at]), 1)
        return seen


def good_share(chances: np.ndarray, chars: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The length-weighted mean chance of each text's lines, as log odds."""
    starts = np.cumsum(counts) - counts
    share = np.add.reduceat(chances * (chars + 1), starts) / np.add.reduceat(chars + 1, starts) if len(counts) else np.zeros(0)
    return np.log((share + 1e-3) / (1 - share + 1e-3))


@dataclass
class QualityModel:
    """Weights of the line features, log weights of moves between labels, and the curve from good text to documents."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is good."""
        if not len(texts):
            return np.zeros(0)
        if not len(self.weights):
            return np.full(len(texts), self.offset)
        lines = describe_lines(texts)
        chances, _ = Chains(lines.counts).marginals(with_neighbours(lines.features, lines.counts) @ self.weights, self.moves)
        return 1 / (1 + np.exp(-(self.slope * good_share(chances, lines.chars, lines.counts) + self.offset)))


def fit_chain(x: np.ndarray, labels: np.ndarray, chains: Chains, start: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Line weights and the four moves that maximise the likelihood of the labels, by Adam over all lines."""
    params, m, v = start.copy(), np.zeros_like(start), np.zeros_like(start)
    seen = chains.moves(labels)
    for step in range(1, _FIT_STEPS + 1):
        chances, expected = chains.marginals(x @ params[:-4].astype(np.float32), params[-4:].reshape(2, 2))
        grad = np.concatenate([(chances - labels).astype(np.float32) @ x, (expected - seen).ravel()]) / len(labels) + penalty * params
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        params -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return params


def fit_curve(shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, by Newton's method."""
    x = np.stack([shares, np.ones_like(shares)], axis=1)
    params = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ params, -30, 30)))
        slope = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        params -= np.clip(np.linalg.solve(slope, x.T @ (chance - labels) + 1e-2 * params), -2, 2)
    return max(float(params[0]), 0.0), float(params[1])


def is_held_out(doc_id: Column, parts: int = 3) -> Column:
    """Whether a document is kept from training, by a hash of its id: one in ``parts`` is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000, max_lines: int = 500) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents of at most ``max_lines`` lines, drawn by hash."""
    known = (labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    @F.pandas_udf("features array<float>, chars array<double>")
    def lines_of(texts: pd.Series) -> pd.DataFrame:
        lines = describe_lines(list(texts))
        ends = np.cumsum(lines.counts)[:-1]
        return pd.DataFrame({"features": [f.ravel() for f in np.split(lines.features, ends)], "chars": np.split(lines.chars, ends)})

    short = F.length(F.coalesce("text", F.lit(""))) - F.length(F.translate(F.coalesce("text", F.lit("")), "\n", "")) < max_lines
    # An id may stand in many rows, so the rows are limited as well.
    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where(short)
            .select("doc_id", "quality", lines_of("text").alias("lines")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).toPandas())
    good = rows["quality"].to_numpy(dtype=int)
    if len(np.unique(good)) < 2:
        return QualityModel(np.zeros(0), np.zeros((2, 2)), 0.0, float(good.mean()) if len(good) else 0.5)
    chars = [np.asarray(r["chars"]) for r in rows["lines"]]
    counts = np.array([len(c) for c in chars])
    features = np.concatenate([np.asarray(r["features"], np.float32) for r in rows["lines"]]).reshape(counts.sum(), -1)
    return fit_lines(Lines(features, np.concatenate(chars), counts), good)


def fit_lines(lines: Lines, good: np.ndarray) -> QualityModel:
    """The model of texts whose labels are ``good``."""
    x, chains = with_neighbours(lines.features, lines.counts), Chains(lines.counts)
    labels, of_bad = np.repeat(good, lines.counts), np.repeat(good == 0, lines.counts)
    starts = np.cumsum(lines.counts) - lines.counts
    params = np.zeros(x.shape[1] + 4)
    for _ in range(_ROUNDS):
        params = fit_chain(x, labels, chains, params)
        chances, _ = chains.marginals(x @ params[:-4], params[-4:].reshape(2, 2))
        worst = np.repeat(np.minimum.reduceat(chances, starts), lines.counts)
        labels = np.where(of_bad & ((chances < SURE) | (chances <= worst)), 0, 1)
    slope, offset = fit_curve(good_share(chances, lines.chars, lines.counts), good)
    return QualityModel(params[:-4], params[-4:].reshape(2, 2), slope, offset)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``held_out``, the chance ``score`` that a document is good, and ``predicted``, 1 from 0.5 on."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(list(texts)))

    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
