"""Toxicity grades by cumulative-link ordinal regression on counts of words and stems.

One weight per feature serves all grades: the chance of a grade above k is logistic(x.w - threshold[k]),
with thresholds in ascending order. The result is the expected grade.

Features are words and their first letters, since many languages inflect by endings. Labels say only
whether a document is toxic. Toxic documents are graded by how many words they hold that are typical of
toxic ones. Features are chosen, and weights fitted, on a bounded sample of labelled documents; every
document is then scored on its whole text. Null and empty texts score as texts without any known word. Without labels of both classes there is no model and every grade is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.llm.text import stored

_WORD = re.compile(r"[^\W\d_]+")
#: Occurrences of typical words at which a toxic document reaches grade 2 and grade 3.
GRADE_STEPS = (2, 4)


#: Lengths of the first letters that stand for a word's stem.
STEMS = (4, 6)


def _forms(word: str) -> list[str]:
    """The word, and its stems marked with an asterisk."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def _words(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


@dataclass
class SeverityModel:
    """Features with their places and weights, and the ascending thresholds between grades."""

    places: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text, the chance of a grade above 0, above 1, and so on."""
        scores = []
        for text in texts:
            found = counted(_words(text), self.places)
            scores.append(sum(self.weights[i] * math.log1p(n) for i, n in found.items()))
        return _logistic(np.array(scores)[:, None] - self.thresholds)


def counted(words: Counter, places: dict[str, int]) -> Counter:
    """Occurrences of each known feature, by its place."""
    found: Counter = Counter()
    for word, n in words.items():
        for form in _forms(word):
            if form in places:
                found[places[form]] += n
    return found


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _times(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=values * weights[columns], minlength=n) if len(rows) else np.zeros(n)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_features: int,
                penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the grades, by Adam over all rows.

    Features come as triples of row, column and value. Gaps between thresholds are exponentials, which
    keeps them in order.
    """
    n, top = len(grades), int(grades.max())
    share = np.array([(grades > k).mean() for k in range(top)])
    cuts = -np.log(share / (1 - share))
    params = np.concatenate([np.zeros(n_features), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, gaps = params[:n_features], np.exp(params[n_features + 1:])
        theta = params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])
        above = _logistic(_times(rows, columns, values, w, n)[:, None] - theta)
        bounds = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
        at = np.arange(n)
        upper, lower = bounds[at, grades], bounds[at, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        d_x = -(d_upper - d_lower) / n
        d_theta = np.zeros(top + 2)
        np.add.at(d_theta, grades, d_upper / n)
        np.add.at(d_theta, grades + 1, -d_lower / n)
        d_theta = d_theta[1:-1]
        tail = np.cumsum(d_theta[::-1])[::-1]
        grad = np.concatenate([np.bincount(columns, weights=values * d_x[rows], minlength=n_features) + penalty * w,
                               tail[:1], tail[1:] * gaps])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        params -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    gaps = np.exp(params[n_features + 1:])
    return params[:n_features], params[n_features] + np.concatenate([[0.0], np.cumsum(gaps)])


def _typical_features(labelled: DataFrame, min_evidence: float, max_features: int) -> pd.DataFrame:
    """Features whose documents are toxic, or clean, far more often than chance (log-likelihood ratio)."""
    @F.pandas_udf("array<string>")
    def forms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({f for w in _words(t) for f in _forms(w)}) for t in texts])

    total, toxic = labelled.agg(F.count("*"), F.sum("toxic")).first()
    base = toxic / total
    found = (labelled.select("toxic", F.explode(forms("text")).alias("feature"))
             .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("k")))

    def part(count: Column, share: float) -> Column:
        return F.when(count > 0, count * F.log(count / (F.col("n") * share))).otherwise(0.0)

    evidence = 2 * (part(F.col("k"), base) + part(F.col("n") - F.col("k"), 1 - base))
    return (found.withColumn("evidence", evidence).where(F.col("evidence") >= min_evidence)
            .select("feature", "evidence", (F.col("k") > base * F.col("n")).alias("bad"))
            .orderBy(F.desc("evidence"), "feature").limit(max_features).toPandas())


def fit_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_features: int = 4_096,
                 min_evidence: float = 15.0) -> SeverityModel | None:
    """Fit on at most ``max_labelled`` labelled documents, drawn by hash, and ``max_features`` features."""
    known = (labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"), "toxicity")
    if labelled.select("toxic").distinct().count() < 2:
        return None
    chosen = _typical_features(labelled, min_evidence, max_features)
    places = {f: i for i, f in enumerate(chosen["feature"])}
    bad = frozenset(chosen["feature"][chosen["bad"]])
    if not places:
        return None

    @F.pandas_udf("bad int, columns array<int>, counts array<int>")
    def features(texts: pd.Series) -> pd.DataFrame:
        split = [_words(t) for t in texts]
        found = [counted(w, places) for w in split]
        return pd.DataFrame({"bad": [sum(n for w, n in c.items() if not bad.isdisjoint(_forms(w))) for c in split],
                             "columns": [list(c) for c in found], "counts": [list(c.values()) for c in found]})

    rows = labelled.select("toxic", features("text").alias("f")).select("toxic", "f.*").toPandas()
    grades = np.where(rows["toxic"] == 1, 1 + sum((rows["bad"] >= s).astype(int) for s in GRADE_STEPS), 0)
    grades = np.unique(grades, return_inverse=True)[1]  # a grade that no document has is left out
    lengths = rows["columns"].map(len).to_numpy()
    row = np.repeat(np.arange(len(rows)), lengths)
    column = np.concatenate([np.asarray(c, dtype=int) for c in rows["columns"]])
    value = np.log1p(np.concatenate([np.asarray(c, dtype=float) for c in rows["counts"]]))
    weights, thresholds = fit_ordinal(row, column, value, grades, len(places))
    return SeverityModel(places, weights, thresholds)


def grade_toxicity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """``doc_id``, the expected grade, the most likely one, and whether the document is toxic at all."""
    @F.pandas_udf("expected_severity double, severity int, toxic boolean")
    def grade(texts: pd.Series) -> pd.DataFrame:
        above = np.zeros((len(texts), 1)) if model is None else model.above(texts)
        edges = np.concatenate([np.ones((len(texts), 1)), above, np.zeros((len(texts), 1))], axis=1)
        return pd.DataFrame({"expected_severity": above.sum(axis=1), "severity": (-np.diff(edges, axis=1)).argmax(axis=1).astype("int32"),
                             "toxic": above[:, 0] >= 0.5})

    return docs.select("doc_id", grade("text").alias("grade")).select("doc_id", "grade.*")
