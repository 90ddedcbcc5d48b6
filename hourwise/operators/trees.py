"""Saved tree ensembles: scoring as Spark expressions or NumPy, and exact Shapley values.

A model is a base score plus one leaf value per tree; a row goes left when
``feature <= threshold``. Damaged node rows follow SQL semantics: a split
whose feature or threshold is missing compares NULL and always goes right, so
it is folded into its right child; a node without both children is a leaf;
a missing leaf value counts as 0; a tree without a root node is ignored.

Models are small and bounded by their own size (not by the data), so they
are collected once and either compiled into nested
``CASE WHEN`` expressions, which run inside whole-stage code generation, or,
past a size limit, shipped to Arrow-batched Python workers as flat arrays.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import factorial
from typing import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Past this many nodes per model, scoring leaves the JVM expression path: a deeply
# nested CASE tree would exceed the code generation method limit.
EXPRESSION_NODE_LIMIT = 4000
MAX_MODEL_NODES = 5_000_000


@dataclass
class TreeEnsemble:
    """Flat arrays of all trees of one model; node indices are global across trees."""

    model_id: str
    base_score: float
    feature_names: list[str]
    feature: np.ndarray      # feature position in feature_names, -1 on leaves
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    roots: np.ndarray
    depth: int
    horizon: int = 0
    quantile: float = 0.5
    family: str = ""
    version: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def n_nodes(self) -> int:
        return int(len(self.feature))

    def predict_log(self, x: np.ndarray) -> np.ndarray:
        """Log predictions for the rows of ``x`` (columns in ``feature_names`` order)."""
        n = x.shape[0]
        idx = np.broadcast_to(self.roots, (n, len(self.roots))).copy()
        rows = np.arange(n)[:, None]
        for _ in range(self.depth + 1):
            f = self.feature[idx]
            inner = f >= 0
            if not inner.any():
                break
            xv = x[rows, np.where(inner, f, 0)]
            go_left = xv <= self.threshold[idx]
            nxt = np.where(go_left, self.left[idx], self.right[idx])
            idx = np.where(inner, nxt, idx)
        return self.base_score + self.value[idx].sum(axis=1)

    def tree_nodes(self, t: int) -> list[int]:
        out, stack = [], [int(self.roots[t])]
        while stack:
            j = stack.pop()
            out.append(j)
            if self.feature[j] >= 0:
                stack += [int(self.left[j]), int(self.right[j])]
        return out


def build_ensembles(models: Iterable[dict], nodes: Iterable[dict]) -> dict[str, TreeEnsemble]:
    """Ensembles from model rows and node rows (plain dicts, as collected)."""
    by_model: dict[str, list[dict]] = {}
    for r in nodes:
        by_model.setdefault(r["model_id"], []).append(r)
    out = {}
    for m in models:
        rows = by_model.get(m["model_id"], [])
        names = list(m["feature_names"] or [])
        pos = {n: i for i, n in enumerate(names)}
        key = {}
        for r in sorted(rows, key=lambda r: (r["tree"], r["node"])):
            key.setdefault((r["tree"], r["node"]), len(key))
        by_key = {(r["tree"], r["node"]): r for r in rows}

        def is_split(r):
            return (r["left_node"] is not None and r["right_node"] is not None
                    and (r["tree"], r["left_node"]) in by_key and (r["tree"], r["right_node"]) in by_key)

        def resolve(t, n, seen=()):
            # A split without a feature or threshold compares NULL and always goes right: fold it away.
            r = by_key[(t, n)]
            if is_split(r) and (r["feature"] is None or r["threshold"] is None) and n not in seen:
                return resolve(t, r["right_node"], seen + (n,))
            return n

        size = len(key)
        feat = np.full(size, -1, dtype=np.int64)
        thr = np.zeros(size)
        left = np.zeros(size, dtype=np.int64)
        right = np.zeros(size, dtype=np.int64)
        val = np.zeros(size)
        cov = np.zeros(size)
        for (t, n), r in by_key.items():
            j = key[(t, n)]
            cov[j] = float(r["cover"] or 0.0)
            if is_split(r) and r["feature"] is not None and r["threshold"] is not None:
                # A split on a feature the model does not name reads 0 (it is appended as a zero column).
                if r["feature"] not in pos:
                    pos[r["feature"]] = len(names)
                    names.append(r["feature"])
                feat[j] = pos[r["feature"]]
                thr[j] = float(r["threshold"])
                left[j] = key[(t, resolve(t, r["left_node"]))]
                right[j] = key[(t, resolve(t, r["right_node"]))]
            elif not is_split(r):
                val[j] = float(r["value"] or 0.0)
        trees = sorted({t for t, _ in key})
        roots = np.array([key[(t, resolve(t, 0))] for t in trees if (t, 0) in key], dtype=np.int64)
        ens = TreeEnsemble(m["model_id"], float(m["base_score"]), names, feat, thr, left, right, val, cov, roots,
                           depth=0, horizon=int(m.get("horizon") or 0), quantile=float(m.get("quantile") or 0.5),
                           family=m.get("family") or "", version=m.get("version") or "")
        ens.depth = _max_depth(ens)
        ens.extra["n_named"] = len(m["feature_names"] or [])
        out[m["model_id"]] = ens
    return out


def complete_nodes(nodes: Iterable[dict]) -> list[dict]:
    """Node rows in which every split names a feature, a threshold and two children, for walks over damaged trees.

    A split without a feature compares 0, one without a threshold leads right, and a walk ends at the node whose next
    child is missing.
    """
    by_key = {(r["model_id"], r["tree"], r["node"]): r for r in nodes}
    free = {}
    for model, tree, node in by_key:
        free[model, tree] = max(free.get((model, tree), 0), node + 1)
    out = []
    for (model, tree, _), r in by_key.items():
        there = {side: (model, tree, r[side]) in by_key for side in ("left_node", "right_node")}
        if not any(there.values()):
            out.append({**r, "feature": None, "threshold": None, "left_node": None, "right_node": None})
            continue
        r = {**r, "feature": r["feature"] or "", "threshold": -np.inf if r["threshold"] is None else r["threshold"]}
        for side in (s for s, found in there.items() if not found):
            r[side], free[model, tree] = free[model, tree], free[model, tree] + 1
            out.append({**r, "node": r[side], "feature": None, "threshold": None, "left_node": None, "right_node": None, "cover": 0.0})
        out.append(r)
    return out


def _max_depth(ens: TreeEnsemble) -> int:
    best = 0
    for t in range(len(ens.roots)):
        stack = [(int(ens.roots[t]), 0)]
        while stack:
            j, d = stack.pop()
            best = max(best, d)
            if ens.feature[j] >= 0:
                stack += [(int(ens.left[j]), d + 1), (int(ens.right[j]), d + 1)]
    return best


def load_ensembles(models: DataFrame, nodes: DataFrame, model_ids: Sequence[str],
                   complete: bool = False) -> dict[str, TreeEnsemble]:
    """Collect the named models and their nodes; refuses models beyond a size bound.

    With ``complete``, damaged nodes are read as :func:`complete_nodes` says.
    """
    ids = sorted({m for m in model_ids if m})
    if not ids:
        return {}
    n = nodes.where(F.col("model_id").isin(ids)).count()
    if n > MAX_MODEL_NODES:
        raise ValueError(f"{n} tree nodes exceed the in-memory model bound of {MAX_MODEL_NODES}")
    mrows = [r.asDict() for r in models.where(F.col("model_id").isin(ids)).collect()]
    nrows = [r.asDict() for r in nodes.where(F.col("model_id").isin(ids))
             .select("model_id", "tree", "node", "feature", "threshold", "left_node", "right_node", "value",
                     "cover").distinct().collect()]
    return build_ensembles(mrows, complete_nodes(nrows) if complete else nrows)


def ensemble_expression(ens: TreeEnsemble, feature_col: Callable[[str], Column]) -> Column:
    """The model's log prediction as one Spark expression of nested ``CASE WHEN`` trees."""
    def rec(j: int) -> Column:
        f = int(ens.feature[j])
        if f < 0:
            return F.lit(float(ens.value[j]))
        return F.when(feature_col(ens.feature_names[f]) <= F.lit(float(ens.threshold[j])), rec(int(ens.left[j]))) \
            .otherwise(rec(int(ens.right[j])))
    total = F.lit(ens.base_score)
    for t in range(len(ens.roots)):
        total = total + rec(int(ens.roots[t]))
    return total


# ---- Shapley values of trees, with absent features averaged by cover --------------------------------------

#: Cells (rows x leaves x features of a path) that are evaluated at once.
SHAP_CELLS = 1_000_000


@dataclass
class LeafPaths:
    """All root-to-leaf paths of an ensemble, one row per leaf and one column per different feature of its path.

    A row of data follows a feature's splits if its value is above ``low`` and at most ``high``. ``share`` is the part
    of the cover that follows them. Unused columns have feature -1 and are followed by every row.
    """

    feature: np.ndarray
    share: np.ndarray
    low: np.ndarray     # NaN: no lower bound
    high: np.ndarray    # NaN: no upper bound
    value: np.ndarray


def leaf_paths(ens: TreeEnsemble) -> LeafPaths:
    leaves = []
    stack = [(int(root), {}) for root in ens.roots]
    while stack:
        j, path = stack.pop()
        f = int(ens.feature[j])
        if f < 0:
            leaves.append((path, ens.value[j]))
            continue
        share, low, high = path.get(f, (1.0, np.nan, np.nan))
        for child, bounds in ((int(ens.left[j]), (low, np.fmin(high, ens.threshold[j]))),
                              (int(ens.right[j]), (np.fmax(low, ens.threshold[j]), high))):
            stack.append((child, {**path, f: (share * ens.cover[child] / ens.cover[j], *bounds)}))
    width = max((len(path) for path, _ in leaves), default=0)
    rows = [[(f, *rest) for f, rest in path.items()] + [(-1, 1.0, np.nan, np.nan)] * (width - len(path)) for path, _ in leaves]
    cells = np.array(rows, dtype=float).reshape(len(leaves), width, 4)
    return LeafPaths(cells[..., 0].astype(np.int64), cells[..., 1], cells[..., 2], cells[..., 3],
                     np.array([value for _, value in leaves]))


def tree_shap(ens: TreeEnsemble, x: np.ndarray, paths: LeafPaths | None = None) -> np.ndarray:
    """Exact Shapley values (log space) of every row of ``x``, one column per feature of the model.

    A leaf with d features on its path gives feature i its value times (followed_i - share_i) times the mean, over all
    orders of the features, of the product of the others: ``followed`` for those before i, ``share`` for those after.
    That mean is the integral over t from 0 to 1 of the product of ``t * followed + (1 - t) * share``, a polynomial of
    degree d - 1, which Gauss-Legendre quadrature with d / 2 points gives exactly.
    """
    paths = paths or leaf_paths(ens)
    phi = np.zeros((len(x), len(ens.feature_names)))
    n_leaves, width = paths.feature.shape
    if not width or not len(x):
        return phi
    points, weights = np.polynomial.legendre.leggauss(width // 2 + 1)
    rows_at_once = max(1, min(len(x), SHAP_CELLS // width))
    leaves_at_once = max(1, SHAP_CELLS // (width * rows_at_once))
    for first in range(0, n_leaves, leaves_at_once):
        part = slice(first, first + leaves_at_once)
        feature, share = paths.feature[part], paths.share[part]
        order = np.argsort(feature, axis=None, kind="stable")
        names, begins = np.unique(feature.ravel()[order], return_index=True)
        for top in range(0, len(x), rows_at_once):
            xs = x[top:top + rows_at_once][:, feature]
            followed = ~(xs <= paths.low[part]) & ((xs <= paths.high[part]) | np.isnan(paths.high[part]))
            others = np.zeros(xs.shape)
            for point, weight in zip((points + 1) / 2, weights / 2):
                factor = point * followed + (1 - point) * share
                before, after = np.ones(xs.shape), np.ones(xs.shape)
                np.cumprod(factor[..., :-1], axis=2, out=before[..., 1:])
                np.cumprod(factor[..., :0:-1], axis=2, out=after[..., -2::-1])
                others += weight * before * after
            given = (others * (followed - share) * paths.value[part, None]).reshape(len(xs), -1)
            sums = np.add.reduceat(given[:, order], begins, axis=1)
            phi[top:top + rows_at_once, names[names >= 0]] += sums[:, names >= 0]
    return phi


def expected_value(ens: TreeEnsemble) -> float:
    """Base score plus each tree's cover-weighted mean leaf value."""
    total = ens.base_score
    for t in range(len(ens.roots)):
        root = int(ens.roots[t])
        total += _subset_value(ens, root, None, set())
    return total


def _subset_value(ens: TreeEnsemble, j: int, x, known: set) -> float:
    f = int(ens.feature[j])
    if f < 0:
        return float(ens.value[j])
    l, r = int(ens.left[j]), int(ens.right[j])
    if f in known:
        return _subset_value(ens, l if x[f] <= ens.threshold[j] else r, x, known)
    c = ens.cover[j]
    return (ens.cover[l] * _subset_value(ens, l, x, known) + ens.cover[r] * _subset_value(ens, r, x, known)) / c


def brute_force_shap(ens: TreeEnsemble, x: np.ndarray) -> np.ndarray:
    """Shapley values by enumerating feature subsets of each tree's own features (for small trees)."""
    m = len(ens.feature_names)
    phi = np.zeros(m)
    for t in range(len(ens.roots)):
        root = int(ens.roots[t])
        used = sorted({int(ens.feature[j]) for j in ens.tree_nodes(t) if ens.feature[j] >= 0})
        k = len(used)
        for i in used:
            others = [u for u in used if u != i]
            for mask in range(1 << len(others)):
                s = {others[b] for b in range(len(others)) if mask >> b & 1}
                w = factorial(len(s)) * factorial(k - len(s) - 1) / factorial(k)
                phi[i] += w * (_subset_value(ens, root, x, s | {i}) - _subset_value(ens, root, x, s))
    return phi
