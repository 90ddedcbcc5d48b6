"""Secrets in texts: patterns and a character convolutional network over every candidate with its context.

Assignments to names such as ``password``, access keys and long hex strings are always reported when they
have the right form. Every other long token is a candidate: the network reads its characters and those
around it, and reports it if its calibrated probability reaches the threshold. The network is trained on
labelled findings, and the threshold is the highest one that keeps the wanted recall on held-out findings.

A null or empty text has no spans. Texts are searched whole. Positions are code points, the end is
exclusive. Without findings of both labels there is no network, and only the patterns report.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.spans import Covered, Span, span_table

KINDS = ("assign", "access", "hex")
ADDED_KIND = "token"

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Tokens of 16 characters and more. Keys without a digit look like long words, so the network sees both.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")

CONTEXT, INSIDE, WIDTH, FILTERS = 20, 48, 4, 24
LENGTH = 2 * CONTEXT + INSIDE
#: Character classes: 0 is padding, then other characters, white space, digits, letters, punctuation.
_CLASSES = np.full(128, 1, dtype=np.int64)
_CLASSES[[9, 10, 13, 32]] = 2
for _i, _c in enumerate("0123456789abcdefghijklmnopqrstuvwxyz", 3):
    _CLASSES[ord(_c)] = _CLASSES[ord(_c.upper())] = _i
for _i, _c in enumerate("\"'=:/+_-.,;()[]{}<>@#", 39):
    _CLASSES[ord(_c)] = _i
#: Two further inputs say whether a position is upper case, and whether it belongs to the candidate.
CHANNELS = int(_CLASSES.max()) + 3


def base_spans(text: str) -> list[Span]:
    """Assignments, access keys and hex strings, leftmost and without overlap within each kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in _HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Every token of 16 characters and more."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def encoded(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of a candidate and its surroundings; a longer candidate shows both of its ends."""
    if end - start > INSIDE:
        inside = text[start:start + INSIDE // 2] + text[end - INSIDE // 2:end]
    else:
        inside = text[start:end]
    around = text[max(0, start - CONTEXT):start].rjust(CONTEXT, "\0") + inside.ljust(INSIDE, "\0") + text[end:end + CONTEXT].ljust(CONTEXT, "\0")
    codes = np.frombuffer(around.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    classes = np.where(codes < 128, _CLASSES[np.minimum(codes, 127)], 1)
    classes[codes == 0] = 0
    upper = (codes >= 65) & (codes <= 90)
    own = np.zeros(LENGTH, dtype=np.int64)
    own[CONTEXT:CONTEXT + len(inside)] = 1
    return (classes | upper.astype(np.int64) << 8 | own << 9).astype(np.int16)


def _one_hot(codes: np.ndarray) -> np.ndarray:
    """Windows of ``WIDTH`` characters as one-hot rows: (findings, positions, WIDTH * CHANNELS)."""
    x = np.zeros((*codes.shape, CHANNELS), dtype=np.float32)
    np.put_along_axis(x, (codes & 255)[..., None].astype(np.int64), 1.0, axis=2)
    x[..., 0] = 0
    x[..., -2], x[..., -1] = codes >> 8 & 1, codes >> 9 & 1
    n = codes.shape[1] - WIDTH + 1
    return np.concatenate([x[:, i:i + n] for i in range(WIDTH)], axis=2)


@dataclass
class SecretNetwork:
    """One convolution, the largest and mean response of each filter, and a logistic output."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _forward(self, codes: np.ndarray) -> tuple:
        x = _one_hot(codes)
        r = np.maximum(x @ self.filters + self.bias, 0)
        pooled = np.concatenate([r.max(axis=1), r.mean(axis=1)], axis=1)
        return x, r, pooled, pooled @ self.weights + self.offset

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each finding is a secret, computed in blocks."""
        blocks = [self._forward(codes[i:i + 256])[3] for i in range(0, len(codes), 256)]
        logits = np.concatenate(blocks) if blocks else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.scale * logits + self.shift, -30, 30)))


def train_network(codes: np.ndarray, labels: np.ndarray, recall: float = 0.95, epochs: int = 8,
                  seed: int = 7) -> SecretNetwork:
    """Fit on four fifths of the findings; calibrate and set the threshold on the rest.

    The threshold is the highest that still finds ``recall`` of the held-out secrets, and 0.5 at least.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, fit = order[:max(1, len(order) // 5)], order[max(1, len(order) // 5):]
    net = SecretNetwork(rng.normal(0, 0.1, (WIDTH * CHANNELS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                        rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32), 0.0)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.filters, net.bias, net.weights, np.zeros(1))]
    step = 0
    for _ in range(epochs):
        rng.shuffle(fit)
        for i in range(0, len(fit), 64):
            rows = fit[i:i + 64]
            x, r, pooled, logits = net._forward(codes[rows])
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) / len(rows)
            back = error[:, None] * net.weights
            d_r = np.repeat(back[:, None, FILTERS:] / r.shape[1], r.shape[1], axis=1)
            top = r.argmax(axis=1)
            d_r[np.arange(len(rows))[:, None], top, np.arange(FILTERS)] += back[:, :FILTERS]
            d_r *= r > 0
            grads = (np.einsum("npc,npf->cf", x, d_r, optimize=True), d_r.sum(axis=(0, 1)), pooled.T @ error, np.array([error.sum()]))
            step += 1
            moves = []
            for (m, v), g in zip(state, grads):  # Adam
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                moves.append(0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8))
            net.filters, net.bias, net.weights = net.filters - moves[0], net.bias - moves[1], net.weights - moves[2]
            net.offset -= float(moves[3][0])
    logits = np.concatenate([net._forward(codes[held[i:i + 256]])[3] for i in range(0, len(held), 256)])
    target = labels[held].astype(float)
    scale, shift = 1.0, 0.0
    for _ in range(200):  # Platt scaling
        p = 1 / (1 + np.exp(-np.clip(scale * logits + shift, -30, 30)))
        scale -= 0.1 * float(((p - target) * logits).mean() / (1 + (logits ** 2).mean()))
        shift -= 0.1 * float((p - target).mean())
    net.scale, net.shift = scale, shift
    secrets = np.sort(net.probability(codes[held[target == 1]]))
    if len(secrets):
        net.threshold = max(0.5, float(secrets[int((1 - recall) * len(secrets))]))
    return net


def labelled_findings(docs: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Findings with labels from a hash-random sample of about ``max_documents`` documents.

    A finding is a secret if one of the patterns covers it. To teach the network more than the patterns'
    own names, such a finding is shown without what stands before it in half of the cases.
    """
    share = min(1.0, max_documents / max(1, docs.count()))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("findings")), F.lit(1_000_000))

    @F.pandas_udf("array<struct<codes: array<smallint>, label: int>>")
    def find(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found, text = [], text or ""
            known = Covered(base_spans(text))
            for start, end in candidates(text):
                secret = known.overlaps(start, end)
                codes = encoded(text, start, end)
                if secret and (start + end) % 2:
                    codes[:CONTEXT] = 0
                found.append({"codes": codes.tolist(), "label": int(secret)})
            out.append(found)
        return pd.Series(out)

    return docs.where(draw < int(share * 1_000_000)).select(F.explode(find("text")).alias("f")).select("f.*")


def fit_secret_network(docs: DataFrame, max_findings: int = 6_000, max_documents: int = 20_000) -> SecretNetwork | None:
    """The network trained on at most ``max_findings`` labelled findings; None if a label is missing."""
    rows = (labelled_findings(docs, max_documents).orderBy(F.xxhash64("codes"), "label").limit(max_findings).toPandas())
    if rows["label"].nunique() < 2:
        return None
    return train_network(np.array(rows["codes"].tolist(), dtype=np.int16), rows["label"].to_numpy())


def _order(span: Span) -> tuple:
    return span[1], (*KINDS, ADDED_KIND).index(span[0]), span[2]


def find_secrets(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """One row per document: base spans counted by kind, their digest, and all spans as text."""
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        base, where, codes = [], [], []
        for i, text in enumerate(texts):
            known = base_spans(text := text or "")
            base.append(known)
            if network is not None:
                covered = Covered(known)
                for start, end in candidates(text):
                    if not covered.overlaps(start, end):
                        where.append((i, start, end))
                        codes.append(encoded(text, start, end))
        added = [[] for _ in base]
        if codes:
            for (i, start, end), p in zip(where, network.probability(np.array(codes))):
                if p >= network.threshold:
                    added[i].append((ADDED_KIND, start, end))
        return span_table(base, added, KINDS, _order)

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
