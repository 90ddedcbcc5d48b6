"""Reporting of text spans: counts per kind, and a digest that two runs can be compared by."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd

#: (kind, start, end) in code points, end exclusive
Span = tuple[str, int, int]


def joined(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


class Covered:
    """The stretches of a text that spans cover, for fast tests of overlap."""

    def __init__(self, spans: Iterable[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(s[1:3] for s in spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, start: int, end: int) -> bool:
        i = bisect_left(self.starts, end)
        return i > 0 and self.ends[i - 1] > start


def span_table(base: list[list[Span]], added: list[list[Span]], kinds: tuple[str, ...],
               order: Callable[[Span], tuple]) -> pd.DataFrame:
    """One row per text: the base spans of each kind counted, their SHA-256, and all spans as text."""
    counts = np.array([[sum(s[0] == k for s in spans) for k in kinds] for spans in base], dtype="int64").reshape(-1, len(kinds))
    out = pd.DataFrame(counts, columns=[f"n_{k}" for k in kinds])
    out["base_sha256"] = [hashlib.sha256(joined(sorted(spans, key=order)).encode()).hexdigest() for spans in base]
    out["spans"] = [joined(sorted(b + a, key=order)) for b, a in zip(base, added)]
    return out
