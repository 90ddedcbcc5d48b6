"""Made-up texts for the tests of the document operators."""

from __future__ import annotations

import random


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    """``n`` random words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def changed(rng: random.Random, words: list[str], n: int) -> list[str]:
    """A copy with ``n`` words replaced."""
    out = list(words)
    for i in rng.sample(range(len(words)), n):
        out[i] = f"new{rng.randrange(10 ** 6)}"
    return out


def shingled(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = (text or "").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a and b else 0.0
