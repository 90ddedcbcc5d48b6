"""Token counts under a unigram vocabulary, by dynamic programming over a trie of distinct words.

A word's token count is that of its most likely split into vocabulary pieces. The distinct words of a
batch of documents are visited in sorted order, which walks their trie depth first: forward scores of
a prefix are computed once and serve every word below it, and each word's end stores its count. A
document's count is the sum over its words. Memory follows the batch, not the corpus.

Words are what white space separates, with the vocabulary's word-start mark in front. A character
that no piece covers costs one token per UTF-8 byte. Null and empty texts have no tokens.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.llm.text import GAP

WORD_START = "▁"
_GAP = re.compile(GAP)


def unigram_pieces(model_path: str) -> dict[str, float]:
    """Pieces of a SentencePiece file with log probabilities by their rank in it (Zipf's law)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (rank + 2) for rank in range(len(plain))))
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(rank + 2) - total for rank, i in enumerate(ranked)}


class TrieCounter:
    """Counts tokens of many words at once, sharing the work on common prefixes."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        self.fallback = min(pieces.values(), default=0.0) - 10.0
        lengths: dict[str, set[int]] = {}
        for piece in pieces:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        #: Lengths of the pieces that end in two given characters, or consist of one.
        self.lengths = {end: tuple(sorted(n)) for end, n in lengths.items()}

    def counts(self, words: Iterable[str]) -> dict[str, int]:
        """The token count of every distinct word."""
        pieces, lengths, fallback = self.pieces, self.lengths, self.fallback
        out, last = {}, ""
        best, tokens = [0.0], [0]  # forward scores and token counts by prefix length
        for word in sorted(set(words)):
            marked = WORD_START + word
            shared = 0
            for a, b in zip(marked, last):
                if a != b:
                    break
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(marked) + 1):
                char = marked[end - 1]
                if char in pieces:
                    score, count = best[end - 1] + pieces[char], tokens[end - 1] + 1
                else:
                    n = len(char.encode("utf-8", "surrogatepass"))
                    score, count = best[end - 1] + n * fallback, tokens[end - 1] + n
                for n in lengths.get(marked[end - 2:end], ()) if end > 1 else ():
                    if n > end:
                        break
                    piece = pieces.get(marked[end - n:end])
                    if piece is not None and best[end - n] + piece > score:
                        score, count = best[end - n] + piece, tokens[end - n] + 1
                best.append(score)
                tokens.append(count)
            out[word], last = tokens[-1], marked
        return out


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``doc_id``, its number of words and its number of tokens, one row per document."""
    @F.pandas_udf("n_words long, n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = TrieCounter(pieces)
        split = [[w for w in _GAP.split(t or "") if w] for t in texts]
        counts = counter.counts(w for words in split for w in words)
        return pd.DataFrame({"n_words": [len(words) for words in split],
                             "n_tokens": [sum(map(counts.__getitem__, words)) for words in split]})

    return docs.select("doc_id", count("text").alias("n")).select("doc_id", "n.*")
