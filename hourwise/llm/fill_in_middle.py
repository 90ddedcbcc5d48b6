"""Fill-in-the-middle training texts: a document cut into prefix, middle and suffix at line ends, and reordered.

Lines are found without looking at single characters. The UTF-8 bytes of a whole batch of texts are read as
64-bit words; arithmetic on a word marks the bytes that end a line, and a bit count says how many there are.
To find the end of the k-th line, the running counts lead to its word, and the marks of that word to its byte.

The cuts come from a hash of ``doc_id``, so reruns agree and no order of rows matters. Null texts count as
empty, null ids as an empty id. Equal rows are cut alike. An empty text, and one that already holds a mark,
stays ``plain``. Texts of any length are cut as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)


def bytes_equal(words: np.ndarray, byte: int) -> np.ndarray:
    """The top bit of every byte of ``words`` that equals ``byte``."""
    other = words ^ (_ONES * np.uint64(byte))
    return ~(((other & _LOW) + _LOW) | other | _LOW)


def first_bytes(words: np.ndarray) -> np.ndarray:
    """The top bit of every byte that starts a UTF-8 character."""
    return ~(words & ~(words << np.uint64(1))) & _HIGH


class Marks:
    """Counts and finds marked bytes; every mark is the top bit of its byte."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def count_before(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes stand before the byte ``at``."""
        below = (np.uint64(1) << (np.uint64(8) * (at & 7).astype(np.uint64))) - np.uint64(1)
        return self.before[at >> 3] + np.bitwise_count(self.words[at >> 3] & below)

    def find(self, number: np.ndarray) -> np.ndarray:
        """The byte of the mark with this number, counted from 0."""
        word = np.searchsorted(self.before, number, side="right") - 1
        bits, left = self.words[word], number - self.before[word]
        for passed in range(7):
            bits = np.where(left > passed, bits & (bits - np.uint64(1)), bits)
        lowest = bits & (~bits + np.uint64(1))
        return 8 * word + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def cut_lines(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, and the lengths in characters of its prefix and of its middle.

    ``first`` and ``second`` are draws: modulo the number of possible cuts they name the two cuts.
    """
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    if not len(texts):
        return (np.zeros(0, np.int64),) * 3
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    start, end = edges[:-1] - edges[0], edges[1:] - edges[0]
    padded = np.zeros(8 * (int(end[-1]) // 8 + 1), np.uint8)  # one byte at least follows the texts
    if end[-1]:
        padded[:end[-1]] = np.frombuffer(data, np.uint8, int(end[-1]), int(edges[0]))
    words = padded.view("<u8")
    breaks, characters = Marks(bytes_equal(words, ord("\n"))), Marks(first_bytes(words))

    earlier = breaks.count_before(start)
    closed = breaks.count_before(end) - earlier
    lines = closed + ((end > start) & (padded[end - 1] != ord("\n")))

    def after(line: np.ndarray) -> np.ndarray:
        """Characters in the first ``line`` lines."""
        byte = np.where(line > closed, end, start)
        broken = (line > 0) & (line <= closed)
        byte[broken] = breaks.find((earlier + line - 1)[broken]) + 1
        return characters.count_before(byte) - characters.count_before(start)

    cuts = np.sort([first % (lines + 1), second % (lines + 1)], axis=0)
    prefix = after(cuts[0])
    return lines, prefix, after(cuts[1]) - prefix


_CUTS = StructType([StructField(name, LongType()) for name in ("n", "prefix_chars", "middle_chars")])


@F.arrow_udf(_CUTS)
def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = cut_lines(text, first.to_numpy(), second.to_numpy())
    return pa.StructArray.from_arrays([pa.array(column) for column in found], names=_CUTS.names)


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``percent`` of the documents reordered, of these ``suffix_first`` % with the suffix before the prefix.

    Returns ``doc_id``, the number of lines ``n``, ``form`` (``plain``, ``psm`` or ``spm``), the lengths
    ``prefix_chars`` and ``middle_chars`` (null if plain), and the new text as ``output``.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draw[2] % 100 >= percent)
    cut = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
           .select("doc_id", "text", _cuts("text", draw[0], draw[1]).alias("cut"),
                   F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form")))
    before, between = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    prefix, middle = F.substring(text, F.lit(1), before), F.substring(text, before + 1, between)
    suffix = F.substring(text, before + between + 1, F.length(text))
    moved = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
             .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
             .otherwise(text))
    changed = F.col("form") != "plain"
    return cut.select("doc_id", "cut.n", "form", F.when(changed, before).alias("prefix_chars"),
                      F.when(changed, between).alias("middle_chars"), moved.alias("output"))


def restored(form: Column, output: Column) -> Column:
    """The original text of an ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))
