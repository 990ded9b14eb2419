"""Fill-in-the-middle training texts: a document is cut at two token
boundaries and written with its middle last.

Where a token of a given rank ends is answered by a learned index.  Lines are
fitted to the boundary offsets of every text, each within a bounded error; a
cut is predicted by its line and made exact by the residual stored for its rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tracelens.llm.bpe import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MAX_ERROR = 127            # of a line, in bytes: a residual fits into 8 bits
SLICE_BYTES = 1 << 22      # text indexed at once


class BoundaryIndex:
    """Piecewise-linear index from the rank of a boundary to its offset.

    ``offsets`` holds the ascending offsets of many texts one after another;
    text ``i`` owns the ranks from ``starts[i]`` up to the next start.
    """

    def __init__(self, offsets: np.ndarray, starts: np.ndarray):
        self.residuals = np.zeros(len(offsets), np.int8)
        fitted = []
        first, last = starts, np.append(starts[1:], len(offsets)) - 1
        while len(first):
            sizes = last - first + 1
            begins = np.cumsum(sizes) - sizes
            ranks = np.arange(sizes.sum()) + np.repeat(first - begins, sizes)
            slopes = (offsets[last] - offsets[first]) / np.maximum(last - first, 1)
            errors = offsets[ranks] - self._line(offsets[first], slopes, first, ranks, np.repeat(np.arange(len(first)), sizes))
            low, high = np.minimum.reduceat(errors, begins), np.maximum.reduceat(errors, begins)
            middle, close = (low + high) // 2, high - low <= 2 * MAX_ERROR
            fits = np.repeat(close, sizes)
            self.residuals[ranks[fits]] = (errors - np.repeat(middle, sizes))[fits]
            fitted.append((first[close], (offsets[first] + middle)[close], slopes[close]))
            first, last = first[~close], last[~close]   # lines that miss are halved
            half = (first + last) // 2
            first, last = np.concatenate([first, half + 1]), np.concatenate([half, last])
        firsts, bases, slopes = map(np.concatenate, zip(*fitted)) if fitted else (starts, starts, starts)
        order = np.argsort(firsts)
        self.firsts, self.bases, self.slopes = firsts[order], bases[order], slopes[order]

    @staticmethod
    def _line(bases: np.ndarray, slopes: np.ndarray, firsts: np.ndarray, ranks: np.ndarray, lines: np.ndarray) -> np.ndarray:
        return bases[lines] + np.floor(slopes[lines] * (ranks - firsts[lines])).astype(np.int64)

    def offset(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset of every rank."""
        lines = np.searchsorted(self.firsts, ranks, "right") - 1
        return self._line(self.bases, self.slopes, self.firsts, ranks, lines) + self.residuals[ranks]


def token_ends(data: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Where tokens end in the UTF-8 bytes of texts that end at ``stops``.  A
    token is a word with the white space before it, or white space at the end."""
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    ends = np.append(~space[:-1] & space[1:], True) if len(data) else np.zeros(0, bool)
    ends[stops[stops > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def cut_texts(texts: pa.Array, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token count of every text, and the code points before its two cuts.

    ``texts`` has no nulls.  The draws of a text, taken modulo its number of
    boundaries, are the ranks at which it is cut.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    ends = token_ends(data, bounds[1:])
    before = np.searchsorted(ends, bounds, "right")   # tokens up to the end of each text
    counts = np.diff(before)
    starts = before[:-1] + np.arange(len(texts))      # every text has one boundary more: its start
    index = BoundaryIndex(np.insert(ends, before[:-1], bounds[:-1]), starts)
    ranks = np.sort(draws % (counts + 1)[:, None], axis=1) + starts[:, None]
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return counts, letters[index.offset(ranks)] - letters[bounds[:-1], None]


@F.arrow_udf(StructType([StructField("n", LongType()), StructField("first", LongType()), StructField("second", LongType())]))
def _cuts(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, one, other in columns:
        draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)], axis=1)
        sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1])
        parts = [cut_texts(texts.slice(start, stop - start), draws[start:stop]) for start, stop in slices(sizes, SLICE_BYTES)]
        counts = np.concatenate([np.zeros(0, np.int64), *[p[0] for p in parts]])
        cuts = np.concatenate([np.zeros((0, 2), np.int64), *[p[1] for p in parts]])
        yield pa.StructArray.from_arrays([pa.array(counts), pa.array(cuts[:, 0]), pa.array(cuts[:, 1])], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Every document as a training text.

    Returns the id, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  ``percent`` of the documents are cut; of
    these, ``suffix_first_percent`` have the form ``spm`` (suffix, prefix,
    middle), the others ``psm``.  The rest stay ``plain``, with null lengths, as
    do empty texts and those that hold a marker.  All choices follow from the
    seed and the id, so repeated rows get equal results and reruns agree.  A
    null text counts as empty, a null id as empty text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"), digest.alias("_digest"))
    draw = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = rows.select("*", _cuts("_text", draw[0], draw[1]).alias("_cut"))
    plain = (F.col("_text") == "") | F.col("_text").rlike("<[PSM]>") | (draw[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("*", form.alias("form"))
    first, second, cut = F.col("_cut.first"), F.col("_cut.second"), F.col("form") != "plain"
    prefix = F.concat(F.lit(PREFIX), F.substring("_text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("_text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("_text", second + 1, F.length("_text")))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("_text")))
    return rows.select(id_col, F.col("_cut.n").alias("n"), "form", F.when(cut, first).alias("prefix_chars"),
                       F.when(cut, second - first).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, right, 1), left, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))
