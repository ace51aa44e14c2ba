"""Turn texts into fill-in-the-middle examples, and back.

Two cuts split a text into prefix, middle and suffix, which are written in
another order between marks. Cuts lie between units: characters, words or
lines. To find them, the bytes of many texts are sorted into classes (does a
character, a word, a line begin here?) and kept as a wavelet matrix. A rank
query counts a class up to any byte; ranks of several classes add up to the
units begun by then, and bisection on that count finds the byte of a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.columns import carried, with_carried
from scorebook.llm.words import WORK_BYTES, text_bytes, text_pieces

PREFIX, MIDDLE, SUFFIX = "<P>", "<M>", "<S>"

# A byte's class is the sum of what begins there.
CHARACTER, WORD, LINE = 1, 2, 4
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Bits:
    """A row of bits that counts its ones up to any place in constant time."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, dtype=bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        """How many of the first ``places`` bits are set."""
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        inside = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)


class WaveletMatrix:
    """Counts each class in any beginning of a row of classes.

    One level holds one bit of every class; the next level has the entries
    with a 0 before those with a 1, both in their old order.
    """

    def __init__(self, classes: np.ndarray, levels: int = 3):
        self.levels = []
        for level in reversed(range(levels)):
            set_here = (classes >> level & 1).astype(bool)
            self.levels.append((level, Bits(set_here), len(classes) - np.count_nonzero(set_here)))
            classes = np.concatenate([classes[~set_here], classes[set_here]])

    def rank(self, wanted: int, places: np.ndarray) -> np.ndarray:
        """How often ``wanted`` is among the first ``places`` classes."""
        begin, end = np.zeros_like(places), places
        for level, bits, zeros in self.levels:
            if wanted >> level & 1:
                begin, end = zeros + bits.ones(begin), zeros + bits.ones(end)
            else:
                begin, end = begin - bits.ones(begin), end - bits.ones(end)
        return end - begin


class Boundaries:
    """Where the units of many texts begin."""

    def __init__(self, texts: pa.Array, unit: int = CHARACTER):
        self.data, self.offsets = text_bytes(texts)
        first = np.zeros(len(self.data), dtype=bool)
        first[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        starts, space = (self.data & 0xC0) != 0x80, _SPACES[self.data]
        after_space, after_line = first.copy(), first.copy()
        after_space[1:] |= space[:-1]
        after_line[1:] |= self.data[:-1] == 0x0A
        classes = starts * CHARACTER + (starts & ~space & after_space) * WORD + (starts & after_line) * LINE
        self.matrix = WaveletMatrix(classes.astype(np.uint8))
        self.classes = [c for c in (1, 3, 5, 7) if c & unit]
        self.before = self.count(self.offsets)

    def count(self, places: np.ndarray) -> np.ndarray:
        """Units begun before each place."""
        return sum(self.matrix.rank(c, places) for c in self.classes)

    def units(self) -> np.ndarray:
        """How many units each text has."""
        return np.diff(self.before)

    def after(self, units: np.ndarray) -> np.ndarray:
        """The place in each text behind so many of its units."""
        low, high = self.offsets[:-1].copy(), self.offsets[1:].copy()
        wanted = self.before[:-1] + units
        while (low < high).any():
            middle = (low + high + 1) // 2
            # A place is behind the units if no further one has begun.
            fits = self.count(middle) <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, np.maximum(middle - 1, low))
        return np.where(units == 0, self.offsets[:-1], low)


def cut(texts: pa.Array, first: pa.Array, second: pa.Array, unit: int = CHARACTER) -> pa.StructArray:
    """(units, prefix_units, middle_units, parts) of each text, cut at two
    random numbers modulo its possible cuts. The parts share the bytes of the
    texts."""
    bounds = Boundaries(texts, unit)
    units = bounds.units()
    places = np.sort([number.to_numpy(zero_copy_only=False) % (units + 1) for number in (first, second)], axis=0)
    cuts = np.stack([bounds.offsets[:-1], bounds.after(places[0]), bounds.after(places[1])], axis=1).ravel()
    offsets = pa.py_buffer(np.append(cuts, bounds.offsets[-1]).astype(np.int32))
    parts = pa.Array.from_buffers(pa.string(), 3 * len(texts), [None, offsets, pa.py_buffer(np.ascontiguousarray(bounds.data))])
    threes = pa.ListArray.from_arrays(pa.array(np.arange(0, 3 * len(texts) + 1, 3), pa.int32()), parts)
    return pa.StructArray.from_arrays([pa.array(units), pa.array(places[0]), pa.array(places[1] - places[0]), threes],
                                      ["units", "prefix_units", "middle_units", "parts"])


def infill(documents: DataFrame, key: str = "doc_id", seed: int = 1, unit: int = CHARACTER,
           rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rewrite ``text`` of each document for infilling.

    Adds ``form`` (``psm``: prefix, suffix, middle; ``spm``: suffix first;
    ``plain``: unchanged), ``output``, ``units`` (of the whole text),
    ``prefix_units`` and ``middle_units`` (null if plain). ``rate`` percent of
    the texts are cut, ``suffix_first`` percent of these with the suffix first.
    All choices come from a hash of ``seed`` and ``key``, so reruns agree and
    equal keys are cut alike. Empty and null texts stay plain and give an
    empty output, as do texts that hold a mark, which could not be told from
    ours. Other columns stay; one with the name of an added one is replaced.
    """
    @F.arrow_udf("units bigint, prefix_units bigint, middle_units bigint, parts array<string>")
    def cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, first, second in batches:
            at = 0
            for piece in text_pieces(texts, WORK_BYTES):
                yield cut(piece, first.slice(at, len(piece)), second.slice(at, len(piece)), unit)
                at += len(piece)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    number = lambda place: F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("bigint")
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(MIDDLE)) | F.contains(text, F.lit(SUFFIX))
    form = (F.when((text == "") | marked | (number(2) % 100 >= rate), "plain")
            .when(number(3) % 100 < suffix_first, "spm").otherwise("psm"))
    work = carried(documents, form.alias("form"), cuts(text, number(0), number(1)).alias("cut"))
    prefix, middle, suffix = (F.get("cut.parts", F.lit(i)) for i in range(3))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(prefix, middle, suffix)))
    only_cut = lambda name: F.when(F.col("form") != "plain", F.col(f"cut.{name}")).alias(name)
    return with_carried(work, "form", output.alias("output"), F.col("cut.units").alias("units"),
                        only_cut("prefix_units"), only_cut("middle_units"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an output was made from; null for a null output."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    middle = F.substring_index(output, MIDDLE, -1)
    outer = F.substring_index(output, MIDDLE, 1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        return (F.substring_index(F.substring_index(outer, second, 1), first, -1), F.substring_index(outer, second, -1))

    prefix, suffix = parts(PREFIX, SUFFIX)
    suffix_ahead, prefix_behind = parts(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_behind, middle, suffix_ahead)).otherwise(output))
