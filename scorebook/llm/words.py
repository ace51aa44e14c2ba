"""Words of whole texts as 64-bit hashes, for a column of texts at once.

A word is a run of characters other than space and the controls U+0009 to
U+000D. Hashes are polynomials over UTF-8 bytes (words) or over word hashes
(runs of words), so a run of any length costs two look-ups in a prefix sum.
Different patterns of two letters can have one polynomial if they are
thousands of letters long, so long words get a digest instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
# Texts whose results leave together, and texts worked on at one time.
PIECE_BYTES, WORK_BYTES = 2 << 20, 1 << 19
# Words of more bytes are digested.
LONG_WORD = 256

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """``hashes[bounds[d]:bounds[d + 1]]`` are the words of document ``d``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, WORK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:count]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, equal for equal contents."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    inverse = _powers_of(pow(_BASE, -1, 1 << 64), len(values) + 1)
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of about ``piece_bytes`` each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes.astype(np.int64)) // piece_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield texts.slice(first, last - first)


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch with a column ``text`` in the same way."""
    first = 0
    for texts in text_pieces(batch.column("text")):
        yield batch.slice(first, len(texts))
        first += len(texts)


def by_pieces(work: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``work`` piece by piece, which bounds its memory."""
    done = [work(piece) for piece in text_pieces(texts, WORK_BYTES)]
    return pa.concat_arrays(done) if done else work(texts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each one begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array) -> Words:
    """Hash every word of every text; a null text has no words."""
    found = [_words_of(piece) for piece in text_pieces(texts, WORK_BYTES)] or [_words_of(texts)]
    counts = np.concatenate([np.diff(words.bounds) for words in found])
    return Words(np.concatenate([words.hashes for words in found]), np.concatenate([[0], np.cumsum(counts)]))


def _words_of(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_IS_SPACE[data]
    # A word starts or ends where white space meets a word, or at a text's edge.
    change = inside.copy()
    change[1:] ^= inside[:-1]
    starts, ends = change & inside, change & ~inside
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    edges = edges[inside[edges] & inside[edges - 1]]
    starts[edges] = ends[edges] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    hashes = _spans(data.astype(np.uint64) + np.uint64(1), starts, ends)
    for word in np.flatnonzero(ends - starts > LONG_WORD):
        digest = blake2b(data[starts[word]:ends[word]].tobytes(), digest_size=8).digest()
        hashes[word] = int.from_bytes(digest, "little")
    return Words(hashes, np.searchsorted(starts, offsets))


def runs_of(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``length`` words from each word on, and whether one
    document holds them all. Both have an entry for every word."""
    count = len(words.hashes)
    hashes, whole = np.zeros(count, dtype=np.uint64), np.zeros(count, dtype=bool)
    if count >= length:
        starts = np.arange(count - length + 1)
        hashes[:len(starts)] = _spans(words.hashes, starts, starts + length)
        document = words.documents()
        whole[:len(starts)] = document[:len(starts)] == document[length - 1:]
    return hashes, whole
