"""Remove passages that documents share, found by recompression.

Recompression rewrites each text in rounds: a hash splits the symbols into
left and right ones, and each left symbol followed by a right one becomes a
new symbol named by a hash of the two. A name depends on content alone, so
all tasks name alike without exchanging a dictionary, and equal passages are
cut alike everywhere but near their ends. Equal neighbours sit on one side
and never pair up; a run of one word thus keeps a cut at every word.

After three rounds a symbol spans at most 8 words and whether there is a cut
depends on at most 7 words to each side. So every passage of ``window`` words
has a cut at its middle with ``(window - 7) // 2`` words of the same passage
on both sides. Those words are the cut's key. Two exchanges follow:

1. keys are counted over all documents; a passage can only repeat at a cut
   whose key repeats;
2. the windows around repeated cuts, and only those, are counted in full. A
   second, independent hash deals them out, so two windows are taken for one
   only if both agree. The more text, the more parts it is dealt into: in 100 TB
   about one window in all is expected to match another by chance.

Each task first settles the repeats that it sees itself and sends one row for
each key, so a passage in a third of all documents costs each counting task
at most one row from every sending task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.columns import carried, with_carried
from scorebook.llm.words import Words, mixed, pieces, runs_of, words_of

ROUNDS = 3
LONGEST_SYMBOL = 2 ** ROUNDS
# Keys are counted in shards of so much text, and in no fewer than this, so
# that a small table keeps all executors busy too.
SHARD_BYTES, FEWEST_SHARDS = 16 << 20, 128

_WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")

_KEYS = "shard int, keys array<{}>, rows array<bigint>, places array<int>"
_PLACES = "row bigint, places array<int>"


def cuts(words: Words) -> np.ndarray:
    """Words at which a symbol begins after all rounds."""
    symbols, starts, document = words.hashes.copy(), np.arange(len(words.hashes)), words.documents()
    for step in range(ROUNDS):
        right = (mixed(symbols + np.uint64(step)) >> np.uint64(63)).astype(bool)
        first = np.flatnonzero(~right[:-1] & right[1:] & (document[:-1] == document[1:]))
        symbols[first] = mixed(symbols[first] * np.uint64(3) + symbols[first + 1])
        keep = np.ones(len(symbols), dtype=bool)
        keep[first + 1] = False
        symbols, starts, document = symbols[keep], starts[keep], document[keep]
    return starts


def _list(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _addressed(keys: np.ndarray, dealt: np.ndarray, rows: np.ndarray, places: np.ndarray, shards: int,
               kept: type = np.int64) -> Iterator[pa.RecordBatch]:
    """One row for each shard with a key's first place here. Places whose key
    repeats here are settled; they travel under key 0 in a row of their own.

    The top half of ``dealt``, which equal keys share, gives the shard; ``kept``
    says how many lower bits of a key go along to tell those of one shard apart.
    """
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    settled = np.flatnonzero(np.bincount(group)[group] > 1)
    # Places of one document stay together in a shard, which packs well.
    shard = ((dealt[first] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
    order = np.lexsort((first, shard))
    first, shard = first[order], shard[order]
    names, begin = np.unique(shard, return_index=True)
    offsets = np.append(begin, len(shard))
    columns = ["shard", "keys", "rows", "places"]
    yield pa.RecordBatch.from_arrays([pa.array(names), _list(keys[first].astype(kept), offsets),
                                      _list(rows[first], offsets), _list(places[first], offsets)], columns)
    if len(settled):
        whole = np.array([0, len(settled)])
        yield pa.RecordBatch.from_arrays([
            pa.array([int(keys[0]) % shards], pa.int32()), _list(np.zeros(len(settled), kept), whole),
            _list(rows[settled], whole), _list(places[settled], whole)], columns)


def _repeated(table: pa.Table) -> pa.Table:
    """Places of one shard whose key occurs more than once, by document."""
    keys, rows, places = (table.column(name).combine_chunks().flatten().to_numpy()
                          for name in ("keys", "rows", "places"))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    repeated = keys == 0
    repeated[1:] |= same
    repeated[:-1] |= same
    rows, places = rows[order][repeated], places[order][repeated]
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    names, begin = np.unique(rows, return_index=True)
    return pa.table([pa.array(names), _list(places, np.append(begin, len(rows)))], ["row", "places"])


def _repeated_places(keyed: DataFrame) -> DataFrame:
    return (keyed.groupBy("shard").applyInArrow(_repeated, _PLACES)
            .groupBy("row").agg(F.flatten(F.collect_list("places")).alias("places")))


def _covered(count: int, places: np.ndarray, window: int) -> np.ndarray:
    """Which of ``count`` words a window starting at one of ``places`` covers."""
    change = np.zeros(count + window + 1, dtype=np.int64)
    places = np.unique(places)
    change[places] += 1
    change[places + window] -= 1
    return np.cumsum(change)[:count] > 0


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word inside a run of ``window`` words that occurs elsewhere.

    Adds ``n_words``, ``n_removed`` and ``kept_text``: the text without those
    words and the white space after them. All windows are judged on the input,
    and every occurrence goes, the first one included. ``documents`` needs
    ``doc_id`` and ``text``; other columns stay, and one that has the name of
    an added column is replaced. A null or empty text has no words and an empty
    ``kept_text``; one shorter than the window stays as it is. Repeated rows
    count as occurrences of each other. An empty table gives an empty result.
    """
    side = (window - LONGEST_SYMBOL + 1) // 2
    if side < LONGEST_SYMBOL - 1:
        raise ValueError(f"a window takes {3 * LONGEST_SYMBOL - 3} words at least")
    # Rows with one id and one text may share a name: they get the same marks.
    row = F.xxhash64("doc_id", "text").alias("row")
    named = carried(documents, row)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(FEWEST_SHARDS, size // SHARD_BYTES)

    def cut_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                words = words_of(piece.column("text"))
                keys, whole = runs_of(words, 2 * side)
                at = cuts(words)
                at = at[at >= side] - side
                at = at[whole[at]]
                if len(at):
                    document = words.documents()[at]
                    # Half a key is enough here: windows are counted in full below.
                    yield from _addressed(keys[at], keys[at], piece.column("row").to_numpy()[document],
                                          (at - words.bounds[document]).astype(np.int32), shards, np.int32)

    def window_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.RecordBatch.from_arrays([pc.struct_field(batch.column("carried"), "text"), batch.column("row"),
                                                batch.column("places")], ["text", "row", "places"])
            for piece in pieces(batch):
                words = words_of(piece.column("text"))
                keys, whole = runs_of(words, window)
                found = piece.column("places")
                starts = found.flatten().to_numpy() + np.repeat(words.bounds[:-1], found.value_lengths().to_numpy())
                # The windows in which the repeated cut is the middle one.
                near = np.zeros(len(keys) + 1, dtype=np.int64)
                np.add.at(near, np.maximum(starts - (window - 2 * side), 0), 1)
                np.add.at(near, starts + 1, -1)
                at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & whole)
                if len(at):
                    document = words.documents()[at]
                    second, _ = runs_of(Words(mixed(words.hashes), words.bounds), window)
                    yield from _addressed(keys[at], second[at], piece.column("row").to_numpy()[document],
                                          (at - words.bounds[document]).astype(np.int32), shards)

    @F.pandas_udf("n_words bigint, n_removed bigint, kept_text string")
    def without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        kept = []
        for text, found in zip(texts, places):
            raw = (text or "").encode()
            if found is None:
                kept.append((len(raw.split()), 0, text or ""))
                continue
            words = _WORD_AND_SPACE.findall(raw)
            gone = _covered(len(words), found, window)
            kept.append((len(words), int(gone.sum()),
                         b"".join(word for word, out in zip(words, gone) if not out).decode()))
        return pd.DataFrame(kept, columns=["n_words", "n_removed", "kept_text"])

    cut_places = _repeated_places(documents.select(row, "text").mapInArrow(cut_keys, _KEYS.format("int")))
    # Both joins deal the documents out alike, so Spark exchanges them once.
    windows = named.join(cut_places, "row").mapInArrow(window_keys, _KEYS.format("bigint"))
    marked = named.join(_repeated_places(windows), "row", "left")
    return with_carried(marked.withColumn("found", without("carried.text", "places")), "found.*")
