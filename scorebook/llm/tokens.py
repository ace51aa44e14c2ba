"""Encode texts with a byte-pair vocabulary by speculation, and decode them.

Applying merges one at a time is slow. Instead a greedy longest match proposes
the tokens of each new word, and the proposal is tested: it is what merging
gives exactly when no merge would ever join two adjacent tokens across their
boundary. That test looks at pairs of tokens only, so all pairs of a batch are
tested at once, and only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.words import WORK_BYTES, text_pieces

# How byte-level vocabularies cut a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Where white space comes before a space, a text is not cut at its spaces.
MIXED_SPACE = regex.compile(r"\s ")
NEVER = np.int64(1 << 40)
LONG_WORD = 32
KNOWN_CHUNKS = 150_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable
    bytes stand for themselves, the others for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (byte for byte in range(256) if byte not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters, ids = byte_letters(), stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        count = 1 + max([*ids.values(), *self.special.values()])
        self.contents = [b""] * count
        for token, number in ids.items():
            self.contents[number] = bytes(letters[letter] for letter in token)
        for token, number in self.special.items():
            self.contents[number] = token.encode()
        # A merge's rank is its place in the file; single bytes have rank -1.
        self.rank = np.full(count, -1, dtype=np.int64)
        self.left, self.right = np.full(count, -1), np.full(count, -1)
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in stored["model"]["merges"]]).reshape(-1, 3)
        self.left[pairs[:, 2]], self.right[pairs[:, 2]] = pairs[:, 0], pairs[:, 1]
        self.rank[pairs[:, 2]] = np.arange(len(pairs))
        keys = pairs[:, 0] * count + pairs[:, 1]
        self.pair_order = np.argsort(keys)
        self.pair_keys = keys[self.pair_order]
        self.merges = {(a, b): (rank, c) for rank, (a, b, c) in enumerate(pairs.tolist())}
        # Tokens that merging their own bytes gives; the others never stand alone.
        stable = np.ones(count, dtype=bool)
        stable[pairs[:, 2]] = self.compatible(pairs[:, 0], pairs[:, 1], np.arange(len(pairs)))
        for a, b, c in pairs.tolist():
            stable[c] &= stable[a] and stable[b]
        self.numbers = {self.contents[n]: n for n in ids.values() if stable[n]}
        # Lengths of the tokens that begin with given three bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.numbers:
            if len(token) > 2:
                lengths.setdefault(token[:3], {1, 2}).add(len(token))
        self.lengths = {start: sorted(own, reverse=True) for start, own in lengths.items()}
        self.produced = pairs[:, 2]
        # Tokens of pieces of text met lately and before that, kept for as long
        # as a worker has this vocabulary.
        self.recent: dict[str, bytes] = {}
        self.former: dict[str, bytes] = {}

    def recall(self, pieces: set[str]) -> list[str]:
        """Make sure that ``recent`` holds the pieces met before; returns the
        others. What is not met again while ``KNOWN_CHUNKS`` new pieces come
        in is forgotten."""
        if len(self.recent) > KNOWN_CHUNKS:
            self.former, self.recent = self.recent, {}
        met = self.former.keys() & (pieces - self.recent.keys())
        self.recent.update((piece, self.former[piece]) for piece in met)
        return list(pieces - self.recent.keys())

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NEVER if there is none."""
        keys = left * len(self.rank) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_order[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves each boundary ``left | right`` in place.

        Merges run by rank, so a symbol beside the boundary exists from its
        own rank until that of the larger symbol which takes it in. Walking
        back from the finished tokens, the younger of both symbols is undone
        each time; the boundary breaks if two symbols that exist together
        have a merge that comes before either is taken in. ``until`` bounds
        the ranks that count.
        """
        left, right = left.copy(), right.copy()
        intact, active = np.ones(len(left), dtype=bool), np.arange(len(left))
        left_until = np.full(len(left), NEVER) if until is None else until.copy()
        right_until = left_until.copy()
        while len(active):
            a, b = left[active], right[active]
            rank = self.pair_ranks(a, b)
            # Equal ranks merge from left to right.
            broken = (rank < left_until[active]) & (rank <= right_until[active])
            intact[active[broken]] = False
            undo_left = self.rank[a] > self.rank[b]
            one, other = active[undo_left], active[~undo_left]
            left_until[one], left[one] = self.rank[left[one]], self.right[left[one]]
            done = self.rank[right[other]] < 0
            other = other[~done]
            right_until[other], right[other] = self.rank[right[other]], self.left[right[other]]
            active = np.concatenate([one, other])
            active = active[intact[active]]
        return intact

    def proposed(self, word: bytes) -> list[int]:
        """Tokens by greedy longest match."""
        tokens, at, size, numbers, lengths = [], 0, len(word), self.numbers, self.lengths
        while at < size:
            for length in lengths.get(word[at:at + 3], (2, 1)):
                token = numbers.get(word[at:at + length])
                if token is not None and at + length <= size:
                    tokens.append(token)
                    at += length
                    break
        return tokens

    def merged(self, word: bytes) -> list[int]:
        """Tokens by applying the merges in order of rank."""
        tokens = [self.numbers[word[i:i + 1]] for i in range(len(word))]
        after, before = [*range(1, len(tokens)), -1], [*range(-1, len(tokens) - 1)]
        waiting = [(*found, i) for i in range(len(tokens) - 1) if (found := self._merge(tokens[i], tokens[i + 1]))]
        heapify(waiting)
        while waiting:
            rank, token, at = heappop(waiting)
            follower = after[at]
            if tokens[at] < 0 or follower < 0 or self._merge(tokens[at], tokens[follower]) != (rank, token):
                continue
            tokens[at], tokens[follower] = token, -1
            after[at] = after[follower]
            if after[at] >= 0:
                before[after[at]] = at
                if found := self._merge(token, tokens[after[at]]):
                    heappush(waiting, (*found, at))
            if before[at] >= 0 and (found := self._merge(tokens[before[at]], token)):
                heappush(waiting, (*found, before[at]))
        return [token for token in tokens if token >= 0]

    def _merge(self, left: int, right: int) -> tuple[int, int] | None:
        return self.merges.get((left, right))

    def merged_together(self, words: list[bytes]) -> list[list[int]]:
        """Tokens of many short words, one merge in each word at a time."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters = np.array([self.numbers[bytes([b])] for b in range(256)])
        tokens, owner = letters[np.frombuffer(b"".join(words), dtype=np.uint8)], np.repeat(np.arange(len(words)), sizes)

        def ranks_at(places: np.ndarray) -> np.ndarray:
            after = np.minimum(places + 1, len(tokens) - 1)
            inside = (after > places) & (owner[after] == owner[places])
            return np.where(inside, self.pair_ranks(tokens[places], tokens[after]), NEVER)

        ranks = ranks_at(np.arange(len(tokens)))
        while True:
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, first)[owner]
            at = np.flatnonzero((ranks == lowest) & (ranks < NEVER))
            if not len(at):
                return [own.tolist() for own in np.split(tokens, first[1:])]
            at = at[np.diff(owner[at], prepend=-1) > 0]
            tokens[at] = self.produced[ranks[at]]
            keep = np.ones(len(tokens), dtype=bool)
            keep[at + 1] = False
            tokens, owner, ranks = tokens[keep], owner[keep], ranks[keep]
            at = at - np.arange(len(at))
            ranks[at] = ranks_at(at)
            at = at[at > 0] - 1
            ranks[at] = ranks_at(at)

    def encoded(self, words: list[str]) -> dict[str, bytes]:
        """Token ids (32-bit integers in a row) of each word."""
        raw = [word.encode() for word in words]
        tokens = [self.proposed(word) for word in raw]
        sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        flat = np.fromiter(chain.from_iterable(tokens), dtype=np.int64, count=sizes.sum())
        owner = np.repeat(np.arange(len(tokens)), sizes)
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, place = np.unique(flat[inner] * len(self.rank) + flat[inner + 1], return_inverse=True)
        intact = self.compatible(*np.divmod(pairs, len(self.rank)))
        failing = np.unique(owner[inner[~intact[place]]]).tolist()
        short = [i for i in failing if len(raw[i]) <= LONG_WORD]
        if short:
            for i, own in zip(short, self.merged_together([raw[i] for i in short])):
                tokens[i] = own
        for i in failing:
            if len(raw[i]) > LONG_WORD:
                tokens[i] = self.merged(raw[i])
        sizes = np.concatenate([[0], np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)))])
        whole = np.fromiter(chain.from_iterable(tokens), dtype=np.int32, count=sizes[-1]).tobytes()
        cuts = (4 * sizes).tolist()
        return {word: whole[begin:end] for word, begin, end in zip(words, cuts, cuts[1:])}


def chunks_of(text: str) -> list[str]:
    """Cut a text where no word crosses: before single spaces, or not at all."""
    if MIXED_SPACE.search(text):
        return WORDS.findall(text)
    first, *others = text.split(" ")
    return [first, *(" " + chunk for chunk in others)]


def _encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
    marks = {name: np.array([number], dtype=np.int32).tobytes() for name, number in vocabulary.special.items()}
    parts = [special.split(text or "") if special else [text or ""] for text in texts.to_pylist()]
    chunked = [[[part] if part in marks else chunks_of(part) for part in own] for own in parts]
    chunks = set(chain.from_iterable(chain.from_iterable(chunked)))
    new = {chunk: WORDS.findall(chunk) for chunk in vocabulary.recall(chunks - marks.keys())}
    known = vocabulary.recent
    known.update(marks)
    known.update(vocabulary.encoded([word for word in set(chain.from_iterable(new.values())) if word not in known]))
    known.update({chunk: b"".join(map(known.__getitem__, own)) for chunk, own in new.items()})
    encoded = [b"".join(map(known.__getitem__, chain.from_iterable(own))) for own in chunked]
    offsets = np.cumsum([0, *(len(own) // 4 for own in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))


def _decode_batch(contents: list[bytes], arrays: pa.Array) -> pa.Array:
    flat, sizes = arrays.flatten().to_numpy(), pc.fill_null(arrays.value_lengths(), 0).to_pylist()
    texts, at = [], 0
    for size in sizes:
        own = b"".join(map(contents.__getitem__, flat[at:at + size].tolist()))
        texts.append(own.decode("utf-8", "replace"))
        at += size
    return pc.if_else(arrays.is_valid(), pa.array(texts, pa.string()), None)


def encode(spark: SparkSession, text: Column | str, vocabulary: Vocabulary) -> Column:
    """Tokens of a text column, as a struct of ``ids`` and ``decoded``, the text
    that the ids give back.

    Strings of special tokens become their own id, as tokenizers do. A null or
    empty text has no tokens. Each Python worker remembers the pieces of text it
    has met, over all its tasks and at most about twice ``KNOWN_CHUNKS``, and
    hands its results back every ``WORK_BYTES`` of text.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("ids array<int>, decoded string")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for piece in text_pieces(texts, WORK_BYTES):
                ids = _encode_batch(shared.value, piece)
                yield pa.StructArray.from_arrays([ids, _decode_batch(shared.value.contents, ids)], ["ids", "decoded"])

    return tokens(text)


def decode(spark: SparkSession, ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of an array of token ids; null stays null.

    Bytes that are no valid UTF-8 become U+FFFD.
    """
    shared = spark.sparkContext.broadcast(vocabulary.contents)

    @F.arrow_udf("string")
    def text(arrays: pa.Array) -> pa.Array:
        return _decode_batch(shared.value, arrays)

    return text(ids)
