"""Score text quality with naive Bayes features in a support vector machine.

A text is the set of its n-grams: all runs of three bytes, and runs of words
that repeat with a short period, whatever the words are. Each indicator is scaled by the logarithm of how much more
often good texts have it than bad ones. A linear hinge-loss model is fitted
over these by dual coordinate descent, and its margin is turned into a
probability on rows that the fit did not see.

The model is fitted on a sample of labelled rows, at most ``SAMPLE``; scoring
reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from scorebook.llm.words import by_pieces, text_bytes, words_of

SAMPLE = 8_000
BUCKETS = 1 << 18
# So many words in a row are the same as one, two or three words before.
REPEATS = [(period, length) for period in (1, 2, 3) for length in (1, 2, 4, 8)]
FEATURES = BUCKETS + len(REPEATS)
PASSES, COST = 12, 1.0


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The n-grams that each text has, as numbers below FEATURES in order."""
    data, offsets = text_bytes(texts)
    codes = data.astype(np.uint32)
    codes = (codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)) * np.uint32(2654435761) >> np.uint32(14)
    words, held = words_of(texts), np.zeros(FEATURES, dtype=bool)
    repeats = []
    for period, length in REPEATS:
        same = words.hashes[period:] == words.hashes[:-period]
        runs = np.convolve(same, np.ones(length, dtype=np.int64))[length - 1:] if len(same) else np.zeros(0)
        repeats.append(np.flatnonzero(runs == length))
    for begin, end, first, last in zip(offsets, offsets[1:], words.bounds, words.bounds[1:]):
        held[codes[begin:max(begin, end - 2)]] = True
        for i, ((period, length), places) in enumerate(zip(REPEATS, repeats)):
            at = np.searchsorted(places, first)
            held[BUCKETS + i] = at < len(places) and places[at] + period + length <= last
        yield np.flatnonzero(held)
        held[:] = False


class QualityModel(NamedTuple):
    """The margin of a text is ``sum(weights) / sqrt(sum(squares)) + bias``
    over its n-grams; ``slope`` and ``shift`` turn it into a probability."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, held: np.ndarray) -> float:
        norm = self.squares[held].sum()
        return (self.weights[held].sum() / np.sqrt(norm) if norm else 0.0) + self.bias

    def score(self, held: np.ndarray) -> float:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(held) + self.shift, -500, 500)))


def fit_margin(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit log-count ratios and the hinge-loss model over them."""
    counts = np.ones((2, FEATURES))
    for held, label in zip(rows, good):
        counts[int(label), held] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[held] / max(np.sqrt((ratio[held] ** 2).sum()), 1e-12) for held in rows]
    # Both classes cost the same in all, however many rows each has.
    limits = COST * len(rows) / 2 / np.where(good, good.sum(), (~good).sum())
    sides = np.where(good, 1.0, -1.0)
    weights, bias, duals = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    draw = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in draw.permutation(len(rows)):
            # A row has length 1 and the bias adds a constant 1.
            slack = sides[i] * (weights[rows[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - slack / 2, 0.0), limits[i])
            if dual != duals[i]:
                step = (dual - duals[i]) * sides[i]
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i] = dual
    return QualityModel(weights * ratio, ratio ** 2, bias, 1.0, 0.0)


def calibrated(model: QualityModel, rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit slope and shift of a logistic curve by Newton's method."""
    margins = np.array([[model.margin(held), 1.0] for held in rows]).reshape(-1, 2)
    # Labels a little inside 0 and 1 keep the curve finite.
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(margins @ curve, -30, 30)))
        bend = (margins * (chance * (1 - chance) + 1e-9)[:, None]).T @ margins + 1e-6 * np.eye(2)
        curve = curve - np.clip(np.linalg.solve(bend, margins.T @ (chance - wanted)), -2, 2)
    return model._replace(slope=float(curve[0]), shift=float(curve[1]))


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality`` (1 good, 0 bad; rows with another value do not count). Every
    fifth row sets the probabilities, the others the margin. Without rows of
    both classes the score is the same for all texts: the share of good rows,
    or one half without any.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def held(texts: pa.Array) -> pa.Array:
        return by_pieces(lambda piece: pa.array(
            [own.astype(np.int32) for own in indicators(piece)], pa.list_(pa.int32())), texts)

    chosen = (labels.where("quality in (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    found = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", held("text").alias("held"))
    found = found.toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    good = found.column("quality").to_numpy() == 1
    rows = [own.values.to_numpy() for own in found.column("held")]
    checked = np.arange(len(rows)) % 5 == 0
    parts = [(([row for row, c in zip(rows, checked) if c == side]), good[checked == side]) for side in (False, True)]
    if not all(own.any() and not own.all() for _, own in parts):
        share = (good.sum() + 0.5) / (len(good) + 1)
        none = np.zeros(FEATURES)
        return QualityModel(none, none, 0.0, 0.0, float(np.log(share / (1 - share))))
    return calibrated(fit_margin(*parts[0]), *parts[1])


def quality_score(documents: DataFrame, text: str, model: QualityModel) -> Column:
    """How likely a text is good, from 0 to 1; null and empty texts score too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        own = shared.value
        return by_pieces(lambda piece: pa.array([own.score(held) for held in indicators(piece)], pa.float64()), texts)

    return score(text)
