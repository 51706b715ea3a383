"""A quality classifier: a generalised additive model with pairwise interactions over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from gridledger.llm import vectors as V
from gridledger.llm.labelled import TRAINING_ROWS, remainder, training_sample

FEATURES = (
    "log words", "word length", "distinct words", "repeated neighbours", "commonest word",
    "distinct word pairs", "capitals", "digits", "symbols", "stops", "words with symbols", "lone symbols",
    "line length", "distinct lines", "letters", "longest word",
)
BINS, PAIR_BINS, PAIRS = 32, 8, 8
PASSES, RATE = 150, 0.1

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_LETTER = _CAPITAL | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?"])
_SYMBOL = V.NOT_BLANK & ~_LETTER & ~_DIGIT & ~_STOP & ~np.isin(_BYTES, [ord(c) for c in "'-\"()"])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; a null or blank text has zeros."""
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for at, data, offsets in V.text_chunks(texts):
        starts, stops, firsts = V.word_spans(data, offsets, V.NOT_BLANK)
        words, lengths = V.span_hashes(V.LOWER[data], starts, stops), stops - starts
        counts = [np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_CAPITAL, _DIGIT, _SYMBOL, _STOP, _LETTER)]
        marked = counts[2][stops] - counts[2][starts]
        lines = np.flatnonzero(data == 0x0A)
        for row, (first, last, low, high) in enumerate(zip(firsts[:-1], firsts[1:], offsets[:-1], offsets[1:])):
            n = last - first
            if not n:
                continue
            own, size = words[first:last], high - low
            _, repeats = np.unique(own, return_counts=True)
            pairs = np.unique(own[1:] * np.uint64(3) + own[:-1])
            shares = [(c[high] - c[low]) / size for c in counts]
            breaks = lines[np.searchsorted(lines, low) : np.searchsorted(lines, high)] - low
            parts = bytes(data[low:high]).split(b"\n") if len(breaks) else [b""]
            out[at + row] = [
                np.log1p(n), lengths[first:last].mean(), len(repeats) / n, (own[1:] == own[:-1]).mean() if n > 1 else 0,
                repeats.max() / n, len(pairs) / max(1, n - 1), shares[0], shares[1], shares[2], shares[3],
                (marked[first:last] > 0).mean(), (marked[first:last] == lengths[first:last]).mean(),
                np.log1p(size / len(parts)), len(set(parts)) / len(parts), shares[4], np.log1p(lengths[first:last].max()),
            ]
    return out


@F.arrow_udf(ArrayType(FloatType()))
def statistics_of(texts: pa.Array) -> pa.Array:
    """The statistics of each text as an array."""
    rows = statistics(texts)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a run of bins in two."""
    left, size = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    if not len(left):
        return 0.0, 0
    gain = left**2 / (size + 1) + (slope.sum() - left) ** 2 / (weight.sum() - size + 1) - slope.sum() ** 2 / (weight.sum() + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step per bin of a tree with up to four leaves over one feature's bins."""
    out = np.empty(len(slope))
    middle = _best_cut(slope, weight)[1]
    for a, b in ((0, middle), (middle, len(slope))):
        cut = a + _best_cut(slope[a:b], weight[a:b])[1]
        for c, d in ((a, cut), (cut, b)):
            out[c:d] = slope[c:d].sum() / (weight[c:d].sum() + 1)
    return out


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step per cell of a tree that cuts a grid by one feature, then each part by the other."""
    best = (-1.0, np.zeros_like(slope))
    for cut in range(1, len(slope)):
        step, gain = np.empty_like(slope), 0.0
        for rows in (slice(0, cut), slice(cut, None)):
            s, w = slope[rows].sum(axis=0), weight[rows].sum(axis=0)
            at = _best_cut(s, w)[1]
            for columns in (slice(0, at), slice(at, None)):
                total, size = s[columns].sum(), w[columns].sum() + 1
                step[rows, columns] = total / size
                gain += total**2 / size
        if gain > best[0]:
            best = gain, step
    return best


@dataclass
class AdditiveModel:
    """A score as a sum of table entries: one table per feature, one per chosen pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    grids: np.ndarray

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """The bin of each value, one column per feature."""
        return np.stack([np.searchsorted(e, rows[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1."""
        bins = self.bins(rows)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), grid in zip(self.pairs, self.grids):
            total = total + grid[bins[:, a] * PAIR_BINS // BINS, bins[:, b] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit_additive(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit tables by boosting that visits the features in turn, then the pairs that still explain most.

    With one class alone, or without rows, every score is the smoothed share of label 1.
    """
    width = rows.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(rows[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(0) for i in range(width)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((width, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(rows)
    total = np.full(len(rows), model.base)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(PASSES):
        for i in range(width):
            step = RATE * _tree(*sums(bins[:, i], BINS))
            model.tables[i] += step
            total += step[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a in range(width) for b in range(a + 1, width)}
    shape = PAIR_BINS, PAIR_BINS
    gains = {pair: _pair_tree(*(x.reshape(shape) for x in sums(at, PAIR_BINS**2)))[0] for pair, at in cells.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.grids = np.zeros((PAIRS, *shape))
    for _ in range(PASSES // 5):
        for k, pair in enumerate(model.pairs):
            step = RATE * _pair_tree(*(x.reshape(shape) for x in sums(cells[pair], PAIR_BINS**2)))[1]
            model.grids[k] += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, parts: int = 3, held_out: int = 1, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on up to `rows` labelled documents; those with crc32(doc_id) mod `parts` = `held_out` are never used."""
    V.use_small_batches(docs.sparkSession)
    sample = training_sample(docs, labels, "quality", parts, held_out, rows)
    table = sample.select(statistics_of("text").alias("values"), "label").toArrow()
    values = np.array(table["values"].to_pylist(), np.float32).reshape(-1, len(FEATURES))
    return fit_additive(values, table["label"].to_numpy().astype(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """The chance, 0 to 1, that a text is of good quality; null and empty texts have one too."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model(statistics(texts)), pa.float64())

    return F.arrow_udf(score, "double")(text)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents: doc_id, held_out, score, predicted (score of 0.5 or more)."""
    scored = docs.select("doc_id", quality_score(fit_quality(docs, labels), F.col("text")).alias("score"))
    return scored.select("doc_id", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose quality score is at least `least`.

    Labels that are missing or all alike tell nothing about a text: all rows are kept then.
    """
    model = fit_quality(docs, labels)
    return docs.where(quality_score(model, F.col("text")) >= least) if model.tables.any() else docs
