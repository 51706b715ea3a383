"""A toxicity classifier whose scores hardly change when a text names another group of people.

For each training text that names a group, a copy names another one instead.  Fitting penalises
the difference between the two scores, so that group names alone don't make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm import vectors as V
from gridledger.llm.labelled import TRAINING_ROWS, remainder, training_sample

#: Groups of people; within a line, any term can stand for another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
#: Bytes of the word beginnings that are features besides whole words, as insults are often inflected.
PREFIXES = (4, 5, 6)
#: Features that tell the classes apart best, and documents that a feature must occur in.
FEATURES, LEAST_DOCUMENTS = 1000, 5
FAIRNESS, RIDGE, STEPS = 10.0, 2e-4, 300

_WORD = ((V._BYTES >= 0x61) & (V._BYTES <= 0x7A)) | (V._BYTES >= 0x80)
_IS_WORD = _WORD[V.LOWER]


def _swaps() -> dict[bytes, bytes]:
    return {a.encode(): b.encode() for terms in IDENTITY_TERMS for a, b in zip(terms, (*terms[1:], terms[0]))}


def swapped(text: bytes, swaps: dict[bytes, bytes]) -> bytes | None:
    """A lower-cased text with each identity term replaced by the next of its line; None if it has none."""
    data = np.frombuffer(text, np.uint8)
    starts, stops, _ = V.word_spans(data, np.array([0, len(data)]), _IS_WORD)
    low = V.LOWER[data].tobytes()
    out, at = [], 0
    for a, b in zip(starts.tolist(), stops.tolist()):
        if (term := swaps.get(low[a:b])) is not None:
            out += [low[at:a], term]
            at = b
    return b"".join([*out, low[at:]]) if out else None


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct feature hashes of each text: its words, lower-cased, and their beginnings."""
    for _, data, offsets in V.text_chunks(texts):
        low = V.LOWER[data]
        starts, stops, firsts = V.word_spans(data, offsets, _IS_WORD)
        kinds = [V.span_hashes(low, starts, stops)]
        for length in PREFIXES:
            longer = stops - starts > length
            hashes = np.zeros(len(starts), np.uint64)
            hashes[longer] = V.mix(V.span_hashes(low, starts[longer], starts[longer] + length) + np.uint64(length))
            kinds.append(hashes)
        every = np.stack(kinds, axis=1) if len(starts) else np.zeros((0, 1), np.uint64)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield np.unique(every[a:b])


@dataclass
class ToxicityModel:
    """A logistic model over the presence of features."""

    base: float
    hashes: np.ndarray
    weights: np.ndarray

    def design(self, rows: list[np.ndarray]) -> np.ndarray:
        """One row per text, one column per feature of the model."""
        out = np.zeros((len(rows), len(self.hashes)), np.float32)
        for i, own in enumerate(rows):
            at = np.searchsorted(own, self.hashes)
            out[i] = (at < len(own)) & (own[np.minimum(at, len(own) - 1)] == self.hashes) if len(own) else 0
        return out

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1."""
        totals = [self.base + self.design([own])[0] @ self.weights for own in features(texts)]
        return 1 / (1 + np.exp(-np.array(totals, float)))


def _counted(rows: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct features of some documents, and how many documents and toxic ones have each."""
    if not len(rows):
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0)
    hashes, which, seen = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    return hashes, seen, np.bincount(which, np.repeat(toxic, [len(r) for r in rows]), len(hashes))


def _telling(hashes: np.ndarray, seen: np.ndarray, hits: np.ndarray, share: float) -> np.ndarray:
    """Those of the sorted features whose share of toxic documents stands out most from that of all."""
    strength = np.abs(hits - share * seen) / np.sqrt(seen * share * (1 - share) + 1e-9)
    good = (seen >= LEAST_DOCUMENTS) & (hashes > 0) & (strength > 3)
    return np.sort(hashes[good][np.argsort(-strength[good], kind="stable")[:FEATURES]])


def fit_toxic(rows: list[np.ndarray], labels: np.ndarray, places: np.ndarray, others: list[np.ndarray]) -> ToxicityModel:
    """Fit weights by gradient steps on log loss, a ridge and the squared score change of swapped copies.

    `others` holds the features of the swapped copies of the rows at `places`.  With one class alone,
    or without rows, every score is the smoothed share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = ToxicityModel(float(np.log(share / (1 - share))), np.zeros(0, np.uint64), np.zeros(0, np.float32))
    if len(np.unique(labels)) < 2:
        return model
    model.hashes = _telling(*_counted(rows, labels > 0), labels.mean())
    values = model.design(rows)
    change = values[places] - model.design(others)
    weights, speed, base, drift = np.zeros(values.shape[1], np.float32), 0.0, model.base, 0.0
    # The steps are as long as the steepest curvature of the three terms allows.
    probe = np.ones(values.shape[1], np.float32)
    for _ in range(20):
        curved = values.T @ (values @ probe) / (4 * len(values)) + FAIRNESS * (change.T @ (change @ probe)) / max(1, len(change))
        probe = curved / max(1e-9, float(np.linalg.norm(curved)))
    rate = 1 / (0.25 + RIDGE + float(np.linalg.norm(values.T @ (values @ probe) / (4 * len(values)) + FAIRNESS * (change.T @ (change @ probe)) / max(1, len(change)))))
    for _ in range(STEPS):
        ahead, level = weights + 0.95 * speed, base + 0.95 * drift
        error = 1 / (1 + np.exp(-(values @ ahead + level))) - labels
        slope = values.T @ error.astype(np.float32) / len(labels) + RIDGE * ahead
        slope += FAIRNESS * (change.T @ (change @ ahead)) / max(1, len(change))
        speed, drift = 0.95 * speed - rate * slope, 0.95 * drift - rate * float(error.mean())
        weights, base = weights + speed, base + drift
    model.base, model.weights = base, weights
    return model


def _telling_features(sample: DataFrame) -> np.ndarray:
    """The features that a model of the (text, label) rows of `sample` uses, counted by the executors."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, seen, hits = _counted(list(features(batch.column("text"))), batch.column("label").to_numpy() > 0)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(seen), pa.array(hits.astype(np.int64))], ["feature", "seen", "hits"])

    rows, toxic = sample.agg(F.count("*"), F.sum("label")).first()
    counts = sample.mapInArrow(count, "feature long, seen long, hits long").groupBy("feature").agg(F.sum("seen").alias("seen"), F.sum("hits").alias("hits"))
    table = counts.where(F.col("seen") >= LEAST_DOCUMENTS).toArrow()
    hashes, seen, hits = (table[c].to_numpy() for c in ("feature", "seen", "hits"))
    order = np.argsort(hashes.view(np.uint64))
    return _telling(hashes.view(np.uint64)[order], seen[order], hits[order], np.float32(toxic or 0) / np.float32(max(1, rows)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, parts: int = 4, held_out: int = 2, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on up to `rows` labelled documents; those with crc32(doc_id) mod `parts` = `held_out` are never used.

    Only the features that the model uses reach the driver, which keeps its memory low.
    """
    V.use_small_batches(docs.sparkSession)
    sample = training_sample(docs, labels, "toxic", parts, held_out, rows).select(F.col("text").cast("binary"), "label")
    telling = _telling_features(sample)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swaps = _swaps()

        def used(texts: pa.Array) -> Iterator[bytes]:
            return (np.intersect1d(own, telling, assume_unique=True).tobytes() for own in features(texts))

        for batch in batches:
            texts = batch.column("text")
            copies = [swapped(t or b"", swaps) for t in texts.to_pylist()]
            other = [f if c is not None else None for c, f in zip(copies, used(pa.array([c or b"" for c in copies], pa.binary())))]
            yield pa.RecordBatch.from_arrays([pa.array(used(texts), pa.binary()), pa.array(other, pa.binary()), batch.column("label")], ["own", "other", "label"])

    table = sample.mapInArrow(prepare, "own binary, other binary, label int").toArrow()
    own = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["own"]]
    other = table["other"].to_pylist()
    places = np.array([i for i, x in enumerate(other) if x is not None], int)
    return fit_toxic(own, table["label"].to_numpy().astype(np.float32), places, [np.frombuffer(other[i], np.uint64) for i in places])


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The chance, 0 to 1, that a text is toxic; null and empty texts have one too."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model(texts), pa.float64())

    return F.arrow_udf(score, "double")(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents: doc_id, held_out, score, predicted (score of 0.3 or more)."""
    scored = docs.select("doc_id", toxicity_score(fit_toxicity(docs, labels), F.col("text")).alias("score"))
    return scored.select("doc_id", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def clean_documents(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The rows of `docs` whose toxicity score is below `limit`.

    Labels that are missing or all alike tell nothing about a text: all rows are kept then.
    """
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity_score(model, F.col("text")) < limit) if len(model.hashes) else docs
