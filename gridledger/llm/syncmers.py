"""Document fingerprints from closed syncmers.

A k-mer of bytes is a closed syncmer if its smallest inner s-mer stands at its start or end.  That
depends on the k-mer alone, so the same passage gives the same anchors wherever it stands.
"""

from __future__ import annotations

import base64
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from gridledger.llm import vectors as V

#: Bytes of a k-mer and of its inner s-mers.
K, S = 16, 8
#: A fingerprint has all anchors with hashes below LIMIT, a quarter of them, so that it grows with the text and a
#: passage leaves its anchors in texts of any length.  Short texts have their ANCHORS smallest hashes.
ANCHORS, LIMIT = 64, 1 << 30

_ANCHOR = np.dtype([("hash", "<u4"), ("place", "<u4")])
_FACTORS = V.keys(2, 211)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the closed syncmers of a byte array."""
    if len(data) < K:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inner = np.zeros(len(data) - S + 1, np.uint64)
    for j in range(S):
        inner |= data[j : len(data) - S + 1 + j].astype(np.uint64) << np.uint64(8 * j)
    order, width = V.mix(inner), K - S
    lowest = np.lib.stride_tricks.sliding_window_view(order, width + 1).min(axis=1)
    at = np.flatnonzero((order[:-width] == lowest) | (order[width:] == lowest))
    return V.mix(inner[at] * _FACTORS[0] + inner[at + width] * _FACTORS[1]), at


def fingerprint(data: np.ndarray) -> str:
    """Base64 of the distinct anchor hashes below LIMIT, at least the ANCHORS smallest, and their first places; empty for no bytes.

    A text without a syncmer is one anchor itself.
    """
    if not len(data):
        return ""
    hashes, places = anchors(data)
    if not len(hashes):
        hashes, places = V.span_hashes(data, np.array([0]), np.array([len(data)])), np.array([0])
    short, first = np.unique((hashes >> np.uint64(32)).astype(np.uint32), return_index=True)
    kept = min(len(short), max(ANCHORS, int(np.searchsorted(short, np.uint32(LIMIT)))))
    out = np.empty(kept, _ANCHOR)
    out["hash"], out["place"] = short[:kept], np.minimum(places[first[:kept]], 0xFFFFFFFF)
    return base64.b64encode(out.tobytes()).decode()


def _complete(hashes: np.ndarray) -> int:
    """The hash up to which a fingerprint has all anchors of its text."""
    return 0xFFFFFFFF if len(hashes) < ANCHORS else max(int(hashes[-1]), LIMIT - 1)


def likeness(one: str, two: str) -> float:
    """Estimated share, 0 to 1, of the two texts' anchors that both have in the same order.

    Equal fingerprints give 1, an empty text against another 0.
    """
    if one == two:
        return 1.0
    a, b = (np.frombuffer(base64.b64decode(x), _ANCHOR) for x in (one, two))
    if not len(a) or not len(b):
        return 0.0
    both = min(_complete(a["hash"]), _complete(b["hash"]))
    union = np.union1d(a["hash"], b["hash"])
    union = union[union <= both]
    shared, at_a, at_b = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    seen = shared <= both
    order = np.argsort(a["place"][at_a[seen]])
    tails: list[int] = []
    for place in b["place"][at_b[seen]][order].tolist():
        at = bisect_left(tails, place)
        tails[at : at + 1] = [place]
    return len(tails) / len(union)


def _fingerprints(texts: pa.Array) -> list[str]:
    return [fingerprint(data[a:b]) for _, data, ends in V.text_chunks(texts) for a, b in zip(ends[:-1], ends[1:])]


@F.arrow_udf(StringType())
def fingerprint_of(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; a null is an empty text."""
    return pa.array(_fingerprints(texts), pa.string())


@F.arrow_udf(DoubleType())
def likeness_of(one: pa.Array, two: pa.Array) -> pa.Array:
    """The likeness of two fingerprints."""
    return pa.array([likeness(a or "", b or "") for a, b in zip(one.to_pylist(), two.to_pylist())], pa.float64())


def with_fingerprints(frame: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints; `texts` maps a text column to the new column's name."""
    V.use_small_batches(frame.sparkSession)
    kept: list[Column] = [F.col(c) for c in frame.columns if c not in texts]
    return frame.select(*kept, *(fingerprint_of(F.col(c)).alias(name) for c, name in texts.items()))
