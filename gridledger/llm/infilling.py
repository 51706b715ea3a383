"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix, and written with markers in the order prefix, suffix,
middle or suffix, prefix, middle.  A piece table does the work: a document is a list of spans of
buffers that never change, the batch's texts and the markers.  Cutting splits spans, rearranging
permutes them, the inverse permutation restores the text, and hashes read span after span.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from gridledger.llm import vectors as V

#: What stands before the prefix, the suffix and the middle.
MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: Order of the three parts by form.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
PARTS = ("prefix", "middle", "suffix")

_MARKS = memoryview(b"".join(MARKERS.values()))
_ANY_MARKER = re.compile(b"|".join(map(re.escape, MARKERS.values())))


@dataclass(frozen=True)
class Span:
    """Bytes `start` to `stop` of a buffer that never changes."""

    buffer: memoryview
    start: int
    stop: int

    def cut(self, *places: int) -> list[Span]:
        """Split at ascending places, counted from the span's start."""
        edges = [self.start, *(self.start + p for p in places), self.stop]
        return [Span(self.buffer, a, b) for a, b in zip(edges, edges[1:])]

    @property
    def data(self) -> memoryview:
        return self.buffer[self.start : self.stop]


def _marker(part: str) -> Span:
    at = 0
    for name, mark in MARKERS.items():
        if name == part:
            return Span(_MARKS, at, at + len(mark))
        at += len(mark)
    raise KeyError(part)


_MARKER_SPANS = {part: _marker(part) for part in MARKERS}


def arrange(parts: list[Span], form: str) -> list[Span]:
    """The spans of prefix, middle and suffix in the order of a form, each after its marker."""
    own = dict(zip(PARTS, parts))
    return [span for part in ORDERS[form] for span in (_MARKER_SPANS[part], own[part])]


def restore(output: Span, form: str) -> list[Span]:
    """Prefix, middle and suffix, in this order, as spans of a rearranged text; the whole span if it is plain."""
    if form == "plain":
        return [output]
    found = [m.span() for m in _ANY_MARKER.finditer(output.data)]
    if len(found) != len(PARTS):
        raise ValueError(f"a text of form {form} has {len(found)} markers")
    own = dict(zip(ORDERS[form], output.cut(*(place for span in found for place in span))[2::2]))
    return [own[part] for part in PARTS]


def digest(spans: Iterable[Span]) -> str:
    """SHA-256 of the spans' bytes, read one after the other."""
    state = hashlib.sha256()
    for span in spans:
        state.update(span.data)
    return state.hexdigest()


def choices(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four pseudo-random numbers below 2 ** 32 for a document; a missing id counts as an empty one."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])


def rearranged(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange texts for filling in the middle.

    Args:
        docs: doc_id and text; other columns are ignored.  Rows that share a doc_id are cut by the same numbers.
        percent: share of texts that are rearranged.  The others, empty and null texts, and those
            that contain a marker stay plain.
        suffix_first_percent: share of the rearranged texts that begin with the suffix.
        seed: another seed cuts and chooses otherwise.

    Returns:
        One row per row of `docs`: doc_id, n (code points), form (plain, psm or spm), prefix_chars and middle_chars
        (null if plain), output (the text as a model reads it) and output_sha256.
    """
    V.use_small_batches(docs.sparkSession)

    def rows(names: list, texts: pa.Array) -> Iterator[tuple]:
        row = 0
        for _, data, offsets in V.text_chunks(texts):
            buffer = memoryview(data)
            begins = np.flatnonzero((data & 0xC0) != 0x80)
            firsts = np.searchsorted(begins, offsets)
            for start, stop, first, last in zip(offsets.tolist(), offsets[1:].tolist(), firsts.tolist(), firsts[1:].tolist()):
                one, two, three, four = choices(seed, names[row])
                n, text = last - first, Span(buffer, start, stop)
                if not n or three % 100 >= percent or _ANY_MARKER.search(text.data):
                    yield names[row], n, "plain", None, None, [text]
                else:
                    form = "spm" if four % 100 < suffix_first_percent else "psm"
                    low, high = sorted((one % (n + 1), two % (n + 1)))
                    places = [int(begins[first + k]) - start if k < n else stop - start for k in (low, high)]
                    yield names[row], n, form, low, high - low, arrange(text.cut(*places), form)
                row += 1

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(rows(batch.column("doc_id").to_pylist(), batch.column("text")))
            ids, sizes, forms, before, middle, spans = zip(*found) if found else [()] * 6
            ends = np.cumsum([0, *(sum(len(s.data) for s in own) for own in spans)]).astype(np.int64)
            content = b"".join(s.data for own in spans for s in own)
            output = pa.LargeStringArray.from_buffers(len(spans), pa.py_buffer(ends), pa.py_buffer(content)).cast(pa.string())
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(forms, pa.string()), pa.array(before, pa.int64()), pa.array(middle, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, output, pa.array([digest(own) for own in spans], pa.string())], OUTPUT_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rearrange, OUTPUT)


OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
OUTPUT_NAMES = [column.split()[0] for column in OUTPUT.split(", ")]


@F.arrow_udf(StringType())
def restored_text(output: pa.Array, form: pa.Array) -> pa.Array:
    """The text that a rearranged text was made from."""
    texts = (Span(memoryview(o.encode()), 0, len(o.encode())) for o in output.to_pylist())
    return pa.array([b"".join(s.data for s in restore(t, f)).decode() for t, f in zip(texts, form.to_pylist())], pa.string())


@F.arrow_udf(StringType())
def restored_sha256(output: pa.Array, form: pa.Array) -> pa.Array:
    """SHA-256 of the text that a rearranged text was made from, without building it."""
    found = []
    for at, data, offsets in V.text_chunks(output):
        buffer = memoryview(data)
        for row, (start, stop) in enumerate(zip(offsets.tolist(), offsets[1:].tolist()), at):
            found.append(digest(restore(Span(buffer, start, stop), form[row].as_py())))
    return pa.array(found, pa.string())


def rearranged_digests(docs: DataFrame) -> DataFrame:
    """Rearrange all documents and restore them: the columns of `rearranged` without the text, and restored_sha256."""
    rows = rearranged(docs)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", restored_sha256("output", "form").alias("restored_sha256"))
