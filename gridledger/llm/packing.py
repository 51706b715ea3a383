"""Documents packed into sequences of a fixed number of tokens, by best fit among a bounded number of open sequences.

Each task packs the documents of its partition.  A piece goes into the open sequence that it fills
best.  When too many are open, the fullest closes first.  The pieces of the few sequences that are still open
when a partition ends are packed once more, the longest first, so that small partitions waste no space.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm import vectors as V
from gridledger.llm.pieces import WordEncoder, lower_word_encode
from gridledger.llm.storage import stored

#: Sequences that a task keeps open, 4 MB at most.
OPEN = 500
#: Pieces of open sequences that one task packs anew, on average.
MERGED = 200_000
#: Sequences in an Arrow batch.
_BATCH = 500

_PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]))
SEQUENCES = "sequence_id long, ids binary, pieces array<struct<doc_id: long, piece: int, start: long, length: long>>, open boolean"


class Sequence:
    """A sequence that is being filled: parts of ids as bytes, and the pieces of documents that they are."""

    __slots__ = ("name", "ids", "pieces")

    def __init__(self, name: int):
        self.name, self.ids, self.pieces = name, [], []


class OpenSequences:
    """Sequences with free space.  Bit f of `free` tells whether any has room for exactly f more tokens."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most, self.count, self.free = capacity, most, 0, 0
        self.by_room: list[list[Sequence]] = [[] for _ in range(capacity + 1)]

    def _take(self, room: int) -> Sequence:
        sequence = self.by_room[room].pop()
        self.free ^= 0 if self.by_room[room] else 1 << room
        self.count -= 1
        return sequence

    def _fullest(self) -> Sequence:
        return self._take((self.free & -self.free).bit_length() - 1)

    def add(self, length: int, ids: bytes, pieces: list, name: int) -> Sequence | None:
        """Put `length` tokens where they leave the least room, or into a new sequence `name`; return a sequence that closes."""
        fitting = self.free >> length
        room = length + (fitting & -fitting).bit_length() - 1 if fitting else self.capacity
        sequence = self._take(room) if fitting else Sequence(name)
        sequence.ids.append(ids)
        sequence.pieces += pieces
        if room == length:
            return sequence
        closed = self._fullest() if self.count == self.most else None
        self.by_room[room - length].append(sequence)
        self.free |= 1 << (room - length)
        self.count += 1
        return closed

    def rest(self) -> Iterator[Sequence]:
        """Take out all open sequences."""
        while self.free:
            yield self._fullest()


def _batches(sequences: Iterator[tuple[Sequence, bool]]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of sequences, each with whether it was still open."""
    rows = []
    for row in sequences:
        rows.append(row)
        if len(rows) == _BATCH:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple[Sequence, bool]]) -> pa.RecordBatch:
    columns = zip(*(piece for s, _ in rows for piece in s.pieces))
    pieces = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES.value_type)], fields=list(_PIECES.value_type))
    ends = np.cumsum([0, *(len(s.pieces) for s, _ in rows)]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array([s.name for s, _ in rows], pa.int64()), pa.array([b"".join(s.ids) for s, _ in rows], pa.binary()), pa.ListArray.from_arrays(ends, pieces), pa.array([o for _, o in rows])],
        ["sequence_id", "ids", "pieces", "open"],
    )


@lru_cache(1)
def _encoder(content: bytes) -> WordEncoder:
    return WordEncoder(lower_word_encode(content))


def packed_sequences(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Args:
        docs: doc_id and text; other columns are ignored.  A null or blank text has its end id alone.  Rows
            that share a doc_id, or have none, are packed each.
        vocabulary: a BPE file of the tokenizers library for lower-cased words.
        capacity: tokens of a sequence.
        end_id: the id that ends each document.

    Returns:
        One row per sequence: sequence_id, ids (unsigned 32-bit little-endian), and its pieces in order, each with
        doc_id, piece (from 0), start (ids of its document before it) and length.  Only documents of more
        than `capacity` ids are cut.  An empty table gives no sequences.
    """
    spark = docs.sparkSession
    V.use_small_batches(spark)
    content = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, list]]:
        for batch in batches:
            row, names = 0, batch.column("doc_id").to_pylist()
            for ids, offsets in _encoder(content.value)(batch.column("text")):
                data, ends = np.insert(ids, offsets[1:], end_id).astype("<u4").tobytes(), (offsets[1:] + np.arange(1, len(offsets))).tolist()
                at = 0
                for end in ends:
                    for piece, start in enumerate(range(at, end, capacity)):
                        length = min(capacity, end - start)
                        yield length, data[4 * start : 4 * (start + length)], [(names[row], piece, start - at, length)]
                    at, row = end, row + 1

    def pack(items: Iterator[tuple[int, bytes, list]]) -> Iterator[tuple[Sequence, bool]]:
        opened, first = OpenSequences(capacity, OPEN), TaskContext.get().partitionId() << 32
        for number, item in enumerate(items):
            if (closed := opened.add(*item, first + number)) is not None:
                yield closed, False
        for sequence in opened.rest():
            yield sequence, True

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(pack(pieces(batches)))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, list]]:
        for batch in batches:
            for ids, *piece in zip(*(batch.column(c).to_pylist() for c in ("own", "doc_id", "piece", "start", "length"))):
                yield piece[-1], ids, [tuple(piece)]

    def pack_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(pack(parts(batches)))

    first = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack_documents, SEQUENCES), "sequences")
    rest = placed_pieces(first.where("open"))
    # The longest come first, so that short ones fill what they leave.
    order = F.desc("length"), F.asc("doc_id"), F.asc("piece"), F.asc("own")
    merged = rest.repartition(-(-rest.count() // MERGED) or 1, "doc_id", "piece").sortWithinPartitions(*order).mapInArrow(pack_parts, SEQUENCES)
    # Numbers below zero are those of the second packing.
    merged = merged.withColumn("sequence_id", -1 - F.col("sequence_id"))
    return first.where("not open").union(merged).drop("open")


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences: doc_id, piece, start, length, own (its ids), sequence_id and offset in the sequence."""
    before = lambda i: F.aggregate(F.slice("pieces", F.lit(1), i), F.lit(0).cast("long"), lambda n, q: n + q["length"])
    placed = F.transform("pieces", lambda p, i: F.struct(*(p[c].alias(c) for c in ("doc_id", "piece", "start", "length")), before(i).alias("offset")))
    rows = sequences.select("sequence_id", "ids", F.inline(placed))
    own = F.substring("ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return rows.select("doc_id", "piece", "start", "length", own.alias("own"), "sequence_id", "offset")


def packing_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pack all documents and tell where each piece lies, with a checksum of its ids."""
    rows = placed_pieces(packed_sequences(docs, vocabulary))
    return rows.select("doc_id", "piece", "start", "length", F.crc32("own").alias("ids_crc32"), "sequence_id", "offset")
