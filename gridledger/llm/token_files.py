"""Token ids on disk in the fewest bits that the vocabulary needs.

A file is a run of blocks and an index.  A block holds the ids of some documents, each id in the same
number of bits, so the place of any id follows from its number.  The index lists where each block
begins and how many ids stand before it; the file's last 16 bytes before its final line feed say where
the index begins.  All numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridledger.llm import vectors as V
from gridledger.llm.pieces import PieceEncoder, byte_level_encode
from gridledger.llm.storage import stored
from gridledger.session import new_run_root

_BLOCK = struct.Struct("<4sIII")  # mark, bits of an id, documents, ids
_TAIL = struct.Struct("<8sQ")  # mark, where the index begins
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("missing", "u1"), ("size", "<u4")])
_PLACE = np.dtype([("at", "<u8"), ("ids_before", "<u8")])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in `bits` bits, the highest first."""
    spread = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(spread[:, 32 - bits :]).tobytes()


def unpack(data: np.ndarray, bits: int, first: int, stop: int) -> np.ndarray:
    """Read the ids number `first` to `stop` of packed bytes, without reading those before."""
    low = first * bits // 8
    flat = np.unpackbits(data[low : -(-stop * bits // 8)])[first * bits - low * 8 :][: (stop - first) * bits]
    spread = np.zeros((stop - first, 32), np.uint8)
    spread[:, 32 - bits :] = flat.reshape(-1, bits)
    return np.packbits(spread).view(">u4").astype(np.uint32)


@lru_cache(1)
def _encoder(content: bytes) -> PieceEncoder:
    return PieceEncoder(byte_level_encode(content))


def block_bytes(names: pa.Array, ids: np.ndarray, offsets: np.ndarray, bits: int, end_id: int) -> tuple[bytes, int]:
    """A block with the ids of some documents, `end_id` after each, and how many ids it holds."""
    documents = np.zeros(len(names), _DOCUMENT)
    documents["doc_id"] = names.fill_null(0).to_numpy(zero_copy_only=False)
    documents["missing"] = names.is_null().to_numpy(zero_copy_only=False)
    documents["size"] = np.diff(offsets) + 1
    ids = np.insert(ids, offsets[1:], end_id)
    return _BLOCK.pack(b"IDS1", bits, len(names), len(ids)) + documents.tobytes() + pack(ids, bits), len(ids)


def index_bytes(places: list[tuple[int, int]], at: int) -> bytes:
    """The index of a file whose blocks end at byte `at`."""
    return np.array(places, _PLACE).tobytes() + _TAIL.pack(b"IDSINDEX", at)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = 2) -> None:
    """Encode documents and write their ids, in ascending doc_id order, to files under a new folder `path`.

    Args:
        docs: doc_id and text.  A null text is empty, a null doc_id comes first, and rows of one doc_id
            are put in order of text.
        vocabulary: a byte-level BPE file of the tokenizers library.
        end_id: the id written after each document.
    """
    spark = docs.sparkSession
    V.use_small_batches(spark)
    text = Path(vocabulary).read_bytes()
    bits = max(Tokenizer.from_str(text.decode()).get_vocab_size() - 1, end_id, 1).bit_length()
    content = spark.sparkContext.broadcast(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = before = 0
        places = []
        for batch in batches:
            row, names = 0, batch.column("doc_id")
            for ids, offsets in _encoder(content.value)(batch.column("text")):
                block, size = block_bytes(names.slice(row, len(offsets) - 1), ids, offsets, bits, end_id)
                row += len(offsets) - 1
                places.append((at, before))
                at, before = at + len(block) + 1, before + size
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["value"])
        if places:
            yield pa.RecordBatch.from_arrays([pa.array([index_bytes(places, at)], pa.binary())], ["value"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows = ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
    rows.write.option("lineSep", "\n").option("maxRecordsPerFile", 0).text(path)


class TokenFile:
    """Random access to the ids of one file's content."""

    def __init__(self, content: bytes):
        self.data = np.frombuffer(content, np.uint8)
        mark, at = _TAIL.unpack_from(content, len(content) - _TAIL.size - 1)
        if mark != b"IDSINDEX":
            raise ValueError("not a token file, or cut short")
        self.content, self.places = content, np.frombuffer(content, _PLACE, (len(content) - 1 - _TAIL.size - at) // _PLACE.itemsize, at)

    def block(self, number: int) -> tuple[int, np.ndarray, np.ndarray]:
        """(bits, documents, packed ids) of a block."""
        at = int(self.places["at"][number])
        _, bits, documents, ids = _BLOCK.unpack_from(self.content, at)
        start = at + _BLOCK.size + documents * _DOCUMENT.itemsize
        return bits, np.frombuffer(self.content, _DOCUMENT, documents, at + _BLOCK.size), self.data[start : start + -(-ids * bits // 8)]

    def ids(self, first: int, stop: int) -> np.ndarray:
        """The ids number `first` to `stop` of the file, read from the blocks that hold them."""
        out = [np.zeros(0, np.uint32)]
        number = int(np.searchsorted(self.places["ids_before"], first, "right")) - 1
        while first < stop and number < len(self.places):
            bits, documents, packed = self.block(number)
            before = int(self.places["ids_before"][number])
            end = min(stop, before + int(documents["size"].sum()))
            out.append(unpack(packed, bits, first - before, end - before))
            first, number = end, number + 1
        return np.concatenate(out)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files back: file, doc_id, before (ids of the file before the document's) and ids, unsigned 32-bit little-endian."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                file = TokenFile(content.as_py())
                for number, before in enumerate(file.places["ids_before"].tolist()):
                    bits, documents, packed = file.block(number)
                    ends = np.cumsum(documents["size"].astype(np.int64))
                    ids = unpack(packed, bits, 0, int(ends[-1])).astype("<u4")
                    firsts = ends - documents["size"]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name] * len(documents), pa.string()),
                            pa.array(documents["doc_id"], pa.int64(), mask=documents["missing"].astype(bool)),
                            pa.array(firsts + before, pa.int64()),
                            pa.array([ids[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()),
                        ],
                        ["file", "doc_id", "before", "ids"],
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(read, "file string, doc_id long, before long, ids binary")


def token_file_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write token files under the shared folder and return what they hold for each document.

    Returns doc_id, start (ids of all documents before it), n_tokens (its end id included) and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    path = f"{new_run_root(docs.sparkSession, 'token-files')}/ids"
    write_token_files(docs, vocabulary, path)
    read = read_token_files(docs.sparkSession, path).select(
        "file", "doc_id", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    read = stored(read, "token-report")
    # One row per file, so this order needs no more than one task.
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("size"), F.min("doc_id").alias("least"))
    order = Window.orderBy(F.asc_nulls_first("least"), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("earlier"))
    return read.join(files, "file").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
