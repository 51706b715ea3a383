"""Byte-level BPE encoding and decoding with Aho-Corasick matches instead of a merge loop.

Two neighbouring tokens can stand in an encoding only if merging their bytes gives these two
tokens again, and a sequence whose neighbours all fit is the encoding.  So the encoder takes the
longest token at each place, tries shorter ones where it doesn't fit, and steps back where none does.
"""

from __future__ import annotations

import base64
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import vectors as V
from gridledger.llm.pieces import PieceEncoder

#: Answers about neighbouring tokens that an encoder remembers.
REMEMBERED = 200_000


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Read a rank file: on each line a token in base64, a blank and its rank, which is its id."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


class BytePairEncoder:
    """Encodes single pieces by the ranks of a vocabulary that holds every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: By token: the two tokens that merge into it, or itself twice for a single byte.
        self.halves: dict[int, tuple[int, int]] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) == 1:
                self.halves[rank] = rank, rank
            elif len(parts := self._merged(token, rank)) == 2:
                self.halves[rank] = ranks[parts[0]], ranks[parts[1]]
        self.pairs = {halves: rank for rank, halves in self.halves.items() if len(self.tokens[rank]) > 1}
        self.fits: dict[tuple[int, int], bool] = {}

    def _merged(self, token: bytes, below: int) -> list[bytes]:
        """Merge a token's bytes by the ranks below a limit."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        """Finds every reachable token, its bytes taken as Latin-1 characters."""
        found = ahocorasick.Automaton()
        for rank in self.halves:
            found.add_word(self.tokens[rank].decode("latin-1"), rank)
        found.make_automaton()
        return found

    @cached_property
    def shorter(self) -> dict[int, int | None]:
        """By token: the longest reachable token that begins it."""
        def prefix(token: bytes) -> int | None:
            options = (self.ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            return next((r for r in options if r in self.halves), None)

        return {rank: prefix(self.tokens[rank]) for rank in self.halves}

    def neighbours(self, one: int, two: int) -> bool:
        """Whether two tokens stay as they are when their joined bytes are merged.

        Undoes their merges from the last to the first.  A merge across the border that would have
        come before the one undone last means that they don't.
        """
        known = self.fits.get((one, two))
        if known is not None:
            return known
        a, b, limit, fit = one, two, len(self.tokens) + 256, None
        while fit is None:
            across = self.pairs.get((a, b))
            left, right = self.halves[b][0], self.halves[a][1]
            if across is not None and across < limit:
                fit = False
            elif left == b and right == a:
                fit = True
            elif left == b or (right != a and a > b):
                limit, a = a, right
            else:
                limit, b = b + 1, left
        if len(self.fits) > REMEMBERED:
            self.fits.clear()
        self.fits[one, two] = fit
        return fit

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one piece of text."""
        data = piece.encode()
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        longest = [0] * len(data)
        for end, rank in self.matcher.iter(data.decode("latin-1")):
            longest[end + 1 - len(self.tokens[rank])] = rank
        out: list[int] = []
        blocked, at = set(), 0
        option: int | None = longest[0] if data else None
        while at < len(data):
            while option is not None:
                end = at + len(self.tokens[option])
                if end not in blocked and (not out or self.neighbours(out[-1], option)):
                    break
                option = self.shorter[option]
            if option is None:
                blocked.add(at)
                option = out.pop()
                at -= len(self.tokens[option])
            else:
                out.append(option)
                at = end
                option = longest[at] if at < len(data) else None
        return out


@lru_cache(1)
def _encoder(content: bytes) -> tuple[PieceEncoder, np.ndarray, np.ndarray]:
    """An encoder of texts, and the vocabulary's bytes end to end with their offsets."""
    encoder = BytePairEncoder(parse_ranks(content))
    words = [encoder.tokens.get(i, b"") for i in range(max(encoder.tokens) + 1)]
    return PieceEncoder(lambda pieces: [encoder.encode_piece(p) for p in pieces]), np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])


def decode(ids: np.ndarray, letters: np.ndarray, offsets: np.ndarray) -> bytes:
    """Join the bytes of token ids."""
    return V.gather(letters, offsets[ids], offsets[ids + 1] - offsets[ids]).tobytes()


def encode_texts(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """The token ids of a text column as an array; a null is an empty text.

    `vocabulary` is a rank file of a few megabytes, which the driver reads and sends to every executor.
    """
    content = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def encode(texts: pa.Array) -> pa.Array:
        ends, parts = [np.zeros(1, np.int64)], []
        for ids, offsets in _encoder(content.value)[0](texts):
            ends.append(offsets[1:] + ends[-1][-1])
            parts.append(ids.astype(np.int32))
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The bytes of a column of token ids; a null gives a null."""
    content = spark.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def joined(lists: pa.Array) -> pa.Array:
        _, letters, offsets = _encoder(content.value)
        rows = (lists[i] for i in range(len(lists)))
        return pa.array([decode(r.values.to_numpy(), letters, offsets) if r.is_valid else None for r in rows], pa.binary())

    return F.arrow_udf(joined, "binary")(ids)


def with_token_ids(docs: DataFrame, vocabulary: str, column: str = "token_ids") -> DataFrame:
    """Add the token ids of `text`; a column of that name is replaced."""
    V.use_small_batches(docs.sparkSession)
    return docs.withColumn(column, encode_texts(docs.sparkSession, F.col("text"), vocabulary))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode texts, decode the ids, and return doc_id, n_tokens, ids_sha256 (decimal ids joined by commas) and decoded_sha256."""
    encoded = with_token_ids(docs.select("doc_id", "text"), vocabulary, "ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids(docs.sparkSession, F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
