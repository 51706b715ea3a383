"""Texts split into the pieces that BPE tokenizers encode one by one.

Those of byte-level tokenizers follow the pattern
's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
found here from the class of each character and its neighbours.  Most pieces repeat, so a
worker looks them up in a table of those it has encoded, and encodes only the others.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gridledger.llm import vectors as V

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode's white space.
_WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: A worker remembers up to 2 ** MEMORY_BITS pieces of up to SHORT ids, in some 40 MB.
MEMORY_BITS, SHORT = 20, 8


@cache
def _classes() -> np.ndarray:
    # Unicode keeps the planes from 4 on free of letters and numbers.
    first = "".join(unicodedata.category(chr(i))[0] for i in range(0x40000))
    letters = np.flatnonzero(np.frombuffer(first.encode(), np.uint8) == ord("L"))
    numbers = np.flatnonzero(np.frombuffer(first.encode(), np.uint8) == ord("N"))
    out = np.full(0x110000, OTHER, np.uint8)
    out[letters], out[numbers], out[_WHITE] = LETTER, NUMBER, SPACE
    return out


def piece_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces begin in code points of texts that lie end to end."""
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = _classes()[codes]
    first = np.zeros(len(codes) + 1, bool)
    first[offsets] = True
    final, first = first[1:], first[:-1]
    before, after = np.empty_like(kind), np.empty_like(kind)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    before[0] = after[-1] = OTHER
    blank_before = np.concatenate([[False], codes[:-1] == 0x20])
    # The last blank before a word is a piece of its own, or the word's first character.
    blank = (kind == SPACE) & ((before != SPACE) | ((after != SPACE) & ~final))
    starts = first | blank | ((kind != SPACE) & (kind != before) & ~blank_before)
    mark = np.flatnonzero(starts & (codes == 0x27) & (after == LETTER) & ~final)
    if len(mark):
        padded = np.concatenate([codes, [0, 0]])
        end = np.searchsorted(offsets, mark, "right")
        one, two = padded[mark + 1], np.where(mark + 2 < offsets[end], padded[mark + 2], 0)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        starts[mark[short | long] + 1] = False
        rest = mark + np.where(short, 2, 3)
        inside = (short | long) & (rest < offsets[end])
        rest = rest[inside]
        starts[rest[kind[rest] == LETTER]] = True
    return np.flatnonzero(starts)


#: The character that stands for each byte in byte-level vocabularies: printable Latin-1 ones for themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))}

#: The end of Latin Extended-B; no letter up to it combines with another.
_LAST_LATIN = "\u024f"


def _tokenizer(content: bytes) -> Tokenizer:
    # A task has one core; more threads would only wait for each other.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.encode_special_tokens = True
    return tokenizer


def byte_level_encode(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    """A function that encodes pieces by a byte-level BPE file of the tokenizers library.

    Pieces need no further splitting, so they go straight to the file's BPE model.
    """
    tokenizer = _tokenizer(content)
    if tokenizer.normalizer is not None:
        raise ValueError("a byte-level vocabulary that alters texts isn't supported")
    model = tokenizer.model
    return lambda pieces: [[t.id for t in model.tokenize(p.encode().decode("latin-1").translate(_BYTE_CHARACTERS))] for p in pieces]


def lower_word_encode(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    """A function that encodes the pieces of `word_pieces` by a BPE file of the tokenizers library for lower-cased words.

    Pieces that need no further splitting go straight to the BPE model: those of ASCII characters without an apostrophe,
    and words of Latin letters.  Others are first split by the tokenizer.
    """
    tokenizer = _tokenizer(content)
    model = tokenizer.model

    def lowered(piece: str) -> str | None:
        """The piece in lower case if it needs no splitting."""
        low = piece.lower()
        simple = "'" not in piece if piece.isascii() else piece.isalpha() and max(piece) <= _LAST_LATIN and len(low) == len(piece)
        return low if simple else None

    def encode(pieces: list[str]) -> list[list[int]]:
        simple = [lowered(p) for p in pieces]
        others = iter(tokenizer.encode_batch_fast([p for p, s in zip(pieces, simple) if s is None], add_special_tokens=False))
        return [next(others).ids if s is None else [t.id for t in model.tokenize(s.encode().decode("latin-1").translate(_BYTE_CHARACTERS))] for s in simple]

    return encode


class Memory:
    """The ids of pieces, by their hashes, in a table in which a new piece takes the place of an older one.

    `encode` turns a list of pieces into a list of id sequences; it is called for pieces that the table lacks.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.names = np.zeros(1 << MEMORY_BITS, np.uint64)
        self.names[0] = ~np.uint64(0)  # belongs into the last place, so that no piece is found in an empty table
        self.sizes = np.zeros(1 << MEMORY_BITS, np.uint8)
        self.ids = np.zeros((SHORT, 1 << MEMORY_BITS), np.uint32)

    def __call__(self, names: np.ndarray, pieces: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and where those of each begin, with the end of the last.

        `names` are the pieces' hashes; `pieces` gives the texts of those at some places.
        """
        slots = (names >> np.uint64(64 - MEMORY_BITS)).astype(np.int64)
        missing = self.names[slots] != names
        sizes = self.sizes[slots].astype(np.int64)
        new = np.flatnonzero(missing)
        if len(new):
            own, first, which = np.unique(names[new], return_index=True, return_inverse=True)
            encoded = self.encode(pieces(new[first]))
            counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
            flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(counts.sum()))
            sizes[new] = counts[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.empty(ends[-1], np.uint32)
        for i in range(SHORT):
            at = np.flatnonzero(~missing & (sizes > i))
            ids[ends[at] + i] = self.ids[i, slots[at]]
        if len(new):
            begins = np.cumsum(counts) - counts
            places = V.gather(np.arange(len(ids)), ends[new], sizes[new])
            ids[places] = V.gather(flat, begins[which], sizes[new])
            slots = (own >> np.uint64(64 - MEMORY_BITS)).astype(np.int64)
            kept = (counts <= SHORT) & np.append(slots[1:] != slots[:-1], True)
            self.names[slots[kept]], self.sizes[slots[kept]] = own[kept], counts[kept]
            for i in range(SHORT):
                longer = kept & (counts > i)
                self.ids[i, slots[longer]] = flat[begins[longer] + i]
        return ids, ends


class PieceEncoder:
    """Encodes texts through a function that turns a list of pieces into a list of id sequences."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.memory = Memory(encode)

    def __call__(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, offsets of the texts in them) for runs of texts; a null is an empty text."""
        for _, data, offsets in V.text_chunks(column):
            text = data.tobytes().decode()
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            starts = piece_starts(codes, at)
            stops = np.append(starts[1:], len(codes))

            def pieces(wanted: np.ndarray) -> list[str]:
                return [text[a:b] for a, b in zip(starts[wanted].tolist(), stops[wanted].tolist())]

            ids, ends = self.memory(V.span_hashes(codes, starts, stops), pieces)
            yield ids, ends[np.searchsorted(starts, at)]


_KIND = np.full(256, OTHER, np.uint8)
_KIND[~V.NOT_BLANK] = SPACE
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
_KIND[range(0x30, 0x3A)] = NUMBER


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops of pieces in UTF-8 bytes of texts that lie end to end, and bytes by which equal pieces are known.

    Words of ASCII characters without an apostrophe are cut into runs of letters, single digits and runs of
    other characters, and don't depend on the case of their letters.  Other words stay whole.
    """
    starts, stops, _ = V.word_spans(data, offsets, V.NOT_BLANK)
    known, kind = V.LOWER[data], _KIND[data]
    hard = np.concatenate([[0], np.cumsum((data >= 0x80) | (data == 0x27))])
    hard = hard[stops] > hard[starts]
    cuts = kind == NUMBER
    cuts[1:] |= kind[1:] != kind[:-1]
    cuts &= kind != SPACE
    whole = V.gather(np.arange(len(data)), starts[hard], (stops - starts)[hard])
    known[whole], cuts[whole] = data[whole], False
    cuts[starts] = True
    pieces = np.flatnonzero(cuts)
    ends = np.minimum(np.append(pieces[1:], len(data)), stops[np.searchsorted(starts, pieces, "right") - 1])
    return pieces, ends, known


class WordEncoder:
    """Encodes texts by a tokenizer that drops white space, lower-cases, and keeps letters, digits and other characters apart."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.memory = Memory(encode)

    def __call__(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (ids, offsets of the texts in them) for runs of texts; a null is an empty text."""
        for _, data, offsets in V.text_chunks(column):
            starts, stops, known = word_pieces(data, offsets)
            content = data.tobytes()

            def pieces(wanted: np.ndarray) -> list[str]:
                return [content[a:b].decode() for a, b in zip(starts[wanted].tolist(), stops[wanted].tolist())]

            ids, ends = self.memory(V.span_hashes(known, starts, stops), pieces)
            yield ids, ends[np.searchsorted(starts, offsets)]
