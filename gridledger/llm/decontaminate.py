"""Find and remove passages of benchmark items in documents with a generalised suffix automaton."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from gridledger.llm import vectors as V
from gridledger.llm.storage import stored, unused_name

#: Item words in one automaton, some 100 MB; further items go into further passes over the documents.
BLOCK_WORDS = 100_000

_WORD = ((V._BYTES >= 0x30) & (V._BYTES <= 0x39)) | ((V._BYTES >= 0x61) & (V._BYTES <= 0x7A)) | (V._BYTES >= 0x80)
#: Lower-cases A-Z and turns every byte that is no letter, digit or part of a non-ASCII character into a blank.
_NORMAL = np.where(_WORD[V.LOWER], V.LOWER, 0x20).astype(np.uint8)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_NORMAL.tobytes()).split()


class SuffixAutomaton:
    """All word runs of a set of items; walking a text tracks the longest run that ends at each word.

    An item shorter than `window` counts where it occurs as a whole, a longer one where any
    `window` consecutive words of it do.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for words in {tuple(words) for _, words in items}:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: (length, item) of the windows that end there.
        self.ends: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size = min(window, len(words))
            state = matched = 0
            for word in words:
                state, matched = self.next[state][word], matched + 1
                while self.length[self.link[state]] >= size and state:
                    state = self.link[state]
                matched = min(matched, self.length[state])
                if matched >= size:
                    self.ends.setdefault(state, {}).setdefault(size, set()).add(name)
        #: By state: the nearest state with windows on the way to the root, itself included.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.ends else self.nearest[self.link[state]]

    def _add(self, after: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, old: int) -> int:
        """Give the runs of `old` that continue `state` a state of their own."""
        new = self._add(dict(self.next[old]), self.link[old], self.length[state] + 1)
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        old = self.next[last].get(word)
        if old is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new, state = self._add({}, 0, self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            old = self.next[state][word]
            self.link[new] = old if self.length[old] == self.length[state] + 1 else self._split(state, word, old)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Yield (first word, end, items) of each window that occurs in a text."""
        after, link, length, nearest = self.next, self.link, self.length, self.nearest
        root, state, matched = after[0], 0, 0
        for at, word in enumerate(words):
            if not state:
                state = root.get(word, 0)
                matched = 1 if state else 0
            else:
                while state and word not in after[state]:
                    state = link[state]
                    matched = length[state]
                to = after[state].get(word)
                state, matched = (0, 0) if to is None else (to, matched + 1)
            found = nearest[state]
            while found:
                for size, names in self.ends[found].items():
                    if size <= matched:
                        yield at + 1 - size, at + 1, names
                found = nearest[link[found]]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items with their words, in blocks of about BLOCK_WORDS words; one block at least."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if row[0] is not None and row[1] is not None:
            block.append((row[0], words_of(row[1].encode())))
            size += len(block[-1][1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def without_spans(text: bytes, hits: np.ndarray) -> bytes:
    """Cut the words marked in `hits` out of a text, with all that stands between neighbouring ones."""
    data = np.frombuffer(text, np.uint8)
    starts, stops, _ = V.word_spans(V.LOWER[data], np.array([0, len(data)]), _WORD)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hits, [False]]).astype(np.int8)))
    kept, at = [], 0
    for first, last in zip(edges[::2], edges[1::2]):
        kept.append(text[at : starts[first]])
        at = stops[last - 1]
    return b"".join([*kept, text[at:]])


_FOUND = "struct<n_words: long, spans: array<struct<first: int, stop: int>>, items: array<string>>"
_KINDS = [pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())])), pa.list_(pa.string())]


def _scanner(automaton: Broadcast) -> Callable[[Column], Column]:
    """A function of a binary text column that gives its word count, hit spans and items."""
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words = words_of(text or b"")
            spans: list[tuple[int, int]] = []
            items: set[str] = set()
            for first, stop, names in automaton.value.matches(words):
                items |= names
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, stop))
            rows.append((len(words), [{"first": a, "stop": b} for a, b in spans], sorted(items)))
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(_KINDS)], ["n_words", "spans", "items"])

    return F.arrow_udf(scan, _FOUND)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, column: str = "contamination") -> DataFrame:
    """Add a struct column with the benchmark passages in each document's text.

    Args:
        docs: a frame with `text`; all its columns are kept, one named `column` is replaced.
        benchmark: item_id and text.  Items without an id or without words match nothing.
        window: consecutive item words that count as a passage; a shorter item counts as a whole.

    The struct holds n_words, spans (first and end word of each run of hit words) and items (the
    ids, as strings in order, of the items found).  A null text has no words.
    """
    V.use_small_batches(docs.sparkSession)
    found = docs.drop(column)
    for at, block in enumerate(_blocks(benchmark)):
        new = _scanner(docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block, window)))(F.col("text").cast("binary"))
        if at:
            found = stored(found, "contamination")
            old, latest = F.col(column), unused_name(found, "latest")
            found = found.withColumn(latest, new).withColumn(
                column,
                F.struct(
                    old["n_words"].alias("n_words"),
                    F.concat(old["spans"], F.col(latest)["spans"]).alias("spans"),
                    F.array_sort(F.array_union(old["items"], F.col(latest)["items"])).alias("items"),
                ),
            ).drop(latest)
        else:
            found = found.withColumn(column, new)
    return found


def _hit_words(count: int, spans: list[dict] | None) -> np.ndarray:
    hits = np.zeros(count, bool)
    for span in spans or ():
        hits[span["first"] : span["stop"]] = True
    return hits


@F.arrow_udf(LongType())
def hit_words(contamination: pa.Array) -> pa.Array:
    """How many words of a text lie in a benchmark passage."""
    return pa.array([int(_hit_words(x["n_words"], x["spans"]).sum()) for x in contamination.to_pylist()], pa.int64())


@F.arrow_udf(StringType())
def cleaned_text(texts: pa.Array, contamination: pa.Array) -> pa.Array:
    """A text, given as binary, without the words of benchmark passages."""
    rows = zip(texts.to_pylist(), contamination.to_pylist())
    return pa.array([t if t is None else (without_spans(t, _hit_words(x["n_words"], x["spans"])) if x["spans"] else t).decode() for t, x in rows], pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_covered: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of documents, and drop those they cover to more than `most_covered`.

    Returns the columns of `docs`; n_chars, where there is one, is counted anew for changed texts.
    """
    mark, hit = unused_name(docs, "contamination"), unused_name(docs, "hit")
    found = find_contamination(docs, benchmark, window, mark).withColumn(hit, hit_words(F.col(mark)))
    clean = found.where(F.col(hit) <= most_covered * F.col(mark)["n_words"])
    changed = clean.withColumn("text", F.when(F.col(hit) > 0, cleaned_text(F.col("text").cast("binary"), F.col(mark))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.when(F.col(hit) > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return changed.select(*docs.columns)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return per document doc_id, n_words, n_hit, n_items, items_sha256 (of the comma-joined ids) and contaminated."""
    found = find_contamination(docs.select("doc_id", "text"), benchmark, window)
    return found.select("doc_id", "contamination", hit_words(F.col("contamination")).alias("n_hit")).select(
        "doc_id",
        "contamination.n_words",
        "n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
