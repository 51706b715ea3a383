"""A trigram language model in Elias-Fano tries, dealt over the cluster by the predicted word.

With c for counts in the training texts, P(w) = (c(w) + 1) / (N + V + 1), a weight m, and a weight b(v),

    P(w | u v) = (c(u, v, w) + b(v) (c(v, w) + m P(w))) / (c(u, v) + b(v) (c(v) + m))

so a word backs off to the pairs, and from them to the single words, where the longer context is rare.
The numerator needs counts of w and what precedes it, the denominator those of v, so a text's log
probability is a sum in which each part needs the counts of one word.  The trie of a shard holds some
words, below each the words seen before it, and below these the words before them.  The tokens of the
texts go to the shards in compact blocks, and sums per text come back.  Words that hold a large share
of all tokens are few; their counts are broadcast and the words before them are dealt over all shards.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm import vectors as V
from gridledger.llm.elias_fano import EliasFano, pack_bits, take_bits
from gridledger.llm.labelled import remainder
from gridledger.llm.storage import stored

#: Weight of a word's overall probability against the counts after its predecessor.
WEIGHT = 100.0
#: b(v): weight of the counts after one word against those after two.  Beyond the least count of a
#: frequent word it falls, so that the pairs after very common words don't outweigh the triples.
PAIR_WEIGHT = 0.05
#: A word with at least this share of the tokens is frequent: there can't be more than 10,000.
FREQUENT = 1e-4
#: Training tokens in a shard, on average, and words in a block of texts.
SHARD_TOKENS, BLOCK_WORDS = 2_500_000, 800_000

#: Words are known by 56 bits of their hash, preceding words by 32.
START, END = np.uint64(1), np.uint64(2)
_WORD_BITS = 56
#: Columns of dealt n-grams, each level with the number of entries below it.
_GRAMS = {"words": np.uint64, "pairs": np.uint32, "before": np.uint32, "triples": np.uint32, "earlier": np.uint32, "times": np.uint32}


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, offsets) for runs of texts: lower-cased non-blank words, and END after each text."""
    for _, data, offsets in V.text_chunks(texts):
        starts, stops, firsts = V.word_spans(data, offsets, V.NOT_BLANK)
        words = V.span_hashes(V.LOWER[data], starts, stops) >> np.uint64(64 - _WORD_BITS)
        yield np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


@dataclass
class Block:
    """The tokens of some texts: each with the two before it and the number of its text."""

    word: np.ndarray
    before: np.ndarray
    earlier: np.ndarray
    text: np.ndarray
    ids: pa.Array

    @property
    def sizes(self) -> np.ndarray:
        """Tokens per text."""
        return np.bincount(self.text, minlength=len(self.ids))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Gather texts until they have BLOCK_WORDS words, and at most 60,000 of them."""
    words, before, earlier, numbers, ids, count, size = [], [], [], [], [], 0, 0

    def block() -> Block:
        return Block(*(np.concatenate(x) for x in (words, before, earlier, numbers)), pa.concat_arrays(ids))

    for batch in batches:
        ids.append(batch.column("doc_id"))
        for hashes, offsets in tokens(batch.column("text")):
            words.append(hashes)
            for last, found in ((words, before), (before, earlier)):
                previous = np.empty(len(hashes), np.uint32)
                previous[1:], previous[offsets[:-1]] = last[-1][:-1].astype(np.uint32), START
                found.append(previous)
            numbers.append(np.repeat(np.arange(count, count + len(offsets) - 1, dtype=np.uint16), np.diff(offsets)))
            count, size = count + len(offsets) - 1, size + len(hashes)
        if size >= BLOCK_WORDS or count + V.BATCH_ROWS > 60_000:
            yield block()
            words, before, earlier, numbers, ids, count, size = [], [], [], [], [], 0, 0
    if ids and words:
        yield block()


def _runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of the runs of equal rows in sorted columns, and the lengths of the runs."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _nested(word: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> list[np.ndarray]:
    """The columns _GRAMS of sorted tokens."""
    first, times = _runs(word, before, earlier)
    word, before, earlier = word[first], before[first], earlier[first]
    first, triples = _runs(word, before)
    word, before = word[first], before[first]
    first, pairs = _runs(word)
    return [x.astype(kind) for x, kind in zip((word[first], pairs, before, triples, earlier, times), _GRAMS.values())]


def _slices(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The shards that occur in sorted numbers, and where."""
    first, lengths = _runs(shard)
    for at, length in zip(first.tolist(), lengths.tolist()):
        yield int(shard[at]), slice(at, at + length)


@dataclass
class Counts:
    """What every shard needs to know: totals, and the counts of frequent words and of END."""

    tokens: int
    words: int
    texts: int
    frequent: np.ndarray
    counts: np.ndarray

    def __post_init__(self) -> None:
        """Prepare b(v) by the 32 bits by which preceding words are known."""
        least = FREQUENT * self.tokens
        names, counts = np.append(self.frequent, START).astype(np.uint32), np.append(self.counts, self.texts)
        self._names, first = np.unique(names, return_index=True)
        self._weights = PAIR_WEIGHT * np.where(counts > least, least / np.maximum(counts, 1), 1)[first]

    def pair_weight(self, words: np.ndarray) -> np.ndarray:
        """b(v) of words that are known by 32 bits."""
        at = np.minimum(np.searchsorted(self._names, words), len(self._names) - 1)
        return np.where(self._names[at] == words, self._weights[at], PAIR_WEIGHT)

    @property
    def start(self) -> float:
        """The denominator of a text's first word."""
        return self.texts + float(self.pair_weight(np.array([START], np.uint32))[0]) * (self.texts + WEIGHT)

    @property
    def shards(self) -> int:
        return self.tokens // SHARD_TOKENS + 1

    def of(self, words: np.ndarray) -> np.ndarray:
        """Counts of frequent words, -1 for others."""
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.counts[at], -1)

    def shard(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Where a pair is kept: by its word, or by both words if that is frequent."""
        salt = np.where(self.of(words) >= 0, before.astype(np.uint64) + np.uint64(1), np.uint64(0))
        return (V.mix(words + salt * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.shards)).astype(np.int32)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Overall probability of words with these counts."""
        return (counts + 1) / (self.tokens + self.words + 1)


def _short(counts: np.ndarray) -> np.ndarray:
    """Counts as the upper halves of 32-bit floats: exact up to 256, then within 0.4 %."""
    return ((counts.astype("<f4").view("<u4") + np.uint32(0x8000)) >> np.uint32(16)).astype("<u2")


class Level:
    """Words below those of the level above: entry i there has the places from pointer i up to pointer i + 1 here."""

    def __init__(self, pointers: np.ndarray, words: np.ndarray, counts: np.ndarray):
        self.pointers, self.words, self.counts = EliasFano(pointers), words.view("<u4"), counts.view("<u2")

    @staticmethod
    def pack(lengths: np.ndarray, words: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Pack the runs of ascending words that belong to each entry above."""
        ends = np.append(0, np.cumsum(lengths)).astype(np.uint64)
        return [EliasFano.pack(ends, len(words) + 1), words.astype("<u4").tobytes(), _short(counts).tobytes()]

    def find(self, above: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and count of each wanted word below an entry; -1 and 0 if it isn't there, or the entry is -1."""
        places, counts = np.full(len(wanted), -1), np.zeros(len(wanted))
        asked = np.flatnonzero(above >= 0)
        entries, own = np.unique(above[asked], return_inverse=True)
        left, end, wanted = self.pointers.at(entries)[own], self.pointers.at(entries + 1)[own], wanted[asked]
        right = end.copy()
        while (open_ := np.flatnonzero(left < right)).size:
            middle = (left[open_] + right[open_]) // 2
            smaller = self.words[middle] < wanted[open_]
            left[open_[smaller]] = middle[smaller] + 1
            right[open_[~smaller]] = middle[~smaller]
        found = np.flatnonzero(left < end)
        found = found[self.words[left[found]] == wanted[found]]
        places[asked[found]] = left[found]
        counts[asked[found]] = (self.counts[left[found]].astype("<u4") << np.uint32(16)).view("<f4")
        return places, counts


class Trie:
    """One shard: words with their counts, below each the words before it, and below these the words before them."""

    _HEAD = struct.Struct("<9Q")

    def __init__(self, buffer: np.ndarray):
        self.count_bits, *sizes = self._HEAD.unpack(buffer[: self._HEAD.size].tobytes())
        parts, at = [], self._HEAD.size
        for size in sizes:
            parts.append(buffer[at : at + size])
            at += -(-size // 8) * 8
        self.words, self.counts = EliasFano(parts[0]), parts[1]
        self.pairs, self.triples = Level(*parts[2:5]), Level(*parts[5:])

    @staticmethod
    def pack(word: np.ndarray, before: np.ndarray, earlier: np.ndarray, count: np.ndarray, known: Counts) -> bytes:
        """Pack the distinct triples of a shard, which are sorted by word, preceding word and the one before."""
        names, pairs, before, triples, earlier, _ = _nested(word, before, earlier)

        def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, np.cumsum(lengths, dtype=np.int64) - lengths) if len(lengths) else values

        twice = sums(count, triples)
        common = known.of(names)
        totals = np.where(common >= 0, common, sums(twice, pairs))
        bits = int(totals.max(initial=1)).bit_length()
        parts = [EliasFano.pack(names, 1 << _WORD_BITS), pack_bits(totals.astype(np.uint64), bits), *Level.pack(pairs, before, twice), *Level.pack(triples, earlier, count)]
        return Trie._HEAD.pack(bits, *map(len, parts)) + b"".join(part + bytes(-len(part) % 8) for part in parts)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the shard, and its count; -1 and 0 for unknown words."""
        at, found = self.words.successor(words)
        out = np.zeros(len(words), np.int64)
        out[found] = take_bits(self.counts, at[found], self.count_bits).astype(np.int64)
        return np.where(found, at, -1), out


def count_words(docs: DataFrame) -> Counts:
    """Count the tokens of all texts; only frequent words come to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words, counts = np.unique(block.word, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(counts)], ["word", "count"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counted = stored(counted, "word-counts")
    total, words, texts = counted.agg(F.sum("count"), F.count("*"), F.max(F.when(F.col("word") == int(END), F.col("count")))).first()
    frequent = dict(counted.where(F.col("count") >= FREQUENT * (total or 0)).collect()) | {int(END): texts or 0}
    names = sorted(frequent)
    return Counts(total or 0, words, texts or 0, np.array(names, np.uint64), np.array([frequent[n] for n in names]))


def _trie(parts: list[list[np.ndarray]], known: Counts) -> np.ndarray:
    """The trie of a shard from the columns _GRAMS of its blocks; triples that are counted 0 times are left out."""
    words, pairs, before, triples, earlier, count = (np.concatenate(x) for x in zip(*parts))
    seen = np.flatnonzero(count)
    word, before, earlier, count = np.repeat(np.repeat(words, pairs), triples)[seen], np.repeat(before, triples)[seen], earlier[seen], count[seen]
    order = np.lexsort((earlier, before, word))
    word, before, earlier = word[order], before[order], earlier[order]
    first, _ = _runs(word, before, earlier)
    sums = np.add.reduceat(count[order].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    return np.frombuffer(Trie.pack(word[first], before[first], earlier[first], sums, known), np.uint8)


def _columns(rows: pa.Table, row: int, names: dict[str, type]) -> list[np.ndarray]:
    return [np.frombuffer(rows[c][row].as_buffer(), kind) for c, kind in names.items()]


def fit_language_model(docs: DataFrame) -> tuple[DataFrame, Counts]:
    """Fit the model on the texts of `docs` (doc_id, text): a stored table of tries by shard, and the shared counts."""
    V.use_small_batches(docs.sparkSession)
    known = count_words(docs)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        trie = _trie([_columns(rows, row, _GRAMS) for row in range(len(rows))], shared.value)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "trie": pa.array([trie.tobytes()], pa.binary())})

    grams = _dealt(docs.select("doc_id", "text", F.lit(True).alias("learned")), shared).select("shard", *_GRAMS)
    return stored(grams.groupBy("shard").applyInArrow(build, "shard int, trie binary"), "language-model"), known


#: Sums per text that a shard returns for a block.
_SUMS = {"text": np.uint16, "known": np.uint32, "base": np.float64, "score": np.float64}
#: A block's texts and whether each is learnt from, one bit a text.
_TEXTS = {"texts": np.uint16, "learned": np.uint8}
_DEALT = f"shard int, block long, {', '.join(f'{c} binary' for c in (*_GRAMS, *_TEXTS))}, ids array<long>, sizes binary"
_FOUND = f"block long, {', '.join(f'{c} binary' for c in _SUMS)}, ids array<long>, sizes binary"


def _dealt(docs: DataFrame, shared: Broadcast[Counts]) -> DataFrame:
    """The tokens of documents (doc_id, text, learned) in blocks, each cut into a row for every shard that it needs."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, part = shared.value, TaskContext.get().partitionId()
        flags: list[np.ndarray] = []

        def read() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                flags.append(batch.column("learned").to_numpy(zero_copy_only=False))
                yield batch

        for number, block in enumerate(_blocks(read())):
            learned = np.packbits(np.concatenate(flags)).tobytes()
            flags.clear()
            shard = common.shard(block.word, block.before)
            order = np.lexsort((block.text, block.earlier, block.before, block.word, shard))
            word, before, earlier, text = (x[order] for x in (block.word, block.before, block.earlier, block.text))
            # Equal blocks differ by their places. The texts are in the name so that a task retried on rows in another order can't mix two blocks.
            name = hash((part, number, int(V.mix((V.mix(word) * V.keys(len(word), 307)).sum(keepdims=True))[0]), *block.ids.to_pylist()))
            places = dict(_slices(shard[order]))
            # The first of the shards that the block needs also brings the list of its texts.
            ids = pa.ListArray.from_arrays(pa.array([0, *[len(block.ids)] * len(places)], pa.int32()), block.ids)
            sizes = pa.array([block.sizes.astype(np.int64).tobytes(), *[None] * (len(places) - 1)], pa.binary())
            rows = [[*_nested(word[at], before[at], earlier[at]), text[at]] for at in places.values()]
            columns = [pa.array([r[i].tobytes() for r in rows], pa.binary()) for i in range(len(_GRAMS) + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int32()), pa.array([name] * len(rows), pa.int64()), *columns, pa.array([learned] * len(rows), pa.binary()), ids, sizes],
                ["shard", "block", *_GRAMS, *_TEXTS, "ids", "sizes"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", "learned").mapInArrow(deal, _DEALT)


def _looked_up(trie: Trie | None, rows: pa.Table, common: Counts) -> pa.Table:
    """Sums per text of a shard's part of each block's tokens."""
    out: list[list[bytes]] = []
    for row in range(len(rows)):
        word, pairs, before, triples, earlier, times, text = _columns(rows, row, _GRAMS | {"texts": np.uint16})
        counts, twice, thrice = (np.zeros(len(x)) for x in (word, before, earlier))
        if trie:
            place, counts = trie.find(word)
            place, twice = trie.pairs.find(np.repeat(place, pairs), before)
            _, thrice = trie.triples.find(np.repeat(place, triples), earlier)
        frequent = common.of(word)
        counts = np.where(frequent < 0, counts, frequent)
        above = common.pair_weight(before) * (twice + np.repeat(WEIGHT * common.share(counts), pairs))
        # Each word also pays for the denominator of the word after it, which END doesn't have.
        below = np.log10(twice + np.repeat(common.pair_weight(word.astype(np.uint32)) * (counts + WEIGHT), pairs))
        below[np.repeat(word == END, pairs)] = 0
        score = np.repeat(np.log10(thrice + np.repeat(above, triples)) - np.repeat(below, triples), times)
        seen, base = (np.repeat(np.repeat(np.repeat(x, pairs), triples), times) for x in (counts > 0, np.log10(counts + 1)))
        own = np.flatnonzero(np.bincount(text))
        totals = (np.bincount(text, x)[own] for x in (seen, base, score))
        out.append([x.astype(kind).tobytes() for x, kind in zip((own, *totals), _SUMS.values())])
    found = {c: pa.array([o[i] for o in out], pa.binary()) for i, c in enumerate(_SUMS)}
    return pa.table({"block": rows["block"], **found, "ids": rows["ids"], "sizes": rows["sizes"]})


def _combined(parts: DataFrame, shared: Broadcast[Counts]) -> DataFrame:
    """Add up the sums of each block's texts."""
    def combine(rows: pa.Table) -> pa.Table:
        home = next(i for i in range(len(rows)) if rows["sizes"][i].is_valid)
        sizes, ids = np.frombuffer(rows["sizes"][home].as_py(), np.int64), rows["ids"][home].values
        totals = [np.zeros(len(sizes)) for _ in range(3)]
        for row in range(len(rows)):
            text, *sums = _columns(rows, row, _SUMS)
            for total, part in zip(totals, sums):
                total[text] += part
        base = totals[1] - sizes * np.log10(shared.value.tokens + shared.value.words + 1)
        return pa.table({"doc_id": ids, "n_tokens": sizes, "n_known": totals[0].round().astype(np.int64), "base_score": base, "score": totals[2] - np.log10(shared.value.start)})

    return parts.groupBy("block").applyInArrow(combine, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def score_texts(docs: DataFrame, model: DataFrame, known: Counts) -> DataFrame:
    """Score each text under a fitted model: doc_id, n_tokens, n_known, base_score and score.

    A row of `docs` gives a row; a null text is empty and has its END token alone.  base_score is the
    sum of log10 P(w), score the log10 probability of the text under the model.
    """
    V.use_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def look_up(tries: pa.Table, rows: pa.Table) -> pa.Table:
        return _looked_up(Trie(np.frombuffer(tries["trie"][0].as_buffer(), np.uint8)) if len(tries) else None, rows, shared.value)

    dealt = _dealt(docs.select("doc_id", "text", F.lit(False).alias("learned")), shared)
    return _combined(model.groupBy("shard").cogroup(dealt.groupBy("shard")).applyInArrow(look_up, _FOUND), shared)


def language_model_scores(docs: DataFrame, parts: int = 7, held_out: int = 2) -> DataFrame:
    """Fit on the documents whose crc32(doc_id) mod `parts` isn't `held_out`, and score all.

    The tokens of all texts are dealt once: a shard builds its trie from those to learn from, then scores all
    of them, as fit_language_model and score_texts would.  Returns the columns of score_texts, held_out and train_tokens.
    """
    V.use_small_batches(docs.sparkSession)
    outside = F.coalesce(remainder("doc_id", parts) == held_out, F.lit(False))
    known = count_words(docs.where(~outside))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def fit_and_look_up(rows: pa.Table) -> pa.Table:
        grams = []
        for row in range(len(rows)):
            *columns, times, text, learned = _columns(rows, row, _GRAMS | _TEXTS)
            taken = np.append(0, np.cumsum(np.unpackbits(learned)[text], dtype=np.int64))
            ends = np.cumsum(times, dtype=np.int64)
            grams.append([*columns, taken[ends] - taken[ends - times]])
        return _looked_up(Trie(_trie(grams, shared.value)), rows, shared.value)

    dealt = _dealt(docs.select("doc_id", "text", (~outside).alias("learned")), shared)
    return _combined(dealt.groupBy("shard").applyInArrow(fit_and_look_up, _FOUND), shared).select(
        "doc_id", outside.alias("held_out"), "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
