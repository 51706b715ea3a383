"""How the vocabulary of sources differs within a language.

Texts are cut into words by translating their bytes once, which lowers letters and blanks everything
else, and splitting the result.  The counts of each document stay sparse.  They travel in compact blocks,
dealt by term, so that a task sees all counts of a term.  It keeps the terms that enough documents have,
as sparse matrices of terms by sources, and these are compared column by column.  All numbers are whole,
so results don't depend on the order of work.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm import vectors as V
from gridledger.llm.storage import stored

#: Shares of terms are counted in parts of this.
UNIT = 1_000_000_000
#: Terms of documents that a task gathers before it adds them up and passes them on.
HELD = 500_000
#: Terms of a matrix, and sources whose pairs are compared at once.
TERMS, SOURCES = 4000, 500
#: Pairs of sources whose sums a task holds, some 32 MB.
HELD_PAIRS = 4_000_000

#: Lower-cases A to Z and blanks all other ASCII characters but letters.
_TABLE = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))

_COUNTS = "block int, langs array<string>, sources array<string>, terms binary, at binary, times binary, documents binary"
_CELLS = "lang string, sources array<string>, totals array<long>, terms binary, n_terms long, term_at binary, source_at binary, times binary"


def words(text: bytes) -> list[bytes]:
    """The lower-cased runs of letters and non-ASCII characters of a UTF-8 text."""
    return text.translate(_TABLE).split()


def _joined(terms: pa.Array) -> bytes:
    """Terms with a blank after each, which none contains."""
    return b"".join(t + b" " for t in terms.to_pylist())


def _split(joined: bytes) -> pa.Array:
    data = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(data == 0x20)
    offsets = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data[data != 0x20].tobytes())])


@dataclass
class _Names:
    """Numbers for (lang, source) pairs in order of appearance."""

    places: dict[tuple[str, str], int] = field(default_factory=dict)

    def of(self, lang: str, source: str) -> int:
        return self.places.setdefault((lang, source), len(self.places))


def _added(groups: np.ndarray, terms: pa.Array, times: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Add up the counts of equal (group, term) pairs."""
    table = pa.table({"group": groups, "term": terms, "times": times, "documents": documents})
    table = table.group_by(["group", "term"], use_threads=False).aggregate([("times", "sum"), ("documents", "sum")]).combine_chunks()
    return table["group"].to_numpy(), table["term"].combine_chunks(), table["times_sum"].to_numpy(), table["documents_sum"].to_numpy()


def _term_counts(docs: DataFrame, blocks: int) -> DataFrame:
    """Counts of terms by (lang, source) in compact rows, dealt over `blocks` by term.

    Each group also has an empty term that is counted 0 times, so that groups of documents without words are known.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, groups, sizes, terms, times = _Names(), [], [], [], []

        def passed() -> Iterator[pa.RecordBatch]:
            empty = len(names.places)
            own = np.concatenate([np.repeat(np.array(groups, np.int64), sizes), np.arange(empty)])
            ones = np.concatenate([np.ones(len(terms), np.int64), np.zeros(empty, np.int64)])
            group, term, sums, documents = _added(own, pa.array(terms + [b""] * empty, pa.large_binary()), np.array(times + [0] * empty, np.int64), ones)
            _, data, offsets = next(V.text_chunks(term, 1 << 62))
            starts, stops = offsets[:-1], offsets[1:]
            filled = stops > starts
            block = np.zeros(len(term), np.int64)
            block[filled] = (V.span_hashes(data, starts[filled], stops[filled]) % np.uint64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            edges = np.searchsorted(block[order], np.arange(blocks + 1))
            langs, sources = ([name[i] for name in names.places] for i in (0, 1))
            for number in np.flatnonzero(np.diff(edges)).tolist():
                at = order[edges[number] : edges[number + 1]]
                used, which = np.unique(group[at], return_inverse=True)
                row = [number, [langs[i] for i in used], [sources[i] for i in used], _joined(term.take(pa.array(at))), which.astype(np.int32).tobytes(), sums[at].tobytes(), documents[at].astype(np.int32).tobytes()]
                yield _row(row, _COUNTS)

        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                own = Counter(words(text.as_buffer().to_pybytes()))
                groups.append(names.of(lang, source))
                sizes.append(len(own))
                terms.extend(own)
                times.extend(own.values())
                if len(terms) > HELD:
                    yield from passed()
                    names = _Names()
                    for held in (groups, sizes, terms, times):
                        held.clear()
        if groups:
            yield from passed()

    named = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))
    return docs.select(*named, F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).mapInArrow(count, _COUNTS)


_KINDS = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string()), "array<long>": pa.list_(pa.int64())}


def _row(values: list, schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array([v], _KINDS[k]) for v, k in zip(values, kinds)], list(names))


def _matrices(counts: DataFrame, least_documents: int) -> DataFrame:
    """Sparse matrices of the kept terms by sources, each of one language, from counts that lie sorted by block."""
    def kept(names: _Names, parts: list[tuple]) -> Iterator[pa.RecordBatch]:
        group, term, times, documents = _added(*(np.concatenate(x) if isinstance(x[0], np.ndarray) else pa.chunked_array(x) for x in zip(*parts)))
        langs, sources = zip(*names.places)
        numbers = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        encoded = term.dictionary_encode()
        key = np.array([numbers[lang] for lang in langs])[group] * len(encoded.dictionary) + encoded.indices.to_numpy()
        distinct, which = np.unique(key, return_inverse=True)
        blank = (pc.binary_length(encoded.dictionary).to_numpy() == 0)[distinct % len(encoded.dictionary)]
        enough = (np.bincount(which, documents, len(distinct)) >= least_documents) & ~blank
        for lang, number in numbers.items():
            own = np.flatnonzero(distinct // len(encoded.dictionary) == number)
            # The last matrix, which may be empty, names the sources that were counted without a term.
            wanted = own[enough[own]]
            cuts = [wanted[i : i + TERMS] for i in range(0, len(wanted), TERMS)] + [own[blank[own]]]
            for some in cuts:
                place = np.full(len(distinct), -1)
                place[some] = np.arange(len(some))
                rows = np.flatnonzero(place[which] >= 0)
                if not len(rows):
                    continue
                used, at = np.unique(group[rows], return_inverse=True)
                totals, real = np.zeros(len(used), np.int64), not blank[some[0]]
                np.add.at(totals, at, times[rows])
                content = _joined(encoded.dictionary.take(pa.array(distinct[some] % len(encoded.dictionary)))) if real else b""
                yield _row([lang, [sources[i] for i in used], totals, content, len(some) * real, place[which[rows]].astype(np.int32).tobytes(), at.astype(np.int32).tobytes(), times[rows].tobytes()], _CELLS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts, current = _Names(), [], None
        for batch in batches:
            for row in range(len(batch)):
                block, langs, sources, terms, at, times, documents = (batch.column(i)[row].as_py() for i in range(7))
                if block != current and parts:
                    yield from kept(names, parts)
                    names, parts = _Names(), []
                current = block
                group = np.array([names.of(*name) for name in zip(langs, sources)])[np.frombuffer(at, np.int32)]
                parts.append((group, _split(terms), np.frombuffer(times, np.int64), np.frombuffer(documents, np.int32).astype(np.int64)))
        if parts:
            yield from kept(names, parts)

    return counts.mapInArrow(merge, _CELLS)


def share(times: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (times + 2) / (total + 2 * terms)), by long division in steps of 1000 that 64 bits hold."""
    rest, whole, out = times + 2, total + 2 * terms, 0
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return out + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q) ** 2 / (p + q))."""
    return (p - q) ** 2 // (p + q)


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their use of words.

    Args:
        docs: text, lang and source, in which a null counts as an empty string; other columns are ignored.
        least_documents: a language keeps the terms that so many of its documents have.
        top: terms reported per source.

    Returns:
        lang, source, part, item, value and rank.  Rows of part `pair` give the gap to each other source
        of the language, over all kept terms.  Rows of part `term` give the `top` terms that the source uses
        more than its language does.  Ranks follow the value, then the item.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    V.use_small_batches(spark)
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = _term_counts(docs, blocks).repartition(blocks, "block").sortWithinPartitions("block")
    cells = stored(_matrices(counts, least_documents), "term-matrices")
    groups = cells.select("lang", F.explode(F.arrays_zip("sources", "totals")).alias("own")).groupBy("lang", F.col("own.sources").alias("source")).agg(F.sum("own.totals").alias("total"))
    # The report has a row for each pair of a language's sources, so the list of sources is small beside it.
    known: dict[str, dict[str, int]] = {}
    for row in groups.collect():
        known.setdefault(row.lang, {})[row.source] = row.total
    sizes = {lang: 0 for lang in known} | {r.lang: r.terms for r in cells.groupBy("lang").agg(F.sum("n_terms").alias("terms")).collect()}
    shared = spark.sparkContext.broadcast((known, sizes))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sizes = shared.value
        gaps: dict[tuple[str, int, int], np.ndarray] = {}
        best: dict[str, list[np.ndarray]] = {}

        def compared() -> Iterator[pa.RecordBatch]:
            """Sums over all matrices so far: a task passes a pair of sources on once, however many matrices it reads."""
            for (lang, low, high), total in gaps.items():
                names = list(known[lang])
                one, two = np.nonzero(np.arange(low, low + len(total))[:, None] < np.arange(high, high + total.shape[1]))
                yield _report(lang, "pair", [names[low + i] for i in one], [names[high + i] for i in two], total[one, two])
            gaps.clear()

        for batch in batches:
            for row in batch.to_pylist():
                lang, names = row["lang"], list(known[row["lang"]])
                size, places = sizes[lang], {name: i for i, name in enumerate(names)}
                totals = np.array(list(known[lang].values()), np.int64)
                times, term_at = np.frombuffer(row["times"], np.int64), np.frombuffer(row["term_at"], np.int32)
                source_at = np.array([places[s] for s in row["sources"]])[np.frombuffer(row["source_at"], np.int32)]
                terms = _split(row["terms"])
                if not len(terms):  # names the sources alone, also those of a language without kept terms
                    times, term_at, source_at, size = times[:0], term_at[:0], source_at[:0], 1
                every = np.zeros(len(terms), np.int64)
                np.add.at(every, term_at, times)
                overall, own = share(every, int(totals.sum()), size), share(times, totals[source_at], size)
                unseen = share(np.zeros(len(names), np.int64), totals, size)
                value = np.where((times > 0) & (own > overall[term_at]), gap(own, overall[term_at]), -1)
                usual = value >= 0
                found = [source_at[usual], value[usual], np.array(terms.to_pylist(), object)[term_at[usual]]]
                best[lang] = _best([np.concatenate(x) for x in zip(best[lang], found)] if lang in best else found, top)
                for low in range(0, len(names), SOURCES):
                    for high in range(low, len(names), SOURCES):
                        sides = [np.arange(at, min(at + SOURCES, len(names))) for at in (low, high)]
                        left, right = (_dense(unseen[side], side[0], len(terms), term_at, source_at, own) for side in sides)
                        total = gaps.setdefault((lang, low, high), np.zeros((len(sides[0]), len(sides[1])), np.int64))
                        for i in range(len(total)):
                            total[i] += gap(left[:, i : i + 1], right).sum(axis=0)
                        if sum(g.size for g in gaps.values()) > HELD_PAIRS:
                            yield from compared()
        yield from compared()
        for lang, (source_at, value, terms) in best.items():
            names = list(known[lang])
            yield _report(lang, "term", [names[i] for i in source_at], [t.decode() for t in terms], value)

    found = cells.mapInArrow(compare, _FOUND)
    found = stored(found.groupBy("lang", "part", "source", "item").agg(F.sum("value").alias("value")), "divergence")
    # Pairs were compared once, and are reported for both of their sources.
    turned = found.where("part = 'pair'").select("lang", "part", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    order = Window.partitionBy("lang", "part", "source").orderBy(F.desc("value"), "item")
    ranked = found.union(turned).select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def _best(rows: list[np.ndarray], top: int) -> list[np.ndarray]:
    """Of (source, value, term) columns, the `top` rows of each source; of equal values, the first terms in order of their bytes."""
    source, value, term = rows
    order = np.argsort(term, kind="stable")
    order = order[np.lexsort((-value[order], source[order]))]
    place = np.arange(len(order)) - np.searchsorted(source[order], source[order])
    return [column[order[place < top]] for column in rows]


_FOUND = "lang string, part string, source string, item string, value long"


def _report(lang: str, part: str, sources: list[str], items: list[str], values: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([x] * len(sources), pa.string()) for x in (lang, part)] + [pa.array(x, pa.string()) for x in (sources, items)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(values, pa.int64())], ["lang", "part", "source", "item", "value"])


def _dense(unseen: np.ndarray, first: int, terms: int, term_at: np.ndarray, source_at: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Shares of all terms of a matrix in some neighbouring sources, one column each."""
    out = np.tile(unseen, (terms, 1))
    inside = (source_at >= first) & (source_at < first + len(unseen))
    out[term_at[inside], source_at[inside] - first] = own[inside]
    return out
