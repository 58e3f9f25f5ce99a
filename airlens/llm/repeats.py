"""Removal of repeated passages by locally consistent renaming (recompression).

Words get 64-bit names. Two rounds then join neighbouring symbols into new
ones: a hash splits all symbols into left and right ones, and a left symbol
followed by a right one becomes a pair whose name follows from both. Names are
hashes, so every task gives equal pairs equal names without a shared
dictionary, and equal neighbours (runs) are never torn apart differently. As a
pair depends on its own two symbols only, two equal passages are cut alike but
for a few words at their ends. With symbols of at most three words, any
repeated window of thirteen words holds three symbols in a row that both
places have in common.

1. Every document names its triples of symbols; Spark finds those that stand in
   more than one document.
2. Windows that have no chance without a shared triple are left out; the names
   of the others (all thirteen words) go to Spark, which finds the smallest
   document of each.
3. Each document loses the words of its windows that start in a smaller one.

Names travel in packed arrays, a row for each block of documents and range of
names. A block sends each name once, whatever number of its documents share
it, so a passage that a third of all documents repeat stays small.

Texts below thirteen words, empty and null ones keep all words. Rows that repeat
a ``doc_id`` are no repeats of each other. Names have 64 bits, so two different
windows are taken for equal with a chance of about one in 10^19.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import partitions_for, read_documents
from airlens.llm.words import FACTOR, WordNames, mixed, stretch_names

WINDOW = 13
MAX_SYMBOL = 3
#: Words at either end of a window that its surroundings can draw into other symbols.
LOOSE_ENDS = 3
BLOCK_CHARS = 8_000_000
PACKED = "place int, known boolean, ids binary, homes binary, counts binary, names binary"
_PACKED = pa.schema(
    [("place", pa.int32()), ("known", pa.bool_())] + [(n, pa.binary()) for n in ("ids", "homes", "counts", "names")]
)


def name_pairs(names: np.ndarray, sizes: np.ndarray, round_: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: join every left symbol with a right one that follows it."""
    left = (mixed(names + np.uint64(round_)) & np.uint64(1)).astype(bool)
    joins = left[:-1] & ~left[1:] & (sizes[:-1] + sizes[1:] <= MAX_SYMBOL)
    first = np.flatnonzero(joins)
    names, sizes = names.copy(), sizes.copy()
    names[first] = mixed(names[first] * FACTOR + names[first + 1])
    sizes[first] += sizes[first + 1]
    kept = np.ones(len(names), bool)
    kept[first + 1] = False
    return names[kept], sizes[kept]


def symbol_triples(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first word and end of every three symbols in a row after two rounds."""
    names, sizes = words, np.ones(len(words), np.int64)
    for round_ in (1, 2):
        names, sizes = name_pairs(names, sizes, round_)
    ends = np.cumsum(sizes)
    return stretch_names(names, 3), (ends - sizes)[: max(0, len(ends) - 2)], ends[2:]


def possible_windows(words: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Starts of the windows that may occur in another document, given the shared triples."""
    count = len(words) - WINDOW + 1
    if count <= 0 or not len(shared):
        return np.empty(0, np.int64)
    names, starts, ends = symbol_triples(words)
    hit = np.isin(names.astype(shared.dtype), shared)
    before = np.r_[0, np.cumsum(hit)]
    at = np.arange(count)

    def inside(margin: int) -> tuple[np.ndarray, np.ndarray]:
        low = np.searchsorted(starts, at + margin)
        high = np.maximum(np.searchsorted(ends, at + WINDOW - margin, "right"), low)
        return before[high] - before[low], high - low

    any_shared, (in_core, core) = inside(0)[0] > 0, inside(LOOSE_ENDS)
    return np.flatnonzero(any_shared & (in_core == core))


def _pack(place: np.ndarray, known: bool, ids: np.ndarray, homes: np.ndarray, names: np.ndarray) -> Iterator[tuple]:
    """Rows for ``(id, home, name)`` entries, one for each value of ``place``."""
    order = np.lexsort((ids, place))
    place, ids, homes, names = place[order], ids[order], homes[order], names[order]
    cuts = np.flatnonzero(np.diff(place)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(place)]):
        own = ids[low:high]
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        counts = np.diff(np.r_[first, high - low]).astype(np.int32)
        yield (
            int(place[low]), known, own[first].tobytes(), homes[low:high][first].tobytes(),
            counts.tobytes(), names[low:high].tobytes(),
        )


def _unpack(rows: list[dict], dtype: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, homes, names)`` of packed rows, one entry for each name."""
    join = lambda column, kind: np.frombuffer(b"".join(r[column] for r in rows), kind)
    counts = join("counts", np.int32)
    return np.repeat(join("ids", np.int64), counts), np.repeat(join("homes", np.int32), counts), join("names", dtype)


def _table(rows: Iterator[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in _PACKED]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PACKED)], schema=_PACKED)


def _send(found: list[tuple[int, int, np.ndarray]], ranges: int, dtype: type, mark_first: bool) -> Iterator[tuple]:
    """Packed rows for a block's ``(id, home, names)``.

    Each name is sent once, for its smallest document. The block's other
    documents with it are known at once to repeat it (and so is the first one
    to be repeated, if ``mark_first``).
    """
    found = sorted((f for f in found if len(f[2])), key=lambda f: f[0])
    if not found:
        return
    sizes = [len(names) for _, _, names in found]
    ids = np.repeat(np.array([f[0] for f in found], np.int64), sizes)
    homes = np.repeat(np.array([f[1] for f in found], np.int32), sizes)
    names = np.concatenate([f[2] for f in found])
    order = np.argsort(names, kind="stable")
    ids, homes, names = ids[order], homes[order], names[order]
    first = np.r_[True, names[1:] != names[:-1]]
    group = np.cumsum(first) - 1
    later = ids != ids[first][group]
    known = later.copy()
    if mark_first:
        known[first] = np.bincount(group, later)[group[first]] > 0
    place = ((names[first] >> np.uint64(32)) % np.uint64(ranges)).astype(np.int32)
    yield from _pack(place, False, ids[first], homes[first], names[first].astype(dtype))
    if known.any():
        yield from _pack(homes[known] % ranges, True, ids[known], homes[known], names[known].astype(dtype))


def _meet(packed: DataFrame, ranges: int, dtype: type, mark_first: bool) -> DataFrame:
    """Names each document shares with a smaller one (or with any, if ``mark_first``), by home."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["known"]:  # on its way home
                    entries = _unpack([row], dtype)
                    yield from _table(_pack(entries[1], True, *entries)).to_batches()
                else:
                    held.append(row)
        if not held:
            return
        ids, homes, names = _unpack(held, dtype)
        places = np.repeat([r["place"] for r in held], [len(r["names"]) // np.dtype(dtype).itemsize for r in held])
        order = np.lexsort((ids, names, places))
        ids, homes, names, places = ids[order], homes[order], names[order], places[order]
        first = np.r_[True, (names[1:] != names[:-1]) | (places[1:] != places[:-1])]
        group = np.cumsum(first) - 1
        hit = ids != ids[first][group]
        if mark_first:
            hit = np.bincount(group, hit)[group] > 0
        if hit.any():
            yield from _table(_pack(homes[hit], True, ids[hit], homes[hit], names[hit])).to_batches()

    return packed.repartition(ranges, "place").mapInArrow(meet, PACKED)


def _names_by_id(packed: pa.Table, dtype: type) -> dict[int, np.ndarray]:
    if not packed.num_rows:
        return {}
    ids, _, names = _unpack(packed.to_pylist(), dtype)
    order = np.argsort(ids, kind="stable")
    heads, at = np.unique(ids[order], return_index=True)
    return dict(zip(heads.tolist(), np.split(names[order], at[1:])))


def without_repeats(docs: DataFrame, finish: Callable[[pa.Table, list[np.ndarray]], pa.Table], schema) -> DataFrame:
    """Find repeated words and let ``finish`` turn them into rows of ``schema``.

    ``finish`` gets a block of ``docs`` and, for each row, an array that tells
    for every word whether it is repeated.
    """
    columns = docs.columns
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    homes, ranges = partitions_for(chars, BLOCK_CHARS), partitions_for(chars, 4 * BLOCK_CHARS)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    keyed = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(homes)).cast("int").alias("_home"), key.alias("_id"), *map(F.col, columns)
    )
    texts = keyed.select("_home", "_id", F.coalesce("text", F.lit("")).alias("text"))

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found, size = WordNames(), [], 0
        for batch in batches:
            for home, key, text in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py()
                names = words.of(text)
                if len(names) >= WINDOW:
                    found.append((key.as_py(), home.as_py(), np.unique(symbol_triples(names)[0])))
                    size += len(text)
                if size >= 4 * BLOCK_CHARS:
                    yield from _table(_send(found, ranges, np.uint32, True)).to_batches()
                    found, size = [], 0
        yield from _table(_send(found, ranges, np.uint32, True)).to_batches()

    shared = _meet(texts.mapInArrow(triples, PACKED), ranges, np.uint32, True)

    def windows(block: pa.Table, packed: pa.Table) -> pa.Table:
        words, found, by_id = WordNames(), [], _names_by_id(packed, np.uint32)
        for home, key, text in zip(*(block.column(i) for i in range(3))):
            own = by_id.get(key.as_py())
            if own is not None:
                names = words.of(text.as_py())
                at = possible_windows(names, own)
                if len(at):
                    found.append((key.as_py(), home.as_py(), np.unique(stretch_names(names, WINDOW)[at])))
        return _table(_send(found, ranges, np.uint64, False))

    by_home = lambda df, column: df.groupBy(df[column].alias("_at"))
    candidates = by_home(texts, "_home").cogroup(by_home(shared, "place")).applyInArrow(windows, PACKED)
    repeated = _meet(candidates, ranges, np.uint64, False)

    def remove(block: pa.Table, packed: pa.Table) -> pa.Table:
        words, by_id, masks = WordNames(), _names_by_id(packed, np.uint64), []
        for key, text in zip(block.column("_id"), block.column("text")):
            names = words.of(text.as_py() or "")
            own = by_id.get(key.as_py())
            gone = np.zeros(len(names) + 1, np.int64)
            if own is not None and len(names) >= WINDOW:
                starts = np.flatnonzero(np.isin(stretch_names(names, WINDOW), own))
                gone[starts] += 1
                gone[starts + WINDOW] -= 1
            masks.append(np.cumsum(gone)[:-1] > 0)
        return finish(block.select(columns), masks)

    return by_home(keyed, "_home").cogroup(by_home(repeated, "place")).applyInArrow(remove, schema)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of passages that a smaller document has; no row goes.

    Texts that lose nothing stay as they are; in others each lost word takes
    the white space after it along, and ``n_chars`` follows.
    """
    word = re.compile(r"[^ \t-\r]+[ \t-\r]*")

    def finish(block: pa.Table, masks: list[np.ndarray]) -> pa.Table:
        texts = block.column("text").to_pylist()
        for i, gone in enumerate(masks):
            if gone.any():
                texts[i] = "".join(w for w, g in zip(word.findall(texts[i]), gone.tolist()) if not g)
        changed = {"text": texts}
        if "n_chars" in block.column_names:
            lengths = block.column("n_chars").to_pylist()
            changed["n_chars"] = [len(t) if m.any() else n for t, m, n in zip(texts, masks, lengths)]
        for name, values in changed.items():
            at = block.column_names.index(name)
            block = block.set_column(at, name, pa.array(values, block.column(at).type))
        return block

    return without_repeats(docs, finish, docs.schema)


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat a smaller document, and a digest of the rest."""

    def finish(block: pa.Table, masks: list[np.ndarray]) -> pa.Table:
        rows = []
        for key, text, gone in zip(block.column("doc_id").to_pylist(), block.column("text"), masks):
            words = (text.as_py() or "").encode().split()
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append((key, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        ids, n_words, n_removed, digests = zip(*rows) if rows else ([],) * 4
        return pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "n_words": pa.array(n_words, pa.int64()),
             "n_removed": pa.array(n_removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
        )

    docs = read_documents(spark, data_dir).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return without_repeats(docs, finish, "doc_id long, n_words long, n_removed long, kept_sha256 string")
