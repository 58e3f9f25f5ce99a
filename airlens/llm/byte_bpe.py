"""Byte-level BPE by replaying merges over a corpus of distinct words.

A block of documents is cut into words by the split pattern, and the words not
yet known are laid end to end as one array of byte symbols. An inverted index
maps every mergeable pair of neighbours to the positions where it stands.
Merges are applied in rank order, all positions of a pair at once; a merge
touches only its two neighbours, whose new pairs enter the index. A pair that
ranks below the one being applied is taken first, so each word ends exactly as
if it had been encoded alone, lowest rank and leftmost position first.

Documents are then written as the ids of their words. Known chunks of text are kept per
task in a cache of bounded size, so memory does not follow the corpus, and no
shuffle is needed.

Null and empty texts have no ids and decode to no bytes. Repeated rows give
repeated results.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import (
    LITTLE_U32,
    read_documents,
    rows_of,
    texts_of,
    tokenizer_file,
)

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: What the pattern's ``\\s`` stands for.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Chunks each task remembers; at about 200 bytes each this bounds the cache to some 60 MB.
CACHED_CHUNKS = 300_000


def parse_ranks(ranks_file: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the content of a file of base64 tokens and ranks."""
    lines = (line.split() for line in ranks_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _shared_file(df: DataFrame, path: str):
    with open(path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


class MergeTable:
    """Which neighbouring tokens merge, and into what: the pair ``(a, b)`` has key ``a << 20 | b``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merged[left << 20 | right] = rank
        self.keys = np.array(sorted(merged), np.int64)
        self.ranks = np.array([merged[k] for k in self.keys.tolist()], np.int64)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two neighbours, -1 where they do not merge."""
        pairs = left << 20 | right
        at = np.minimum(self.keys.searchsorted(pairs), len(self.keys) - 1)
        return np.where((self.keys[at] == pairs) & (left >= 0), self.ranks[at], -1)


def replay_merges(words: list[bytes], table: MergeTable) -> list[bytes]:
    """Ids of every word (little-endian 32-bit), found by merging in all words together."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    symbols = table.of_byte[np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)]
    ends = np.cumsum(lengths)
    symbols[0] = symbols[ends] = -1  # no pair reaches over the end of a word
    word = np.repeat(np.arange(len(words) + 1), np.r_[1, lengths])
    after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
    pair = np.full(len(symbols), -1)
    pair[:-1] = table.rank_of(symbols[:-1], symbols[1:])

    places = np.flatnonzero(pair >= 0)
    places = places[np.argsort(pair[places], kind="stable")]
    heads, firsts = np.unique(pair[places], return_index=True)
    index = {r: p.tolist() for r, p in zip(heads.tolist(), np.split(places, firsts[1:]))}
    queue = heads.tolist()

    def next_merges(at: np.ndarray, rank: int) -> np.ndarray:
        """Which of the places ``at`` merge before any pair of lower rank appears in their word.

        From left to right, a merge uses up the next place if that overlaps it.
        What stands behind a merge that gives rise to a lower rank has to wait.
        """
        number = np.arange(len(at))
        overlaps = np.r_[False, after[at[:-1]] == at[1:]]
        now = (number - np.maximum.accumulate(np.where(overlaps, 0, number))) % 2 == 0
        own, merged = at[now], np.full(now.sum(), rank)
        gone = after[own]
        follows = np.r_[False, before[own[1:]] == gone[:-1]]
        new = (
            table.rank_of(np.where(follows, rank, symbols[before[own]]), merged),
            table.rank_of(merged, symbols[after[gone]]),
        )
        lower = np.logical_or(*((r >= 0) & (r < rank) for r in new))
        if lower.any():
            earlier = np.cumsum(lower) - lower
            starts = np.r_[True, word[own[1:]] != word[own[:-1]]]
            now[now] = earlier == np.maximum.accumulate(np.where(starts, earlier, 0))
        return now

    while queue:
        rank = heapq.heappop(queue)
        at = np.array(index.pop(rank))
        at = at[pair[at] == rank]  # a neighbour may have changed since the pair was noted
        if len(at) > 1:
            at = np.unique(at)
            if (word[at[1:]] == word[at[:-1]]).any():
                now = next_merges(at, rank)
                if not now.all():
                    index[rank] = at[~now].tolist()
                    heapq.heappush(queue, rank)
                    at = at[now]
        gone = after[at]
        right = after[gone]
        symbols[at], symbols[gone], pair[gone] = rank, -2, -1
        after[at], before[right] = right, at
        left = before[at]
        touched = np.concatenate((left, at))
        new = table.rank_of(symbols[touched], symbols[np.concatenate((at, right))])
        pair[touched] = new
        for r, i in zip(new.tolist(), touched.tolist()):
            if r >= 0:
                if r in index:
                    index[r].append(i)
                else:
                    index[r] = [i]
                    heapq.heappush(queue, r)
    kept = symbols >= 0
    stops = (np.cumsum(kept)[ends] * 4).tolist()
    ids = symbols[kept].astype(LITTLE_U32).tobytes()
    return [ids[a:b] for a, b in zip([0, *stops], stops)]


class BlockEncoder:
    """Encodes texts block by block and remembers a bounded number of chunks.

    A chunk is a run of non-space with the one blank before it. The split
    pattern never matches across chunks, so only chunks not seen before are
    split further and merged.
    """

    def __init__(self, ranks: dict[bytes, int], cached_chunks: int = CACHED_CHUNKS):
        self.table = MergeTable(ranks)
        self.chunks = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]").findall
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.cached_chunks = cached_chunks

    def learn(self, chunks: list[str]) -> None:
        whole = lambda c: c[1:].isalpha() and (c[0] == " " or c[0].isalpha())  # one run of letters
        cut = [[c] if whole(c) else self.split(c) for c in chunks]
        words = list(set().union(*cut))
        ids = dict(zip(words, replay_merges([w.encode() for w in words], self.table)))
        self.known.update(
            (chunk, ids[own[0]] if len(own) == 1 else b"".join([ids[w] for w in own]))
            for chunk, own in zip(chunks, cut)
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        cut = [self.chunks(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > self.cached_chunks:
            self.known = {}
            new = set().union(*cut)
        if new:
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes) -> BlockEncoder:
    """One encoder per Python worker, so that tasks after the first find chunks already known."""
    return BlockEncoder(parse_ranks(ranks_file))


def blocks(rows: Iterable[tuple], chars: int = 3_000_000) -> Iterator[list[tuple]]:
    """Group ``(key, text)`` rows into blocks of about ``chars`` characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id`` and token ``ids`` (``array<int>``) of every row's whole text."""
    shared = _shared_file(docs, ranks_file)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for block in blocks(rows_of(batches)):
            coded = encoder.encode([text for _, text in block])
            ends = np.cumsum([0] + [len(c) // 4 for c in coded]).astype(np.int32)
            ids = pa.ListArray.from_arrays(
                pa.array(ends), pa.array(np.frombuffer(b"".join(coded), LITTLE_U32).astype(np.int32))
            )
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in block], pa.int64()), ids], schema=schema)

    return texts_of(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that the ``ids`` of ``(doc_id, ids)`` rows stand for."""
    shared = _shared_file(encoded, ranks_file)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.binary())]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = parse_ranks(shared.value)
        tokens = np.empty(max(ranks.values()) + 1, object)
        tokens[list(ranks.values())] = list(ranks)
        for batch in batches:
            ids = batch.column(1)
            decoded = [b"".join(tokens[ids[i].values.to_numpy()].tolist()) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), ids.cast(pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                schema=schema,
            )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def encoding_report(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Per document: token count, digest of the ids, digest of the bytes they decode to."""
    path = ranks_file or tokenizer_file(RANKS_FILE)
    coded = decode_ids(encode_texts(read_documents(spark, data_dir), path), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
