"""Best-fit packing of tokenised documents with a certificate of optimality.

Documents become pieces of at most ``capacity`` tokens. Pieces are dealt evenly
to groups; each group is packed by best-fit decreasing. A lower bound from
dual-feasible functions tells how many sequences any packing of the group
needs. A group that meets its bound is certified and done. In a group with a
gap the full sequences stay, and the pieces of all others go back to a pool
that is dealt anew, to fewer groups, and packed again, until no gap is left or
one group holds the pool.

Only the lengths are packed. The token ids wait in storage and get their places
at the end, so every piece comes back with its ids.

Memory is bounded by the group size; the pool shrinks each round because full
sequences leave it. Null and empty texts are one piece that holds the end
token alone. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlens.llm.common import (
    LITTLE_U32,
    in_batches,
    materialise,
    partitions_for,
    read_documents,
    rows_of,
    texts_of,
    tokenizer_file,
)
from airlens.session import new_output_dir

TOKENIZER = "word_bpe_49k.json"
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 100_000
MAX_ROUNDS = 6
#: Words each task remembers; at about 150 bytes a word this bounds the cache to some 60 MB.
CACHED_WORDS = 400_000
PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


class WordTokenizer:
    """Encodes text word by word, which is exact because the tokenizer drops white space.

    Each new word is normalised and split as the tokenizer's own settings say
    (``SPLIT``), and the tokenizer's BPE model encodes the parts.
    """

    def __init__(self, model: str, cached_words: int = CACHED_WORDS):
        self.bpe = Tokenizer.from_str(model).model.tokenize
        self.split = regex.compile(SPLIT).findall
        self.letters = _byte_letters()
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.cached_words = cached_words

    def part(self, text: str) -> bytes:
        known = self.parts.get(text)
        if known is None:
            tokens = self.bpe(text.encode().decode("latin-1").translate(self.letters))
            known = self.parts[text] = array("I", [t.id for t in tokens]).tobytes()
        return known

    def learn(self, word: bytes) -> bytes:
        # letters are lowered one by one: a capital sigma never becomes a final one
        text = unicodedata.normalize("NFC", word.decode()).replace("\u03a3", "\u03c3").lower()
        if text.isalpha():
            return self.part(text)
        return b"".join([self.part(p) for p in self.split(text)])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers."""
        words = text.encode().split()
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.cached_words:
            self.known, self.parts = {}, {}
            new = set(words)
        for word in new:
            self.known[word] = self.learn(word)
        return b"".join(map(self.known.__getitem__, words))


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the letters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + n) for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that tasks after the first find words already known."""
    return WordTokenizer(model)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every whole text's ``ids``, closed by the end token, in pieces of ``capacity`` at most."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.list_(pa.int32()))]
    )
    end = np.array([END_ID], LITTLE_U32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model.value)

        def pieces() -> Iterator[tuple]:
            for key, text in rows_of(batches):
                ids = np.frombuffer(tokenizer.encode(text) + end, LITTLE_U32).astype(np.int32)
                for n, at in enumerate(range(0, len(ids), capacity)):
                    part = ids[at : at + capacity]
                    yield key, n, at, len(part), part

        return in_batches(pieces(), schema, 1000)

    return texts_of(docs).mapInArrow(cut, PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; each goes where it leaves the least room, longest first."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some bin has r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, opened
            opened += 1
        bins[i], offsets[i] = bin_, capacity - room
        left = room - size
        if left:
            with_room[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins of any packing, by dual-feasible functions.

    For each threshold ``t`` up to half the capacity, items longer than
    ``capacity - t`` count as whole bins, items shorter than ``t`` as nothing,
    and the others by their length.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    many, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    large = many[-1] - many[capacity - t]
    middle = tokens[capacity - t] - np.where(t > 0, tokens[np.maximum(t - 1, 0)], 0)
    return int(np.max(large + -(-middle // capacity)))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    ``pieces`` must be stored or checkpointed, so that a second reading gives
    its rows in the same order.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long, final boolean"

    def packer(round_: int, last: bool):
        def pack(group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["length"].to_numpy()
            bins, offsets = best_fit_decreasing(lengths, capacity)
            filled = np.bincount(bins, weights=lengths)
            certified = len(filled) == bins_needed(lengths, capacity)
            number = (round_ << 56) + (int(group["packing_group"].iloc[0]) << 24)
            return group[columns].assign(
                sequence_id=number + bins, offset=offsets, final=(filled[bins] == capacity) | certified | last
            )

        return pack

    done, pool, count, groups_before = None, pieces, pieces.count(), None
    for round_ in range(MAX_ROUNDS):
        groups = partitions_for(count, group_pieces)
        last = groups == 1 or groups == groups_before or round_ == MAX_ROUNDS - 1
        dealt = pool.withColumn("packing_group", F.monotonically_increasing_id() % groups)
        packed = materialise(dealt.groupBy("packing_group").applyInPandas(packer(round_, last), schema))
        final = packed.where("final").drop("final")
        done = final if done is None else done.unionByName(final)
        pool = packed.where("not final").select(*columns)
        count, groups_before = (0, groups) if last else (pool.count(), groups)
        if not count:
            break
    return done


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    packed = pack_documents(read_documents(spark, data_dir), tokenizer_path)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            sums = [zlib.crc32(ids[i].values.to_numpy().astype(LITTLE_U32)) for i in range(batch.num_rows)]
            columns = [pa.array(sums, pa.int64()) if n == "ids_crc32" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(list(zip(names, types))))

    return packed.mapInArrow(
        digest, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack whole texts; one row per piece, with its token ``ids`` and its place."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "token-pieces")
    pieces = token_pieces(docs, tokenizer_path or tokenizer_file(TOKENIZER), capacity)
    # ids of documents may repeat or be null, so each piece gets a number of its own
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    places = pack_pieces(materialise(pieces.select("row", "length")), capacity).drop("length")
    return pieces.join(places, "row").drop("row")
