"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of
``SAMPLES`` samples every word draws two gamma variates and an offset from its
own hash, which fix at which weights its sample changes; the word with the
smallest resulting value is the text's sample. Two texts share a sample with a
probability equal to their generalised Jaccard similarity (sum of the smaller
over sum of the larger weights), so the share of equal samples estimates it.

A fingerprint is the hex text of one 16-bit code per sample. Equal texts have
equal fingerprints. Texts without words, null ones among them, share the
fingerprint of zeros. Repeated rows are fingerprinted like any others.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import in_batches, partitions_for, read_documents, texts_of

SAMPLES = 64
RANGE_RECORDS = 20_000
LEAST_RANGES = 64
MOST_RANGES = 20_000
#: Weighted words each task remembers; at 400 bytes each this bounds the cache to some 80 MB.
CACHED_TERMS = 200_000
TABLE_BITS = 14


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each input number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _gamma_quantiles(bits: int = TABLE_BITS) -> np.ndarray:
    """Values of a gamma variate with shape 2 at evenly spaced probabilities."""
    grid = np.concatenate((np.geomspace(1e-6, 1, 20_000), np.linspace(1, 40, 80_000)[1:]))
    return np.interp((np.arange(2**bits) + 0.5) / 2**bits, 1 - (1 + grid) * np.exp(-grid), grid).astype(np.float32)


GAMMA = _gamma_quantiles()
LOG_GAMMA = np.log(GAMMA)


def weighted_samples(terms: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Log sampling value and 16-bit code of every term (rows) in every sample (columns).

    One 64-bit hash per term and sample gives the places of both gamma
    variates in a table of quantiles, and the uniform offset.
    """
    seeds = np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    drawn = _mixed(terms[:, None] + seeds)
    mask = np.uint64(2**TABLE_BITS - 1)
    at = (drawn & mask).astype(np.int32)
    step = GAMMA[at]
    top = LOG_GAMMA[((drawn >> np.uint64(TABLE_BITS)) & mask).astype(np.int32)]
    offset = (drawn >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
    level = np.floor(np.log(weights).astype(np.float32)[:, None] / step + offset)
    value = top - step * (level - offset + 1)
    codes = (terms >> np.uint64(48)).astype(np.int64)[:, None] + level.astype(np.int64) * 40503
    return value, codes.astype(np.uint16)


class Fingerprinter:
    """Fingerprints texts and remembers the samples of a bounded number of weighted words."""

    def __init__(self, samples: int = SAMPLES, cached_terms: int = CACHED_TERMS):
        self.samples, self.cached_terms = samples, cached_terms
        self.forget()

    def forget(self) -> None:
        self.rows: dict[tuple[str, int], int] = {}
        self.values = np.empty((1024, self.samples), np.float32)
        self.codes = np.empty((1024, self.samples), np.uint16)

    def codes_of(self, text: str) -> np.ndarray:
        terms = list(Counter(text.split()).items())
        if not terms:
            return np.zeros(self.samples, np.uint16)
        if len(terms) > self.cached_terms // 2:  # a very long text goes through in parts
            parts = [terms[i : i + 10_000] for i in range(0, len(terms), 10_000)]
            best = [self._smallest(*self._draw(part)) for part in parts]
            values, codes = (np.stack(x) for x in zip(*best))
            return self._smallest(values, codes)[1]
        new = [t for t in terms if t not in self.rows]
        if len(self.rows) + len(new) > self.cached_terms:
            self.forget()
            new = terms
        if new:
            first, last = len(self.rows), len(self.rows) + len(new)
            if last > len(self.values):
                room = max(last, 2 * len(self.values))
                self.values = np.resize(self.values, (room, self.samples))
                self.codes = np.resize(self.codes, (room, self.samples))
            self.values[first:last], self.codes[first:last] = self._draw(new)
            self.rows.update(zip(new, range(first, last)))
        at = np.fromiter(map(self.rows.__getitem__, terms), np.int64, len(terms))
        best = at[self.values[at].argmin(axis=0)]
        return self.codes[best, np.arange(self.samples)]

    def _draw(self, terms: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word, _ in terms], np.uint64)
        return weighted_samples(hashes, np.array([n for _, n in terms], np.float64), self.samples)

    @staticmethod
    def _smallest(values: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, columns = values.argmin(axis=0), np.arange(values.shape[1])
        return values[best, columns], codes[best, columns]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples: the estimated generalised Jaccard similarity."""
    return float(np.mean(a == b))


def fingerprint_texts(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row's whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        printer = Fingerprinter(samples)
        for batch in batches:
            codes = [printer.codes_of(t.as_py()).astype(">u2").tobytes().hex() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.string())], schema=schema)

    return texts_of(docs).mapInArrow(run, "doc_id long, fingerprint string")


def beside_next(docs: DataFrame, range_records: int = RANGE_RECORDS) -> DataFrame:
    """Deal texts by id so that every range also holds the first record of the next one.

    Rows are ``(range, carried, doc_id, text)``, sorted within partitions, and
    each range lies in one partition. The last range is closed by the first
    record of all. Ids are cut at approximate quantiles; null ids come first.
    """
    keyed = texts_of(docs)
    count = keyed.count()
    ranges = min(MOST_RANGES, partitions_for(count, range_records, at_least=LEAST_RANGES))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = keyed.agg(F.percentile_approx("doc_id", shares, 10 * ranges).alias("cuts")).first()["cuts"]
    bounds = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<bigint>")
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))))
    ranged = keyed.withColumn("range", own)
    least = F.min_by("doc_id", F.coalesce("doc_id", F.lit(-(2**63))))
    firsts = sorted((r["range"], r["first_id"]) for r in ranged.groupBy("range").agg(least.alias("first_id")).collect())
    before = [(at, first, firsts[i - 1][0]) for i, (at, first) in enumerate(firsts)]
    closing = docs.sparkSession.createDataFrame(before, "range int, first_id long, closes int")
    place = lambda at, carried: F.struct(F.col(at).alias("range"), F.lit(carried).alias("carried"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    return (
        ranged.join(F.broadcast(closing), "range")
        .withColumn("to", F.explode(F.when(is_first, F.array(place("range", 0), place("closes", 1))).otherwise(F.array(place("range", 0)))))
        .select("to.range", "to.carried", "doc_id", "text")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "carried", "doc_id", "text")
    )


def edited(text: str, following: str) -> str:
    """``text`` with its second half (rounded down) replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_next(spark: SparkSession, data_dir: str, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every document and its half-edited copy, and their likenesses.

    The edit takes the start of the document with the next id, and the last
    document takes that of the first.
    """
    columns = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    text, number, real = pa.string(), pa.int64(), pa.float64()
    kinds = [number, number, text, text, text, real, real]
    schema = pa.schema([(c.split()[0], kind) for c, kind in zip(columns.split(", "), kinds)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        printer = Fingerprinter(samples)
        hexed = lambda codes: codes.astype(">u2").tobytes().hex()
        held = None
        for batch in batches:
            carried = batch.column(1).to_pylist()
            for i, closes in enumerate(carried):
                if closes and held is None:
                    continue  # a repeat of the record that has closed the range
                key, body = batch.column(2)[i].as_py(), batch.column(3)[i].as_py()
                codes = printer.codes_of(body)
                if held is not None:
                    held_key, held_body, held_codes = held
                    changed = edited(held_body, body)
                    changed_codes = printer.codes_of(changed)
                    yield (
                        held_key,
                        len(held_body),
                        hashlib.sha256(changed.encode()).hexdigest(),
                        hexed(held_codes),
                        hexed(changed_codes),
                        likeness(held_codes, changed_codes),
                        likeness(held_codes, codes),
                    )
                held = None if closes else (key, body, codes)

    return beside_next(read_documents(spark, data_dir)).mapInArrow(lambda b: in_batches(rows(b), schema), columns)
