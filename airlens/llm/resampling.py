"""Importance resampling: draw the documents that look most like a target text collection.

Every text is a bag of hashed features: its words and pairs of neighbouring words.
A bucket's gain is the log of how much more often the target has it than the
documents do. A document's weight is the mean gain over its features; a score adds
seeded Gumbel noise, so taking the highest scores draws without replacement in
proportion to ``exp(weight)``.

1. One scan counts the buckets of all documents, one those of the target.
2. One scan scores every document against the array of gains.
3. The highest scores are found by sorting in parallel with regular samples. Each
   of ``p`` runs is sorted where it lies and gives every n-th row as a sample; the
   samples' own quantiles cut the scores into ``p`` ranges of at most about twice
   the fair share; each range is sorted on its own, and the counts of the ranges
   before it turn places into exact ranks.

Only the gains (one number per bucket) and the samples (``p`` squared, with ``p``
growing by one per ten million documents) reach the driver.

Defined results: a null or empty text has no words, no features and weight 0; it is
never drawn; equal scores go by the smaller id, repeated rows are documents of their
own; an empty target makes rare features gain; other columns are not read; an empty
table gives no rows.
"""

from __future__ import annotations

import bisect
import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from airlens.llm.common import materialise, texts_of
from airlens.sources.tables import read_table

BUCKETS = 10_000
SCALE = 1000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
#: Text bytes worked on at once, so that a very long text needs little memory.
PIECE = 1 << 20
#: Documents in one sorted run; a small table still gets LEAST_RUNS.
RUN_ROWS = 10_000_000
LEAST_RUNS = 8

#: Digits, letters in lower case and every byte beyond ASCII stay; all else separates words.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def features_of(text: str, piece: int = PIECE) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the feature buckets of each piece of a text."""
    data = text.encode().translate(TO_WORDS)
    start, last = 0, None
    while start < len(data):
        end = data.find(b" ", start + piece)
        end = len(data) if end < 0 else end
        words = data[start:end].split()
        start = end
        if not words:
            continue
        singles = list(map(zlib.crc32, words))
        # A checksum goes on from the one before it, so a pair costs no joined string.
        firsts = singles[:-1] if last is None else [last, *singles[:-1]]
        seconds = words[1:] if last is None else words
        pairs = list(map(zlib.crc32, seconds, map(zlib.crc32, repeat(b" "), firsts)))
        last = singles[-1]
        yield len(words), np.array(singles + pairs, dtype=np.int64) % BUCKETS


def count_buckets(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in features_of(text.as_py()):
                    total += np.bincount(found, minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counts.collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, target over documents, rounded down."""
    s_all, t_all = int(documents.sum()), int(target.sum())
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
            for s, t in zip(documents.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(texts: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every text."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "n_features", "weight", "score")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words = n_features = total = 0
                for words, found in features_of(text.as_py()):
                    n_words += words
                    n_features += len(found)
                    total += int(gains[found].sum())
                weight = total // n_features if n_features else 0
                rows.append((doc_id, n_words, n_features, weight, weight + noise(doc_id, seed)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    return texts.select("doc_id", "text").mapInArrow(score, ", ".join(f"{f.name} long" for f in schema))


def ranked_by_regular_samples(
    rows: DataFrame, score: str = "score", key: str = "doc_id", run_rows: int = RUN_ROWS, least_runs: int = LEAST_RUNS
) -> DataFrame:
    """Adds ``rank``: 1 for the highest ``score``, ties to the smaller ``key`` (nulls last)."""
    count = rows.count()
    runs = max(least_runs, math.ceil(count / run_rows))
    order = [F.desc(score), F.asc_nulls_last(key)]
    rows = materialise(rows.drop("_range", "rank").repartition(runs).sortWithinPartitions(*order))
    step = max(1, count // runs**2)

    def places(batch: pa.RecordBatch) -> list[tuple]:
        """Sort keys of a batch, in ascending order."""
        keys = batch.column(key).to_pylist()
        return [(-s, k is None, k or 0) for s, k in zip(batch.column(score).to_pylist(), keys)]

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            picked = list(range(skip, batch.num_rows, step))
            skip = (picked[-1] + step if picked else skip) - batch.num_rows
            yield batch.take(pa.array(picked, pa.int64()))

    found = rows.select(score, key).mapInArrow(regular, f"{score} long, {key} long").collect()
    samples = sorted((-s, k is None, k or 0) for s, k in found)
    cuts = [samples[len(samples) * i // runs] for i in range(1, runs)] if samples else []

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Names each row's range. A batch is sorted, so only the cuts between its ends are looked up."""
        for batch in batches:
            if batch.num_rows:
                own = places(batch)
                low, high = bisect.bisect_right(cuts, own[0]), bisect.bisect_right(cuts, own[-1])
                edges = [bisect.bisect_left(own, cut) for cut in cuts[low:high]]
                ranges = low + np.searchsorted(edges, np.arange(len(own)), side="right")
                yield batch.append_column("_range", pa.array(ranges, pa.int32()))

    ranged = rows.mapInArrow(segments, StructType([*rows.schema.fields, StructField("_range", IntegerType())]))
    sizes = dict(ranged.groupBy("_range").count().collect())
    offsets = list(enumerate(accumulate((sizes.get(i, 0) for i in range(runs - 1)), initial=0)))
    before = rows.sparkSession.createDataFrame(offsets, "_range int, _before long")
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (
        ranged.withColumn("_within", within)
        .join(F.broadcast(before), "_range")
        .select(*rows.columns, (F.col("_before") + F.col("_within")).alias("rank"))
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    *,
    target_id: str = "item_id",
) -> DataFrame:
    """Scores every document and ranks the drawn ``percent`` of those with ``min_words`` words or more.

    Returns ``doc_id, n_features, weight, score, rank``; ``rank`` is null for what is not drawn.
    """
    texts = texts_of(docs)
    gains = bucket_gains(count_buckets(texts), count_buckets(texts_of(target, id_col=target_id)))
    scored = materialise(score_documents(texts, gains, seed))
    long_enough = scored.where(F.col("n_words") >= min_words)
    drawn = percent * long_enough.count() // 100
    ranks = ranked_by_regular_samples(long_enough).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank"))
    )
    short = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranks.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents drawn towards the texts of ``benchmark``."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
