"""Near-duplicate classes of documents by BagMinHash signatures.

A text is the multiset of its five-word shingles. For every shingle, Poisson
processes over doubling weight intervals (0, 1], (1, 2], (2, 4], ... throw
points, each with a time, a register and a weight; points within the shingle's
own weight count, and each register keeps its earliest. Two texts agree in a
register with a probability equal to their weighted Jaccard similarity. A
process stops once its time passes the latest register, so most shingles cost
one or two points.

Registers are cut into bands; texts that agree in a whole band share a bucket.
Every bucket names a leader, all other texts of the bucket are compared with it
by exact multiset overlap, and texts found similar join one class. That settles
a bucket of copies. In the buckets that still hold several classes, each text
outside the leader's class is then compared with all texts of the bucket, in
blocks of at most ``BLOCK_TEXTS`` by ``BLOCK_TEXTS``. So no pair of different
classes in a bucket is left out, and no task holds a whole large bucket.

Equal texts form one class from the start, null and empty texts among them, and
only one of them takes part in the search. Texts of fewer than five words are
one shingle. Equal texts are known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.common import materialise, read_documents
from airlens.llm.words import FACTOR, WordNames, mixed, stretch_names

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 20
BAND_REGISTERS = 5
#: Shingles and texts whose signatures are drawn in one go; they bound a task's scratch memory.
SIGNED_TOGETHER = 20_000
BAGS_TOGETHER = 64
#: Texts on either side of one comparison of blocks, and shingles compared in one go.
BLOCK_TEXTS = 1_000
BLOCK_SHINGLES = 2_048


def shingles(names: np.ndarray) -> np.ndarray:
    """Names of all word shingles; a short text is one shingle."""
    return stretch_names(names, min(SHINGLE, len(names))) if len(names) else names


def bag_min_hash(items: np.ndarray, weights: np.ndarray, bags: np.ndarray, registers: int) -> np.ndarray:
    """Signatures of several multisets at once: 32 bits of each register's earliest point.

    ``bags`` numbers the multiset of every item, from 0 and in ascending order.
    A signature depends on its own multiset alone: times are summed point by
    point, so they come out the same whatever is drawn together.
    """
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1  # intervals that a weight reaches
    owner = np.repeat(np.arange(len(items)), levels)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, low)
    seed = mixed(items[owner] + level.astype(np.uint64) * FACTOR)
    reach = (weights[owner] - low) / width
    bag = bags[owner]
    time = np.zeros(len(owner))
    drawn = 0
    earliest = np.full((bags[-1] + 1) * registers, np.inf)
    while len(seed):
        steps = max(1, 4 * registers // int(np.bincount(bag).max()))
        numbers = np.arange(drawn + 1, drawn + steps + 1, dtype=np.uint64) * FACTOR
        bits = mixed(seed[:, None] ^ numbers)
        gaps = -np.log(((bits >> np.uint64(32)).astype(np.float64) + 0.5) * 2.0**-32) / width[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        counts = (bits & np.uint64(0xFFFF)).astype(np.float64) * 2.0**-16 < reach[:, None]
        at = ((bits >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64) % registers + bag[:, None] * registers
        np.minimum.at(earliest, at[counts], times[counts])
        time, drawn = times[:, -1], drawn + steps
        going = time < earliest.reshape(-1, registers).max(axis=1)[bag]
        seed, width, reach, time, bag = seed[going], width[going], reach[going], time[going], bag[going]
    return (mixed(earliest.view(np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(-1, registers)


def bucket_names(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One row of bucket names, a name per band, for every ``(items, counts)`` multiset."""
    items, counts = (np.concatenate(part) for part in zip(*bags))
    numbers = np.repeat(np.arange(len(bags)), [len(bag) for bag, _ in bags])
    registers = bag_min_hash(items, counts.astype(np.float64), numbers, BANDS * BAND_REGISTERS)
    rows = registers.astype(np.uint64).reshape(len(bags), BANDS, BAND_REGISTERS)
    names = np.tile(np.arange(BANDS, dtype=np.uint64) * FACTOR, (len(bags), 1))
    for i in range(BAND_REGISTERS):
        names = mixed(names * FACTOR + rows[:, :, i])
    return names.view(np.int64)


def signatures(texts: DataFrame) -> DataFrame:
    """``(doc_id, copy, buckets)``: hash of the text and one bucket name per band."""
    schema = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("buckets", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordNames()
        for batch in batches:
            buckets: list = [[]] * batch.num_rows
            at, bags, held = [], [], 0
            for i, text in enumerate(batch.column(2)):
                bag, counts = np.unique(shingles(words.of(text.as_py())), return_counts=True)
                if len(bag):
                    at.append(i)
                    bags.append((bag, counts))
                    held += len(bag)
                if bags and (held >= SIGNED_TOGETHER or len(bags) >= BAGS_TOGETHER or i == batch.num_rows - 1):
                    for row, names in zip(at, bucket_names(bags)):
                        buckets[row] = names
                    at, bags, held = [], [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(buckets, pa.list_(pa.int64()))], schema=schema
            )

    return texts.mapInArrow(sign, "doc_id long, copy long, buckets array<long>")


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``(copy, parts)``: shingles as a set in which the n-th repeat has a name of its own.

    The overlap of two such sets is the overlap of the multisets.
    """
    schema = pa.schema([("copy", pa.int64()), ("parts", pa.list_(pa.int32()))])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordNames()
        for batch in batches:
            parts = []
            for text in batch.column(1):
                own = np.sort(shingles(words.of(text.as_py())))
                starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                repeat = np.arange(len(own)) - np.repeat(starts, np.diff(np.r_[starts, len(own)]))
                named = mixed(own + repeat.astype(np.uint64) * FACTOR)
                parts.append(np.unique((named >> np.uint64(32)).astype(np.uint32)).view(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.list_(pa.int32()))], schema=schema)

    return texts.mapInArrow(name, "copy long, parts array<int>")


def tightened(edges: DataFrame) -> DataFrame:
    """Edges ``a > b`` that connect the same nodes over shorter ways.

    Hangs each node's larger, then its smaller neighbours below the smallest one.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return materialise(smaller.where("a != b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` of every linked node; the label is the smallest node it is connected to."""
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        edges, before = tightened(edges), now


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``(a, b)`` pairs whose sets overlap by ``similarity`` or more."""
    first = sets.select(F.col("copy").alias("a"), F.col("parts").alias("of_a"))
    second = sets.select(F.col("copy").alias("b"), F.col("parts").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    sizes = F.size("of_a") + F.size("of_b")
    near = F.least(F.size("of_a"), F.size("of_b")) >= similarity * F.greatest(F.size("of_a"), F.size("of_b"))
    joined = pairs.join(first, "a").join(second, "b").where(near)
    return joined.where(common >= similarity * (sizes - common)).select("a", "b")


def overlaps(sets: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """How many members each of the sets numbered ``rows`` shares with every set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[member]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_SHINGLES):
        start, end = np.searchsorted(column, [low, low + BLOCK_SHINGLES])
        held = np.zeros((len(sets), BLOCK_SHINGLES), np.float32)
        held[owner[start:end], column[start:end] - low] = 1
        common += held[rows] @ held.T
    return common.astype(np.float64)


def links_in_block(block: pa.Table, similarity: float) -> pa.Table:
    """``(a, b)`` links between the labels of a block's similar texts; no more of them than texts."""
    labels = block.column("label").to_numpy()
    rows = np.flatnonzero(block.column("odd_block").to_numpy() == block.column("row_block").to_numpy())
    sets = [parts.values.to_numpy() for parts in block.column("parts")]
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets, rows)
    near = common >= similarity * (sizes[rows][:, None] + sizes - common)
    first, second = np.nonzero(near & (labels[rows][:, None] != labels))
    parent: dict[int, int] = {}

    def root(label: int) -> int:
        while label in parent:
            label = parent[label]
        return label

    for a, b in set(zip(labels[rows[first]].tolist(), labels[second].tolist())):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return pa.table({"a": pa.array(parent.keys(), pa.int64()), "b": pa.array(parent.values(), pa.int64())})


def links_in_mixed_buckets(members: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)`` links between different labels that share a bucket."""
    known = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    buckets = known.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("node"), "node", "label"))["label"].alias("leading"),
        F.count("*").alias("size"), F.min("label").alias("low"), F.max("label").alias("high"),
    )
    mixed_rows = known.join(buckets.where("low != high").drop("low", "high"), "bucket")
    mixed_rows = materialise(mixed_rows.withColumn("odd", F.col("label") != F.col("leading")))
    blocks = lambda count: F.ceil(count / BLOCK_TEXTS).cast("int")
    odd_counts = mixed_rows.where("odd").groupBy("bucket").agg(blocks(F.count("*")).alias("odd_blocks"))
    dealt = mixed_rows.join(odd_counts, "bucket").withColumn("blocks", blocks(F.col("size")))
    own = lambda count: F.pmod(F.xxhash64("node", F.lit(1)), F.col(count)).cast("int")
    dealt = dealt.withColumn("own_block", own("blocks")).withColumn("odd_block", F.when(F.col("odd"), own("odd_blocks")).otherwise(-1))
    place = lambda row, column: F.struct(row.alias("row_block"), column.alias("column_block"))
    as_any = F.transform(F.sequence(F.lit(0), F.col("odd_blocks") - 1), lambda i: place(i, F.col("own_block")))
    as_odd = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: place(F.col("odd_block"), i))
    places = F.when(F.col("odd"), F.array_union(as_any, as_odd)).otherwise(as_any)
    dealt = dealt.select("bucket", "node", "label", "odd_block", F.explode(places).alias("place"))
    dealt = dealt.select("bucket", "place.*", "label", "odd_block", F.col("node").alias("copy")).join(sets, "copy")
    return dealt.groupBy("bucket", "row_block", "column_block").applyInArrow(
        lambda block: links_in_block(block, similarity), "a long, b long"
    )


def similar_classes(signed: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(node, label)`` of all text hashes that are similar to another text."""
    one_each = signed.groupBy("copy").agg(F.first("buckets").alias("buckets"))
    rows = one_each.select(F.col("copy").alias("node"), F.explode("buckets").alias("bucket"))
    leading = rows.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node"), "node"))["node"].alias("leader")
    )
    members = materialise(rows.join(leading.where("size > 1"), "bucket").select("bucket", "node", "leader"))
    searched = members.select(F.col("node").alias("copy")).distinct()
    sets = materialise(shingle_sets(texts.join(searched, "copy").dropDuplicates(["copy"]).select("copy", "text")))

    pairs = members.where("node != leader").select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b"))
    edges = materialise(similar_pairs(pairs.distinct(), sets, similarity))
    # One step is enough here: labels that are not final yet only leave more pairs to compare.
    edges = tightened(edges)
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    links = links_in_mixed_buckets(members.select("bucket", "node"), labels, sets, similarity)
    return components(materialise(edges.unionByName(links.distinct())))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, copy, class_id)`` for every row; a class is named by its smallest ``doc_id``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    signed = materialise(signatures(texts))
    labels = similar_classes(signed, texts.select("copy", "text"), similarity)
    copies = signed.groupBy("copy").agg(F.min("doc_id").alias("first_id"))
    classed = copies.join(labels.withColumnRenamed("node", "copy"), "copy", "left")
    classed = classed.withColumn("label", F.coalesce("label", "copy"))
    names = classed.groupBy("label").agg(F.min("first_id").alias("class_id"))
    of_copy = classed.join(names, "label").select("copy", "class_id")
    return signed.select("doc_id", "copy").join(of_copy, "copy").select("doc_id", "copy", "class_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The row with the smallest ``doc_id`` of every class, with all columns of ``docs``."""
    classes = near_duplicate_classes(docs, similarity)
    kept = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "copy")).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.copy").alias("_copy"))
    hashed = docs.withColumn("_copy", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))))
    same = (hashed["_copy"] == kept["_copy"]) & hashed["doc_id"].cast("long").eqNullSafe(kept["_kept_id"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["_copy"]).select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, data_dir)).select("doc_id", "class_id")
