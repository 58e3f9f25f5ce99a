"""Balanced shards by sampled splitters.

Records are keyed by a hash of their text, so equal texts are neighbours in
key order. A size-weighted sample of keys gives quantile boundaries, and the
records fall into the ranges between them. A range that turns out overfull
(one text repeated very often, for example) is subdivided by record. Exact
sizes of all ranges then place every record on one line of bytes, and the line
is cut into shards of equal length. A group of equal texts that a cut would
split moves whole to the shard where it starts, unless it holds more than
``WHOLE_GROUP`` of a shard.

Places are worked out on narrow rows. The documents themselves then move once, to
the task of their range, and are written there by shard and in slot order.

The sample has about ``SAMPLE`` keys whatever the size of the input; it only
steers how work is dealt, never which shard a record gets. Null texts have no
bytes; null ids and repeated rows are placed like all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlens.llm.common import materialise, partitions_for, read_documents
from airlens.session import new_output_dir

SHARDS = 8
SAMPLE = 20_000
RANGE_RECORDS = 200_000
#: Text that one task sorts when whole documents are written.
RANGE_BYTES = 128_000_000
#: Part of a shard's bytes up to which equal texts are kept together at a cut.
WHOLE_GROUP = 0.01


def splitters(records: DataFrame, ranges: int, sample: int = SAMPLE) -> list[int]:
    """Keys that cut ``(key, size)`` records into ``ranges`` of about equal bytes.

    A record enters the sample when its draw ``-ln(u) / size`` is below a limit
    set for about ``sample`` records in all, so its chance follows its size.
    """
    total = records.agg(F.sum("size")).first()[0] or 1
    draw = -F.log(F.lit(1.0) - F.rand(17)) / F.col("size")
    drawn = records.where(draw < sample / total).select("key").collect()
    keys = sorted(row["key"] for row in drawn)
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def placement(
    records: DataFrame, shards: int = SHARDS, range_records: int = RANGE_RECORDS, range_bytes: int = RANGE_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``shard`` and ``slot`` to rows with the ``(doc_id, key, size)`` of ``records``.

    ``records`` are stored and ``size`` is positive. The rows given to the
    function may come in any order and have further columns.
    """
    count, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(partitions_for(count, range_records, at_least=shards), partitions_for(total, range_bytes))
    cuts = splitters(records, ranges)
    bounds = F.array(*map(F.lit, cuts)) if cuts else F.array().cast("array<bigint>")
    with_range = lambda rows: rows.withColumn("range", F.size(F.filter(bounds, lambda b: b <= F.col("key"))))

    needed = F.greatest(F.ceil(F.count("*") / range_records), F.ceil(F.sum("size") / range_bytes))
    full = with_range(records).groupBy("range").agg(needed.alias("parts")).where("parts > 2").collect()
    parts = F.lit(1)
    for row in full:
        parts = F.when(F.col("range") == row["range"], row["parts"]).otherwise(parts)
    with_part = lambda rows: with_range(rows).withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), parts))

    sizes = with_part(records).groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    line, at, place = [], 0, 0
    for row in sorted(sizes.collect(), key=lambda r: (r["range"], r["part"])):
        line.append((row["range"], row["part"], at, place))
        at, place = at + row["bytes"], place + row["rows"]
    starts = records.sparkSession.createDataFrame(line, "range int, part long, first_byte long, first_place long")

    order = Window.partitionBy("range", "part").orderBy("key", "doc_id", "size")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy("range", "part", "key")
    share = max(at, 1) / shards
    shard_at = lambda byte: F.least(F.floor(byte / F.lit(share)), F.lit(shards - 1)).cast("int")

    def lined(rows: DataFrame) -> DataFrame:
        return (
            with_part(rows)
            .withColumn("byte", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
            .withColumn("place", F.row_number().over(order) - 1)
            .withColumn("group_bytes", F.sum("size").over(group))
            .withColumn("group_byte", F.min("byte").over(group))
            .join(F.broadcast(starts), ["range", "part"])
            .withColumn(
                "from_byte",
                F.col("first_byte")
                + F.when(F.col("group_bytes") <= WHOLE_GROUP * share, F.col("group_byte")).otherwise(F.col("byte")),
            )
            .withColumn("shard", shard_at(F.col("from_byte")))
            .withColumn("place", F.col("place") + F.col("first_place"))
            .select(*rows.columns, "shard", "place")
        )

    found = lined(records).groupBy("shard").agg(F.min("place")).collect()
    firsts = records.sparkSession.createDataFrame([tuple(r) for r in found], "shard int, first long")

    def place_rows(rows: DataFrame) -> DataFrame:
        slot = F.col("place") - F.col("first")
        return lined(rows).join(F.broadcast(firsts), "shard").select(*rows.columns, "shard", slot.alias("slot"))

    return place_rows


def shard_by_bytes(records: DataFrame, shards: int = SHARDS, range_records: int = RANGE_RECORDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to stored ``(doc_id, key, size, ...)`` records; ``size`` is positive."""
    return placement(records, shards, range_records)(records)


def shard_documents(docs: DataFrame, shards: int = SHARDS, out_dir: str | None = None) -> DataFrame:
    """Write whole documents by shard, in slot order, and return them as written.

    The files of shard ``n`` lie in ``<out_dir>/shard=n``. All columns of
    ``docs`` stay; ``shard`` and ``slot`` are added, or replaced if it has them.
    """
    docs = docs.drop("shard", "slot")
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("key"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
    )
    place = placement(materialise(keyed.drop("document")), shards)
    folder = out_dir or new_output_dir(docs.sparkSession, "document-shards")
    placed = place(keyed).select("document.*", "shard", "slot").sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(placed.schema).parquet(folder).select(*placed.columns)


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every written document, with size and checksum of the text that the shard holds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shard_documents(read_documents(spark, data_dir), shards).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
