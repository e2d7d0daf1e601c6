"""Shards of nearly equal size through fixed virtual slots."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.tables import read_corpus_table
from accesslens.plans.workspace import new_folder, stored
from accesslens.streaming.live import path_exists

#: Virtual slots; fixed for the life of a corpus, since a record's slot must not change.
SLOTS = 4096


def with_slots(docs: DataFrame, id_col: str, text_col: str, slots: int = SLOTS) -> DataFrame:
    """``id_col, size, text_crc32, virtual_slot`` of each record; the slot depends on the id alone."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int").alias("virtual_slot"))


def edit_slot_map(sizes: list[int], shards: int, current: list[int] | None = None) -> list[int]:
    """Shard of each slot.  Slots stay where ``current`` has them while their shard has
    room; the others go, largest first, to the shard with the fewest bytes."""
    target = sum(sizes) / shards
    loads, placed = [0] * shards, [-1] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda s: (-sizes[s], s))
    for slot in order if current else ():
        shard = current[slot]
        if shard < shards and loads[shard] + sizes[slot] <= target:
            placed[slot] = shard
            loads[shard] += sizes[slot]
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapify(heap)
    for slot in order:
        if placed[slot] < 0:
            load, placed[slot] = heappop(heap)
            heappush(heap, (load + sizes[slot], placed[slot]))
    return placed


def write_slot_map(spark: SparkSession, path: str, version: int, slot_map: list[int]) -> None:
    """Add a version of the map to the table at ``path``; earlier versions stay readable."""
    places = F.split(F.lit(",".join(map(str, slot_map))), ",")
    (spark.range(0, len(slot_map), 1, 1)
     .select(F.lit(version).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
             F.element_at(places, (F.col("id") + 1).cast("int")).cast("int").alias("shard"))
     .write.mode("append").parquet(path))


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """``virtual_slot, shard`` of one version, by default the newest."""
    versions = spark.read.schema("version int, virtual_slot int, shard int").parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("virtual_slot", "shard")


def newest_version(spark: SparkSession, path: str) -> int:
    """The newest version of the map at ``path``; 0 if there is none yet."""
    if not path_exists(spark, path):
        return 0
    return spark.read.schema("version int").parquet(path).agg(F.max("version")).first()[0] or 0


def shard_documents(docs: DataFrame, map_path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    slots: int = SLOTS) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot, virtual_slot``: each record's shard and its place there.

    Records are hashed into ``slots`` virtual slots, whose bytes are summed.  The first
    run deals the slots to shards so that these have nearly the same bytes, and writes
    the map to ``map_path``.  Later runs edit the newest map, for records that were added or another
    number of shards: slots stay where they are while their shard has room, so few
    bytes move.  Each run appends a version; earlier ones stay readable.  ``slot``
    numbers the records of a shard from 0 without gaps.  A record counts its text's
    UTF-8 bytes and one more; a null text has none.  Null ids share a slot.
    """
    spark = docs.sparkSession
    rows = stored(with_slots(docs, id_col, text_col, slots), "sized-records")
    totals = {r[0]: r[1] for r in rows.groupBy("virtual_slot").agg(F.sum("size")).collect()}
    version, current = newest_version(spark, map_path), None
    if version:
        current = [r.shard for r in read_slot_map(spark, map_path, version).orderBy("virtual_slot").collect()]
        if len(current) != slots:
            raise ValueError(f"the map at {map_path} has {len(current)} virtual slots, not {slots}; their number cannot change")
    write_slot_map(spark, map_path, version + 1, edit_slot_map([totals.get(s, 0) for s in range(slots)], shards, current))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = (rows.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(read_slot_map(spark, map_path, version + 1), "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size")) - 1
    return (rows.withColumn("within", within).join(F.broadcast(places), "virtual_slot")  # a row per virtual slot at most
            .select(id_col, "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"), "virtual_slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes."""
    placed = shard_documents(read_corpus_table(spark, base_dir, "documents"), new_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
