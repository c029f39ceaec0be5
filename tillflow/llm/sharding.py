"""Sharding by longest processing time: groups of rows that must stay together
go, largest first, to the least loaded shard.

A heap over every group would need one task for the whole corpus. So only the
groups that are large enough to matter are placed one by one; all smaller ones
are first gathered by hash into a bounded number of bundles of similar size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text
from tillflow.plans.workspace import materialize


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Place (unit, size) pairs, largest first, on the least loaded shard (the
    lowest number when tied). Returns the shard of each unit."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes, key=lambda u: (-u[1], u[0])):
        load, placed[unit] = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, placed[unit]))
    return placed


def shard_documents(docs: DataFrame, shards: int = 24, bundles_per_shard: int = 512, rows_per_chunk: int = 20_000) -> DataFrame:
    """Spread documents over ``shards`` so that their bytes are near equal and
    equal texts share a shard.

    A row's size is its text in UTF-8 bytes plus 8; null and empty texts count
    as equal. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard, gapless from 0. Only one group
    larger than a fair share can make shards uneven, since it cannot be split.
    """
    spark = docs.sparkSession
    text = ids_and_text(docs)
    rows = materialize(
        text.select(
            "doc_id",
            (F.octet_length("text") + 8).cast("long").alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        ),
        "sizes",
    )
    bundles = shards * bundles_per_shard
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bundle = F.pmod(F.xxhash64("digest"), F.lit(bundles))
    # At most `bundles` groups can reach this size, so their list stays small at any scale.
    large = materialize(groups.where(F.col("size") * bundles > total), "large_groups")
    large = large.withColumn("unit", F.lit(bundles) + F.row_number().over(Window.orderBy("digest")))
    units = rows.join(F.broadcast(large.select("digest", "unit")), "digest", "left")
    units = units.withColumn("unit", F.coalesce("unit", bundle)).drop("digest")
    sizes = units.groupBy("unit").agg(F.sum("size").alias("size")).collect()  # at most 2 * bundles rows
    placed = longest_first([(r.unit, r.size) for r in sizes], shards)
    shard_of = spark.createDataFrame(list(placed.items()), "unit long, shard int")
    sharded = units.join(F.broadcast(shard_of), "unit").drop("unit")
    return _number_slots(sharded, rows_per_chunk)


def _number_slots(sharded: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Number the rows of each shard. Rows are numbered within chunks of a
    shard, which several tasks share, and chunks start where earlier ones end."""
    rows = materialize(sharded, "sharded")
    counts = rows.groupBy("shard").agg(F.ceil(F.count("*") / rows_per_chunk).alias("chunks"))
    chunk = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.col("chunks"))
    rows = rows.join(F.broadcast(counts), "shard").withColumn("chunk", chunk).drop("chunks")
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("chunk_start"))
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")
    return rows.withColumn("place", F.row_number().over(within)).join(starts, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("chunk_start") + F.col("place") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write the documents to one folder per shard, in ``slot`` order within
    each file. Needs unique document ids."""
    placed = docs.join(shards.select("doc_id", "shard", "slot"), "doc_id")
    placed.hint("rebalance", "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
