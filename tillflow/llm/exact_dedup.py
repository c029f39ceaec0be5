"""Exact deduplication as a stream with state that never expires.

A stream keeps, for every text digest seen so far, the identifier and locator
of the copy that stays and the number of copies. The state lives in RocksDB on
the executors' disks with its checkpoints in the shared folder, so later
batches of documents continue where earlier ones ended. A locator names the
batch and the row where the state keeps the text. Where a digest was hit more
than once, the full texts are compared, those of earlier batches included, so a
digest collision can never drop a document. Everything runs inside the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, text_hash, without
from tillflow.plans.workspace import fresh_path, materialize

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROWS = "doc_id long, text_hash long, sha256 binary, locator struct<batch: string, row: long>"
#: The filter that keeps texts without a copy out of the full comparison has at least
#: 8 bits for each digest with copies, and from 1 MB to 64 MB in all. Beyond, more
#: texts without a copy are compared, to the same result.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 1 << 23, 1 << 29


class DedupState:
    """The keyed state of one deduplicated corpus, below ``path`` in the shared
    folder. Texts are told apart by the leading ``digest_bytes`` of their SHA-256."""

    def __init__(self, path: str, digest_bytes: int = 32):
        self.path, self.digest = path, F.substring("sha256", 1, digest_bytes).alias("digest")

    def add(self, docs: DataFrame) -> None:
        """Take further documents into the state."""
        spark, batch = docs.sparkSession, uuid.uuid4().hex[:12]
        text = ids_and_text(docs).withColumns({"sha256": F.unhex(F.sha2("text", 256)), "text_hash": text_hash()})
        locator = F.struct(F.lit(batch).alias("batch"), F.monotonically_increasing_id().alias("row"))
        text.withColumn("locator", locator).write.mode("append").parquet(f"{self.path}/texts/batch={batch}")
        written = spark.read.schema(f"{ROWS}, text string").parquet(f"{self.path}/texts/batch={batch}")
        self._count(written.drop("text"))

    def _count(self, rows: DataFrame) -> None:
        """Bring the keyed state up to date with further rows."""
        rows.write.mode("append").parquet(f"{self.path}/rows")
        session = rows.sparkSession.newSession()  # so that the state store is set for this stream alone
        partitions = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        # The stream ends with its input, and the checkpoint has the state: free the local copies at once.
        session.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
        stays = F.max(F.struct("doc_id", "locator")).alias("stays")
        stream = session.readStream.schema(ROWS).option("maxFileAge", "36500d").parquet(f"{self.path}/rows")
        groups = stream.groupBy(self.digest).agg(stays, F.count("*").alias("copies"))

        def save(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.path}/groups/batch={batch}")

        query = (
            groups.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(save)
            .start()
        )
        query.awaitTermination()

    def rows(self, session: SparkSession) -> DataFrame:
        """Every row taken in so far."""
        return session.read.schema(ROWS).parquet(f"{self.path}/rows").withColumn("digest", self.digest)

    def texts(self, session: SparkSession) -> DataFrame:
        """The text behind every locator."""
        texts = session.read.schema("sha256 binary, text string, " + ROWS.split(", ", 3)[3]).parquet(f"{self.path}/texts")
        return texts.select("locator", "text", self.digest)

    def groups(self, session: SparkSession) -> DataFrame:
        """Per digest the copy that stays and the number of copies so far."""
        schema = "digest binary, stays struct<doc_id: long, locator: struct<batch: string, row: long>>, copies long, batch int"
        changes = session.read.schema(schema).parquet(f"{self.path}/groups")
        latest = F.max_by(F.struct("stays", "copies"), "batch").alias("last")
        return changes.groupBy("digest").agg(latest).select("digest", "last.stays", "last.copies")


def find_copies(docs: DataFrame, digest_bytes: int = 32, state: DedupState | None = None) -> DataFrame:
    """For every row: ``keep_id``, the largest ``doc_id`` among equal texts,
    ``group_size`` and whether this row is the one ``kept``.

    With a ``state``, the documents join those it has already and the result
    covers all of them. Null and empty texts are equal. Rows that share id and
    text are copies too: exactly one of them is kept. Null ids rank lowest.
    ``text_hash`` names the row together with ``doc_id``; an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    state = state or DedupState(fresh_path(spark, "dedup"), digest_bytes)
    state.add(docs)
    rows, groups, text = state.rows(spark), state.groups(spark), state.texts(spark)
    clashing = materialize(_different_texts(text, groups.where("copies > 1")), "clashes")
    if clashing.isEmpty():
        return _verdicts(rows.join(groups, "digest"))
    # Digests that different texts share: group those rows by the text itself.
    apart = rows.join(clashing, "digest", "left_semi").join(text.drop("digest"), "locator")
    own = apart.groupBy("text").agg(F.max(F.struct("doc_id", "locator")).alias("stays"), F.count("*").alias("copies"))
    alike = rows.join(clashing, "digest", "left_anti").join(groups, "digest")
    return _verdicts(alike).unionByName(_verdicts(apart.join(own, "text")))


def _verdicts(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("locator") == F.col("stays.locator")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "text_hash",
    )


def _different_texts(text: DataFrame, hits: DataFrame) -> DataFrame:
    """Digests of several rows whose full texts are not all equal.

    A bitmap of the hits keeps texts that have no copy out of the shuffle. The
    smallest and largest text of a digest are equal only when all are, and are
    found map-side first, so a text with many copies travels once per task.
    """
    bits = min(MOST_FILTER_BITS, max(LEAST_FILTER_BITS, 1 << (8 * hits.count()).bit_length()))
    bit = F.pmod(F.xxhash64("digest"), F.lit(bits)) + 1
    bitmap = hits.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    likely = (
        text.withColumn("bucket", F.bitmap_bucket_number(bit))
        .join(F.broadcast(bitmap), "bucket")  # at most MOST_FILTER_BITS / 8 bytes
        .where(F.getbit(byte, (position % 8).cast("int")) == 1)
    )
    extremes = likely.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most"))
    return extremes.where("least <> most").select("digest")


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    verdicts = materialize(find_copies(docs), "copies")
    rows = verdicts.groupBy("doc_id", "text_hash").agg(F.max("kept").alias("kept"), F.count("*").alias("times"))
    repeated = rows.where("kept and times > 1").select("doc_id", "text_hash")
    if repeated.isEmpty():
        return without(docs, rows.where("not kept"))
    # Some kept rows are stated several times, id and text alike: one of each is enough.
    other = without(docs, rows.where("not kept or times > 1"))
    again = without(docs, rows.where("not kept or times = 1"))
    key = {"own_id": F.col("doc_id").cast("long"), "own_hash": text_hash()}
    once = again.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in key.items())).dropDuplicates(list(key))
    return other.unionByName(once.select("row.*"))
