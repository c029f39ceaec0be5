"""Token-id files: Parquet tables that hold each document's token ids as a list.

Ids are dictionary encoded (delta encoded where a dictionary grows too large),
in row groups of a set size with page indexes. So a reader that wants the
lengths of all documents, or the ids of a few, reads only those pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches, text_hash
from tillflow.llm.tokenizer import TextEncoder, default_tokenizer

TOKEN_TABLE = "part int, doc_id long, part_start long, n_tokens int, token_ids array<int>"


def encode_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """The token ids of every whole text, closed by ``end_id``.

    Rows keep the order they have in their partition; ``part`` numbers the
    partition and ``part_start`` counts the ids before the row in it. A null
    or empty text has ``end_id`` alone.
    """
    tokenizer = tokenizer or default_tokenizer()

    def encode(batches: Iterator[dict]) -> Iterator[dict]:
        encoder, part, start = TextEncoder.load(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            packed = [encoder.encode(text) + end for text in batch["text"]]
            lengths = np.fromiter((len(p) // 4 for p in packed), np.int64, len(packed))
            ends = np.cumsum(lengths)
            ids = pa.Array.from_buffers(pa.int32(), int(lengths.sum()), [None, pa.py_buffer(b"".join(packed))])
            yield {
                "part": np.full(len(packed), part),
                "doc_id": batch["doc_id"],
                "part_start": start + ends - lengths,
                "n_tokens": lengths,
                "token_ids": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids),
            }
            start += int(lengths.sum())

    return map_batches(docs, encode, TOKEN_TABLE)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = 1,
    row_group_bytes: int = 64 << 20,
    rows_per_page: int = 1000,
) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending ``doc_id`` order
    (null ids first; rows sharing an id in the order of a hash of their text)."""
    ordered = ids_and_text(docs).withColumn("text_hash", text_hash())
    ordered = ordered.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    (
        encode_documents(ordered.drop("text_hash"), tokenizer, end_id)
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", rows_per_page)
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids before each in
    the whole table. Columns that the caller drops are not read."""
    table = spark.read.schema(TOKEN_TABLE).parquet(path)
    ends = table.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_offset"))
    return table.join(F.broadcast(offsets), "part").select(  # one row per written file
        "doc_id", (F.col("part_offset") + F.col("part_start")).alias("start"), "n_tokens", "token_ids"
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Per document the crc32 of its ids as little-endian unsigned 32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = lists.offsets.to_numpy()
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], batch["n_tokens"].cast(pa.int64()), pa.array(crcs, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.select("doc_id", "start", "n_tokens", "token_ids").mapInArrow(checksums, schema)
