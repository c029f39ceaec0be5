"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fold(buckets: int) -> Column:
    """The fold of a document: crc32 of its id written as text, modulo ``buckets``."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def text_hash() -> Column:
    """A 64-bit hash of the text (null counts as empty). With ``doc_id`` it
    names a row; rows equal in both are the same document stated twice."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def ids_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read, with a null text made empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def map_batches(df: DataFrame, rows: Callable[[Iterator[dict]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """Run ``rows`` over each partition. It gets the partition's Arrow batches
    as dicts of Python lists and yields dicts of columns (lists or arrays)."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in rows(batch.to_pydict() for batch in batches):
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c := out[f.name], pa.Array) else pa.array(c, type=f.type) for f in arrow_schema],
                schema=arrow_schema,
            )

    return df.mapInArrow(run, schema)


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``docs``, all columns as they were, less the rows whose ``doc_id`` and
    :func:`text_hash` are in ``unwanted`` (columns ``doc_id``, ``text_hash``)."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"), text_hash().alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    return rows.join(unwanted.select("doc_id", "text_hash"), same, "left_anti").select("row.*")
