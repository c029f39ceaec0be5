"""Reading CSV files of any size in parallel, although quoted fields span lines.

Spark cuts a large file into blocks of lines. Whether a line begins inside a
quoted field depends on all text before it, so each block is read for both
cases first: how it ends, and how many records begin in it, when it starts
outside and when it starts inside a field. Chaining these answers from block to
block tells how every block really starts; then all blocks are cut into records
at the same time. The few records that reach over a block's edge are joined.

The records are the same as those of :mod:`tillflow.sources.csv_records`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.workspace import materialize
from tillflow.sources.csv_records import QUOTED_RUN, RECORD_FIELD, name_below

#: Blocks whose starts are sent to every task (100 MB); far more large files than fit a cluster.
MOST_BLOCKS = 2_000_000
#: A line, read from outside a quoted field, that ends inside one.
_ENDS_INSIDE = rf"^(?:(?>{RECORD_FIELD}),)*+{QUOTED_RUN}\z"
_BLOCKS = "path string, size long, begin long, bytes long, outside_ends_inside boolean, outside_records long, inside_ends_inside boolean, inside_records long"
_STARTS = "block long, inside boolean, records_before long, last_record long, closing string"
_PIECES = "path string, begin long, nth long, record_no long, record string, whole boolean, ended boolean, closing string"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in their order, each with its block and where it leads."""

    def ends_inside(text: Column) -> Column:
        return text.rlike(_ENDS_INSIDE)

    metadata = [F.col(f"_metadata.{name}").alias(alias) for name, alias in (("file_path", "path"), ("file_size", "size"), ("file_block_start", "begin"))]
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder).select("value", *metadata)
    return lines.select(
        "*",
        F.xxhash64("path", "begin").alias("block"),
        ends_inside(F.col("value")).alias("from_outside"),
        ends_inside(F.concat(F.lit('"'), "value")).alias("from_inside"),
    )


def _inside_after(outside: np.ndarray, inside: np.ndarray, start: bool) -> np.ndarray:
    """Whether each line ends inside a quoted field, when the first starts so or not.

    A line either ends the same way wherever it started, or keeps the state, or
    turns it round. So the state follows from the last line of the first kind
    and the number of turns since."""
    turns = np.cumsum(outside & ~inside)
    fixed = np.maximum.accumulate(np.where(outside == inside, np.arange(len(outside)), -1))
    return np.where(fixed < 0, start, outside[fixed]) ^ ((turns - np.where(fixed < 0, 0, turns[fixed])) % 2 == 1)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The parts of a batch that lie in one block."""
    edges = np.flatnonzero(np.diff(batch.column("block").to_numpy())) + 1
    for first, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        if end > first:
            yield batch.slice(first, end - first)


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block how it ends and how many records begin in it, for both starts."""
    blocks: dict[int, list] = {}
    for batch in batches:
        for run in _runs(batch):
            first = {c: run.column(c)[0].as_py() for c in ("path", "size", "begin")}
            found = blocks.setdefault(run.column("block")[0].as_py(), [*first.values(), 0, False, 0, True, 0])
            found[3] += run.column("bytes").to_numpy().sum()
            outside, inside = (run.column(c).to_numpy(zero_copy_only=False) for c in ("from_outside", "from_inside"))
            for at in (4, 6):
                after = _inside_after(outside, inside, found[at])
                found[at + 1] += np.count_nonzero(~np.insert(after[:-1], 0, found[at]))
                found[at] = bool(after[-1])
    yield pa.RecordBatch.from_pylist([dict(zip(_names(_BLOCKS), map(_plain, b), strict=True)) for b in blocks.values()], schema=_arrow(_BLOCKS))


def _plain(value):
    return value.item() if isinstance(value, np.generic) else value


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def _chain(blocks: pa.Table) -> pa.Table:
    """How each block of one file really starts, from the blocks before it.

    The last block also tells the file's last record, and the line feed after
    it as ``closing``, which is empty if the file ends without one."""
    inside, records, out = False, 0, []
    rows = blocks.sort_by("begin").to_pylist()
    for r in rows:
        out.append({"block": r["block"], "inside": inside, "records_before": records})
        case = "inside" if inside else "outside"
        inside, records = r[f"{case}_ends_inside"], records + r[f"{case}_records"]
    # Every line counts one byte for its line feed. A byte-order mark is not among the lines.
    ended = sum(r["bytes"] for r in rows) - rows[0]["size"] in (0, -3)
    out[-1] |= {"last_record": records - 1, "closing": "\n" if ended else ""}
    return pa.Table.from_pylist(out, schema=_arrow(_STARTS))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut lines into records. A record that began in an earlier batch or block
    comes in pieces, which are not ``whole``."""
    block = inside = number = None
    for batch in batches:
        for run in _runs(batch):
            first = {c: run.column(c)[0].as_py() for c in ("path", "begin", *_names(_STARTS))}
            if first["block"] != block:
                block, inside, number = first["block"], first["inside"], first["records_before"] - 1
            outside, within = (run.column(c).to_numpy(zero_copy_only=False) for c in ("from_outside", "from_inside"))
            after = _inside_after(outside, within, inside)
            starts = ~np.insert(after[:-1], 0, inside)
            cuts = np.flatnonzero(np.append(True, starts[1:]))
            ends = np.append(cuts[1:], len(starts))
            numbers = (number + np.cumsum(starts)[cuts]).tolist()
            whole = np.ones(len(cuts), bool)
            whole[0] &= starts[0]
            whole[-1] &= ~after[-1]
            lines = run.column("value").to_pylist()
            columns = {
                "path": [first["path"]] * len(cuts),
                "begin": [first["begin"]] * len(cuts),
                "nth": run.column("nth").to_numpy()[cuts],
                "record_no": numbers,
                "record": ["\n".join(lines[a:b]) for a, b in zip(cuts, ends, strict=True)],
                "whole": whole,
                "ended": ~after[ends - 1],
                "closing": [first["closing"] if n == first["last_record"] else None for n in numbers],
            }
            yield pa.RecordBatch.from_pydict(columns, schema=_arrow(_PIECES))
            inside, number = bool(after[-1]), numbers[-1]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all CSV files below ``folder``, header included:
    ``file_name`` (the path below the folder), ``record_no`` from 0 and
    ``record``, the raw text without its line end.

    An unclosed quote runs to the end of its file, so that record is held by
    one task; all others are cut where their lines are read."""
    lines = _lines(spark, folder)
    sized = lines.select("path", "size", "begin", "block", (F.octet_length("value") + 1).cast("long").alias("bytes"), "from_outside", "from_inside")
    blocks = materialize(sized.mapInArrow(_summarize, _BLOCKS), "csv-blocks").withColumn("block", F.xxhash64("path", "begin"))
    starts = materialize(blocks.groupBy("path").applyInArrow(_chain, _STARTS), "csv-starts")
    if starts.count() > MOST_BLOCKS:
        raise ValueError(f"more than {MOST_BLOCKS} blocks below {folder}: read many small files with read_landed_files")
    placed = lines.withColumn("nth", F.monotonically_increasing_id()).join(F.broadcast(starts), "block")
    pieces = materialize(placed.mapInArrow(_cut, _PIECES), "csv-pieces")
    parts = F.array_sort(F.collect_list(F.struct("begin", "nth", "record", "ended", "closing"))).alias("parts")
    joined = (
        pieces.where("NOT whole")
        .groupBy("path", "record_no")
        .agg(parts)
        .withColumn("last", F.element_at("parts", -1))
        .select("path", "record_no", F.array_join("parts.record", "\n").alias("record"), "last.ended", "last.closing")
    )
    records = pieces.where("whole").select(*joined.columns).unionByName(joined)
    text = (
        F.when(~F.col("ended"), F.concat("record", "closing"))  # a quote that never closes keeps the last line feed
        .when(F.col("closing") == "", F.col("record"))
        .otherwise(F.regexp_replace("record", r"\r\z", ""))
    )
    return records.select(name_below(F.col("path"), folder).alias("file_name"), F.col("record_no").cast("int").alias("record_no"), text.alias("record"))
