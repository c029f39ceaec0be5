"""Best-fit packing of documents into training sequences of a fixed length.

Partitions pack their pieces best-fit and emit the nearly full sequences. The
underfull ones become items themselves: a tree of rounds brings those of
several partitions together and packs them best-fit again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches
from tillflow.llm.tokenizer import TextEncoder, default_tokenizer
from tillflow.plans.workspace import materialize

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"
BINS = "part int, size int, doc_id array<long>, piece array<int>, start array<long>, length array<int>, ids_crc32 array<long>, offset array<int>"
_ITEM = ("doc_id", "piece", "start", "length", "ids_crc32")


def token_pieces(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Each document's token ids (with ``end_id``) cut into pieces of
    ``capacity`` ids: where each starts, its length and a checksum of its ids.
    A null or empty text is one piece holding ``end_id``."""
    tokenizer = tokenizer or default_tokenizer()

    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        encoder, end = TextEncoder.load(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            yield dict(zip(_ITEM, zip(*rows, strict=True) if rows else [[]] * 5, strict=True))

    return map_batches(ids_and_text(docs), cut, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items by decreasing size, each where it leaves the least room.
    Returns the items of each bin."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r exists
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if left := room - size:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def _pack_group(capacity: int, nearly_full: float, carried: int, fan_in: int | None):
    """Pack the bins of one group; ``part`` of a result is the group that packs
    it again, or -1 when the sequence is final."""

    def pack(group: pa.Table) -> pa.Table:
        columns = group.to_pydict()
        bins = best_fit(columns["size"], capacity)
        size = [sum(columns["size"][i] for i in members) for members in bins]
        open_bins = []
        if fan_in:
            # One bin at most is half empty, so the emptiest few give the later rounds all the room they can use.
            underfull = (b for b in range(len(bins)) if size[b] < nearly_full * capacity)
            open_bins = sorted(underfull, key=size.__getitem__)[:carried]
        part = [-1] * len(bins)
        for b in open_bins:
            part[b] = columns["part"][0] // fan_in
        out = {name: [[x for i in members for x in columns[name][i]] for members in bins] for name in _ITEM}
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
        arrays = [pa.array(out[name], pa.list_(kind)) for name, kind in zip(_ITEM, types, strict=True)]
        offsets = pa.array([list(accumulate(own, initial=0))[:-1] for own in out["length"]], pa.list_(pa.int32()))
        return pa.Table.from_arrays(
            [pa.array(part, pa.int32()), pa.array(size, pa.int32()), *arrays, offsets],
            names=["part", "size", *_ITEM, "offset"],
        )

    return pack


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    pieces_per_group: int = 10_000,
    fan_in: int = 16,
    nearly_full: float = 0.995,
    carried: int = 512,
) -> DataFrame:
    """Assign every piece a sequence and an offset in it.

    ``pieces`` has the columns of :func:`token_pieces`, none longer than
    ``capacity``. Each round is written to the shared folder, so a lost
    executor repeats its own groups only. A group holds at most
    ``fan_in * carried`` underfull sequences whatever the input's size.
    """
    pieces = materialize(pieces, "pieces")
    groups = max(1, -(-pieces.count() // pieces_per_group))
    bins = pieces.select(
        # By row number, not by content: however often a row repeats, its copies spread over all groups.
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("int").alias("part"),
        F.col("length").alias("size"),
        *(F.array(name).alias(name) for name in _ITEM),
    )
    done = []
    while True:
        last = groups == 1
        packed = materialize(
            bins.groupBy("part").applyInArrow(_pack_group(capacity, nearly_full, carried, None if last else fan_in), BINS),
            "packed",
        )
        done.append(packed.where("part < 0"))
        if last:
            break
        bins, groups = packed.where("part >= 0"), -(-groups // fan_in)
    placed = reduce(DataFrame.unionByName, done).withColumn("sequence_id", F.monotonically_increasing_id()).select(
        "sequence_id", F.explode(F.arrays_zip(*_ITEM, "offset")).alias("item")
    )
    return placed.select(*(F.col(f"item.{name}").alias(name) for name in _ITEM), "sequence_id", F.col("item.offset").alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = 4096, tokenizer: str | None = None) -> DataFrame:
    """Tokenise every whole text and pack the pieces into as few sequences of
    at most ``capacity`` ids as best fit finds."""
    return pack_pieces(token_pieces(docs, capacity, tokenizer), capacity)
