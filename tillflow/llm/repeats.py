"""Removal of passages that repeat anywhere in a corpus.

A string of ``DEPTH`` bytes is a repeat when it also starts earlier. Sorting
the suffixes at every byte would move the corpus many times over, so suffixes
are first sorted by one well-chosen digit: each window of ``DEPTH`` bytes is
filed under the ``GRAM`` bytes in it with the smallest hash, which equal windows
share. Windows whose neighbourhoods are equal as a whole are settled by that
digit and a second one, the neighbourhood. What is left, the edges of repeated
passages, is sorted by most-significant-digit passes through the bytes up to
``DEPTH``; the groups that remain are exactly the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches, text_hash
from tillflow.llm.words import chunks, mix
from tillflow.plans.workspace import materialize

DEPTH, GRAM = 100, 20
#: Places in a window where its gram can start.
_WIDTH = DEPTH - GRAM + 1
#: Anchors that a task compares among themselves before they are shuffled.
LOCAL = 1_000_000
#: Grams with more different neighbourhoods than this spread their windows over tasks.
CROWDED = 5_000

_M = 0x9E3779B97F4A7C15
_ODDS = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)

ANCHORS = "gram long, segment long, doc_id long, text_hash long, first int, gram_at int, last int"


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_M, n, 1 << 64))


def _window_hashes(raw: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Hashes of the gram at each byte, and of the strings of 4, 32 and 64 bytes there."""
    size, hashes, kept = 1, raw.astype(np.uint64) + np.uint64(1), {}
    padding = np.zeros(64, np.uint64)
    while size < 64:
        ahead = np.concatenate([hashes[size:], padding[:size]])
        hashes, size = hashes * _power(size) + ahead, 2 * size
        kept[size] = hashes
    gram = kept[16] * _power(4) + np.concatenate([kept[4][16:], padding[:16]])
    return mix(gram), kept


def _smallest_in_window(values: np.ndarray) -> np.ndarray:
    """For each place the index of the first smallest value among the next ``_WIDTH``."""
    at = np.arange(len(values), dtype=np.int32)

    def lesser(values, at, ahead):
        later = values[ahead:] < values[: len(values) - ahead]
        return np.where(later, values[ahead:], values[: len(values) - ahead]), np.where(later, at[ahead:], at[: len(at) - ahead])

    size = 1
    while 2 * size <= _WIDTH:
        values, at = lesser(values, at, size)
        size *= 2
    return lesser(values, at, _WIDTH - size)[1]


def find_anchors(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The anchors of each text: grams under which windows are filed, with the
    ``first`` and ``last`` window filed there and hashes of the gram and of all
    the bytes those windows cover."""
    lengths = np.array([len(t) for t in texts])
    windows = np.maximum(lengths - DEPTH + 1, 0)
    if not windows.sum():
        return {"text": np.zeros(0, np.int64)}
    raw = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum(lengths) - lengths
    grams, kept = _window_hashes(raw)
    smallest = _smallest_in_window((grams[: len(raw) - GRAM + 1] >> np.uint64(32)).astype(np.uint32))
    text = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[text]
    at = smallest[place]
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    first, last, at, text = place[new], place[np.append(new[1:], len(place)) - 1], at[new].astype(np.int64), text[new]

    def whole(i: np.ndarray) -> np.ndarray:
        return (kept[64][i] * _power(32) + kept[32][i + 64]) * _power(4) + kept[4][i + 96]

    parts = (whole(first), whole(last), (at - first).astype(np.uint64), (last - first).astype(np.uint64))
    segment = mix(sum(part * odd for part, odd in zip(parts, _ODDS, strict=True)))
    begin = begins[text]
    return {"text": text, "gram": grams[at].view(np.int64), "segment": segment.view(np.int64), "first": first - begin, "gram_at": at - begin, "last": last - begin}


def _anchors(batches: Iterator[dict]) -> Iterator[dict]:
    """All anchors of a partition. Those with an equal neighbourhood earlier in
    the same task are settled: their ``segment`` is null, and a gram of their
    own spreads them, so what many documents share travels once per task."""
    held: list[dict] = []
    for batch in batches:
        ids, hashes = np.array(batch["doc_id"], np.int64), np.array(batch["text_hash"], np.int64)
        for part in chunks(batch["text"]):
            found = find_anchors([t.encode() for t in batch["text"][part]])
            text = found.pop("text")
            if len(text):
                held.append(found | {"doc_id": ids[part][text], "text_hash": hashes[part][text]})
            if sum(len(h["gram"]) for h in held) >= LOCAL:
                yield _settle(held)
                held = []
    if held:
        yield _settle(held)


def _settle(held: list[dict]) -> dict:
    anchors = {name: np.concatenate([h[name] for h in held]) for name in held[0]}
    place = ("doc_id", "text_hash", "first")
    order = np.lexsort([anchors[n] for n in (*place[::-1], "segment", "gram")])
    anchors = {name: values[order] for name, values in anchors.items()}
    changes = {name: np.append(True, np.diff(anchors[name]) != 0) for name in ("gram", "segment", *place)}
    new_group = changes["gram"] | changes["segment"]
    places = np.cumsum(new_group | changes["doc_id"] | changes["text_hash"] | changes["first"])
    group = np.maximum.accumulate(np.where(new_group, np.arange(len(order)), 0))
    settled = places > places[group]  # a row stated twice is no repeat of itself
    own = mix(anchors["text_hash"].view(np.uint64) + anchors["first"].astype(np.uint64)).view(np.int64)
    return anchors | {
        "gram": np.where(settled, own, anchors["gram"]),
        "segment": pa.array(anchors["segment"], pa.int64(), mask=settled),
    }


def find_repeats(texts: DataFrame) -> DataFrame:
    """The repeated windows of ``texts`` (``doc_id``, ``text_hash``, ``text``),
    as ranges: windows start from ``first`` up to ``last``."""
    anchors = map_batches(texts, _anchors, ANCHORS).repartition("gram")
    place = F.struct("doc_id", "text_hash", "first")
    by_gram, by_segment = Window.partitionBy("gram"), Window.partitionBy("gram", "segment")
    sorted_once = anchors.select(
        "*",
        F.min(place).over(by_segment).alias("earliest"),
        (F.min("segment").over(by_gram) != F.max("segment").over(by_gram)).alias("edge"),
    )
    repeated = F.col("segment").isNull() | (F.col("earliest") != place)
    columns = ("doc_id", "text_hash", "gram", "first", "gram_at", "last")
    found = materialize(sorted_once.select(*columns, repeated.alias("repeated"), "edge").where("repeated or edge"), "anchors")
    ranges = ("doc_id", "text_hash", "first", "last")
    edges = materialize(_edge_bytes(texts, found.where("not repeated")), "edges")
    sizes = edges.groupBy("gram").count().where(F.col("count") > CROWDED).select("gram")
    crowded = materialize(sizes, "crowded")
    few = edges.join(crowded, "gram", "left_anti")
    tasks = max(1, edges.count() // 20_000)
    sorted_edges = few.groupBy(F.pmod(F.xxhash64("gram"), F.lit(tasks))).applyInArrow(
        _repeated_windows, "doc_id long, text_hash long, first int, last int"
    )
    result = found.where("repeated").select(*ranges).unionByName(sorted_edges)
    if crowded.isEmpty():
        return result
    return result.unionByName(_windows_apart(edges.join(crowded, "gram", "left_semi")).select(*ranges))


def _edge_bytes(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """The bytes that the windows of each edge cover."""
    wanted = edges.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("gram", "first", "gram_at", "last")).alias("edges"))

    def cut(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for doc_id, text_hash, text, edges in zip(*(batch[n] for n in ("doc_id", "text_hash", "text", "edges")), strict=True):
                raw = text.encode()
                rows += [(doc_id, text_hash, *e.values(), raw[e["first"] : e["last"] + DEPTH]) for e in edges]
            names = ("doc_id", "text_hash", "gram", "first", "gram_at", "last", "covered")
            yield dict(zip(names, zip(*rows, strict=True) if rows else [[]] * 7, strict=True))

    texts = texts.join(wanted, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "edges")
    return map_batches(texts, cut, "doc_id long, text_hash long, gram long, first int, gram_at int, last int, covered binary").distinct()


def radix_groups(raw: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Sort the suffixes of ``raw`` at ``starts`` through ``depth`` bytes, from
    the most significant digit of 8 bytes on, within the given ``groups``.

    Returns a group number per suffix: equal numbers mean equal bytes. A suffix
    that is alone in its group after some pass leaves the sort, with -1.
    """
    result = np.full(len(starts), -1)
    live = np.arange(len(starts))
    digits = np.lib.stride_tricks.sliding_window_view(np.concatenate([raw, np.zeros(8, np.uint8)]), 8)
    for at in [*range(0, depth - 8, 8), depth - 8]:
        digit = np.ascontiguousarray(digits[starts[live] + at]).view(">u8")[:, 0].astype(np.uint64)
        order = np.lexsort([digit, groups])
        digit, own = digit[order], groups[order]
        number = np.cumsum(np.append(False, (np.diff(own) != 0) | (digit[1:] != digit[:-1])))
        shared = np.bincount(number)[number] > 1 if len(number) else np.zeros(0, bool)
        live, groups = live[order][shared], number[shared]
        if not len(live):
            return result
    result[live] = groups
    return result


def _repeated_windows(edges: pa.Table) -> pa.Table:
    """The windows of some edges that are equal to an earlier one."""
    own = {n: edges[n].to_numpy() for n in ("gram", "doc_id", "text_hash", "first", "gram_at", "last")}
    covered = edges["covered"].to_pylist()
    begins = np.cumsum([0, *map(len, covered)])[:-1]
    counts = own["last"] - own["first"] + 1
    edge = np.repeat(np.arange(len(counts)), counts)
    ahead = np.arange(len(edge)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = own["first"][edge] + ahead
    # Equal windows have the same gram at the same place.
    keys = mix(own["gram"][edge].view(np.uint64) + (own["gram_at"][edge] - first).astype(np.uint64))
    number = radix_groups(np.frombuffer(b"".join(covered), np.uint8), begins[edge] + ahead, keys)
    order = np.lexsort([first, own["text_hash"][edge], own["doc_id"][edge], number])
    order = order[number[order] >= 0]
    later = np.append(False, np.diff(number[order]) == 0)[: len(order)]
    first, edge = first[order][later].astype(np.int32), edge[order][later]
    return pa.table({"doc_id": own["doc_id"][edge], "text_hash": own["text_hash"][edge], "first": first, "last": first})


def _windows_apart(edges: DataFrame) -> DataFrame:
    """The same for grams with very many neighbourhoods: each window is a row,
    compared by its bytes, so that no task holds all that share the gram."""
    windows = edges.select("doc_id", "text_hash", "covered", F.col("first").alias("begin"), F.explode(F.sequence("first", "last")).alias("first"))
    windows = windows.select("doc_id", "text_hash", "first", F.expr(f"substring(covered, first - begin + 1, {DEPTH})").alias("window"))
    place = F.struct("doc_id", "text_hash", "first")
    earliest = windows.groupBy("window").agg(F.min(place).alias("earliest"))
    return windows.join(earliest, "window").where(F.col("earliest") != place).withColumn("last", F.col("first"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document ``kept``, the bytes of its text without repeats, with
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes).

    A byte goes when a string of ``DEPTH`` bytes over it also starts earlier:
    in a document with a smaller id, or further up in the same one. Null texts
    are empty; null ids come first. Rows with one id come in the order of
    :func:`text_hash`; rows equal in both are one document and get one result.
    """
    lowest = F.lit(-(1 << 63))
    texts = ids_and_text(docs).withColumns({"doc_id": F.coalesce("doc_id", lowest), "text_hash": text_hash()})
    ranges = find_repeats(texts).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def remove(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
                raw, kept, at, spans = text.encode(), [], 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
                    if first > at or not spans:
                        kept.append(raw[at:first])
                        spans += 1
                    at = max(at, last + DEPTH)
                kept = b"".join([*kept, raw[at:]])
                rows.append((len(raw), len(raw) - len(kept), spans, kept))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield {"doc_id": batch["doc_id"]} | dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), columns, strict=True))

    joined = texts.join(ranges, ["doc_id", "text_hash"], "left").select("doc_id", "text", "ranges")
    removed = map_batches(joined, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return removed.withColumn("doc_id", F.nullif("doc_id", lowest))
