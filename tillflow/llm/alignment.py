"""Alignment of two tokenizers' tokens for the same text.

Both token sequences cut a text into byte ranges. Where both end a token at the
same byte they share a cut. Cuts are found by divide and conquer: in every
interval a shared end near the middle is located by bisection and both halves
are searched in turn, until intervals without a shared end inside remain. These
are the groups of tokens that correspond. All intervals of one depth are
searched at once, for many documents together.

Tokens whose ranges overlap are linked. How many documents link a pair of ids
tells how well the ids correspond.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches
from tillflow.llm.tokenizer import BYTE_OF_CHARACTER
from tillflow.llm.words import chunks
from tillflow.plans.workspace import materialize

#: The most id pairs whose counts go to every worker (16 MB); counts of rarer ones are joined.
FREQUENT = 1 << 20
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


class Side(NamedTuple):
    """One tokenizer: a function from texts to lists of ids, and per id its bytes."""

    encode: object
    pieces: list[bytes]
    sizes: np.ndarray
    written: np.ndarray  # each id as decimal text, with a comma after it and with the mark that ends its side of a group


def _side(encode, pieces: list[bytes], mark: str) -> Side:
    written = np.array([[f"{i},", f"{i}{mark}"] for i in range(len(pieces))], object)
    return Side(encode, pieces, np.array([len(p) for p in pieces], np.int64), written)


@cache
def byte_level_side(path: str) -> Side:
    """A byte-level BPE from a ``tokenizers`` file; special tokens in texts are plain text."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["id"] for t in described["added_tokens"] if t["special"]}
    pieces = {i: t.translate(BYTE_OF_CHARACTER).encode("latin-1") for t, i in described["model"]["vocab"].items() if i not in special}
    merged = (pair if isinstance(pair, str) else " ".join(pair) for pair in described["model"]["merges"])
    if any(described["model"]["vocab"][pair.replace(" ", "")] != i for i, pair in enumerate(merged, 256)):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    bpe = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks={p: i for i, p in pieces.items()}, special_tokens={})
    return _side(lambda texts: [bpe.encode_ordinary(" " + t) for t in texts], [pieces.get(i, b"") for i in range(max(pieces) + 1)], "|")


@cache
def sentence_piece_side(path: str) -> Side:
    """A SentencePiece model with byte fallback. It puts a space before each text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(len(model))
    ]
    return _side(lambda texts: model.encode(texts, num_threads=1), pieces, ";")


def shared_cuts(a: np.ndarray, b: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of the ends ``a`` are in ``b`` too. Both ascend; ``known`` has the
    places in ``a`` of ends that are shared for sure, the last one included."""
    cut = np.zeros(len(a), bool)
    cut[known] = True
    first, last, reach = np.insert(known[:-1] + 1, 0, 0), known, np.zeros(len(known), np.int64)
    while True:
        inside = first < last  # else one token: nothing to cut
        first, last, reach = first[inside], last[inside], reach[inside]
        if not len(first):
            return cut
        middle = (first + last) // 2
        low, high = np.maximum(first, middle - reach), np.minimum(last, middle + reach + 1)
        count = high - low
        begin = np.cumsum(count) - count
        place = np.arange(count.sum()) + np.repeat(low - begin, count)
        end = a[place]
        shared = b[np.searchsorted(b, end)] == end
        distance = 2 * (place - np.repeat(middle, count))
        distance = np.where(shared, np.where(distance < 0, -distance - 1, distance), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(distance, begin)
        found = nearest < np.iinfo(np.int64).max
        at = middle[found] + np.where(nearest[found] % 2, -(nearest[found] + 1) // 2, nearest[found] // 2)
        cut[at] = True
        # Where no end near the middle is shared, look further out; an interval searched in full is a group.
        again = ~found & (count < last - first)
        first, last, reach = (
            np.concatenate([first[found], at + 1, first[again]]),
            np.concatenate([at, last[found], last[again]]),
            np.concatenate([np.zeros(2 * len(at), np.int64), 2 * reach[again] + 1]),
        )


def _align(a: Side, b: Side, texts: list[str]) -> dict:
    """The columns of :data:`ALIGNED` but the id, for texts that are not empty."""
    ids = [side.encode(texts) for side in (a, b)]
    whole = [
        all(b"".join(map(side.pieces.__getitem__, own[i])) == b" " + text.encode() for side, own in zip((a, b), ids, strict=True))
        for i, text in enumerate(texts)
    ]
    (ids_a, n_a), (ids_b, n_b) = (
        (np.array([x for i in kept for x in i], np.int64), np.array([len(i) for i in kept], np.int64))
        for kept in ([i for i, w in zip(own, whole, strict=True) if w] for own in ids)
    )
    out = {name: [0] * len(texts) for name in ("n_a", "n_b", "n_groups", "n_links")}
    out |= {"groups": [""] * len(texts), "pairs": [b""] * len(texts), "times": [b""] * len(texts)}
    if not len(n_a):
        return out
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    cut_a = shared_cuts(ends_a, ends_b, np.cumsum(n_a) - 1)
    cuts = np.flatnonzero(cut_a)
    last_b = np.searchsorted(ends_b, ends_a[cuts])  # per group its last token of the other side
    cut_b = np.zeros(len(ids_b), bool)
    cut_b[last_b] = True
    # Groups in order, each with its tokens of one side before those of the other.
    written = np.empty(len(ids_a) + len(ids_b), object)
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    written[np.arange(len(ids_a)) + np.insert(last_b + 1, 0, 0)[group_a]] = a.written[ids_a, cut_a.astype(np.int64)]
    written[np.arange(len(ids_b)) + cuts[group_b] + 1] = b.written[ids_b, cut_b.astype(np.int64)]
    # The ends of both sides cut the text into the overlaps of two tokens each.
    overlaps = np.sort(np.concatenate([ends_a, ends_b[~cut_b]]), kind="stable")
    pairs = ids_a[np.searchsorted(ends_a, overlaps)] * len(b.pieces) + ids_b[np.searchsorted(ends_b, overlaps)]
    n_groups = np.add.reduceat(cut_a.astype(np.int64), np.cumsum(n_a) - n_a)
    n_links = n_a + n_b - n_groups
    token, link = np.cumsum(n_a + n_b), np.cumsum(n_links)
    for k, i in enumerate(np.flatnonzero(whole).tolist()):
        distinct, times = np.unique(pairs[link[k] - n_links[k] : link[k]], return_counts=True)
        out["n_a"][i], out["n_b"][i], out["n_groups"][i], out["n_links"][i] = n_a[k], n_b[k], n_groups[k], n_links[k]
        out["groups"][i] = "".join(written[token[k] - n_a[k] - n_b[k] : token[k]].tolist())[:-1]
        out["pairs"][i], out["times"][i] = distinct.astype(_code(a, b)).tobytes(), times.astype(np.uint32).tobytes()
    return out


def _code(a: Side, b: Side) -> type:
    """Numbers that can hold every pair of ids."""
    return np.uint32 if len(a.pieces) * len(b.pieces) < 1 << 32 else np.uint64


def default_tokenizers() -> tuple[str, str]:
    """The byte-level and the SentencePiece file used when the caller names none."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def align_documents(docs: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """Align the tokens of every whole text under two tokenizers, A and B.

    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3``: ids of A, then those
    of B that cover the same bytes. ``pairs`` and ``times`` hold the different
    pairs of linked ids and how often each is linked in the text, for
    :func:`rate_links`. Texts that are null or empty, and those that a tokenizer
    does not give back byte for byte, have no tokens. Rows keep their order.
    """
    path_a, path_b = tokenizers or default_tokenizers()

    def align(batches: Iterator[dict]) -> Iterator[dict]:
        a, b = byte_level_side(path_a), sentence_piece_side(path_b)
        for batch in batches:
            for part in chunks(batch["text"]):
                yield {"doc_id": batch["doc_id"][part], **_align(a, b, batch["text"][part])}

    return map_batches(ids_and_text(docs), align, ALIGNED)


def rate_links(aligned: DataFrame, tokenizers: tuple[str, str] | None = None) -> DataFrame:
    """Add ``count_sum`` and ``n_best`` to aligned documents.

    A link counts as many documents as link the same two ids. ``count_sum``
    adds that up over a document's links; ``n_best`` is how many of them have
    the highest count that their id of A has anywhere, ties included.

    ``aligned`` is written to the shared folder once. Frequent pairs are looked
    up in a table of bounded size, so no task gathers all their documents.
    """
    path_a, path_b = tokenizers or default_tokenizers()
    a, b = byte_level_side(path_a), sentence_piece_side(path_b)
    size_a, size_b, code = len(a.pieces), len(b.pieces), _code(a, b)
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            pairs, n = np.unique(np.frombuffer(b"".join(batch["pairs"]), code), return_counts=True)
            yield {"pair": pairs.astype(np.int64), "n": n}

    counts = map_batches(aligned.select("pairs"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "pair_counts")
    highest = np.zeros(size_a, np.int64)
    for row in counts.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("n").alias("n")).toLocalIterator():
        highest[row.a] = row.n  # one row per id of A
    total, least = 0, 1
    for row in counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n")).collect():
        total += row["count"]  # at most 100,000 rows
        if total > FREQUENT:
            least = row.n + 1
            break
    frequent = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast((frequent["pair"].to_numpy(), frequent["n"].to_numpy(), highest))

    def rate(batches: Iterator[dict]) -> Iterator[dict]:
        known, n, highest = shared.value
        for batch in batches:
            out = {"row": batch["row"], "sum": [], "best": [], "rare": []}
            for own, own_times in zip(batch["pairs"], batch["times"], strict=True):
                pairs, times = np.frombuffer(own, code).astype(np.int64), np.frombuffer(own_times, np.uint32).astype(np.int64)
                at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                here = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                counted = n[at[here]]
                out["sum"].append(int(counted @ times[here]))
                out["best"].append(int(times[here] @ (counted == highest[pairs[here] // size_b])))
                rare = zip(pairs[~here].tolist(), times[~here].tolist(), highest[pairs[~here] // size_b].tolist(), strict=True)
                out["rare"].append([{"pair": p, "times": t, "highest": h} for p, t, h in rare])
            yield out

    schema = "row long, sum long, best long, rare array<struct<pair: long, times: long, highest: long>>"
    rated = materialize(map_batches(aligned.select("row", "pairs", "times"), rate, schema), "rated")
    others = rated.select("row", F.inline("rare")).join(counts, "pair")
    own = (F.col("times") * F.col("n")).alias("sum"), F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0).alias("best")
    sums = rated.select("row", "sum", "best").unionByName(others.select("row", *own))
    sums = sums.groupBy("row").agg(F.sum("sum").alias("count_sum"), F.sum("best").alias("n_best"))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")
