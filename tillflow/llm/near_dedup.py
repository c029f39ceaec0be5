"""Near-duplicate groups by a chosen-path similarity join.

Each tree branches the documents by minwise shingles, one more per level, until
a node is small. The documents of a small node are compared exhaustively:
first by their sketches, then, where those may agree, by their full shingle
sets. Independent trees bring a similar pair together at least once with near
certainty. Links then grow into groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches, text_hash, without
from tillflow.llm.words import chunks, hash_words, mix
from tillflow.plans.workspace import materialize

SHINGLE = 5
#: Independent trees, and how many minwise tokens each may branch by.
TREES, LEVELS = 8, 4
#: The most documents that are compared exhaustively in one task.
SMALL = 1500

_SKETCH_ODDS = np.random.default_rng(7).integers(1, 1 << 63, TREES * LEVELS, dtype=np.uint64) | np.uint64(1)
_PLACE_ODDS = np.random.default_rng(8).integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, repeats included, and where each
    text's begin. A text with fewer words than a shingle has one, the whole."""
    words = hash_words(texts)
    counts = np.diff(words.first)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE, np.uint64)])
    hashes = sum(padded[i : i + len(words.hashes)] * odd for i, odd in enumerate(_PLACE_ODDS))
    text_of = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text_of)) - words.first[text_of]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):  # do not reach into the next text
        own = words.hashes[words.first[i] : words.first[i + 1]]
        hashes[words.first[i]] = (own * _PLACE_ODDS[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    whole = place <= np.maximum(counts[text_of] - SHINGLE, 0)
    return mix(hashes[whole]), np.cumsum([0, *np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)])


def _sketch(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        for part in chunks(batch["text"]):
            hashes, first = shingle_hashes(batch["text"][part])
            sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            full = [i for i, s in enumerate(sets) if len(s)]
            sketches = np.zeros((len(sets), len(_SKETCH_ODDS)), np.uint64)
            if full:
                starts = first[full]
                for i, odd in enumerate(_SKETCH_ODDS):
                    sketches[full, i] = np.minimum.reduceat(hashes * odd, starts)
            yield {
                "doc_id": batch["doc_id"][part],
                "text_hash": batch["text_hash"][part],
                "n_shingles": [len(s) for s in sets],
                "set_hash": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "sketch": list(sketches.view(np.int64)),
            }


def find_near_copies(docs: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """Per document ``n_shingles``, the size of its set of five-word shingles,
    and ``stays``: id and :func:`text_hash` of the first document of its group.

    Two documents are linked when their sets' intersection is at least
    ``similarity_percent`` of the union; groups are what links connect. A
    document without words has no shingles and is a group of its own.
    """
    rows = materialize(
        map_batches(
            ids_and_text(docs).withColumn("text_hash", text_hash()),
            _sketch,
            "doc_id long, text_hash long, n_shingles long, set_hash binary, sketch array<long>",
        ),
        "sketches",
    )
    # Documents with equal sets are one node from here on, so large groups of copies cost no comparisons.
    classes = rows.where("n_shingles > 0").groupBy("set_hash")
    nodes = classes.agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    clusters = materialize(_likely_clusters(nodes, similarity_percent).distinct(), "clusters")
    links = materialize(_confirmed_links(docs, nodes, clusters, similarity_percent), "links")
    groups = connected(links)
    grouped = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = grouped.groupBy("group").agg(F.min("first").alias("stays"))
    stays = grouped.select("set_hash", "group").join(first, "group").select("set_hash", "stays")
    alone = rows.where("n_shingles = 0").withColumn("stays", F.struct("doc_id", "text_hash"))
    columns = ("doc_id", "text_hash", "n_shingles", "stays")
    return rows.where("n_shingles > 0").join(stays, "set_hash").select(*columns).unionByName(alone.select(*columns))


def _likely_clusters(nodes: DataFrame, similarity_percent: int) -> DataFrame:
    """Sets of nodes (``members``) that some tree brings together and whose sketches may agree."""

    def token(level: int) -> Column:
        return F.col("sketch")[F.col("tree") + TREES * level]

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    branched = nodes.select("node", trees, "sketch").select("node", "tree", F.xxhash64("tree", token(0)).alias("path"))
    small = []
    for level in range(1, LEVELS + 1):
        sizes = branched.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        branched = materialize(branched.join(sizes, "path"), "paths")
        small.append(branched.where(F.col("size") <= SMALL).select("path", "node"))
        branched = branched.where(F.col("size") > SMALL)
        if branched.isEmpty():
            break
        if level < LEVELS:
            deeper = branched.join(nodes.select("node", "sketch"), "node")
            branched = deeper.select("node", "tree", F.xxhash64("path", token(level)).alias("path"))
    else:
        # What no token splits is compared block by block, every block with every other.
        blocks = F.ceil(2 * F.col("size") / SMALL).cast("int")
        own = branched.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        path = F.xxhash64("path", F.least("block", "other"), F.greatest("block", "other"))
        small.append(pairs.select(path.alias("path"), "node"))
    together = small[0]
    for more in small[1:]:
        together = together.unionByName(more)
    described = together.join(nodes.select("node", "n_shingles", "sketch"), "node")
    return described.groupBy("path").applyInArrow(_agreeing(similarity_percent), "members array<long>")


def _agreeing(similarity_percent: int):
    # A pair at the limit agrees in fewer sketch places than this once in 100,000 times.
    share = similarity_percent / 100
    places = TREES * LEVELS
    least = places * share - 4.6 * (places * share * (1 - share)) ** 0.5

    def agreeing(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        order = np.argsort(nodes)
        nodes, sizes = nodes[order], group["n_shingles"].to_numpy()[order]
        flat = group["sketch"].combine_chunks().flatten().to_numpy()
        sketches = np.ascontiguousarray(flat.reshape(len(nodes), -1)[order].T)
        unseen = np.ones(len(nodes), bool)
        clusters = []
        for start in range(len(nodes)):
            if not unseen[start]:
                continue
            unseen[start], cluster, at = False, [start], 0
            while at < len(cluster):
                own = cluster[at]
                at += 1
                rest = np.flatnonzero(unseen)
                if not len(rest):
                    break
                close = np.minimum(sizes[rest], sizes[own]) * 100 >= np.maximum(sizes[rest], sizes[own]) * similarity_percent
                rest = rest[close]
                agree = (sketches[:, rest] == sketches[:, own : own + 1]).sum(0)
                found = rest[agree >= least]
                unseen[found] = False
                cluster += found.tolist()
            if len(cluster) > 1:
                clusters.append(np.sort(nodes[cluster]))
        return pa.table({"members": pa.array(clusters, pa.list_(pa.int64()))})

    return agreeing


def _confirmed_links(docs: DataFrame, nodes: DataFrame, clusters: DataFrame, similarity_percent: int) -> DataFrame:
    """Links (``a``, ``b``) between nodes whose full sets are similar enough:
    as many as connect everything that such links connect within a cluster."""
    members = clusters.select(F.xxhash64("members").alias("cluster"), F.explode("members").alias("node"))
    wanted = members.join(nodes.select("node", "first.*"), "node").select("cluster", "node", F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash"))
    texts = ids_and_text(docs).withColumn("text_hash", text_hash())
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    return (
        texts.join(wanted, same)
        .select("cluster", "node", "text")
        .groupBy("cluster")
        .applyInArrow(_compare_sets(similarity_percent), "a long, b long")
        .distinct()
    )


def _compare_sets(similarity_percent: int):
    def compare(group: pa.Table) -> pa.Table:
        nodes, at = np.unique(group["node"].to_numpy(), return_index=True)  # a document may be stated twice
        sets = []
        for i in at:
            sets.append(np.unique(shingle_hashes([group["text"][int(i)].as_py()])[0]))
        sizes = np.array([len(s) for s in sets])
        first = np.cumsum(sizes) - sizes
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        groups = np.arange(len(nodes))
        links = []
        for own in range(len(nodes) - 1):
            if (groups == groups[0]).all():
                break
            present = np.zeros(len(shingles), bool)
            present[codes[first[own] : first[own] + sizes[own]]] = True
            later = first[own + 1]
            common = np.add.reduceat(present[codes[later:]], first[own + 1 :] - later, dtype=np.int64)
            union = sizes[own] + sizes[own + 1 :] - common
            for other in own + 1 + np.flatnonzero(100 * common >= similarity_percent * union):
                if groups[other] != groups[own]:
                    groups[groups == groups[other]] = groups[own]
                    links.append((nodes[own], nodes[other]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return compare


def connected(links: DataFrame) -> DataFrame:
    """The connected ``group`` (its smallest node) of every ``node`` in ``links`` (``a``, ``b``).

    Alternates two steps that hang neighbours on ever smaller nodes until all
    links lead to the smallest one of their group. Each round is written to the
    shared folder; no task holds a whole group.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("group")).distinct()
    before = None
    while True:
        # Larger neighbours move to the smallest neighbour.
        both = links.unionByName(links.select(F.col("group").alias("node"), F.col("node").alias("group")))
        least = both.groupBy("node").agg(F.least(F.min("group"), F.first("node")).alias("least"))
        links = both.join(least, "node").where("group > node").select(F.col("group").alias("node"), F.col("least").alias("group")).distinct()
        # Smaller neighbours, and the node itself, move to the smallest one.
        least = links.groupBy("node").agg(F.min("group").alias("least"))
        moved = links.join(least, "node").where("group <> least").select(F.col("group").alias("node"), F.col("least").alias("group"))
        links = materialize(moved.unionByName(least.withColumnRenamed("least", "group")).distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "group").cast("decimal(38,0)"))).first())
        if now == before:
            return links
        before = now


def drop_near_copies(docs: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """``docs``, all columns as they were, with the first document of each group of near copies."""
    found = find_near_copies(docs, similarity_percent)
    first = F.col("stays.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("stays.text_hash") == F.col("text_hash"))
    return without(docs, found.where(~first))
