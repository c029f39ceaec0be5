"""Ranked lexical search for a set of items (queries) over all documents.

Documents that hold the same item terms equally often and are equally long get
the same scores. So every document is reduced to its bag: how often it has each
term of the items' vocabulary. Equal bags of equal length form a class, found by
a hash and told apart by the bags themselves. Each class is scored once, and
only the members that can reach a ranking are expanded.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillflow.llm.common import ids_and_text, map_batches
from tillflow.llm.words import LETTERS_AND_DIGITS
from tillflow.plans.workspace import materialize

#: Item terms (with repeats) that are searched for together; more items are searched in blocks.
BLOCK_TERMS = 200_000
#: Sums that a worker holds at a time while it scores.
SUMS = 4_000_000
#: Stands for a null id, which ranks last among equal scores.
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode().translate(LETTERS_AND_DIGITS).split()


class Items(NamedTuple):
    """Some items and the terms they hold."""

    ids: list
    terms: dict[bytes, int]
    first: np.ndarray  # where the uses of each term begin in the two arrays below
    item: np.ndarray
    times: np.ndarray


def _build_items(found: dict) -> Items:
    terms: dict[bytes, int] = {}
    uses = [(terms.setdefault(t, len(terms)), i, n) for i, own in enumerate(found.values()) for t, n in own.items()]
    term, item, times = np.array(sorted(uses), np.int64).reshape(-1, 3).T
    return Items(list(found), terms, np.searchsorted(term, np.arange(len(terms) + 1)), item, times)


def _blocks_of_items(items: DataFrame, block_terms: int) -> Iterator[Items]:
    """Read the items in order of their id, as many at a time as a worker may hold."""
    found: dict = {}
    held = 0
    for row in items.select("item_id", "text").distinct().orderBy("item_id").toLocalIterator():
        own = Counter(terms_of(row.text))
        if found and row.item_id not in found and held + own.total() > block_terms:
            yield _build_items(found)
            found, held = {}, 0
        held += own.total()
        if own:
            found.setdefault(row.item_id, Counter()).update(own)
    if found:
        yield _build_items(found)


def _bags(docs: DataFrame, shared) -> DataFrame:
    """Per document the number of all its terms and its bag: pairs of an item
    term and its frequency, by term, as unsigned 32-bit integers."""

    def reduce_texts(batches: Iterator[dict]) -> Iterator[dict]:
        known = shared.value.terms.get
        for batch in batches:
            lengths, bags = [], []
            for text in batch["text"]:
                words = terms_of(text)
                counts = Counter(map(known, words))
                counts.pop(None, None)
                lengths.append(len(words))
                bags.append(array("I", [x for pair in sorted(counts.items()) for x in pair]).tobytes())
            yield {"doc_id": batch["doc_id"], "n": lengths, "bag": bags}

    return map_batches(ids_and_text(docs), reduce_texts, "doc_id long, n long, bag binary")


def _flat(bags: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whose each entry of some bags is, its term and its frequency."""
    term, times = np.frombuffer(b"".join(bags), np.uint32).reshape(-1, 2).astype(np.int64).T
    return np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags]), term, times


def _document_frequencies(bags: DataFrame, terms: int) -> np.ndarray:
    def count(batches: Iterator[dict]) -> Iterator[dict]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch["bag"])[1], minlength=terms)
        yield {"term": np.flatnonzero(total), "n": total[total > 0]}

    counted = map_batches(bags.select("bag"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(terms, np.int64)
    found[counted["term"].to_numpy()] = counted["n"].to_numpy()
    return found


class _Best:
    """The highest-scoring documents of every item so far."""

    def __init__(self, top: int):
        self.top, self.rows = top, np.zeros((3, 0), np.int64)  # item, score, document

    def least(self, items: int) -> np.ndarray:
        """The score that a further document needs, per item."""
        item, score, _ = self.rows
        least = np.ones(items)
        full = np.bincount(item, minlength=items) == self.top
        last = np.flatnonzero(np.diff(item, append=-1))
        least[item[last]] = np.where(full[item[last]], score[last], 1)
        return least

    def add(self, rows: np.ndarray) -> None:
        rows = np.concatenate([self.rows, rows], axis=1)
        item, score, document = rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.rows = rows[:, place < self.top]


def _score_classes(classes: DataFrame, shared, weights, top: int, schema: StructType) -> DataFrame:
    """The ``top`` documents of every item in each partition of ``classes``."""

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        items, best = shared.value, _Best(top)
        rows = max(1, SUMS // len(items.item))
        for batch in batches:
            for at in range(0, len(batch["bag"]), rows):
                own = slice(at, at + rows)
                row, term, times = _flat(batch["bag"][own])
                worth = weights.value[term] * (1_000_000_000 * times // (1000 * times + 8 * np.array(batch["m"][own])[row]))
                uses = items.first[term + 1] - items.first[term]
                use = np.arange(uses.sum()) + np.repeat(items.first[term] - np.cumsum(uses) + uses, uses)
                place = np.repeat(row * len(items.ids), uses) + items.item[use]
                # Sums of integers below 2^53 are exact in doubles.
                sums = np.bincount(place, np.repeat(worth, uses) * items.times[use], len(batch["bag"][own]) * len(items.ids))
                sums = sums.reshape(-1, len(items.ids))
                least = best.least(len(items.ids))
                if len(sums) > top:
                    least = np.maximum(least, np.partition(sums, -top, axis=0)[-top])
                found, item = np.nonzero(sums >= least)
                members = batch["members"][own]
                count = np.array([len(m) for m in members])[found]
                documents = [NO_ID if m["doc_id"] is None else m["doc_id"] for f in found.tolist() for m in members[f]]
                scores = sums[found, item].astype(np.int64)
                best.add(np.stack([np.repeat(item, count), np.repeat(scores, count), np.array(documents, np.int64)]))
        item, scores, documents = best.rows
        ids = pa.array(documents, pa.int64(), mask=documents == NO_ID)
        yield {"item_id": [items.ids[i] for i in item], "doc_id": ids, "score": scores}

    return map_batches(classes, score, schema)


def search(docs: DataFrame, items: DataFrame, top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term weighs more the fewer documents hold it, counts less with every
    further use, and less in long documents; all of it in whole numbers, so
    scores are the same everywhere. Equal scores rank by ascending ``doc_id``.

    Documents without a term of the item are not ranked, so null and empty
    texts never are, and items without terms get no rows. Different texts that
    share an ``item_id`` make one item; repeated rows of ``items`` count once.
    """
    spark = docs.sparkSession
    item_id = items.schema["item_id"].dataType
    schema = StructType([StructField("item_id", item_id), StructField("doc_id", LongType()), StructField("score", LongType())])
    found = [spark.createDataFrame([], schema)]
    for block in _blocks_of_items(items, block_terms):
        shared = spark.sparkContext.broadcast(block)
        bags = materialize(_bags(docs, shared), "bags")
        documents, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = _document_frequencies(bags, len(block.terms))
        weights = spark.sparkContext.broadcast(
            np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        )
        sizes = bags.where("n > 0 and length(bag) > 0").select("doc_id", "bag", F.expr(f"25 + (75 * n * {documents}L) div {length}L").alias("m"))
        same = ["hash", "m", "bag"]  # the hash spares most comparisons of bags
        first = Window.partitionBy(*same).orderBy(F.asc_nulls_last("doc_id"))
        # Each task passes on the first members of its classes only, however many copies a text has.
        members = sizes.withColumn("hash", F.xxhash64("m", "bag")).withColumn("member", F.row_number().over(first)).where(F.col("member") <= top)
        classes = members.groupBy(*same).agg(F.collect_list(F.struct("doc_id")).alias("members")).drop("hash")
        found.append(_score_classes(classes, shared, weights, top, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
