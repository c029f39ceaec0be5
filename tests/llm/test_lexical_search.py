"""Ranked search against scores worked out one document at a time, on made-up texts."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tillflow.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERM.findall(lower)


def ranking(docs: list[tuple], items: dict, top: int) -> set[tuple]:
    held = [(i, collections.Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    length, count = sum(c.total() for _, c in held), len(held)
    found = set()
    for item, text in items.items():
        scored = []
        for doc_id, own in held:
            m, score = 25 + 75 * own.total() * count // length, 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * sum(term in c for _, c in held) + 1)))
                score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scored.append((-score, math.inf if doc_id is None else doc_id, doc_id))
        found |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize("block_terms", [200_000, 5])
def test_ranking_equals_a_plain_search(spark, block_terms):
    rng = random.Random(6)
    words = ["stone", "River", "ÉTÉ", "été", "moon,", "it's", "x1", "a_b", "of", "glass", "İ"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 12))) for _ in range(150)]
    docs = list(enumerate(texts + [texts[3]] * 40 + [texts[5]] * 15 + ["", None, "...", "stone " * 30_000])) + [(None, texts[3]), (7, texts[3])]
    rng.shuffle(docs)
    items = {1: "stone stone river", 2: "İ of", 3: texts[3], 4: "", 5: None, 6: "nowhere", 7: "IT'S a glass", 8: "x1"}
    doc_table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("n")).repartition(5)
    item_table = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    found = search(doc_table, item_table, 10, block_terms).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == ranking(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [("q", 1, 1)]
