"""Benchmark leaks against a plain search for every window."""

import random
import re

from pyspark.sql import functions as F

from tillflow.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def leaks(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        size = min(window, len(w))
        windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if w else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(own), len(hit), sorted(found - {None})


def made_up_rows():
    """Made-up texts over few words, so that windows overlap, repeat and nearly match."""
    rng = random.Random(3)
    vocabulary = ["a", "b", "Été", "x1", "the", "of", "q"]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=rng.choice([0, 2, 4, 11, 14, 30])))) for i in range(12)]
    items += [("a again", items[5][1]), (None, "only nameless words here"), ("empty", None), ("aaa", "a " * 25)]
    docs = [" ".join(rng.choices([*vocabulary, "unseen"], k=rng.randint(0, 60))) for _ in range(60)]
    docs += [f"Start, {text}! End." for _, text in items if text] + [None, "", "...", "a-" * 40]
    return items, docs


def test_leaks_match_plain_search(spark):
    items, docs = made_up_rows()
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "doc_id long, text string, items string")
    for block_words in (1_000_000, 40):  # in one automaton, and in several
        found = decontaminate.find_leaks(table, benchmark, block_words=block_words).collect()
        got = {r.doc_id: (r.n_words, sum(s.end - s.first for s in r.spans), r["items"]) for r in found}
        assert got == {i: leaks(t, items) for i, t in enumerate(docs)}


def test_removal_leaves_no_window_and_clean_texts_alone(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rest = " ".join(f"own{i}" for i in range(30))
    rows = [(1, f"{rest}. {passage}! {rest}", 5), (2, rest, 6), (3, passage, 7), (4, None, 8), (5, "", None)]
    # Cutting the inner passage brings the halves of the outer one together.
    rows.append((6, f"{rest} one two three four five {passage} six seven eight nine ten {rest}", 9))
    docs = spark.createDataFrame(rows, "doc_id long, text string, window int")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = {r.doc_id: (r.text, r.window) for r in decontaminate.remove_leaks(docs, benchmark).collect()}
    assert set(kept) == {1, 2, 4, 5, 6}
    assert [kept[i] for i in (2, 4, 5)] == [(rest, 6), (None, 8), ("", None)]
    assert not any(leaks(text, [("1", passage)])[1] for text, _ in kept.values())
    assert words(kept[1][0]) == words(f"{rest} {rest}")


def test_blocks_of_items_remove_the_same(spark):
    """Coverage is judged over all blocks: the last text is leaked by two thirds, a third by each of two items."""
    items, texts = made_up_rows()
    one, two = (" ".join(f"{name}{i}" for i in range(12)) for name in ("left", "right"))
    items += [("left", one), ("right", two)]
    texts.append(f"{one} {two} " + " ".join(f"own{i}" for i in range(12)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(7))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    together, apart = (
        {tuple(r) for r in decontaminate.remove_leaks(docs, benchmark, block_words=words).collect()} for words in (1_000_000, 40)
    )
    assert together == apart
    assert len(texts) - 1 not in {doc_id for doc_id, *_ in together}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [r.n_words for r in decontaminate.find_leaks(docs, none).collect()] == [2]
    assert decontaminate.find_leaks(docs.limit(0), none).count() == 0
