"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all test items' words is small and goes to every worker. Each
document's words stream through it once; the automaton tells the length of the
longest run of item words that ends at each word. Where that reaches the window
length, the words of the window count as leaked.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches
from tillflow.llm.words import LETTERS_AND_DIGITS, chunks, hash_words
from tillflow.plans.workspace import materialize

WINDOW = 10
#: Item words in one automaton (some 300 bytes each); larger benchmarks are searched in blocks.
BLOCK_WORDS = 300_000


class WindowAutomaton:
    """A suffix automaton over the words of several items (each word as its
    hash), which reports the windows that end at each word of a document.

    A window is ``window`` consecutive words of an item, or the whole of an
    item that has fewer.
    """

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int = WINDOW):
        self.window = window
        self.shortest = min((min(len(w), window) for _, w in items if w), default=window)
        self.vocabulary = np.unique(np.array([w for _, words in items for w in words], np.uint64))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for item, words in items:
            last = 0
            for n, word in enumerate(words, 1):
                last = self._extend(last, word)
                if n >= window or n == len(words):
                    ends.append((last, min(n, window), item))
        # Hang each window on the state that holds it; longer matches inherit it by their links.
        self.found: dict[int, dict[int, set]] = {}
        for state, size, item in ends:
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            self.found.setdefault(state, {}).setdefault(size, set()).add(item)
        self.reported: dict[int, list[tuple[int, frozenset]]] = {}

    def _extend(self, last: int, code: int) -> int:
        """Append a word after ``last``; return the state of the longer prefix."""
        known = self.next[last].get(code)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, code, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and code not in self.next[at]:
            self.next[at][code] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][code]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, code, target)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, code: int, target: int) -> int:
        """Give the shorter words of ``target`` a state of their own."""
        clone = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while at >= 0 and self.next[at].get(code) == target:
            self.next[at][code] = clone
            at = self.link[at]
        return clone

    def _windows_at(self, state: int) -> list[tuple[int, frozenset]]:
        """The windows (size, items) that end where ``state`` is reached."""
        known = self.reported.get(state)
        if known is None:
            known, at = [], state
            while at > 0:
                known += [(size, frozenset(items)) for size, items in self.found.get(at, {}).items()]
                at = self.link[at]
            self.reported[state] = known
        return known

    def search(self, texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int]], set]]:
        """Per text its number of words, the spans of leaked words [first, end)
        and the items found. Only runs of item words that are long enough to
        hold a window go through the automaton."""
        words = hash_words(texts, LETTERS_AND_DIGITS)
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), max(len(self.vocabulary) - 1, 0))
        known = self.vocabulary[at] == words.hashes if len(self.vocabulary) else np.zeros(len(at), bool)
        begins = np.zeros(len(known) + 1, bool)
        begins[words.first] = True
        starts = np.flatnonzero(known & (begins[:-1] | ~np.append(False, known[:-1])[: len(known)]))
        ends = np.flatnonzero(known & (begins[1:] | ~np.append(known[1:], False)[: len(known)])) + 1
        long = ends - starts >= self.shortest
        starts, ends = starts[long], ends[long]
        for i, (first, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            spans, items = [], set()
            for run in range(*np.searchsorted(starts, [first, end])):
                self._walk(words.hashes[starts[run] : ends[run]].tolist(), int(starts[run]) - first, spans, items)
            yield end - first, _joined(spans), items

    def _walk(self, run: list[int], offset: int, spans: list[tuple[int, int]], items: set) -> None:
        """Follow the longest match through a run of words, and note the windows that end in it."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for end, code in enumerate(run, offset + 1):
            while state and code not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(code, 0)
            matched = matched + 1 if state else 0
            if matched >= self.shortest:
                for size, found in self._windows_at(state):
                    if size <= matched:
                        items |= found
                        spans.append((end - size, end))


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _automata(benchmark: DataFrame, window: int, block_words: int) -> Iterator[WindowAutomaton]:
    """The automata of the benchmark's items, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        if words := hash_words([row.text or ""], LETTERS_AND_DIGITS).hashes.tolist():
            if block and size + len(words) > block_words:
                yield WindowAutomaton(block, window)
                block, size = [], 0
            block.append((row.item_id, words))
            size += len(words)
    yield WindowAutomaton(block, window)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document ``n_words``, the leaked ``spans`` of words (first, end) and
    the ``items`` (benchmark ``item_id`` as text) whose windows occur in it.

    Texts without words, and null ones, leak nothing. Items without an id mark
    words but are not listed; items that repeat count once.
    """
    empty = F.array().cast("array<struct<first: int, end: int>>")
    found = ids_and_text(docs).withColumns({"n_words": F.lit(0), "spans": empty, "items": F.array().cast("array<string>")})
    context = docs.sparkSession.sparkContext
    for automaton in _automata(benchmark, window, block_words):
        found = map_batches(found, _searcher(context.broadcast(automaton)), found.schema)
    return found.drop("text")


def _searcher(shared):
    def search(batches: Iterator[dict]) -> Iterator[dict]:
        automaton = shared.value
        for batch in batches:
            found = (result for part in chunks(batch["text"]) for result in automaton.search(batch["text"][part]))
            for row, (n_words, spans, items) in enumerate(found):
                batch["n_words"][row] = n_words
                if spans:
                    earlier = [(s["first"], s["end"]) for s in batch["spans"][row]]
                    batch["spans"][row] = [{"first": a, "end": b} for a, b in _joined(earlier + spans)]
                    batch["items"][row] = sorted((items - {None}).union(batch["items"][row]))
            yield batch

    return search


def remove_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` without benchmark passages, all columns as they were.

    Leaked spans are cut from the text. A document is dropped when more than
    ``max_coverage`` of its words are leaked. Clean documents do not change.
    """
    context = docs.sparkSession.sparkContext
    automata = [context.broadcast(automaton) for automaton in _automata(benchmark, window, block_words)]
    if len(automata) == 1:
        return docs.mapInArrow(_cutter(automata[0], max_coverage), docs.schema)
    # Automata that do not fit a worker together mark their spans one after the other; only then is the text judged and cut.
    found = docs.select(F.struct("*").alias("row"), F.lit(0).alias("n_words"), F.lit(_NO_SPANS).alias("spans"), F.lit(True).alias("search"))
    first = True
    while first or not found.where("search").isEmpty():
        for automaton in automata:
            found = found.mapInArrow(_marker(automaton), found.schema)
        found = materialize(found.mapInArrow(_marked_cutter(max_coverage if first else 1.0), found.schema), "cut")
        first = False
    return found.select("row.*")


_NO_SPANS = "[]"


def _replaced(batch: pa.RecordBatch, **columns: list) -> pa.RecordBatch:
    """``batch`` with other values in some columns."""
    arrays = [pa.array(columns[f.name], f.type) if f.name in columns else batch.column(f.name) for f in batch.schema]
    return pa.RecordBatch.from_arrays(arrays, schema=batch.schema)


def _marker(shared):
    """Add one automaton's spans (as JSON) for the texts that are to be searched."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if s and t else "" for t, s in zip(batch.column("row").field("text").to_pylist(), batch.column("search").to_pylist(), strict=True)]
            found = [result for part in chunks(texts) for result in shared.value.search(texts[part])]
            spans = [json.dumps(_joined([*map(tuple, json.loads(old)), *new])) for old, (_, new, _) in zip(batch.column("spans").to_pylist(), found, strict=True)]
            yield _replaced(batch, n_words=[n for n, _, _ in found], spans=spans)

    return mark


def _marked_cutter(max_coverage: float):
    """Cut the marked spans. Texts that were cut are to be searched again:
    joining what is left may bring the halves of a passage together."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [json.loads(s) for s in batch.column("spans").to_pylist()]
            keep = [sum(end - first for first, end in own) <= max_coverage * n for own, n in zip(spans, batch.column("n_words").to_pylist(), strict=True)]
            row = batch.column("row")
            texts = [_without_words(t, own) if own else t for t, own in zip(row.field("text").to_pylist(), spans, strict=True)]
            fields = [pa.array(texts, f.type) if f.name == "text" else row.field(i) for i, f in enumerate(row.type)]
            columns = {"row": pa.StructArray.from_arrays(fields, fields=list(row.type)), "spans": pa.array([_NO_SPANS] * len(spans)), "search": pa.array([bool(s) for s in spans])}
            arrays = [columns.get(f.name, batch.column(f.name)) for f in batch.schema]
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema).filter(pa.array(keep, pa.bool_()))

    return cut


def _cutter(shared, max_coverage: float):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [result for part in chunks(texts) for result in shared.value.search([t or "" for t in texts[part]])]
            keep = [sum(end - first for first, end in spans) <= max_coverage * n_words for n_words, spans, _ in found]
            for row, (_, spans, _) in enumerate(found):
                while spans and keep[row]:  # joining what is left may bring the halves of a passage together
                    texts[row] = _without_words(texts[row], spans)
                    [(_, spans, _)] = shared.value.search([texts[row]])
            yield _replaced(batch, text=texts).filter(pa.array(keep, pa.bool_()))

    return cut


def _without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and what separates those of one span."""
    raw = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(LETTERS_AND_DIGITS))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(raw[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()
