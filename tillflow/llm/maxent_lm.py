"""Language-model scores from a hashed maximum-entropy model.

The probability of a token is factored by classes: a softmax chooses a class,
and within each class a softmax of its own chooses among its words or, if it
has many, among smaller classes. Every softmax is driven by hashed features of
the words before the token (the last word, the one before it, and both
together). Classes are nested as in Huffman's code, so frequent words need few
choices and a token as few as can be on average. The weights are trained by gradient
steps in every partition. Each feature's are then averaged over the partitions
that have it, by how often they do; counts cover the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches
from tillflow.llm.words import chunks, hash_words, mix
from tillflow.plans.workspace import materialize

#: Each softmax chooses among so many.
CHOICES = 16
DISTANCES = 2
#: Training tokens for each feature slot, and the fewest and most slots; more do not fit a worker's memory.
TOKENS_PER_SLOT, FEWEST_SLOTS, MOST_SLOTS = 32, 1 << 18, 1 << 21
#: Training tokens in a task for each slot it sends, so that all tasks together send less than they read.
TOKENS_PER_SENT_SLOT = 6
#: Slots whose weights travel together.
BLOCK = 1 << 10
#: The most words whose counts go to every worker; counts of rarer ones are joined.
FREQUENT = 1 << 18
#: Rarer words share the last class in groups of about this many.
GROUP = 16
#: What a slot's squared gradients start from: the larger, the less a single use changes.
FIRST_SQUARE = 1e-3
#: The hash that stands for the end of a document.
END = np.uint64(1)
PRIOR = 0.1


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and how many each text has."""
    words = hash_words(texts)
    return np.insert(words.hashes, words.first[1:], END), np.diff(words.first) + 1


@dataclass
class Classes:
    """The choices that lead to each word: those of leaf ``i`` are
    ``depths[i]`` entries of ``nodes`` and ``picks`` from ``first[i]`` on."""

    depths: np.ndarray
    first: np.ndarray
    nodes: np.ndarray
    picks: np.ndarray
    bias: np.ndarray  # log share of each choice at each node, by counts alone
    hashes: np.ndarray  # of the nodes


def build_classes(sizes: np.ndarray) -> Classes:
    """Nest leaves of the given sizes in classes as Huffman's code does: the
    smallest are joined first, so that no nesting takes fewer choices a token."""
    leaves = known = len(sizes)
    sizes = np.append(sizes, np.zeros(max(1, -(-(leaves - 1) // (CHOICES - 1)))))
    above, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.uint8)
    loose = np.argsort(sizes[:leaves], kind="stable")
    width = min(leaves, (leaves - 2) % (CHOICES - 1) + 2)  # then all later classes are full
    while known < len(sizes):
        # Whatever is no larger than the next class can be joined before any new class is.
        within = np.searchsorted(sizes[loose], sizes[loose[:width]].sum(), side="right")
        new = np.arange(known, known + (max(1, within // width) if width == CHOICES else 1))
        own, loose = loose[: len(new) * width].reshape(-1, width), loose[len(new) * width :]
        above[own], place[own], sizes[new] = new[:, None], np.arange(width), sizes[own].sum(1)
        loose = np.append(loose, new)
        loose = loose[np.argsort(sizes[loose], kind="stable")]
        known, width = known + len(new), CHOICES
    shares = np.zeros((len(sizes) - leaves, CHOICES))
    shares[above[:-1] - leaves, place[:-1]] = sizes[:-1] / sizes[above[:-1]]
    steps, here, at = [], np.arange(leaves), np.arange(leaves)
    while len(here):  # up from all leaves to the class that holds everything
        steps.append((here, above[at] - leaves, place[at]))
        inside = above[at] < len(sizes) - 1
        here, at = here[inside], above[at][inside]
    leaf, nodes, picks = (np.concatenate(column) for column in zip(*steps, strict=True))
    order, depths = np.argsort(leaf, kind="stable"), np.bincount(leaf)
    bias = np.log(np.maximum(shares, 1e-300)).astype(np.float32)
    return Classes(depths, np.cumsum(depths) - depths, nodes[order].astype(np.int32), picks[order], bias, mix(np.arange(1, len(bias) + 1).astype(np.uint64)))


@dataclass
class Vocabulary:
    hashes: np.ndarray  # of the frequent words, ascending
    counts: np.ndarray
    leaves: np.ndarray
    group_sizes: np.ndarray  # smoothed counts of each group of rarer words, with one unseen word
    classes: Classes

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count (0 if not frequent) and the leaf of each word."""
        words, which = np.unique(hashes, return_inverse=True)
        groups = len(self.hashes) + words.view(np.int64) % len(self.group_sizes)
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), groups[which]
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        here = self.hashes[at] == words
        return np.where(here, self.counts[at], 0)[which], np.where(here, self.leaves[at], groups)[which]


def _features(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hashes of every token's features, one row per kind. Before a text's
    first token stands its end, so texts do not see each other."""
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = [np.where(place >= d, np.roll(hashes, d), END) for d in range(1, DISTANCES + 1)]
    rows = [b + np.uint64(d) for d, b in enumerate(before)]
    return np.stack([*rows, mix(before[0]) + before[1]])


def _choices(classes: Classes, leaves: np.ndarray, features: np.ndarray, slots: int) -> tuple[np.ndarray, ...]:
    """All choices that lead to the tokens: whose they are, node, pick and feature slots."""
    depths = classes.depths[leaves]
    token = np.repeat(np.arange(len(leaves)), depths)
    at = np.arange(len(token)) + np.repeat(classes.first[leaves] - np.cumsum(depths) + depths, depths)
    nodes = classes.nodes.take(at)
    rows = mix(features.take(token, axis=1) ^ classes.hashes.take(nodes)) & np.uint64(slots - 1)
    return token, nodes, classes.picks.take(at), rows.view(np.int64)


def _scores(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The score of each choice; its exponential is its share before scaling."""
    scores = weights.take(rows[0], axis=0)
    for row in rows[1:]:
        scores += weights.take(row, axis=0)
    scores += bias
    return np.minimum(scores, 60, out=scores)  # so that no exponential overflows


@dataclass
class MaxentModel:
    vocabulary: Vocabulary
    tokens: int  # in training
    distinct: int
    weights: np.ndarray
    counts: DataFrame  # word, n for every training token


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token occurs: ``word`` (its hash) and ``n``. Tasks add up
    their own tokens before any shuffle."""

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [_tokens(batch["text"][part])[0] for part in chunks(batch["text"])]
            if found:
                words, n = np.unique(np.concatenate(found), return_counts=True)
                yield {"word": words.view(np.int64), "n": n}

    return map_batches(docs.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    """The words above the lowest count that keeps them within
    :data:`FREQUENT`, each a leaf of its own, and groups of all others."""
    total, least, rarer = 0, 1, 0
    by_count = counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().orderBy(F.desc("n"))
    for row in by_count.collect():  # at most 100,000 rows
        total += row["count"]
        if total > FREQUENT:
            least = max(least, row.n + 1)
            rarer += row["count"]
    words = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    group_sizes = np.full(rarer // GROUP + 1, PRIOR)
    if rarer:
        group = F.pmod("word", F.lit(len(group_sizes))).alias("group")
        grouped = counts.where(F.col("n") < least).groupBy(group).agg(F.sum(F.col("n") + PRIOR).alias("size")).toArrow()
        group_sizes[grouped["group"].to_numpy()] += grouped["size"].to_numpy()
    hashes, n = words["word"].to_numpy().view(np.uint64), words["n"].to_numpy()
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], order, group_sizes, build_classes(np.concatenate([n + PRIOR, group_sizes])))


def fit_maxent(docs: DataFrame, step: float = 0.5, batch: int = 2048) -> MaxentModel:
    """Train on every whole text of ``docs``. Null texts count as empty."""
    docs = ids_and_text(docs)
    counts = materialize(count_words(docs), "word_counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = _vocabulary(counts)
    slots = min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << (tokens // TOKENS_PER_SLOT).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def train(batches: Iterator[dict]) -> Iterator[dict]:
        vocabulary = shared.value
        weights = np.zeros((slots, CHOICES), np.float32)
        squares = np.full(slots, FIRST_SQUARE, np.float32)
        uses = np.zeros(slots, np.int64)
        for texts in batches:
            for part in chunks(texts["text"]):
                hashes, lengths = _tokens(texts["text"][part])
                leaves, features = vocabulary.find(hashes)[1], _features(hashes, lengths)
                for at in range(0, len(hashes), batch):
                    own = slice(at, at + batch)
                    _, nodes, picks, rows = _choices(vocabulary.classes, leaves[own], features[:, own], slots)
                    _descend(weights, squares, vocabulary.classes.bias.take(nodes, axis=0), rows, picks, step)
                    np.add.at(uses, rows.reshape(-1), 1)
        for block in range(slots // BLOCK):
            own = slice(block * BLOCK, (block + 1) * BLOCK)
            if uses[own].any():
                yield {"block": [block], "uses": [uses[own].tobytes()], "weights": [weights[own].astype(np.float16).tobytes()]}

    tasks = max(1, tokens // (TOKENS_PER_SENT_SLOT * slots))
    sent = map_batches(docs.select("text").coalesce(tasks), train, "block int, uses binary, weights binary")
    weights = np.zeros((slots // BLOCK, BLOCK, CHOICES), np.float16)
    for row in map_batches(sent.repartition(min(slots // BLOCK, 256), "block"), _average, "block int, weights binary").collect():
        weights[row.block] = np.frombuffer(row.weights, np.float16).reshape(BLOCK, CHOICES)
    return MaxentModel(vocabulary, tokens, distinct, weights.reshape(slots, CHOICES), counts)


def _descend(weights, squares, bias, rows, picks, step) -> None:
    """One step down the gradient of the choices' log-loss (Adagrad, one rate per slot)."""
    slope = np.exp(_scores(weights, bias, rows))
    slope /= np.einsum("ij->i", slope)[:, None]
    slope.reshape(-1)[np.arange(0, slope.size, CHOICES) + picks] -= 1
    size = np.einsum("ij,ij->i", slope, slope)
    pairs = weights.reshape(-1).view(np.complex64)  # two weights are added at once, as one complex number
    for row in rows:
        np.add.at(squares, row, size)
        change = slope * (-step / np.sqrt(squares[row]))[:, None]
        at = row[:, None] * (CHOICES // 2) + np.arange(CHOICES // 2)
        np.add.at(pairs, at.reshape(-1), change.reshape(-1).view(np.complex64))


def _average(batches: Iterator[dict]) -> Iterator[dict]:
    """The mean weights of each block's slots, by their uses."""
    sums = {}
    for batch in batches:
        for block, n, weights in zip(batch["block"], batch["uses"], batch["weights"], strict=True):
            uses, total = sums.setdefault(block, (np.zeros((BLOCK, 1)), np.zeros((BLOCK, CHOICES))))
            n = np.frombuffer(n, np.int64)[:, None]
            uses += n
            total += n * np.frombuffer(weights, np.float16).reshape(BLOCK, CHOICES)
    for block, (uses, total) in sums.items():
        yield {"block": [block], "weights": [(total / np.maximum(uses, 1)).astype(np.float16).tobytes()]}


def score_documents(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Per document ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (the log10 probability by smoothed counts alone) and
    ``score`` (by the model). A null or empty text is its end alone."""
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.weights))
    schema = "row long, doc_id long, n_tokens long, n_known long, by_count double, by_class double, rare array<long>"

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        vocabulary, weights = shared.value
        weights = weights.astype(np.float32)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in chunks(batch["text"]):
                hashes, lengths = _tokens(batch["text"][part])
                (counts, leaves), features = vocabulary.find(hashes), _features(hashes, lengths)
                known = counts > 0
                by_class = np.zeros(len(hashes))
                by_class[~known] = -np.log10(vocabulary.group_sizes[leaves[~known] - len(vocabulary.hashes)])
                for at in range(0, len(hashes), 4096):
                    own = slice(at, at + 4096)
                    token, nodes, picks, rows = _choices(vocabulary.classes, leaves[own], features[:, own], len(weights))
                    scores = _scores(weights, vocabulary.classes.bias.take(nodes, axis=0), rows)
                    chosen = scores.reshape(-1).take(np.arange(0, scores.size, CHOICES) + picks)
                    total = np.einsum("ij->i", np.exp(scores, out=scores))
                    by_class[own] += np.bincount(token, chosen - np.log(total)) / np.log(10)
                first = np.cumsum(lengths) - lengths
                rare = np.split(hashes.view(np.int64), first[1:])
                yield {
                    "row": row + np.arange(len(lengths)),
                    "doc_id": batch["doc_id"][part],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(known.astype(np.int64), first),
                    "by_count": np.add.reduceat(np.where(known, np.log10(counts + PRIOR), 0.0), first),
                    "by_class": np.add.reduceat(by_class, first),
                    "rare": [own[~k] for own, k in zip(rare, np.split(known, first[1:]), strict=True)],
                }
                row += len(lengths)

    scored = materialize(map_batches(ids_and_text(docs), score, schema), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(model.counts.select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    rest = rare.groupBy("row").agg(F.sum(F.log10(n + PRIOR)).alias("rare_by_count"), F.count("n").alias("rare_known"))
    by_count = F.col("by_count") + F.coalesce("rare_by_count", F.lit(0.0))
    all_tokens = float(np.log10(model.tokens + PRIOR * (model.distinct + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (by_count - F.col("n_tokens") * all_tokens).alias("base_score"),
        (F.col("by_class") + F.coalesce("rare_by_count", F.lit(0.0))).alias("score"),
    )


def train_and_score(docs: DataFrame, training: Column) -> DataFrame:
    """Fit on the documents for which ``training`` holds and score all of
    them; ``train_tokens`` is the number of tokens learnt from."""
    model = fit_maxent(docs.where(training))
    return score_documents(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
