"""The corpus operators against brute-force versions, on small made-up rows
with nulls, empty texts, ties, repeated rows and clashing column names."""

import collections
import heapq
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import exact_dedup, language, maxent_lm, near_dedup, packing, queries, repeats, sharding, token_files, toxicity
from tillflow.llm.tokenizer import TextEncoder, default_tokenizer
from tillflow.plans.workspace import fresh_path

SCHEMA = "doc_id long, text string, size int, node string"


def made_up_texts():
    """Made-up documents: exact copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    vocabulary = ["stone", "river", "Été", "moon,", "a", "of", "harbour", "x1", "it's", "slow.", "glass", "tree"]

    def text(n: int) -> str:
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "s", "ing"]) for _ in range(n))

    texts = [text(rng.randint(1, 90)) for _ in range(25)]
    passage = text(30)
    for i in range(8):
        near = passage.split() * 2
        near[rng.randrange(60)] = f"changed{i}"
        texts += [f"{text(10)} {passage} {text(5)}", " ".join(near)]
    return texts + [texts[3], texts[3], texts[3].upper(), "", None, "  ", "...", "word", "Word", "é" * 150, "ab" * 200]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "n") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd_docs(spark, docs):
    """The same with a row stated twice, an id used twice and a null id."""
    again = docs.where("doc_id in (3, 5)").unionByName(docs.where("doc_id = 5").withColumn("text", F.lit("another text")))
    return docs.unionByName(again).unionByName(docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long")))


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_encoder_equals_the_tokenizer():
    tokenizer, encoder = Tokenizer.from_file(default_tokenizer()), TextEncoder.load(default_tokenizer())
    hard = ["a<|endoftext|>b <|ENDOFTEXT|>", "don't... O'Re'll 'sa x.'s", "ΑΣ. İs", "éx Å, 1,2.", "x　y\x1cq\x85w", "語。w.,x", "\x00a b"]
    hard += ["İ. x", "क़. क़", "שׁ, y", "½, ②."]
    rng = random.Random(1)
    odd = [*"aZ.,'İΣé½②Ⅳ\u0301\u0323क़שׁﬁ語 \n1-", "\u0915\u093c", "'s", "ß"]
    hard += ["".join(rng.choices(odd, k=12)) for _ in range(3000)]
    for text in [t or "" for t in made_up_texts()] + hard:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in want), text


def test_token_files_round_trip(spark, docs):
    path = fresh_path(spark, "tokens")
    token_files.write_token_files(docs, path)
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    found = {r.doc_id: r for r in token_files.token_checksums(token_files.read_token_files(spark, path)).collect()}
    for doc_id, text in sorted(texts_of(docs).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        crc = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), crc)
        start += len(ids)


@pytest.mark.parametrize("pieces_per_group", [10_000, 5])
def test_packing_loses_nothing_and_leaves_no_gap(spark, docs, pieces_per_group):
    pieces = packing.token_pieces(docs, capacity=64)
    packed = packing.pack_pieces(pieces, 64, pieces_per_group, fan_in=2).collect()
    assert collections.Counter(r[:5] for r in packed) == collections.Counter(tuple(r) for r in pieces.collect())
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for items in sequences.values():
        assert [o for o, _ in sorted(items)] == [sum(n for _, n in sorted(items)[:i]) for i in range(len(items))]
        assert sum(n for _, n in items) <= 64
    assert len(sequences) <= sum(r.length for r in packed) / 64 * 1.1 + 1


def test_shards(spark, odd_docs):
    rows = sharding.shard_documents(odd_docs, shards=4, rows_per_chunk=3).collect()
    assert len(rows) == odd_docs.count()
    shard_of, slots, loads = {}, collections.defaultdict(list), collections.Counter()
    for r in rows:
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) <= max(r.size for r in rows)


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_exact_copies(spark, odd_docs, digest_bytes):
    """With one byte of digest, different texts collide and must stay apart."""
    groups = collections.defaultdict(list)
    for r in odd_docs.collect():
        groups[r.text or ""].append(-1 if r.doc_id is None else r.doc_id)
    want = {hashlib.sha256(t.encode()).hexdigest(): (max(ids), len(ids)) for t, ids in groups.items()}
    kept = collections.Counter()
    for r in exact_dedup.find_copies(odd_docs, digest_bytes).collect():
        assert (-1 if r.keep_id is None else r.keep_id, r.group_size) == want[r.text_sha256]
        kept[r.text_sha256] += r.kept
    assert set(kept) == set(want) and set(kept.values()) == {1}
    left = exact_dedup.deduplicate(odd_docs)
    assert left.columns == odd_docs.columns
    assert collections.Counter(r.text or "" for r in left.collect()) == collections.Counter(list(groups))


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_dedup_state_continues_with_later_documents(spark, digest_bytes):
    """With one byte of digest, texts of the second batch collide with different ones of the first."""
    state = exact_dedup.DedupState(fresh_path(spark, "state"), digest_bytes)
    first = [(i, f"text {i % 200}") for i in range(300)]
    second = [(i, f"text {i % 350}") for i in range(300, 700)]
    for batch in (first, second):
        found = exact_dedup.find_copies(spark.createDataFrame(batch, "doc_id long, text string"), state=state)
    groups = collections.defaultdict(list)
    for doc_id, text in first + second:
        groups[text].append(doc_id)
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == want


@pytest.mark.parametrize("small", [1500, 3])
def test_near_copies(spark, docs, monkeypatch, small):
    """With tiny nodes, large ones are branched to the last level and compared in blocks."""
    monkeypatch.setattr(near_dedup, "SMALL", small)
    sets = {}
    for i, text in texts_of(docs).items():
        words = text.encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_dedup.find_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.stays.doc_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert {r.doc_id for r in near_dedup.drop_near_copies(docs, 85).collect()} == set(group.values())


@pytest.mark.parametrize("crowded", [5000, 0])
def test_repeats(spark, docs, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    found = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for doc_id, text in sorted(texts_of(docs).items()):
        raw, gone = text.encode(), set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        assert found[doc_id] == (len(gone), bytes(b for i, b in enumerate(raw) if i not in gone)), doc_id


def test_languages_need_letters(spark):
    """Made-up texts: numbers in circles or fractions are no letters, and without any label all letters stay."""
    rows = [(1, "½ ② Ⅳ", None), (2, "una casa", "es"), (3, "the house", "en"), (4, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs, language.fit_languages(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "es", 3: "en", 4: "und"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_languages(unlabelled, language.fit_languages(unlabelled))
    assert {r.doc_id for r in kept.collect()} == {2, 3}


def test_language_model_counts_exactly(spark, docs):
    texts = {i: [*t.encode().lower().split(), None] for i, t in texts_of(docs).items()}
    counts = collections.Counter(w for i, words in texts.items() if i % 2 for w in words)
    total = math.log10(sum(counts.values()) + 0.1 * (len(counts) + 1))
    for r in maxent_lm.train_and_score(docs, F.col("doc_id") % 2 == 1).collect():
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.1) - total for w in words))
        assert r.score < 0


def test_word_probabilities_add_up_to_one():
    """With any weights, after any words."""
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 500, 300)
    classes = maxent_lm.build_classes(np.sort(counts)[::-1] + maxent_lm.PRIOR)
    weights = rng.normal(size=(1 << 10, maxent_lm.CHOICES)).astype(np.float32)
    context = np.repeat(rng.integers(0, 1 << 62, (maxent_lm.DISTANCES + 1, 1)).astype(np.uint64), len(counts), axis=1)
    token, nodes, picks, rows = maxent_lm._choices(classes, np.arange(len(counts)), context, len(weights))
    plain = np.zeros(len(counts))
    for i in range(len(token)):  # a plain evaluation of every softmax on the way to each word
        scores = [float(classes.bias[nodes[i], c]) + sum(float(weights[r[i], c]) for r in rows) for c in range(maxent_lm.CHOICES)]
        plain[token[i]] += scores[picks[i]] - math.log(sum(map(math.exp, scores)))
    assert np.exp(plain).sum() == pytest.approx(1, abs=1e-5)
    found = maxent_lm._scores(weights, classes.bias[nodes], rows)
    chosen = found[np.arange(len(picks)), picks] - np.log(np.exp(found).sum(1))
    assert np.bincount(token, chosen) == pytest.approx(plain, abs=1e-4)


@pytest.mark.parametrize("words", [1, 2, 16, 17, 40, 3000])
def test_words_take_as_few_choices_as_possible(words):
    """As many as in a plain Huffman code; the shares of the choices give each word's own."""
    sizes = np.random.default_rng(words).pareto(1, words) + maxent_lm.PRIOR
    heap = [0.0] * (-(words - 1) % (maxent_lm.CHOICES - 1)) + sizes.tolist()
    heapq.heapify(heap)
    fewest = 0 if words > 1 else sizes[0]
    while len(heap) > 1:
        joined = sum(heapq.heappop(heap) for _ in range(maxent_lm.CHOICES))
        fewest += joined
        heapq.heappush(heap, joined)
    classes = maxent_lm.build_classes(sizes)
    assert (sizes * classes.depths).sum() == pytest.approx(fewest)
    word = np.repeat(np.arange(words), classes.depths)
    assert np.exp(np.bincount(word, classes.bias[classes.nodes, classes.picks])) == pytest.approx(sizes / sizes.sum(), rel=1e-4)


def test_language_model_keeps_what_one_partition_teaches(spark):
    """Made-up texts of word couples: one partition has couples of its own."""
    rng = random.Random(2)
    rows = [(i, " ".join(f"{i < 40}left{k} {i < 40}right{k}" for k in rng.choices(range(4), k=60))) for i in range(400)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 10), "doc_id long, text string")

    def score(training):
        scored = maxent_lm.train_and_score(docs, training).where("doc_id < 40")
        return scored.agg(F.sum("score") / F.sum("n_tokens")).first()[0]

    alone, together = score(F.col("doc_id") < 40), score(F.lit(True))
    assert together > 2.5 * alone


def test_toxicity_scores_follow_the_mix_of_labels(spark):
    """Made-up texts and labels without any relation: a tenth is labelled toxic."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["stone", "River", "you", "moon!", "glass"], k=30)), int(i % 10 == 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs, sample=300, trees=3)
    assert toxicity.score_toxicity(docs, model).agg(F.avg("score")).first()[0] == pytest.approx(0.1, abs=0.05)


def test_toxic_copies_teach_the_lexicon_once(spark):
    """Made-up texts: forty copies of one labelled text, among others."""
    rows = [(i, "you lantern fool", 1) if i < 40 else (i, f"stone river {i}", 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert not toxicity.fit_toxicity(docs, docs, trees=1).lexicon.words


def test_language_model_tells_rare_words_by_their_context(spark):
    """Made-up texts of 300 word couples that all end alike and are equally frequent."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"l{k}ing r{k}ing" for k in rng.choices(range(300), k=100))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scored = maxent_lm.train_and_score(docs, F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0")
    # Half of the words follow from the one before, so half of the score by counts can be saved.
    assert scored.agg(F.sum("score") / F.sum("base_score")).first()[0] < 0.75


def test_held_out_quality(spark):
    """What the models make of documents they did not learn from."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    languages = queries.document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    assert languages.where("lang_pred = lang").count() >= 0.97 * languages.count()
    toxic = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out")
    assert toxic.where("predicted = toxic").count() >= 0.95 * toxic.count()
    scores = queries.language_model_scores(spark, folder).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scores[0] > 0.97 * scores[1]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack_documents(none).count() == sharding.shard_documents(none).count() == 0
    assert exact_dedup.deduplicate(none).count() == near_dedup.drop_near_copies(none).count() == 0
    assert repeats.remove_repeats(none).count() == maxent_lm.train_and_score(none, F.lit(True)).count() == 0


def test_pipeline_keeps_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left


def test_pipeline_packs_what_its_stages_keep(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    assert 0 < len({r.doc_id for r in packed}) < docs.select("doc_id").distinct().count()
    full = collections.Counter()
    for r in packed:
        full[r.sequence_id] += r.length
    assert max(full.values()) <= 4096
    assert len(full) <= sum(full.values()) / 4096 * 1.05 + 1
