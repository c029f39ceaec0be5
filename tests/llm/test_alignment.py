"""Tokenizer alignment against one worked out token by token, on made-up texts."""

import collections
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import alignment


def test_cuts_are_the_shared_ends():
    rng = np.random.default_rng(3)
    for size in (1, 2, 7, 60, 900):
        for share in (0.02, 0.5, 1.0):
            ends = np.arange(1, size + 1)
            a, b = (np.unique(np.append(ends[rng.random(size) < share], size)) for _ in range(2))
            assert (alignment.shared_cuts(a, b, np.array([len(a) - 1])) == np.isin(a, b)).all()


def token_ends(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends], ends))


def aligned(text, a, b, characters):
    """Groups and links of one text, or nothing if a tokenizer does not give it back."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text)
    spans_a = token_ends([bytes(characters.get(c, ord(c) if ord(c) < 256 else 0) for c in a.id_to_token(i)) for i in ids_a])
    named = [b.id_to_piece(i) for i in ids_b]
    pieces = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, named, strict=True)]
    if b"".join(pieces) != b" " + text.encode():
        return [], [], [], []
    spans_b = token_ends(pieces)
    groups, one, two = [], [], []
    for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
        one, two = ([i for i, (_, e) in zip(ids, spans, strict=True) if groups_end < e <= end] for ids, spans, groups_end in
                    ((ids_a, spans_a, groups[-1][2] if groups else 0), (ids_b, spans_b, groups[-1][2] if groups else 0)))
        groups.append((one, two, end))
    links = [(i, j) for i, (s, e) in zip(ids_a, spans_a, strict=True) for j, (t, f) in zip(ids_b, spans_b, strict=True) if s < f and t < e]
    return ids_a, ids_b, [(x, y) for x, y, _ in groups], links


@pytest.mark.parametrize("frequent", [1 << 20, 10])
def test_alignment_equals_a_plain_one(spark, monkeypatch, frequent):
    """With few frequent pairs, the counts of the others are joined."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    rng = random.Random(9)
    words = ["stone", "River", "Été", "unbelievable", "  ", "\n", "😀", "語", "x1", "...", "1234567", "▁", "<|endoftext|>", "\t\t", "qzxv"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 15))) for _ in range(60)]
    texts += [texts[0], texts[0], "", None, " ", "stone " * 3000, "aaaa" * 500]
    path_a, path_b = alignment.default_tokenizers()
    a, b = Tokenizer.from_file(path_a), sentencepiece.SentencePieceProcessor(model_file=path_b)
    a.encode_special_tokens = True
    want = [aligned(t or "", a, b, alignment.BYTE_OF_CHARACTER) if len(t or "") < 2500 else None for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("x")).repartition(4)
    found = {r.doc_id: r for r in alignment.rate_links(alignment.align_documents(docs)).collect()}
    assert len(found) == len(texts)
    # The long text repeats one word; its links are those of a shorter one.
    long = texts.index("stone " * 3000)
    want[long] = aligned("stone " * 40, a, b, alignment.BYTE_OF_CHARACTER)
    count = collections.Counter(pair for _, _, _, links in want for pair in set(links))
    highest = collections.Counter()
    for (i, _), n in count.items():
        highest[i] = max(highest[i], n)
    for doc_id, (ids_a, ids_b, groups, links) in enumerate(want):
        if doc_id == long:
            assert found[doc_id].n_groups > 3000
            continue
        r = found[doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(ids_a), len(ids_b), len(groups), len(links)), texts[doc_id]
        assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert r.count_sum == sum(count[pair] for pair in links)
        assert r.n_best == sum(count[i, j] == highest[i] for i, j in links)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.align_documents(docs)).count() == 0
