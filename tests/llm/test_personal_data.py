"""Personal data against a plain search, on rows made up for the test: none of
the addresses, cards, accounts or numbers below belongs to anybody."""

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from tillflow.llm import queries
from tillflow.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in match.split(".")),
        "card": 12 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    parts = ["a@b.c", "_x%", "@", ".", "..", "-", "+1 ", "+", "(555) ", "12", "4", "255.", "7.", "300.1", "é", "😀", " ", "\n", "x"]
    parts += ["4539 1488 0343 6467", "4539148803436467", "0000 0000 0000", "+44 20 7946 0958", "1.2.3.4", "0255.1.1.1"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)] + ["", None]


def test_common_kinds_equal_a_plain_search(spark):
    texts = made_up_texts() + ["a" * 2000, "1" * 2000, "1 " * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit(1)).repartition(8)
    found = {r.doc_id: [tuple(s)[:3] for s in r.spans if s.kind in PATTERNS] for r in find_personal_data(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        want = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text or "")
            if valid(kind, m[0])
        ]
        assert found[doc_id] == [(a, b, kind) for a, _, b, kind in sorted(want)], text


def test_query_counts_and_digests_the_common_kinds(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = collections.Counter((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    want = collections.Counter()
    for (doc_id, text), times in texts.items():
        spans = sorted((m.start(), rank, m.end(), kind) for rank, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text) if valid(kind, m[0]))
        kinds = [kind for *_, kind in spans]
        digest = hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans).encode()).hexdigest()
        want[(doc_id, *map(kinds.count, PATTERNS), digest)] += times
    assert collections.Counter(tuple(r)[:6] for r in queries.personal_data_spans(spark, folder).collect()) == want


def test_very_long_runs_are_read_once(spark):
    """A search that began anew at each character would take hours here."""
    texts = ["a" * 2_000_000, "1" * 2_000_000, "1 " * 1_000_000, "+1" + " " * 2_000_000, "a@b.c " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: len(r.spans) for r in find_personal_data(docs).collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 100_000}


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("IBAN: GB82 WEST 1234 5698 7654 32 OK", ["iban"]),
        ("DE89370400440532013000", ["iban"]),
        ("DE89370400440532013001", []),
        ("call me: (212) 555-0147 today", ["local_phone"]),
        ("part (212) 555-0147 fits", []),
        ("her SSN is 123-45-6789.", ["social_security"]),
        ("order 123-45-6789", []),
        ("teléfono +34 912 345 678", ["phone"]),
    ],
)
def test_context_and_checksums_decide(spark, text, kinds):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [s.kind for s in find_personal_data(docs).first().spans] == kinds


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a@b.c"), (1, "a@b.c"), (None, "x")], "doc_id long, text string")
    assert collections.Counter((r.doc_id, len(r.spans)) for r in find_personal_data(docs).collect()) == {(1, 1): 2, (None, 0): 1}
    assert find_personal_data(docs.limit(0)).count() == 0
