"""Personal data in texts: patterns propose, checksums confirm, context decides.

A regular expression proposes the spans of each kind, a validator (Luhn for
cards, mod 97 for bank accounts, value ranges for addresses) drops the false
ones, and words close by raise or lower the score of what remains. Everything
runs inside the JVM; only proposals, never texts, are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text

#: Characters on each side of a span that are searched for context words.
NEARBY = 40


class Kind(NamedTuple):
    """One kind of personal data. Those with ``certain`` set are reported
    whenever the validator agrees, whatever their context."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _small_parts(match: Column) -> Column:
    """Whether all parts between dots are numbers up to 255."""
    return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def _mod_97(match: Column) -> Column:
    """The checksum of international account numbers: letters count as 10 to
    35, the first four characters go last, and the remainder must be 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    remainder = F.aggregate(
        F.regexp_extract_all(moved, F.lit("."), 0),
        F.lit(0),
        lambda rest, c: (rest * F.when(c >= "A", 100).otherwise(10) + F.conv(c, 36, 10).cast("int")) % 97,
    )
    return remainder == 1


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", _digits(match))


# Every pattern tries a run of characters from its first one only, and never gives characters back, so that a run of
# any length is read once. \G allows a run to begin right after the span before it.
_LOCAL = "[A-Za-z0-9._%+-]"
_GROUP = "(?=[A-Z]{0,3}[0-9])[A-Z0-9]"

KINDS = (
    Kind(
        "email",
        rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        0.9,
        "e-?mail|mail|contact|write|correo|courriel|kontakt",
        certain=True,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _small_parts,
        0.6,
        "ip|address|host|server|login|client|dirección|adresse",
        certain=True,
    ),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){11,18}+(?![ -]?[0-9])",
        _luhn,
        0.8,
        "card|visa|mastercard|amex|credit|debit|payment|tarjeta|carte|karte",
        certain=True,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15),
        0.7,
        "phone|tel|call|mobile|cell|fax|whatsapp|teléfono|móvil|téléphone|portable|telefon|handy",
        certain=True,
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|"
        rf" [A-Z0-9]{{4}}(?: {_GROUP}{{4}}){{1,6}}(?: {_GROUP}{{1,3}})?)(?![A-Za-z0-9])",
        _mod_97,
        0.9,
        "iban|account|bank|transfer|cuenta|compte|konto",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9A-Za-z+(.-])(?<!\+[0-9]{1,3}[ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
        lambda m: F.lit(True),
        0.2,
        "phone|tel|call|mobile|cell|fax|whatsapp|teléfono|móvil|téléphone|portable|telefon|handy",
    ),
    Kind(
        "social_security",
        r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda m: F.lit(True),
        0.2,
        "ssn|social|security|taxpayer",
    ),
)
#: Words that speak against personal data.
_AGAINST = "version|release|isbn|order|invoice|serial|example|sample|dummy"


def _proposals(rank: int, kind: Kind) -> Column:
    """The gaps between the spans of one kind and the span after each gap
    (null after the last), or no entry for a text without a span."""
    text = F.col("text")
    pairs = F.zip_with(
        F.split(text, kind.pattern, -1),
        F.regexp_extract_all(text, F.lit(kind.pattern), 0),
        lambda gap, match: F.struct(
            F.lit(rank).alias("rank"),
            F.length(gap).alias("gap"),
            F.left(gap, F.lit(NEARBY)).alias("head"),
            F.right(gap, F.lit(NEARBY)).alias("tail"),
            match.alias("match"),
        ),
    )
    return F.when(text.rlike(kind.pattern), pairs)


def find_personal_data(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Per document ``spans``: the personal data in its whole text, by start.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``
    and ``score``. Spans of one kind never overlap. Emails, network addresses,
    cards and phone numbers with a country code are reported whenever they are
    valid; the other kinds only with a score of ``least_score``, which account
    numbers reach by their checksum and the rest by words close by.

    Null and empty texts have no spans. Rows that repeat give a row each.
    """
    none = F.array().cast("array<struct<rank: int, gap: int, head: string, tail: string, match: string>>")
    rows = ids_and_text(docs).withColumn("row", F.monotonically_increasing_id()).select(
        "row",
        "doc_id",
        F.posexplode_outer(F.concat(*(F.coalesce(_proposals(i, k), none) for i, k in enumerate(KINDS)))).alias("nth", "found"),
    )
    in_order = Window.partitionBy("row", "found.rank").orderBy("nth")
    located = rows.repartition("row").select(
        "row",
        "doc_id",
        "found.*",
        F.sum(F.col("found.gap") + F.coalesce(F.length("found.match"), F.lit(0))).over(in_order).alias("end"),
        F.lead("found.head").over(in_order).alias("next_head"),
    )
    nearby = F.lower(F.concat_ws(" ", "tail", "next_head"))
    span = F.lit(None)
    for rank, kind in enumerate(KINDS):
        helps = F.when(nearby.rlike(rf"(?U)\b(?:{kind.context})\b"), 0.4).otherwise(0.0)
        hurts = F.when(nearby.rlike(rf"\b(?:{_AGAINST})\b"), 0.3).otherwise(0.0)
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(kind.score) + helps - hurts))
        reported = kind.valid(F.col("match")) & (F.lit(kind.certain) | (score >= least_score))
        start = (F.col("end") - F.length("match")).alias("start")
        entry = F.struct(start, F.lit(rank).alias("rank"), "end", F.lit(kind.name).alias("kind"), score.alias("score"))
        span = F.when((F.col("rank") == rank) & F.col("match").isNotNull() & reported, entry).otherwise(span)
    spans = F.array_sort(F.collect_list(span))  # without the nulls
    in_text = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["score"].alias("score")))
    return located.groupBy("row", "doc_id").agg(in_text.alias("spans")).drop("row")
