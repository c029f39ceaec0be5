"""Toxicity scores from gradient-boosted trees over a few dense features.

The features count words of a learnt lexicon (alone, and close to a word that
addresses the reader), capitals, punctuation and signs of obfuscated spelling.
Isotonic regression turns the trees' output into calibrated probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches, text_hash
from tillflow.plans.workspace import materialize

FEATURES = ("lexicon", "strong", "stems", "aimed", "capitals", "punctuation", "exclamations", "obfuscated")

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    b"you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos "
    b"usted ustedes ti tus vosotros".split() + ["tú".encode()]
)
#: Words within this distance of a second-person word count as aimed at the reader.
NEAR = 4
#: Letters that stand in for others in disguised words, and what they stand for.
_DISGUISES = bytes.maketrans(b"013457@$!", b"oieastasi")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(rb"[a-z0-9@$!*\x80-\xff]*[a-z\x80-\xff][a-z0-9@$!*\x80-\xff]*")
_DISGUISED = re.compile(rb"[a-z]+[0-9@$!*]+[a-z]+|([a-z])\1\1")
_CAPITALS, _SIGNS = bytes(range(65, 91)), bytes(b for b in range(33, 127) if not chr(b).isalnum())
STEM = 4


@dataclass
class Lexicon:
    """Log-odds of words, and of the first letters of words, in toxic texts."""

    words: dict[bytes, float]
    stems: dict[bytes, float]


def toxic_words(text: str) -> list[bytes]:
    """The words of a text, lower-cased and with disguised letters undone."""
    return [w.rstrip(b"!").translate(_DISGUISES) for w in _WORD.findall(text.encode().translate(_LOWER))]


def describe(text: str, lexicon: Lexicon) -> list[float]:
    """The :data:`FEATURES` of one whole text, each a rate per word or byte."""
    raw = text.encode()
    words = toxic_words(text)
    n, size = max(len(words), 1), max(len(raw), 1)
    hits = [i for i, w in enumerate(words) if w in lexicon.words]
    aimed = sum(not SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]) for i in hits)
    return [
        len(hits) / n,
        sum(lexicon.words[words[i]] for i in hits) / n,
        sum(w[:STEM] in lexicon.stems for w in words) / n,
        aimed / n,
        (size - len(raw.translate(None, _CAPITALS))) / size,
        (size - len(raw.translate(None, _SIGNS))) / size,
        raw.count(b"!") / size,
        sum(1 for _ in _DISGUISED.finditer(raw.translate(_LOWER))) / n,
    ]


def learn_lexicon(texts: list[tuple[str, int]], least_texts: int = 3, least_log_odds: float = 3.0) -> Lexicon:
    """Words and stems that are far more common in texts labelled toxic."""
    totals, counts = [1, 1], {"words": [Counter(), Counter()], "stems": [Counter(), Counter()]}
    for text, toxic in texts:
        words = set(toxic_words(text))
        totals[toxic] += 1
        counts["words"][toxic].update(words)
        counts["stems"][toxic].update({w[:STEM] for w in words})
    odds = {}
    for kind, (clean, toxic) in counts.items():
        scored = {w: math.log((k + 0.5) / totals[1]) - math.log((clean[w] + 0.5) / totals[0]) for w, k in toxic.items() if k >= least_texts}
        odds[kind] = {w: s for w, s in scored.items() if s >= least_log_odds}
    return Lexicon(**odds)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: PipelineModel | None
    calibration: object


def _described(docs: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    """The features of every text beside the columns ``keep`` (their names and types)."""
    shared, names = docs.sparkSession.sparkContext.broadcast(lexicon), [k.split()[0] for k in keep]

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            described = [describe(text, shared.value) for text in batch["text"]]
            columns = zip(*described, strict=True) if described else [[]] * len(FEATURES)
            yield {name: batch[name] for name in names} | dict(zip(FEATURES, columns, strict=True))

    return map_batches(docs.select(*names, "text"), rows, ", ".join([*keep, *(f"{f} double" for f in FEATURES)]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column | None = None, sample: int = 6000, trees: int = 20) -> ToxicityModel:
    """Fit on the labelled documents for which ``training`` holds.

    At most ``sample`` different texts of each label are used, chosen by their
    hash; texts are cut nowhere. Each stands for its share of all different
    texts with its label, so scores follow their true mix. A third of them learns the lexicon, a third the
    trees and a third the calibration, so none judges what it has seen. With
    one label only, every score is that label.
    """
    labelled = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    if training is not None:
        labelled = labelled.where(training)
    hashed = ids_and_text(docs).withColumn("text_hash", text_hash())
    different = hashed.select("doc_id", "text_hash").join(labelled, "doc_id").groupBy("text_hash", "toxic").agg(F.min("doc_id").alias("doc_id"))
    different = materialize(different, "toxic_texts")
    totals = {r.toxic: r["count"] for r in different.groupBy("toxic").count().collect()}
    chosen = [
        different.where(F.col("toxic") == t).orderBy("text_hash").limit(sample).withColumn("weight", F.lit(max(totals.get(t, 0) / sample, 1.0)))
        for t in (0, 1)
    ]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = hashed.join(picked, ["doc_id", "text_hash"]).dropDuplicates(["text_hash", "toxic"])
    texts = materialize(texts.withColumn("third", F.pmod("text_hash", F.lit(3))), "toxic_sample")
    lexicon = learn_lexicon([(r.text, r.toxic) for r in texts.where("third = 0").select("text", "toxic").toLocalIterator()])
    parts = [
        _described(texts.where(F.col("third") == third).coalesce(4), lexicon, "toxic int", "weight double").persist() for third in (1, 2)
    ]
    seen = [r.toxic for r in parts[0].select("toxic").distinct().collect()]
    if len(seen) < 2:
        return ToxicityModel(lexicon, None, float(seen[0]) if seen else 0.0)
    gbt = GBTClassifier(labelCol="toxic", weightCol="weight", maxIter=trees, maxDepth=3, stepSize=0.3, seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), gbt]).fit(parts[0])
    isotonic = IsotonicRegression(featuresCol="raw_score", labelCol="toxic", weightCol="weight")
    calibration = isotonic.fit(_raw_scores(parts[1], model, "toxic", "weight"))
    for part in parts:
        part.unpersist()
    return ToxicityModel(lexicon, model, calibration)


def _raw_scores(described: DataFrame, trees: PipelineModel, *keep: str) -> DataFrame:
    return trees.transform(described).select(*keep, vector_to_array("probability")[1].alias("raw_score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and a ``score`` from 0 to 1 for every document. Null texts
    are scored as empty ones."""
    if model.trees is None:
        return ids_and_text(docs).select("doc_id", F.lit(model.calibration).alias("score"))
    scored = _raw_scores(_described(ids_and_text(docs), model.lexicon, "doc_id long"), model.trees, "doc_id")
    calibrated = model.calibration.transform(scored)
    return calibrated.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))
