"""Language identification with string kernels.

Two texts are as similar as the letter n-grams of all lengths (a blended
spectrum) that are present in both, relative to how many each has. Training
texts are described by their kernel values to a few landmark texts (Nyström)
and a ridge regression per language, one against the rest, is fitted on those.
Since the kernel is a dot product, landmarks and regressions fold into one
weight per n-gram and language, and a batch is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.common import ids_and_text, map_batches

UNKNOWN = "und"
#: Slots that n-grams are hashed to.
SLOTS = 1 << 14
LENGTHS = (1, 2, 3, 4)

# Lower-cases A-Z; digits, punctuation and white space become spaces.
_LETTER_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def present_ngrams(text: str) -> np.ndarray:
    """Which n-gram slots the whole text has, as zeros and ones."""
    letters = _LETTER_BYTES[np.frombuffer(f" {text} ".encode(), np.uint8)]
    present = np.zeros(SLOTS, bool)
    code = np.zeros(len(letters), np.uint32)
    for n in LENGTHS:
        code = code[: len(letters) - n + 1] * np.uint32(0x01000193) + letters[n - 1 :]
        present[(code * np.uint32(0x9E3779B1)) >> np.uint32(18)] = True
    return present


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row per n-gram slot, one column per language

    def scores(self, present: np.ndarray) -> np.ndarray:
        """A probability per language for each row of n-gram flags."""
        present = present.astype(np.float32)
        length = np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
        margins = 4 * (present @ self.weights) / length
        odds = np.exp(margins - margins.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def _unit_rows(present: np.ndarray) -> np.ndarray:
    present = present.astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def fit_languages(
    docs: DataFrame,
    training: Column | None = None,
    texts_per_language: int = 400,
    landmarks: int = 300,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit on ``docs`` with a ``lang`` where ``training`` holds.

    The fit uses at most ``texts_per_language`` different texts of each
    language, chosen by their hash, and so does not grow with the corpus; a
    text with many copies counts once. Without any labelled text the model
    knows no language.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if training is not None:
        labelled = labelled.where(training)
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("text_hash"))
    # Only hashes are ranked; the texts of the chosen ones are read afterwards.
    by_hash = Window.partitionBy("lang").orderBy("text_hash")
    ranked = labelled.select("lang", "text_hash").distinct().withColumn("rank", F.row_number().over(by_hash))
    chosen = ranked.where(F.col("rank") <= texts_per_language).drop("rank")
    sample = labelled.join(F.broadcast(chosen), ["lang", "text_hash"]).groupBy("lang", "text_hash").agg(F.min("text").alias("text"))

    def describe(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"lang": batch["lang"], "present": [np.packbits(present_ngrams(t)).tobytes() for t in batch["text"]]}

    rows = map_batches(sample.select("text", "lang"), describe, "lang string, present binary").collect()
    rows.sort()
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    texts = _unit_rows(np.unpackbits(np.frombuffer(b"".join(r.present for r in rows), np.uint8).reshape(len(rows), -1), axis=1))
    marks = texts[np.random.default_rng(0).permutation(len(texts))[:landmarks]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    to_features = vectors[:, usable] / np.sqrt(values[usable])  # the landmarks' kernel matrix to the power -1/2
    features = (texts @ marks.T) @ to_features
    targets = np.where([[r.lang == language for language in languages] for r in rows], 1.0, -1.0)
    fitted = np.linalg.solve(features.T @ features + ridge * len(rows) * np.eye(usable.sum()), features.T @ targets)
    return LanguageModel(languages, (marks.T @ (to_features @ fitted)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` with the predicted language ``lang_pred`` and its
    ``lang_score`` from 0 to 1, for every document.

    Null texts and those without a letter are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            languages, scores = predict(shared.value, batch["text"])
            yield {"doc_id": batch["doc_id"], "lang_pred": languages, "lang_score": scores}

    return map_batches(ids_and_text(docs), score, "doc_id long, lang_pred string, lang_score double")


def predict(model: LanguageModel, texts: list[str | None], rows: int = 256) -> tuple[list[str], list[float]]:
    """The language and score of each text, ``rows`` texts to a matrix product."""
    languages, scores = [], []
    for at in range(0, len(texts), rows):
        own = [text or "" for text in texts[at : at + rows]]
        known = np.array([bool(model.languages) and any(map(str.isalpha, text)) for text in own])
        found = model.scores(np.array([present_ngrams(text) for text in own])) if known.any() else np.zeros((len(own), 1))
        best = found.argmax(1)
        languages += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        scores += np.where(known, found[np.arange(len(own)), best], 0.0).tolist()
    return languages, scores


def keep_languages(docs: DataFrame, model: LanguageModel, accepted: list[str] | None = None) -> DataFrame:
    """``docs``, all columns as they were, without documents in no language:
    null texts, those without a letter, and those not in ``accepted`` if given.

    A model that knows no language tells none apart, so every text with a
    letter stays then."""
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    accepted = set(model.languages if accepted is None else accepted)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, _ = predict(shared.value, batch.column("text").to_pylist())
            yield batch.filter(pa.array([language in accepted for language in languages], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
