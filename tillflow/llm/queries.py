"""The corpus operators run over a folder of tables, one function each:
``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import alignment, decontaminate, exact_dedup, language, lexical_search, maxent_lm, near_dedup, packing, personal_data, repeats, sharding, token_files, toxicity
from tillflow.llm.common import fold
from tillflow.plans.workspace import fresh_path
from tillflow.sources.tables import read_table


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into token-id files and read back where each
    document starts, its length and a checksum of its ids."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the documents is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"), training=fold(5) != 0)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 24 shards of near equal bytes, equal texts together."""
    shards = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word window of a benchmark item."""
    leaks = decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda total, span: total + span["end"] - span["first"]).cast("long")
    return leaks.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model; a tenth of the documents is held out from training."""
    scored = maxent_lm.train_and_score(read_table(spark, data_dir, "documents"), training=fold(10) != 0)
    held_out = (fold(10) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs, training=fold(3) != 1)
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, for every document."""
    copies = exact_dedup.find_copies(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, and which document of it stays."""
    found = near_dedup.find_near_copies(read_table(spark, data_dir, "documents"), similarity_percent=85)
    component = F.col("stays.doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token sequences of at most 4096 ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=4096).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", F.col("offset").cast("long").alias("offset")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how many of each common kind, a digest
    of those spans, and all spans as text (``kind:start:end``)."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    common = ("email", "ip", "card", "phone")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(number, common),
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(*common))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers over all documents, and rate the links between their ids."""
    aligned = alignment.align_documents(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    rated = alignment.rate_links(aligned.select(*counted, digest, "pairs", "times"))
    return rated.select(*counted, "n_best", "count_sum", "groups_sha256")
