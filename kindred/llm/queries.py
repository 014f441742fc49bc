"""The operators applied to whole tables of a folder, one function per result.

Each function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import bpe, contamination, conversations, embedding_copies, labelled, language, lines, manifest, near_copies, neighbours, passages, quality, secrets, toxicity

#: Labelled documents per class that a classifier is fitted on at most.
TOXIC_SAMPLE = 1_500
QUALITY_SAMPLE = 2_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer(spark: SparkSession, folder: str | None = None) -> str:
    """The text of ``word_bpe_49k.json`` in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return bpe.load_spec(spark, f"{folder or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.round_trip_digest(table(spark, folder, "documents"), word_tokenizer(spark))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 1 of 3 is held out of the counts."""
    docs = table(spark, folder, "documents")
    held_out = labelled.fold("doc_id", 3) == 1
    trees = language.tree_groups(language.count_contexts(docs.where(~held_out)))
    return language.identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.CompressionModel:
    """The toxicity model of a folder's labels; fold 1 of 3 is held out."""
    labels = table(spark, folder, "labels").where(labelled.fold("doc_id", 3) != 1)
    return toxicity.fit(labelled.sample_texts(table(spark, folder, "documents"), labels, "toxic", TOXIC_SAMPLE))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, 0 to 1; 0.7 and more counts as toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fit_toxicity(spark, folder), into="score", keep=("doc_id",))
    held_out = labelled.fold("doc_id", 3) == 1
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, 0 to 1; 0.3 and more counts as good. Fold 0 of 5 is held out."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(labelled.fold("doc_id", 5) != 0)
    model = quality.fit(labelled.sample_texts(docs, labels, "quality", QUALITY_SAMPLE))
    held_out = labelled.fold("doc_id", 5) == 0
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as passages of earlier ones, and a digest of the rest."""
    left = passages.remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return left.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document, named by its smallest id, and the size of its shingle set."""
    return near_copies.near_copy_groups(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark phrases, the items they come from, and the verdict."""
    found = contamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort("items"), ",")
    return found.withColumn("n_hit", contamination.covered_words()).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    kept = lines.remove_boilerplate(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the proven spans, and all spans."""
    found = secrets.scan_secrets(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secrets.BASE]
    return found.select("doc_id", *counts, F.sha2(secrets.as_text(base).cast("binary"), 256).alias("base_sha256"), secrets.as_text(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of near copies within its label, the smallest id of its group, and whether it is that one."""
    found = embedding_copies.near_copy_links(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repaired_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The repair report of every conversation in ``ids``, with a digest of the repaired turns; those without turns have zeros."""
    done = conversations.repair_conversations(turns)
    found = done.report.join(conversations.conversation_digests(done.turns).withColumnRenamed("sha256", "repaired_sha256"), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return ids.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def checked_documents(docs: DataFrame, now: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and verify each document as it is ``now`` by its proof. Ids are expected to be unique."""
    leaf = manifest.row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    built = manifest.merkle_manifest(docs.select("doc_id", "lang", leaf.alias("leaf")), "doc_id", "lang")
    folded = manifest.fold(F.coalesce("leaf_now", "leaf"), F.col("proof"))
    rows = built.join(now.select("doc_id", leaf.alias("leaf_now")), "doc_id", "left").withColumn("folded_root", folded)
    return rows.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
