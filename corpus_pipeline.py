"""From raw documents to token ids for training: five stages, each written before the next one reads it.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")

``sf_dir`` holds the tables ``documents``, ``labels`` and ``benchmark``. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm import bpe, contamination, labelled, lines, near_copies, queries, toxicity
from kindred.session import scratch_dir


#: Ids to drop that are sent to all executors at most, about 40 MB; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``."""
    ids = ids.select("doc_id").checkpoint()
    few = ids.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity of 0.7 or more go."""
    labels = queries.table(spark, sf_dir, "labels").where(labelled.fold("doc_id", 3) != 1)
    model = toxicity.fit(labelled.sample_texts(docs, labels, "toxic", queries.TOXIC_SAMPLE))
    return toxicity.score_toxicity(docs, model, into="__toxicity").where(F.col("__toxicity") < 0.7).drop("__toxicity")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that stand on many sites go from the texts; all documents stay, with their new lengths."""
    kept = lines.remove_boilerplate(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies the document with the smallest id stays."""
    copies = near_copies.near_copy_groups(docs).where(F.col("component_id") < F.col("doc_id"))
    return without(docs, copies)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents go if a twentieth of their words come from benchmark items."""
    found = contamination.find_contamination(docs, queries.table(spark, sf_dir, "benchmark"))
    bad = found.where(contamination.is_contaminated(contamination.covered_words(), F.col("n_words")))
    return without(docs, bad)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text that is left."""
    tokens = bpe.encode(docs.select("doc_id", "text"), queries.word_tokenizer(spark))
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is stored in the session's checkpoint folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, "pipeline") + "/" + name.replace(" ", "-")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
