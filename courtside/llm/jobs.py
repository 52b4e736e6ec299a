"""Entry points over whole tables: functions of (spark, tables_dir).

``tables_dir`` holds ``documents``, ``embeddings``, ``benchmark`` and ``labels`` as
``<name>.parquet``. The tokenizer's folder is the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    clustering,
    decontamination,
    language,
    minhash,
    negatives,
    packing,
    quality,
    scoring,
    search,
    simhash,
    token_files,
    toxicity,
)
from courtside.llm.tokens import read_tokenizer
from courtside.sources.storage import job_dir

# End ids appended to every document.
FILE_END_ID = 1
PACKED_END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and report on each
    document as read back from them."""
    folder = job_dir(spark, "token_id_files", tables_dir)
    shards = token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, _tokenizer(), FILE_END_ID)
    return token_files.read_token_files(spark, shards)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.component_ids(_table(spark, tables_dir, "documents"), shingle=4, most=4)


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least 80 % of their word pairs in common."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=2, percent=80)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 ids."""
    return packing.pack(_table(spark, tables_dir, "documents"), _tokenizer(), PACKED_END_ID, 4096)


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of learning, by the checksum of its id's text
    (a null id always is)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the language column of four fifths."""
    docs = _table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(~_held_out(5, 0)))
    return language.identify(docs, model).withColumn("held_out", _held_out(5, 0)).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~_held_out(4, 2)))
    return _predicted(toxicity.score_toxicity(docs, model), 0.3)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.learn_quality(docs, labels.where(~_held_out(4, 2)))
    return _predicted(quality.score_quality(docs, model), 0.7)


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return search.highest_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector first moves to the
    next of ten labels, so that close vectors with another label exist."""
    vectors = _table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the vectors after ten rounds, started from those whose id has
    the smallest digest."""
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    found = clustering.clusters(_table(spark, tables_dir, "embeddings"), k=8, rounds=10, order=start)
    centroid = F.concat_ws(",", F.col("centroid").cast("array<string>")).cast("binary")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in 13-word passages of benchmark items."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the corpus predicts each of its documents."""
    return scoring.backoff_scores(_table(spark, tables_dir, "documents"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the documents' language column names."""
    return language.with_known_language(docs, language.learn_languages(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below 0.3, learned from all labels."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, _table(spark, tables_dir, "labels")), 0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs, shingle=4, most=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return decontamination.without_contaminated(docs, _table(spark, tables_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in training sequences of 4096 ids."""
    return packing.pack(docs, _tokenizer(), PACKED_END_ID, 4096)
