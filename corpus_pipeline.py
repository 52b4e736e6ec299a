"""Prepare a corpus for language-model training, stage by stage.

The stages turn the documents table into packed training sequences: documents
without a recognisable language go, toxic ones go, one document of each
near-duplicate group stays, documents contaminated by benchmark items go, and
the rest is packed. Each stage is a function of (spark, docs, tables_dir); all but
the last return rows of ``docs`` unchanged. Every stage takes null texts, repeated
rows and empty tables, as the operator it calls describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import jobs
from courtside.sources.storage import job_dir

STAGES = [
    ("language", jobs.keep_known_languages),
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.keep_one_of_each_group),
    ("benchmark", jobs.drop_contaminated),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each writes its rows to the shared folder,
    where the next one reads them."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    folder = job_dir(spark, "corpus", tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.mode("overwrite").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
