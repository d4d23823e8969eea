"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, documents, tables folder).  All but the last return the documents
that they keep, with unchanged columns; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paystar.llm import decontamination, language_id, near_duplicates, packing, toxicity
from paystar.session import fresh_dir

STAGES = [
    ("language_id", language_id.keep_identified),
    ("toxicity", toxicity.keep_civil),
    ("near_duplicates", near_duplicates.keep_one_of_each_group),
    ("decontamination", decontamination.keep_uncontaminated),
    ("packing", packing.pack_remaining),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
