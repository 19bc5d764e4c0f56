"""From raw documents to a mixed training corpus, in five stages.

Each stage takes all that the one before it kept; its result is written as
Parquet and read again, so a stage can be looked at or resumed by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hushflow.llm import decontaminate, mix_sources, near_dedup, quality_rules, suffix_dedup
from hushflow.plans.staging import written

STAGES = [
    ("quality_rules", quality_rules.keep_good_documents),
    ("near_duplicates", near_dedup.keep_one_of_each_group),
    ("repeated_strings", suffix_dedup.cut_repeated_strings),
    ("decontamination", decontaminate.drop_contaminated),
    ("source_mix", mix_sources.mixed_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed corpus of ``documents``: its columns and ``copies``, how often to read each."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
