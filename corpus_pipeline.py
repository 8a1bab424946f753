"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before
it kept; what it decides takes effect.  ``root`` is the folder of the input
tables: ``documents``, and the ``labels`` and ``benchmark`` that stages consult.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stayscope.llm import decontaminate, quality_rules, simhash, source_mix, token_files
from stayscope.llm.tables import written
from stayscope.sources.storage import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.drop_poor(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources, up to half as often again, to balance the sources."""
    return source_mix.mix_sources(docs).select(*docs.columns)


def write_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files and return each document's place, length and checksum in them."""
    return token_files.encode_to_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
    ("token files", write_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to ``documents`` in order, each result written and read again."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, root), folder, f"stage-{k}")
    return docs
