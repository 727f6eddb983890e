"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Every stage gets what the one before it kept. The stages pass documents on with
their columns; the last one writes token files and reports each document in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.llm.decontamination import without_leaks
from fareline.llm.mixing import mixed_documents
from fareline.llm.near_duplicates import without_near_duplicates
from fareline.llm.quality import good_documents
from fareline.llm.queries import BYTE_BPE, END_ID, SOURCE_WEIGHTS
from fareline.llm.token_files import token_checksums, write_token_files
from fareline.session import run_folder, saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights call for."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as token files, and where each of them lies there."""
    path = run_folder(spark, "corpus-tokens")
    write_token_files(docs, path, BYTE_BPE, END_ID)
    return token_checksums(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
