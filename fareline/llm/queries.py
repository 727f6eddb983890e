"""The corpus operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.decontamination import leaked_items
from fareline.llm.fuzzy_lines import line_repeats_by_document
from fareline.llm.line_rules import line_report
from fareline.llm.mixing import mix_sources
from fareline.llm.near_duplicates import near_duplicates
from fareline.llm.personal_data import personal_data_report
from fareline.llm.perspectives import rotate_perspectives
from fareline.llm.quality import score_quality
from fareline.llm.token_counts import token_report
from fareline.llm.token_files import token_checksums, write_token_files
from fareline.llm.url_filters import judge_urls
from fareline.session import run_folder

BYTE_BPE = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = [5, 2, 1]
BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on 4-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 512 tokens."""
    return token_report(_table(spark, tables_dir, "documents"), BYTE_BPE, limit=512)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix with source weights 5, 2, 1, repeating, takes of every document."""
    mix = mix_sources(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "times")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The learned quality score of every document."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning keeps it."""
    return line_report(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is covered."""
    return leaked_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids written to compressed token files, as read back from them."""
    path = run_folder(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path, BYTE_BPE, END_ID)
    return token_checksums(spark, path)


def repeated_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of every document that repeat a line kept elsewhere, exactly or nearly."""
    return line_repeats_by_document(_table(spark, tables_dir, "documents"))


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's side, with the spans to learn from."""
    return rotate_perspectives(_table(spark, tables_dir, "conversations"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data found in every document."""
    return personal_data_report(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, by a given rule or by what the labels of pages teach.

    A page is labelled by its document: unwanted if that is of low quality or toxic.
    """
    pages = _table(spark, tables_dir, "pages")
    labels = _table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    )
    return judge_urls(pages, pages.select("page_id", "url").join(labels, "page_id"), BLOCKED_URLS, ALLOWED_URLS)
