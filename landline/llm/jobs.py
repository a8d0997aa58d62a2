"""Jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landline.llm.byte_dedup import remove_repeated_strings
from landline.llm.decontamination import find_contamination
from landline.llm.exact_dedup import exact_duplicates
from landline.llm.language_id import identify_languages
from landline.llm.licenses import scan_licenses
from landline.llm.packing import pack_documents
from landline.llm.page_text import extract_pages
from landline.llm.simhash import simhash_components
from landline.llm.substring_dedup import remove_repeated_passages
from landline.llm.token_counts import count_tokens
from landline.llm.token_files import read_documents, write_token_files
from landline.llm.whitening import whiten
from landline.session import new_run_dir
from landline.tables import read_table


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 20-word passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")


def best_fit_packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document tokenized and placed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, folder, "documents"))


def benchmark_decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a ten-word passage of a benchmark item."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def html_extraction_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, folder, "pages"))


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return scan_licenses(read_table(spark, folder, "documents"))


def suffix_array_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once in the corpus."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept_text")


def simhash_near_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_components(read_table(spark, folder, "documents"))


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(read_table(spark, folder, "documents"))


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written as token ids into Arrow files of equal-length sequences, and read back."""
    files = write_token_files(read_table(spark, folder, "documents"), new_run_dir(spark, "token_files"))
    return read_documents(files)


def embedding_whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 largest principal components, each of unit variance."""
    return whiten(read_table(spark, folder, "embeddings"))
