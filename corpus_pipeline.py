"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept, writes Parquet under the shared checkpoint folder and
hands it on; all but the last return the columns of ``documents`` unchanged.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.llm.decontamination import find_contamination
from landline.llm.exact_dedup import exact_duplicates
from landline.llm.language_id import UNKNOWN, identify_languages
from landline.llm.packing import pack_documents
from landline.llm.simhash import simhash_components
from landline.session import new_run_dir
from landline.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row_key`` of id and text, since ids may be NULL or shared by different texts."""
    return docs.withColumn("_row_key", F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull()))


def _by_key(docs: DataFrame) -> DataFrame:
    """``docs`` as operators read them, with the key in place of the id."""
    return _keyed(docs).withColumn("doc_id", F.col("_row_key")).drop("_row_key")


def _matching(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their ``_row_key``, whose key is a ``doc_id`` of ``kept``."""
    return _keyed(docs).join(kept.select(F.col("doc_id").alias("_row_key")), "_row_key", "left_semi")


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return _matching(docs, kept).select(docs.columns)


def _first_of_each(docs: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The key, as ``doc_id``, of the first document of each ``component_id``: by ``order``, then key."""
    places = _keyed(docs).select("_row_key", F.struct(*order, "_row_key").alias("place"))
    members = groups.select(F.col("doc_id").alias("_row_key"), "component_id").distinct()
    return places.join(members, "_row_key").groupBy("component_id").agg(F.min("place").alias("place")).select(
        F.col("place._row_key").alias("doc_id"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str, languages: Collection[str] | None = None) -> DataFrame:
    """Keep documents in one of ``languages``; by default in any that the labelled documents teach.

    NULL texts and texts without letters have no language.
    """
    found = identify_languages(_by_key(docs)).where(F.col("lang_pred") != UNKNOWN)
    return _keep(docs, found if languages is None else found.where(F.col("lang_pred").isin(*languages)))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of equal texts: the longest, then the smallest id (NULL first)."""
    groups = exact_duplicates(_by_key(docs)).withColumnRenamed("text_sha256", "component_id")
    size = F.char_length(F.coalesce("text", F.lit("")))
    first = _first_of_each(docs, groups, (-size).alias("order"), F.col("doc_id"))
    return _matching(docs, first).dropDuplicates(["_row_key"]).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return _keep(docs, _first_of_each(docs, simhash_components(_by_key(docs)), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return _keep(docs, find_contamination(_by_key(docs), read_table(spark, folder, "benchmark")).where("not contaminated"))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and place it into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder`` and return the packed pieces."""
    root = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
