"""Turns a table of documents into packed training sequences.

The stages of STAGES run in order.  Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame, which is written to the folder that all executors share
and read again as the next stage's documents.  A document without an id
cannot be rejected by one, so it stays in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relscope.llm import jobs, language_id
from relscope.llm.decontamination import contamination
from relscope.llm.exact_dedup import exact_duplicates
from relscope.llm.packing import pack_documents
from relscope.llm.simhash import near_duplicates
from relscope.sources.workspace import materialize


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not rejected.

    The ids are written first, so that Spark knows their size and needs to
    shuffle the texts only where there are many.
    """
    return docs.join(materialize(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and name the language of those without one."""
    model = language_id.train(docs, jobs.vocabulary_bytes(jobs.PIECES))
    found = language_id.identify(docs, model, docs.columns).filter(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark."""
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    return _without(docs, contamination(docs, benchmark).filter("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents, with their token ids, in sequences of at most 4096 tokens."""
    return pack_documents(docs, jobs.vocabulary_bytes(jobs.TOKENIZER).decode())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
