"""Corpus preparation jobs by name.

Each function takes ``(spark, base_dir)``, reads whole tables
``<table>.parquet`` below ``base_dir`` and returns a DataFrame.  Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR
names on the Spark driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relscope.llm import language_id, language_model
from relscope.llm.decontamination import contamination
from relscope.llm.exact_dedup import exact_duplicates
from relscope.llm.license_scan import scan_licenses
from relscope.llm.line_dedup import LineIndex
from relscope.llm.packing import pack_documents
from relscope.llm.personal_data import find_personal_data
from relscope.llm.sharding import balanced_shards
from relscope.llm.simhash import near_duplicates
from relscope.llm.token_rollup import TokenRollup, count_tokens
from relscope.sources.workspace import new_folder

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def vocabulary_bytes(name: str) -> bytes:
    """Content of a vocabulary file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold(doc_id: str = "doc_id") -> F.Column:
    """One of five folds, fixed by a document's id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and the items."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    The documents enter a new rollup as one batch of insertions; later
    batches of changes would be committed to the same folder.
    """
    docs = read_table(spark, base_dir, "documents").select("source", "lang", "text")
    counted = count_tokens(docs, vocabulary_bytes(TOKENIZER).decode())
    changes = counted.withColumns({"tokenizer": F.lit(TOKENIZER), "old_tokens": F.lit(None).cast("long")})
    rollup = TokenRollup(spark, new_folder(spark, "token-rollup"))
    rollup.commit("initial", changes)
    return rollup.totals()


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(read_table(spark, base_dir, "documents")).drop("spans")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document, learned from four of five folds of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    model = language_id.train(docs.filter(fold() != 0), vocabulary_bytes(PIECES))
    return language_id.identify(docs, model).select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shards of nearly equal bytes and each document's slot in its shard."""
    rows = balanced_shards(read_table(spark, base_dir, "documents"))
    return rows.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    kinds = ("email", "ip", "card", "phone")
    counts = [F.expr(f"cast(size(filter(base, span -> span.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("spans").alias("spans"))


def _span_list(column: str) -> F.Column:
    return F.array_join(F.transform(column, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 4096 tokens."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), vocabulary_bytes(TOKENIZER).decode())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document's text, learned from four of five folds."""
    docs = read_table(spark, base_dir, "documents")
    model = language_model.train(docs.filter(fold() != 1))
    scores = language_model.score_texts(docs, model)
    return scores.select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one that stays of each."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because ten or more documents have them, and a digest of the rest.

    The documents enter a new index as one batch; later batches of new and
    deleted documents would be committed to the same folder.
    """
    docs = read_table(spark, base_dir, "documents")
    index = LineIndex(spark, new_folder(spark, "line-index"))
    index.commit("initial", docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
