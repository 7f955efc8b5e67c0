"""Token counts by source and language, kept up to date by signed changes.

A batch of changes says which documents came, went or were revised.  Each
change adds to or takes from the totals of its source, language and
tokenizer version, so totals are sums over the batches' small tables, and
no batch reads the corpus again.  A batch is committed under a name of its
own; committing a name again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from relscope.llm.batches import BatchFolder
from relscope.llm.tokens import word_encoder
from relscope.llm.words import text_array

KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str, column: str = "text", name: str = "tokens") -> DataFrame:
    """The documents with the number of tokens of a text column added; a null text has none.

    ``vocabulary`` is the content of a tokenizer file that ignores case and
    never joins text across white space.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            texts = text_array(batch.column(batch.schema.get_field_index(column)))
            tokens = np.fromiter((len(encoder.encode(text.as_py())) // 4 for text in texts), np.int64, len(batch))
            kept = batch.drop_columns(column)
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(tokens)], names=[*kept.schema.names, name])

    others = [field for field in docs.schema if field.name != column]
    schema = StructType([*others, StructField(name, LongType())])
    return docs.select(*(field.name for field in others), column).mapInArrow(count, schema)


def signed_totals(changes: DataFrame) -> DataFrame:
    """Sum changes by source, language and tokenizer version.

    A change has ``source``, ``lang`` and ``tokenizer``, the document's
    ``tokens`` now, and ``old_tokens`` as counted before.  A new document
    has null old_tokens, a deleted one null tokens, a revised one both.
    Null keys are groups of their own.
    """
    now, before = F.col("tokens"), F.col("old_tokens")
    return changes.groupBy(*KEYS).agg(
        F.sum(now.isNotNull().cast("long") - before.isNotNull().cast("long")).alias("documents"),
        F.sum(F.coalesce(now, F.lit(0)) - F.coalesce(before, F.lit(0))).cast("long").alias("tokens"),
    )


class TokenRollup:
    """Totals kept in a folder that all executors share, as the sum of batches that count once each."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.batches = spark, BatchFolder(spark, folder)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if a batch of that name was committed before."""
        return self.batches.add(batch, signed_totals(changes))

    def totals(self) -> DataFrame:
        """Current documents and tokens of every source, language and tokenizer version that has any."""
        paths = self.batches.tables().values()
        if not paths:
            return self.spark.createDataFrame([], _TOTALS)
        sums = self.spark.read.schema(_TOTALS).parquet(*paths).groupBy(*KEYS)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter(
            "documents <> 0 or tokens <> 0"
        )
