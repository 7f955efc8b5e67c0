"""License notices in texts, found by votes for diagonals.

Every pair of consecutive words of every document is joined by its hash to
the places where license templates have that pair.  A match votes for its
diagonal, the document place less the template place: an unbroken notice
puts all its votes on one diagonal, and an inserted or missing word moves
the rest of them to a neighbouring one.  Neighbouring diagonals are merged,
and a span counts if enough of the template's pairs are there.  What meets
in a shuffle is votes, already summed where they arise, not texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relscope.llm.words import ALNUM, split_words

#: Phrases whose every exact occurrence is reported, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Public wording of common license notices, and the licenses' labels.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Share of a notice's word pairs that must be present.
LEAST_COVERAGE = 0.75

#: Diagonals this close belong to one span; it allows for as many inserted or missing words.
DIAGONAL_GAP = 2

_TEMPLATE = "template int, label string, exact boolean, pairs int, place int, hash long"


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """One row for each word pair of each template, with the pair's place in it.

    Templates have 2 to 64 words, so that the pairs found fit in the bits of
    one number.
    """
    rows = []
    templates = [(label, text, True) for text, label in phrases.items()] + [(*notice, False) for notice in notices]
    for number, (label, text, exact) in enumerate(templates):
        (words,) = split_words(pa.array([text]), ALNUM)
        hashes, places = words.grams(2)
        if not 1 <= len(hashes) <= 63:
            raise ValueError(f"a template needs 2 to 64 words: {text!r}")
        rows += [
            (number, label, exact, len(hashes), int(place), int(value))
            for place, value in zip(places, hashes.view(np.int64), strict=True)
        ]
    return spark.createDataFrame(rows, _TEMPLATE)


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, place, hash) for all word pairs, and one with a null hash and the number of words."""
    for batch in batches:
        for words in split_words(batch.column(1), ALNUM):
            ids = batch.column(0)[words.rows]
            hashes, starts = words.grams(2)
            doc = np.concatenate([words.doc[starts], np.arange(len(ids))])
            place = np.concatenate([starts - words.first[words.doc[starts]], words.count])
            missing = np.arange(len(doc)) >= len(starts)
            values = np.concatenate([hashes.view(np.int64), np.zeros(len(ids), np.int64)])
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc)), pa.array(place), pa.array(values, mask=missing)], names=["doc_id", "place", "hash"]
            )


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """One row per document with its license phrases, notices and labels.

    Words are ASCII letters and digits and all characters beyond ASCII, with
    A to Z lower-cased.  A null or empty text has no words and no labels.
    ``doc_id`` identifies a document: rows that repeat it with the same text
    give one row with that text's figures.  Columns other than ``doc_id``
    and ``text`` are not read.

    Columns: doc_id, n_words, n_base (places of exact phrases), first_word
    and last_word (their first and last start; null if none), base_labels,
    labels (both distinct, sorted and joined by commas), score (best share of
    a template found, 1 for an exact phrase), spans (label, start, end and
    coverage of each).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs = docs.select("doc_id", "text").mapInArrow(_word_pairs, f"doc_id {kind}, place long, hash long")
    # The templates are a constant of this module, a few hundred rows.
    templates = F.broadcast(template_pairs(docs.sparkSession, phrases, notices).withColumnRenamed("place", "at"))
    votes = (
        pairs.join(templates, "hash", "left")
        .filter("template is not null or hash is null")
        .withColumn("diagonal", F.when(F.col("template").isNotNull(), F.col("place") - F.col("at")))
        .groupBy("doc_id", "template", "label", "exact", "pairs", "diagonal")
        .agg(
            F.bit_or(F.expr("shiftleft(1L, at)")).alias("found"),
            F.max(F.when(F.col("template").isNull(), F.col("place"))).alias("n_words"),
            F.min("place").alias("start"),
            (F.max("place") + 2).alias("end"),
        )
    )
    # A lone common pair of words says nothing about a longer notice.
    votes = votes.filter("template is null or exact or bit_count(found) > 1")
    # Exact phrases stand on one diagonal; notices may step to neighbouring ones.
    ordered = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(ordered)
    new_span = F.when(F.col("exact") | (step > DIAGONAL_GAP) | step.isNull(), 1).otherwise(0)
    spans = (
        votes.withColumn("new_span", new_span)
        .withColumn("span", F.sum("new_span").over(ordered))
        .groupBy("doc_id", "template", "label", "exact", "pairs", "span")
        .agg(
            F.bit_or("found").alias("found"),
            F.max("n_words").alias("n_words"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        .withColumn("coverage", F.bit_count("found") / F.col("pairs"))
        .filter(F.col("template").isNull() | (F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVERAGE)))
    )
    exact = F.col("exact")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"),
        _joined(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        _joined(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
        F.array_sort(
            F.collect_list(F.when(F.col("template").isNotNull(), F.struct("start", "end", "label", "coverage")))
        ).alias("spans"),
    )


def _joined(labels: F.Column) -> F.Column:
    return F.array_join(F.array_sort(labels), ",")
