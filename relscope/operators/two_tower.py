"""A retrieval model with two towers: one turns searches into vectors, one products.

A tower's vector is the mean of what it has learned for the features of a
text: its hashed words and the locale.  The closer the vectors of a search
and a product, the better they should match.  Training goes in rounds: each
partition of the judged pairs starts from the same weights and moves them
so that exact matches score higher than products sampled from other pairs;
the partitions' changes are then averaged.  The weights have a fixed size,
whatever the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relscope.functions.text import terms
from relscope.sources.workspace import materialize

LISTING = ["product_id", "product_locale"]

#: Listings against which held-out matches are ranked, chosen by a hash of their id.
RANKED_LISTINGS = 3000


@dataclass(frozen=True)
class Settings:
    """``negatives`` are sampled for each match; ``features`` is the number of hashed words that have weights of their own."""

    dimension: int = 32
    features: int = 1 << 14
    negatives: int = 5
    batch: int = 256
    rounds: int = 8
    rate: float = 0.2


@dataclass
class Towers:
    """Weights of the two towers, each with a row for every feature."""

    query: np.ndarray
    product: np.ndarray

    @classmethod
    def untrained(cls, settings: Settings) -> Towers:
        rng = np.random.default_rng(0)
        shape = settings.features, settings.dimension
        return cls(*(rng.normal(0, settings.dimension**-0.5, shape).astype(np.float32) for _ in range(2)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a table of tower, feature and vector."""
        rows = [(tower, i, row.tolist()) for tower in ("query", "product") for i, row in enumerate(getattr(self, tower))]
        spark.createDataFrame(rows, "tower string, feature int, vector array<float>").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Towers:
        rows = spark.read.parquet(path).orderBy("feature").collect()
        return cls(*(np.array([row["vector"] for row in rows if row["tower"] == tower], np.float32) for tower in ("query", "product")))


def _features(texts: list[str], settings: Settings) -> Column:
    """Numbers of the features of some texts and the locale; never empty."""
    words = [F.coalesce(terms(text), F.array()) for text in texts]
    words = F.array_distinct(F.concat(*words, F.array(F.concat(F.lit("locale "), "product_locale"))))
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(settings.features)).cast("int"))


def matched_pairs(judgments: DataFrame, catalog: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Exact matches whose product is listed, with the features of both sides.

    Copies of an example or a listing count once.  Columns: example_id,
    query_id, product_id, product_locale, split, query_features,
    product_features.
    """
    exact = judgments.where("esci_label = 'E' and query is not null").dropDuplicates(["example_id"])
    sides = exact.select("example_id", "query_id", *LISTING, "split", _features(["query"], settings).alias("query_features"))
    return sides.join(listing_features(catalog, settings), LISTING).select(
        "example_id", "query_id", *LISTING, "split", "query_features", "product_features"
    )


def listing_features(catalog: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``(product_id, product_locale, product_features)`` of every listing."""
    listings = catalog.dropDuplicates(LISTING)
    return listings.select(*LISTING, _features(["product_title", "product_brand"], settings).alias("product_features"))


def _vectors(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean weights of each row's features, and the number of its features."""
    sizes = np.diff(np.append(first, len(features)))
    return np.add.reduceat(weights[features], first) / sizes[:, None], sizes


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, one after the other, and where each list begins."""
    offsets = column.offsets.to_numpy()
    return column.flatten().to_numpy(), offsets[:-1] - offsets[0]


def _sums(features: np.ndarray, pull: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different features, and for each the sum of ``pull`` over the rows that have it, added in their order."""
    rows = np.repeat(np.arange(len(size)), size)[np.argsort(features, kind="stable")]
    touched, first, count = np.unique(np.sort(features), return_index=True, return_counts=True)
    common = np.argsort(-count, kind="stable")
    touched, first, count = touched[common], first[common], count[common]
    sums = np.zeros((len(touched), pull.shape[1]), np.float32)
    # The first rows of all features are added at once, then the second rows of those that have two, and so on.
    left = len(touched) - np.cumsum(np.bincount(count))
    for turn, n in enumerate(left[:-1].tolist()):
        sums[:n] += pull[rows[first[:n] + turn]]
    return touched, sums


def _step(towers: Towers, seen: Towers, sides: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, settings: Settings) -> None:
    """Move the weights towards telling a batch's matches from sampled products."""
    (query, query_size), (product, product_size) = (
        _vectors(weights, *side) for weights, side in zip((towers.query, towers.product), sides, strict=True)
    )
    query_pull, product_pull = np.zeros_like(query), np.zeros_like(product)
    for shift in range(min(settings.negatives, len(queries) - 1) + 1):
        other = np.roll(np.arange(len(queries)), shift)
        chance = 1 / (1 + np.exp(-(query * product[other]).sum(axis=1)))
        # Another pair of the same search is no counterexample.
        pull = 1 - chance if shift == 0 else -chance * (queries[other] != queries)
        query_pull += pull[:, None] * product[other]
        product_pull[other] += pull[:, None] * query
    for weights, squares, (features, _), pull, size in (
        (towers.query, seen.query, sides[0], query_pull, query_size),
        (towers.product, seen.product, sides[1], product_pull, product_size),
    ):
        touched, change = _sums(features, pull / size[:, None], size)
        squares[touched] += change**2
        weights[touched] += settings.rate * change / np.sqrt(squares[touched])


def train(pairs: DataFrame, settings: Settings = Settings()) -> Towers:
    """Learn from the matches of ``matched_pairs``; without any, the towers stay untrained."""
    towers = Towers.untrained(settings)
    pairs = materialize(pairs.select("query_id", "query_features", "product_features"), "matched-pairs")
    changes = [F.avg(F.col("change")[i]).alias(f"c{i}") for i in range(settings.dimension)]
    for turn in range(settings.rounds):

        def learn(batches: Iterator[pa.RecordBatch], start: Towers = towers) -> Iterator[pa.RecordBatch]:
            own = Towers(start.query.copy(), start.product.copy())
            seen = Towers(np.full_like(start.query, 1e-3), np.full_like(start.product, 1e-3))
            for batch in batches:
                for at in range(0, len(batch), settings.batch):
                    part = batch.slice(at, settings.batch)
                    _step(own, seen, [_flat(part.column(1)), _flat(part.column(2))], part.column(0).to_numpy(), settings)
            for tower in ("query", "product"):
                change = getattr(own, tower) - getattr(start, tower)
                moved = np.flatnonzero(change.any(axis=1))
                bounds = np.arange(0, (len(moved) + 1) * settings.dimension, settings.dimension, dtype=np.int32)
                rows = pa.ListArray.from_arrays(pa.array(bounds), pa.array(change[moved].ravel()))
                yield pa.RecordBatch.from_arrays([pa.array([tower] * len(moved), pa.string()), pa.array(moved), rows], names=["tower", "feature", "change"])

        # A new order in every round, so that other products are sampled.
        shuffled = pairs.repartition(F.xxhash64("query_features", "product_features", F.lit(turn)))
        learned = shuffled.mapInArrow(learn, "tower string, feature long, change array<float>").groupBy("tower", "feature").agg(*changes)
        towers = Towers(towers.query.copy(), towers.product.copy())
        for row in learned.toLocalIterator():
            getattr(towers, row["tower"])[row["feature"]] += np.array(row[2:], np.float32)
    return towers


def rank_matches(pairs: DataFrame, listings: DataFrame, popular: DataFrame, towers: Towers) -> DataFrame:
    """Rank each match's product among sampled listings of its locale, by the towers and by popularity.

    ``listings`` is what ``listing_features`` returns, ``popular`` has the
    columns of LISTING and n.  Ranks begin at 1; of equals, half count as
    better.  Columns: example_id, query_id, product_id, product_locale,
    position, popular_position, n_listings.
    """
    counted = listings.join(popular, LISTING, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    sample = counted.orderBy(F.xxhash64(*LISTING), *LISTING).limit(RANKED_LISTINGS).collect()
    vectors = np.array([towers.product[row["product_features"]].mean(axis=0) for row in sample]).reshape(len(sample), towers.product.shape[1])
    locales = np.array([row["product_locale"] for row in sample], dtype=object)
    counts = np.array([row["n"] for row in sample])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, _ = _vectors(towers.query, *_flat(batch["query_features"]))
            product, _ = _vectors(towers.product, *_flat(batch["product_features"]))
            scores, own = query @ vectors.T, (query * product).sum(axis=1)
            places = np.zeros((3, len(batch)), np.int64)
            held = np.array(batch["product_locale"].to_pylist(), dtype=object)
            for locale in set(held):
                rows, same = np.flatnonzero(held == locale), locales == locale
                places[0, rows] = _places(scores[np.ix_(rows, same)], own[rows])
                places[1, rows] = _places(counts[same][None, :], batch["n"].to_numpy()[rows])
                places[2, rows] = same.sum()
            columns = [pa.array(column) for column in places]
            if len(batch):
                names = ["example_id", "query_id", *LISTING]
                yield pa.RecordBatch.from_arrays([*(batch[name] for name in names), *columns], names=[*names, "position", "popular_position", "n_listings"])

    ids = "example_id long, query_id long, product_id string, product_locale string"
    known = pairs.join(popular, LISTING, "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return known.mapInArrow(rank, f"{ids}, position long, popular_position long, n_listings long")


def _places(others: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Each row's place among its ``others``, which may be one row for all."""
    return 1 + (others > own[:, None]).sum(axis=1) + (others == own[:, None]).sum(axis=1) // 2


def two_tower_recommender(judgments: DataFrame, catalog: DataFrame, model_path: str, settings: Settings = Settings()) -> DataFrame:
    """Learn from the train split, save the towers to ``model_path``, and rank the matches of the test split.

    ``model_path`` must not exist yet; ``Towers.load`` reads it.  The result
    is that of ``rank_matches``, with popularity counted in the train split.
    """
    pairs = materialize(matched_pairs(judgments, catalog, settings), "judged-matches")
    train_pairs = pairs.where("split = 'train'")
    towers = train(train_pairs, settings)
    towers.save(judgments.sparkSession, model_path)
    popular = train_pairs.groupBy(*LISTING).agg(F.count("*").alias("n"))
    return rank_matches(pairs.where("split = 'test'"), listing_features(catalog, settings), popular, towers)
