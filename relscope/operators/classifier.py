"""A model that grades a product for a query from their texts.

Every judged pair becomes a set of facts: the locale, the length of the
query, how much of the query each of the listing's texts contains and how
much of the title the query covers.  A multinomial logistic regression
learns the grades from them on the executors.  Single words are no facts:
most queries to be graded are new, and a model that knows the old ones by
heart grades them worse than one that always answers with the commonest
label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relscope.functions.labels import LABELS
from relscope.functions.text import terms
from relscope.sources.workspace import materialize

LISTING = ["product_id", "product_locale"]
TEXTS = ["product_title", "product_description", "product_bullet_point", "product_brand", "product_color"]

#: Facts are hashed to this many features.
FEATURES = 1 << 12

#: Weight of the penalty that keeps rare facts from being learned by heart.
PENALTY = 0.01


def _coverage(part: str, whole: str) -> Column:
    """Quarters of the words of one text that another contains, as a fact."""
    quarters = F.round(F.size(F.array_intersect(part, whole)) * 4 / F.greatest(F.size(part), F.lit(1)))
    return F.concat(F.lit(f"{part} in {whole} "), quarters.cast("int").cast("string"))


def labeled_pairs(judgments: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(example_id, split, esci_label, facts)`` for every example with a known label.

    Null texts and those of unlisted products count as empty; copies of
    examples and of listings count once.
    """
    examples = judgments.where(F.col("esci_label").isin(*LABELS)).dropDuplicates(["example_id"])
    listings = catalog.select(*LISTING, *TEXTS).dropDuplicates(LISTING)
    words = {name: F.array_distinct(F.coalesce(terms(name), F.array())) for name in ("query", *TEXTS)}
    pairs = examples.join(listings, LISTING, "left").select(
        "example_id", "split", "esci_label", "product_locale", *[value.alias(name) for name, value in words.items()]
    )

    length = F.least(F.size("query"), F.lit(10)).cast("string")
    facts = F.array(
        F.concat(F.lit("locale "), F.col("product_locale")),
        F.concat(F.lit("query words "), length),
        *[_coverage("query", text) for text in TEXTS],
        _coverage("product_title", "query"),
    )
    return pairs.select("example_id", "split", "esci_label", facts.alias("facts"))


def weighted_facts(pairs: DataFrame) -> DataFrame:
    """``(facts, esci_label, weight)``: pairs with the same facts and label as one row, with their number."""
    return pairs.groupBy("facts", "esci_label").agg(F.count("*").cast("double").alias("weight"))


def train_relevance_model(pairs: DataFrame) -> PipelineModel:
    """Learn the grades of ``pairs``, which must not be empty.

    The regression passes over the different facts, not over every pair.
    """
    grade = F.array_position(F.array(*map(F.lit, LABELS)), F.col("esci_label")) - 1
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="facts", outputCol="features")
    regression = LogisticRegression(labelCol="grade", weightCol="weight", family="multinomial", regParam=PENALTY, maxIter=30)
    return Pipeline(stages=[hashing, regression]).fit(weighted_facts(pairs).withColumn("grade", grade.cast("double")))


def predict_labels(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """``(example_id, esci_label, predicted_label)`` for every pair."""
    label = F.element_at(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int") + 1)
    return model.transform(pairs).select("example_id", "esci_label", label.alias("predicted_label"))


def relevance_classifier(judgments: DataFrame, catalog: DataFrame, model_path: str) -> DataFrame:
    """Learn from the whole train split, save the model and grade the test split.

    The model is written to ``model_path``, which must not exist yet, for
    ``PipelineModel.load``.  Without labeled train examples there is no
    model and the result has no rows.
    """
    pairs = materialize(labeled_pairs(judgments, catalog), "labeled-pairs")
    train, test = pairs.where("split = 'train'"), pairs.where("split = 'test'")
    if train.isEmpty():
        return test.select("example_id", "esci_label", F.lit("").alias("predicted_label")).limit(0)
    model = train_relevance_model(train)
    model.write().save(model_path)
    return predict_labels(model, test)
