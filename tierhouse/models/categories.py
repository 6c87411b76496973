"""Predict product categories from product names with naive Bayes.

The model is a table of counts by word and label, and names are scored by joining against it. The table is never
collected to the driver, so it scales to any vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.joins import lookup
from tierhouse.session import materialize
from tierhouse.sources.archive import Source, open_archive

# Combined weight of all words in a name, relative to the first-word feature. Names start with the product type;
# the model, colour and size that follow are far less predictive.
OTHER_WORDS_WEIGHT = 0.5
# Smoothing pseudo-counts: roughly the number of examples needed for a word to outweigh the prior.
FIRST_WORD_SMOOTHING = 0.1
OTHER_WORD_SMOOTHING = 10
# Labelled products whose ID is a multiple of this value are held out to measure accuracy.
HOLDOUT_INTERVAL = 5


def category_from_name(spark: SparkSession, source: Source) -> DataFrame:
    """Predict categories for unlabelled products and for the holdout set used in evaluation."""
    current = (
        open_archive(spark, source)
        .current("produto")
        .filter("id IS NOT NULL AND nome IS NOT NULL")
    )
    label = F.nullif(F.lower(F.trim("categoria")), F.lit(""))
    products = materialize(current.select("id", "nome", label.alias("label")))
    is_training = F.col("label").isNotNull() & (F.col("id") % HOLDOUT_INTERVAL != 0)
    return predict_labels(
        products.filter(is_training), products.filter(~is_training)
    ).drop("nome")


def predict_labels(examples: DataFrame, products: DataFrame) -> DataFrame:
    """Train on `examples` and add a `predicted` label to `products` based on `nome`.

    Names with only out-of-vocabulary words get the most frequent label. Ties resolve to the label that sorts first.
    The prediction is null if `examples` is empty.
    """
    priors = materialize(
        examples.groupBy("label").agg((F.count("*") / examples.count()).alias("prior"))
    )
    default_label = priors.select(
        F.min_by("label", F.struct(-F.col("prior"), "label"))
    ).first()[0]

    smoothing = F.when(F.col("is_first"), FIRST_WORD_SMOOTHING).otherwise(
        OTHER_WORD_SMOOTHING
    )
    counts = lookup(
        _tokenize_names(examples).groupBy("is_first", "word", "label").count(),
        priors,
        ["label"],
    )
    model = counts.withColumn(
        "evidence", F.log1p(F.col("count") / (smoothing * F.col("prior")))
    )

    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    score = F.log("prior") + F.sum(
        (F.col("weight") * F.col("evidence")).cast("decimal(15,9)")
    )
    predictions = (
        lookup(
            _tokenize_names(products.select("nome").distinct()),
            model,
            ["is_first", "word"],
            "inner",
        )
        .groupBy("nome", "label", "prior")
        .agg(score.alias("score"))
        .groupBy("nome")
        .agg(F.min_by("label", F.struct(-F.col("score"), "label")).alias("predicted"))
    )
    return lookup(products, predictions, ["nome"]).withColumn(
        "predicted", F.coalesce("predicted", F.lit(default_label))
    )


def _tokenize_names(products: DataFrame) -> DataFrame:
    """Explode each name into (`word`, `weight`) rows: one for the first word, plus one per distinct word."""
    tokenized = products.withColumn(
        "words", F.array_distinct(F.split(F.lower("nome"), " "))
    )
    tokens = tokenized.select(
        "*",
        F.posexplode(F.array_prepend("words", F.col("words")[0])).alias(
            "place", "word"
        ),
    )
    is_first = F.col("place") == 0
    weight = F.when(is_first, 1.0).otherwise(OTHER_WORDS_WEIGHT / F.size("words"))
    return tokens.select(
        *products.columns, is_first.alias("is_first"), "word", weight.alias("weight")
    )
