"""Predict the cancellation probability of order lines with logistic regression."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.reports import facts
from tierhouse.session import materialize, create_scratch_folder
from tierhouse.sources.archive import Source, open_archive

NUM_HASHED_FEATURES = 2**14
# The price feature is log(price / TYPICAL_PRICE), binned in steps of PRICE_STEP.
TYPICAL_PRICE = 100
PRICE_STEP = 0.25
MIN_PROBABILITY = 1e-6


def cancellation_model(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on lines ordered before `cutoff`, then score lines ordered on or after it with the saved model."""
    archive = open_archive(spark, source)
    flag = F.col("flg_cancelado")
    label = F.when(flag.isin(*facts.CANCELLED_FLAGS), True).when(
        flag.isin(*facts.NOT_CANCELLED_FLAGS), False
    )
    lines = facts.with_order_date(
        archive.current("pedido_item"), archive, "sgl_uf_entrega"
    )
    lines = facts.with_product(lines, archive, "categoria").withColumn(
        "cancelled", label
    )

    model_path = f"{create_scratch_folder(spark, 'models')}/cancellation"
    train(lines.filter(F.col("data") < cutoff)).save(model_path)
    scored = score(
        PipelineModel.load(model_path), lines.filter(F.col("data") >= cutoff)
    )
    return scored.select("id_pedido", "id_produto", "cancelled", "p_cancel")


def train(lines: DataFrame) -> PipelineModel:
    """Fit a model on the order lines with a non-null `cancelled` label.

    All features have low cardinality, so a single aggregation reduces the input to a small weighted
    training set. The optimiser iterates over that instead of the full input.
    """
    features = [column.alias(name) for name, column in _feature_columns().items()]
    weighted_examples = (
        lines.filter("cancelled IS NOT NULL")
        .groupBy(*features, F.col("cancelled").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # Add one featureless pseudo-observation per class so the model can be fitted on empty or single-class data.
    classes = lines.sparkSession.range(2, numPartitions=1)
    prior = classes.selectExpr("id AS label", "1 AS weight", "0 AS price_band")
    training_data = materialize(
        weighted_examples.unionByName(prior, allowMissingColumns=True)
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / training_data.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    hasher = FeatureHasher(
        inputCols=list(_feature_columns()),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def score(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Add the cancellation probability `p_cancel`, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return model.transform(lines.withColumns(_feature_columns())).select(
        *lines.columns, clipped.alias("p_cancel")
    )


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name. The feature hasher ignores null values."""
    price = F.col("vlr_unitario")
    quantity = F.col("qtd_produto")
    has_price = ((price > 0) & (price < math.inf)).eqNullSafe(True)
    price_band = F.rint(F.ln(price / TYPICAL_PRICE) / PRICE_STEP) * PRICE_STEP
    return {
        "category": F.lower(F.trim("categoria")),
        "state": F.upper(F.trim("sgl_uf_entrega")),
        "quantity": F.when(quantity > 4, "many").otherwise(quantity.cast("string")),
        "has_price": has_price,
        "price_band": F.when(has_price, price_band).otherwise(0.0),
    }
