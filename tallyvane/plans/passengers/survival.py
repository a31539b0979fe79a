"""Logistic regression model of passenger survival that also scores rows with missing values."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log2,
    lower,
    posexplode,
    rint,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tallyvane.operators.skew import summary_join
from tallyvane.scratch import materialize
from tallyvane.sources.tables import read_table

log = logging.getLogger(__name__)

# Fraction of labelled passengers held out from training for evaluation.
HELD_OUT_FRACTION = 0.2

# Features are hashed into this many dimensions, so the model size does not depend on the data.
_NUM_WEIGHTS = 1024


def score_survival(passengers: DataFrame) -> DataFrame:
    """Return one row per passenger with the survival ``probability`` and a ``held_out`` flag.

    The train/test split hashes the passenger ID, so it is deterministic across runs and clusters.
    Passengers with identical features are pre-aggregated, so training iterates over a small set of
    weighted rows regardless of the input size.
    """
    has_label = coalesce(col("survived").isin(0, 1), lit(False))
    split_hash = xxhash64("passenger_id") / 2.0**64 + 0.5
    deduped = passengers.select(
        "passenger_id", "survived", _categorical_features().alias("traits")
    ).distinct()
    features = materialize(deduped, "passengers").withColumn(
        "held_out", has_label & (split_hash < HELD_OUT_FRACTION)
    )
    train_label = when(~col("held_out"), col("survived"))
    label_counts = features.groupBy("traits").agg(
        count_if(train_label == 0).alias("died"),
        count_if(train_label == 1).alias("lived"),
    )
    probabilities = _fit_survival_probabilities(materialize(label_counts, "outcomes"))
    predictions = summary_join(features, probabilities, ["traits"])
    return predictions.select("passenger_id", "survived", "probability", "held_out")


def evaluate_held_out(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, Brier score and a constant baseline's Brier score on the held-out set."""
    error = col("probability") - col("survived")
    return predictions.filter("held_out").agg(
        count("*").alias("passengers"),
        avg((F.abs(error) < 0.5).cast("double")).alias("accuracy"),
        avg(error * error).alias("brier_score"),
        var_pop("survived").alias("constant_brier_score"),
    )


def passenger_survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each passenger's survival probability and log the held-out evaluation metrics."""
    predictions = score_survival(read_table(spark, data_dir, "passengers"))
    log.info("Held-out quality: %s", evaluate_held_out(predictions).first().asDict())
    return predictions.drop("held_out")


def passenger_survival_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival model's held-out evaluation metrics as a single row."""
    return evaluate_held_out(score_survival(read_table(spark, data_dir, "passengers")))


def _categorical_features() -> Column:
    """Build a struct of categorical features, binning the continuous columns."""
    return struct(
        lower("sex").alias("sex"),
        "pclass",
        rint(col("age") / 8).alias("age_band"),
        (col("sibsp").cast("long") + col("parch")).alias("relatives"),
        rint(log2("fare")).alias("fare_band"),
        "embarked",
    )


def _fit_survival_probabilities(label_counts: DataFrame) -> DataFrame:
    """Fit on the ``died`` and ``lived`` counts and predict a ``probability`` per ``traits``."""
    num_died, num_survived = label_counts.agg(F.sum("died"), F.sum("lived")).first()
    if not (num_died and num_survived):
        fallback_probability = 1.0 if num_survived else 0.0 if num_died else 0.5
        return label_counts.select(
            "traits", lit(fallback_probability).alias("probability")
        )

    # Use one term per feature, plus a sex-by-class interaction. Casting each term's struct to a
    # string makes null a separate category.
    term_fields = [(name,) for name in label_counts.select("traits.*").columns] + [
        ("sex", "pclass")
    ]
    terms = {
        "_".join(fields): struct(*(f"traits.{name}" for name in fields)).cast("string")
        for fields in term_fields
    }
    hasher = FeatureHasher(
        inputCols=list(terms), outputCol="features", numFeatures=_NUM_WEIGHTS
    )
    encoded = hasher.transform(label_counts.withColumns(terms))
    weighted_labels = posexplode(array("died", "lived")).alias("label", "weight")
    training_data = encoded.select("features", weighted_labels).filter(
        col("weight") > 0
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        training_data
    )
    survival_probability = vector_to_array(col("probability"))[1]
    return model.transform(encoded).select(
        "traits", survival_probability.alias("probability")
    )
