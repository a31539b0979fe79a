"""Models trained on the rollups: next-day maximum temperature forecasts and climate clustering."""

import logging
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    shiftright,
    size,
    sort_array,
    sqrt,
    unix_date,
)

from tallyvane.operators.keyed import all_not_null
from tallyvane.plans.weather.rollups import (
    CITY_MEASURES,
    city_rollup,
    daily_rollup,
    local_date,
)
from tallyvane.scratch import materialize
from tallyvane.session import run_concurrently
from tallyvane.sources.tables import read_table

log = logging.getLogger(__name__)

FORECAST_FROM = date(2025, 4, 8)

# Floating-point summation order is nondeterministic, so fitted weights vary slightly between runs.
# Rounding them makes the predictions reproducible.
_WEIGHT_DECIMALS = 6


def forecast_examples(readings: DataFrame) -> DataFrame:
    """Build lag features (``signals``) for each city and day that has data for the previous day.

    Features use earlier days only: the median high of the last 3 and 14 days (robust to sensor
    spikes) and the previous day's low, each expressed as a difference from the previous day's high.
    """
    daily_df = (
        readings.filter(col("temp").isNotNull())
        .groupBy("city", local_date().alias("date"))
        .agg(F.max("temp").alias("actual_max"), F.min("temp").alias("low"))
    )
    city_window = Window.partitionBy("city").orderBy(unix_date("date"))

    def collect_recent_highs(lookback_days: int) -> Column:
        return sort_array(
            collect_list("actual_max").over(
                city_window.rangeBetween(-lookback_days, -1)
            )
        )

    previous_day_window = city_window.rangeBetween(-1, -1)
    lagged_df = daily_df.withColumns(
        {
            "previous_max": F.max("actual_max").over(previous_day_window),
            "previous_low": F.max("low").over(previous_day_window),
            "last_3": collect_recent_highs(3),
            "last_14": collect_recent_highs(14),
        }
    ).filter(col("previous_max").isNotNull())
    reference_temps = [
        _median(col("last_3")),
        _median(col("last_14")),
        col("previous_low"),
    ]
    features = array(*(temp - col("previous_max") for temp in reference_temps))
    return lagged_df.select(
        "city", "date", "previous_max", "actual_max", features.alias("signals")
    )


def forecast_highs(readings: DataFrame, forecast_from: date) -> DataFrame:
    """Train on day-to-day changes before ``forecast_from`` and predict highs from that date on.

    The model is a ridge regression solved in one pass. If the training set is empty or its label
    is constant, the prediction falls back to the previous day's high.
    """
    examples = materialize(forecast_examples(readings), "forecast-examples")
    train_df = examples.filter(col("date") < forecast_from).select(
        array_to_vector(col("signals")).alias("features"),
        (col("actual_max") - col("previous_max")).alias("label"),
    )
    prediction = col("previous_max")
    if train_df.agg(F.min("label") < F.max("label")).first()[0]:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        prediction += round(model.intercept, _WEIGHT_DECIMALS)
        for index, weight in enumerate(model.coefficients):
            prediction += col("signals")[index] * round(float(weight), _WEIGHT_DECIMALS)
    test_df = examples.filter(col("date") >= forecast_from)
    return test_df.withColumn("predicted_max", prediction).drop("signals")


def forecast_errors(forecasts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the RMSE of the model and of a persistence baseline (the previous day's high)."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_max")) ** 2))

    return forecasts.groupBy(*group_cols).agg(
        count("*").alias("forecasts"),
        rmse("predicted_max").alias("model_rmse"),
        rmse("previous_max").alias("repeat_rmse"),
    )


def next_day_temperature_forecast(
    spark: SparkSession, data_dir: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Predict each city's high for the held-out days and log the forecast error."""
    forecasts = forecast_highs(
        read_table(spark, data_dir, "weather_readings"), forecast_from
    )
    log.info("Held-out forecast error: %s", forecast_errors(forecasts).first().asDict())
    return forecasts


def forecast_error_by_day(
    spark: SparkSession, data_dir: str, forecast_from: date = FORECAST_FROM
) -> DataFrame:
    """Compute the forecast error per held-out day, to show when the model needs retraining."""
    forecasts = forecast_highs(
        read_table(spark, data_dir, "weather_readings"), forecast_from
    )
    return forecast_errors(forecasts, "date").orderBy("date")


def cluster_cities(
    cities: DataFrame, num_clusters: int, num_restarts: int = 3
) -> DataFrame:
    """Add a k-means ``cluster`` over the standardised city measures, using the lowest-cost restart.

    K-means needs at least two distinct points; with fewer, every city is assigned to cluster 0.
    """
    measures = array(*CITY_MEASURES)
    if not cities.agg(F.min(measures) < F.max(measures)).first()[0]:
        return cities.withColumn("cluster", lit(0))
    assembled_df = cities.withColumn("measures", array_to_vector(measures))
    scaler = StandardScaler(
        inputCol="measures", outputCol="features", withMean=True
    ).fit(assembled_df)
    scaled_df = scaler.transform(assembled_df)
    kmeans = KMeans(k=num_clusters, maxIter=100, tol=1e-3, predictionCol="cluster")
    fit_tasks = [
        partial(kmeans.fit, scaled_df, {kmeans.seed: seed})
        for seed in range(num_restarts)
    ]
    models = run_concurrently(cities.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*cities.columns, "cluster")


def city_climate_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster cities into climate types by their mean daily high, low and humidity."""
    cities = city_rollup(daily_rollup(read_table(spark, data_dir, "weather_readings")))
    non_null_df = cities.filter(all_not_null(CITY_MEASURES)).select(
        "city", *CITY_MEASURES
    )
    return cluster_cities(materialize(non_null_df, "city-climates"), num_clusters)


def _median(sorted_values: Column) -> Column:
    last_index = size(sorted_values) - 1
    return (
        sorted_values[shiftright(last_index, 1)]
        + sorted_values[shiftright(last_index + 1, 1)]
    ) / 2
