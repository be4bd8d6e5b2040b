"""Ride duration regression model for detecting anomalous durations."""

from collections.abc import Callable

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    date_sub,
    exp,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    ln,
    percentile,
    radians,
    rint,
    when,
)

from wharfline.functions.dates import SECONDS_PER_DAY
from wharfline.functions.text import ascii_lower, strip
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.rides.records import (
    COORDINATES,
    with_date_and_duration,
    with_typed_times,
)
from wharfline.sources.tables import read_table
from wharfline.storage import materialize_with_metrics

KM_PER_DEGREE = 111.2
# Shorter distances indicate a round trip and longer ones bad coordinates; neither reflects the
# distance ridden.
MIN_KM, MAX_KM = 0.06, 100.0
# Default prediction when the training set is empty.
FALLBACK_SECONDS = 900.0
# Log-scale bin widths: about 10 percent for distance and 2 percent for duration.
LOG_KM_STEP, LOG_SECONDS_STEP = 0.1, 0.02

RIDE_ATTRIBUTES = ["rideable_type", "member_casual", "course", "log_km"]
FEATURES = ["course", "bike", "rider", "log_km", "log_km_squared"]


def with_distance(rides: DataFrame) -> DataFrame:
    """Add the ``course`` category and, for direct rides, the binned log distance ``log_km``."""
    delta_lat = col("end_lat") - col("start_lat")
    scaled_delta_lng = (col("end_lng") - col("start_lng")) * cos(radians("start_lat"))
    km = col("km")
    log_km = when(km.between(MIN_KM, MAX_KM), _rounded_log(km, LOG_KM_STEP)).otherwise(
        0.0
    )
    course = when(km < MIN_KM, "loop").when(km <= MAX_KM, "direct").otherwise("unknown")
    rides_with_km = rides.withColumn(
        "km", KM_PER_DEGREE * hypot(delta_lat, scaled_delta_lng)
    )
    return rides_with_km.withColumns({"course": course, "log_km": log_km})


def fit_duration_model(train_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the model and return a function that adds ``predicted_seconds`` to rides.

    Both training and scoring need the columns from `with_distance`. A single pass aggregates the
    rides into a duration histogram per combination of `RIDE_ATTRIBUTES`. A ridge regression
    weighted by ride count is then fitted to the medians, which are robust to outliers.
    """
    log_seconds = _rounded_log(col("duration_seconds"), LOG_SECONDS_STEP).alias(
        "log_seconds"
    )
    histograms = _with_features(train_df.groupBy(*RIDE_ATTRIBUTES, log_seconds).count())
    medians = histograms.groupBy(FEATURES).agg(
        percentile("log_seconds", 0.5, col("count")).alias("label"),
        F.sum("count").alias("rides"),
    )
    medians, metrics = materialize_with_metrics(medians, cells=count("*"))
    if not metrics["cells"]:
        return lambda rides: rides.withColumn(
            "predicted_seconds", lit(FALLBACK_SECONDS)
        )

    # Feature hashing needs no vocabulary, so null and unseen categories still get a prediction.
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=256)
    regression = LinearRegression(weightCol="rides", regParam=1e-3, solver="normal")
    model = regression.fit(hasher.transform(medians))
    seconds = least(greatest(exp("prediction"), lit(1.0)), lit(float(SECONDS_PER_DAY)))

    def predict(rides: DataFrame) -> DataFrame:
        predictions = model.transform(hasher.transform(_with_features(rides)))
        return predictions.select(*rides.columns, seconds.alias("predicted_seconds"))

    return predict


def ride_duration_model(
    spark: SparkSession, data_dir: str, held_out_days: int = 28
) -> DataFrame:
    """Train on earlier rides and predict ride durations for the last `held_out_days` days.

    Only rides with all four coordinates and a duration of one second to one day are included.
    """
    raw = read_table(spark, data_dir, "rides")
    for col_name in COORDINATES:
        raw = raw.filter(isnotnull(col_name))
    split_date = date_sub(F.max("started_date"), held_out_days - 1).cast("string")
    # Well-formed timestamp strings sort chronologically, so this predicate can be pushed down.
    is_holdout = col("started_at") >= lit(
        _prepare_valid_rides(raw).agg(split_date).first()[0]
    )
    predict = fit_duration_model(_prepare_valid_rides(raw.filter(~is_holdout)))
    return predict(_prepare_valid_rides(raw.filter(is_holdout))).select(
        "ride_id", "started_at", "duration_seconds", "predicted_seconds"
    )


def _prepare_valid_rides(raw: DataFrame) -> DataFrame:
    rides = with_date_and_duration(with_typed_times(raw))
    return with_distance(
        filter_without_pushdown(
            rides, col("duration_seconds").between(1, SECONDS_PER_DAY)
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "bike": ascii_lower(strip("rideable_type")),
            "rider": ascii_lower(strip("member_casual")),
            "log_km_squared": col("log_km") ** 2,
        }
    )


def _rounded_log(value: Column, step: float) -> Column:
    return rint(ln(value) / step) * step
