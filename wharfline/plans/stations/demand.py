"""Daily demand per station: week-over-week changes and a two-week forecast."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_diff,
    date_from_unix_date,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from wharfline.operators.ranking import with_dense_rank
from wharfline.operators.shaping import filter_without_pushdown
from wharfline.plans.rides.counts import with_week_over_week
from wharfline.plans.rides.records import read_rides
from wharfline.storage import checkpointed, materialize_with_metrics

# Half-life of the exponentially weighted mean that estimates a station's demand level.
HALF_LIFE_DAYS = 14
# Lookback window for estimating day-of-week seasonality.
PATTERN_WEEKS = 8


def daily_station_counts(rides: DataFrame) -> DataFrame:
    """Count rides per non-null ``start_station_id`` and ``started_date``."""
    rides_with_station = rides.filter(isnotnull("start_station_id"))
    counts = rides_with_station.groupBy("start_station_id", "started_date").count()
    return filter_without_pushdown(counts, isnotnull("started_date"))


def station_rides_vs_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each station's daily rides, and rank stations per day.

    Days on which a station had no rides are omitted. Tied stations share a ``day_rank``.
    """
    counts = checkpointed(daily_station_counts(read_rides(spark, data_dir)))
    comparison = with_week_over_week(counts, "start_station_id")
    return with_dense_rank(comparison, ["started_date"], "ride_count", "day_rank")


def station_demand_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 14
) -> DataFrame:
    """Forecast each station's rides for the last `horizon` days from the preceding history.

    The ``forecast`` is the station's exponentially weighted daily mean times a network-wide
    day-of-week factor. The output also includes the actual ``rides`` and a seasonal ``naive``
    baseline, which repeats the last week before the forecast.
    """
    daily, metrics = materialize_with_metrics(
        daily_station_counts(read_rides(spark, data_dir)),
        last=unix_date(F.max("started_date")),
        length=date_diff(F.max("started_date"), F.min("started_date")) + 1,
    )
    forecast_start = date_from_unix_date(lit((metrics["last"] or 0) - horizon + 1))
    history_days = max((metrics["length"] or 0) - horizon, 1)
    # Day 0 is the first forecast date; historical dates have negative offsets.
    daily = daily.withColumn("day", date_diff("started_date", forecast_start))
    day, count = col("day"), col("count")

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    weight = F.pow(decay, -1 - day) * ((1 - decay) / (1 - decay**history_days))
    stations = daily.groupBy("start_station_id").agg(
        F.sum(when(day < 0, count * weight)).alias("level"),
        array(*(F.sum(when(day == d, count)) for d in range(-7, horizon))).alias(
            "counts"
        ),
    )
    stations_with_history = stations.filter(isnotnull("level"))
    return stations_with_history.withColumn(
        "day", explode(sequence(lit(0), lit(horizon - 1)))
    ).select(
        "start_station_id",
        date_add(forecast_start, day).alias("date"),
        zeroifnull(get("counts", day + 7)).alias("rides"),
        zeroifnull(get("counts", day % 7)).alias("naive"),
        (col("level") * get(_weekday_factors(daily, history_days), day % 7)).alias(
            "forecast"
        ),
    )


def _weekday_factors(daily: DataFrame, history_days: int) -> Column:
    """Return seven multiplicative seasonal factors, indexed by ``day`` modulo 7.

    The shorter the history, the more the factors shrink toward 1.
    """
    weeks = min(history_days // 7, PATTERN_WEEKS)
    recent = daily.filter(col("day").between(-7 * weeks, -1))
    totals = dict(recent.groupBy(pmod("day", 7)).sum("count").collect())
    mean = sum(totals.values()) / 7
    seasonal_weight = weeks / (weeks + 4)
    return lit(
        [
            1 + seasonal_weight * (totals.get(d, 0) / mean - 1) if mean else 1.0
            for d in range(7)
        ]
    )
