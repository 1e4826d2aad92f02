"""Traffic forecasting for capacity planning. The ``hour`` column holds hours since the Unix epoch."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    weekday,
    when,
)

from hoptrail.functions.time import EPOCH, HOUR, micros, period_no, utc_day
from hoptrail.model import SEND
from hoptrail.operators.joins import union_all
from hoptrail.operators.traces import filter_valid_traces
from hoptrail.session import materialize

WORKDAYS, WEEKEND_DAYS = 5, 2


def forecast_sends(index: DataFrame, start: date, days: int = 3) -> DataFrame:
    """Forecast hourly sends per topic for ``days`` days from ``start`` using earlier data, and include the actuals.

    The forecast is the topic's hour-of-day mean, shrunk toward the daily profile pooled over all topics
    according to its sampling variance (James and Stein, 1961), then scaled by a workday or weekend factor.
    """
    hourly_sends = materialize(
        filter_valid_traces(index, SEND)
        .filter("topic IS NOT NULL")
        .groupBy("topic", period_no("trace_ts", HOUR).alias("hour"))
        .agg(count("*").alias("sends"))
    )
    first_hour = (start - EPOCH) // HOUR
    history = hourly_sends.filter(col("hour") < first_hour)
    observed_days, seasonal_factor = _compute_weekly_seasonality(history)
    return (
        _compute_daily_profiles(history, max(observed_days, 1))
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("hour", first_hour + 24 * col("day") + col("clock_hour"))
        .join(hourly_sends, ["topic", "hour"], "left")
        .select(
            "topic",
            _hour_start().alias("hour_start"),
            coalesce("sends", lit(0)).alias("actual"),
            F.round(col("expected") * seasonal_factor, 6).alias("forecast"),
        )
    )


def _hour_start() -> Column:
    return timestamp_micros(col("hour") * micros(HOUR))


def _compute_weekly_seasonality(history: DataFrame) -> tuple[int, Column]:
    """Return the number of days with sends, and each hour's workday or weekend factor relative to an average day."""
    day = utc_day(_hour_start())
    is_weekend = weekday(day) >= WORKDAYS
    totals = [
        struct(
            count_distinct(when(day_filter, day)), F.sum(when(day_filter, col("sends")))
        )
        for day_filter in (~is_weekend, is_weekend)
    ]
    (workdays, workday_sends), (weekend_days, weekend_sends) = history.agg(
        *totals
    ).first()
    observed_days = workdays + weekend_days
    workday_sends = workday_sends or 0
    weekend_sends = weekend_sends or 0
    avg_daily_sends = max(workday_sends + weekend_sends, 1) / max(observed_days, 1)
    # Weekly seasonality is hard to separate from trend in a partial week, so weight it by how much of a week is covered.
    week_coverage = min(workdays / WORKDAYS, 1) * min(weekend_days / WEEKEND_DAYS, 1)

    def compute_factor(sends: int, days: int) -> float:
        # Smooth each day type with one average day, so a single outlier weekend doesn't determine the factor.
        return 1 + week_coverage**2 * ((sends / avg_daily_sends + 1) / (days + 1) - 1)

    workday_factor = compute_factor(workday_sends, workdays)
    weekend_factor = compute_factor(weekend_sends, weekend_days)
    return observed_days, when(is_weekend, weekend_factor).otherwise(workday_factor)


def _compute_daily_profiles(history: DataFrame, days: int) -> DataFrame:
    """Estimate the ``expected`` sends per topic and ``clock_hour`` on an average day."""
    topics = history.select("topic").distinct()
    zero_filled_hours = topics.selectExpr(
        "topic", "explode(sequence(0L, 23L)) AS hour", "0L AS sends"
    )
    hourly_stats = (
        union_all(history, zero_filled_hours)
        .groupBy("topic", pmod("hour", 24).alias("clock_hour"))
        .agg(F.sum("sends").alias("sends"), F.sum(F.pow("sends", 2)).alias("squares"))
    )
    pooled_profile = hourly_stats.groupBy("clock_hour").agg(
        F.sum("sends").alias("all_topics")
    )
    topic_window = Window.partitionBy("topic")
    means = hourly_stats.join(pooled_profile, "clock_hour").select(
        "topic",
        "clock_hour",
        (col("sends") / days).alias("own"),
        (
            F.sum("sends").over(topic_window)
            / days
            * col("all_topics")
            / F.sum("all_topics").over(topic_window)
        ).alias("pooled"),
        ((col("squares") - F.pow("sends", 2) / days) / max(days - 1, 1) / days).alias(
            "noise"
        ),
    )
    deviation = col("own") - col("pooled")
    shrinkage = least(
        try_divide(
            F.sum("noise").over(topic_window),
            F.sum(F.pow(deviation, 2)).over(topic_window),
        ),
        lit(1.0),
    )
    expected = greatest(col("own") - shrinkage * deviation, lit(0.0))
    return means.select("topic", "clock_hour", expected.alias("expected"))
