"""Queries that fit models on historical data to score or forecast later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hoptrail.analytics import forecast, models, profiles
from hoptrail.session import new_checkpoint_path
from hoptrail.sinks.tables import write_snapshot
from hoptrail.sources.tables import read_table


def latency_anomalies(
    spark: SparkSession,
    tables: str,
    cutoff: date = date(2025, 2, 10),
    output: str | None = None,
) -> DataFrame:
    """Save latency baselines per topic and group from data before ``cutoff``, and flag abnormally slow later reads."""
    index_df = read_table(spark, tables, "trace_index")
    baselines_df = write_snapshot(
        models.compute_latency_baselines(index_df, cutoff),
        output or new_checkpoint_path(spark, "baselines"),
    )
    return models.score_anomalies(index_df, baselines_df, cutoff)


def slow_consume_model(
    spark: SparkSession,
    tables: str,
    cutoff: date = date(2025, 2, 14),
    output: str | None = None,
) -> DataFrame:
    """Train and save a model on data before ``cutoff``, then score later reads' risk of missing the latency target."""
    index_df = read_table(spark, tables, "trace_index")
    model_df = write_snapshot(
        models.train_risk_model(index_df, cutoff),
        output or new_checkpoint_path(spark, "risk-model"),
    )
    return models.score_risk(index_df, model_df, cutoff)


def traffic_forecast(
    spark: SparkSession, tables: str, cutoff: date = date(2025, 2, 14)
) -> DataFrame:
    """Return forecast and actual hourly send counts per topic for the three days starting at ``cutoff``."""
    return forecast.forecast_sends(read_table(spark, tables, "trace_index"), cutoff)


def consumer_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Segment consumer clients by volume, rereads and commit behavior to identify problematic profiles."""
    return profiles.assign_profiles(
        profiles.compute_client_features(read_table(spark, tables, "traces"))
    )
