"""Models trained on the index: latency baselines for anomaly detection, and slow-read risk.

Each model is a small table of statistics, so it is trained by one aggregation, stored like any other
table and applied by a join.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    log,
    pmod,
)

from hoptrail.analytics.latency import get_documents_with_latency
from hoptrail.functions.time import DAY, HOUR, MILLISECOND, midnight, period_no
from hoptrail.model import CONSUME
from hoptrail.operators.joins import join_on, lookup_join, union_all
from hoptrail.operators.quantiles import percentile, rank_values
from hoptrail.session import materialize

BASELINE_KEYS = ["topic", "group_id"]
MIN_BASELINE_READS = 5
MIN_SPREAD = 0.1
ANOMALY_THRESHOLD = 5

LATENCY_TARGET = timedelta(seconds=5)
# Grouping keys that define the risk model's segments, from the coarsest level to the finest.
RISK_LEVELS = (
    [],
    ["group_id"],
    ["group_id", "topic"],
    ["group_id", "topic", "day_part"],
)
DAY_PART = timedelta(hours=6)
# Prior strength per level: the number of distinct hours at which a segment's own rate and its parent's
# probability have equal weight. Sample size is in hours because an outage slows all reads in an hour at once.
RISK_PRIOR_HOURS = (0, 0.2, 50, 200)


def _get_valid_latency_reads(index: DataFrame) -> DataFrame:
    return get_documents_with_latency(index, CONSUME).filter("duration_ms >= 0")


def compute_latency_baselines(index: DataFrame, until: date) -> DataFrame:
    """Compute the median latency and its log-scale spread per topic and consumer group before ``until``.

    Uses the median and median absolute deviation so that outages in the training period don't skew the baseline.
    """
    training_reads = _get_valid_latency_reads(index).filter(
        col("trace_ts") < midnight(until)
    )
    ranked = materialize(
        rank_values(training_reads, BASELINE_KEYS, "duration_ms").filter(
            col("ranked") >= MIN_BASELINE_READS
        )
    )
    medians = ranked.groupBy(*BASELINE_KEYS).agg(
        percentile("duration_ms", 50).alias("baseline_ms")
    )
    with_baselines = lookup_join(
        ranked, medians, BASELINE_KEYS, "inner", by=["duration_ms"], nulls_equal=True
    )
    deviations = with_baselines.withColumn("deviation", F.abs(_log_latency_ratio()))
    return (
        rank_values(
            deviations, [*BASELINE_KEYS, "baseline_ms"], "deviation", weight="copies"
        )
        .groupBy(*BASELINE_KEYS, "baseline_ms")
        .agg(greatest(percentile("deviation", 50), lit(MIN_SPREAD)).alias("spread"))
    )


def _log_latency_ratio() -> Column:
    return log(col("duration_ms") + 1.0) - log(col("baseline_ms") + 1.0)


def score_anomalies(index: DataFrame, baselines: DataFrame, since: date) -> DataFrame:
    """Score each read on or after ``since`` by its log-scale deviation from the baseline, in units of ``spread``."""
    reads = _get_valid_latency_reads(index).filter(col("trace_ts") >= midnight(since))
    return (
        lookup_join(
            reads, baselines, BASELINE_KEYS, "left", by=["trace_id"], nulls_equal=True
        )
        .select(
            "trace_id",
            *BASELINE_KEYS,
            "duration_ms",
            "baseline_ms",
            (_log_latency_ratio() / col("spread")).alias("score"),
        )
        .withColumn("anomalous", col("score") > ANOMALY_THRESHOLD)
    )


def _label_slow_reads(index: DataFrame, latency_target: timedelta) -> DataFrame:
    return (
        get_documents_with_latency(index, CONSUME)
        .withColumn("slow", col("duration_ms") > latency_target / MILLISECOND)
        .withColumn("day_part", pmod(period_no("trace_ts", DAY_PART), DAY // DAY_PART))
    )


def train_risk_model(
    index: DataFrame, until: date, latency_target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Estimate the probability that a read exceeds ``latency_target``, per ``level`` and segment of ``RISK_LEVELS``.

    Each segment's slow-read rate is shrunk toward the probability of its parent segment,
    with stronger shrinkage for segments observed in fewer hours.
    """
    hourly_counts = materialize(
        _label_slow_reads(index, latency_target)
        .filter(col("trace_ts") < midnight(until))
        .groupBy(*RISK_LEVELS[-1], period_no("trace_ts", HOUR).alias("hour"))
        .agg(count("*").alias("reads"), count_if("slow").alias("slow"))
    )
    level_estimates: list[DataFrame] = []
    for level, (keys, prior_hours) in enumerate(zip(RISK_LEVELS, RISK_PRIOR_HOURS)):
        segments = hourly_counts.groupBy(lit(0).alias("_all"), *keys).agg(
            (F.sum("slow") / F.sum("reads")).alias("probability"),
            count_distinct("hour").alias("hours"),
        )
        if level_estimates:
            parent_keys = ["_all", *RISK_LEVELS[level - 1]]
            priors = level_estimates[-1].select(
                *parent_keys, col("probability").alias("prior")
            )
            segments = join_on(
                segments, priors, parent_keys, nulls_equal=True
            ).withColumn(
                "probability",
                expr(
                    f"(hours * probability + {prior_hours} * prior) / (hours + {prior_hours})"
                ),
            )
        level_estimates.append(
            segments.select("_all", lit(level).alias("level"), *keys, "probability")
        )
    return union_all(*level_estimates).select("level", *RISK_LEVELS[-1], "probability")


def score_risk(
    index: DataFrame,
    model: DataFrame,
    since: date,
    latency_target: timedelta = LATENCY_TARGET,
) -> DataFrame:
    """Return each read on or after ``since`` with its ``slow`` label and the probability of its finest known segment."""
    reads = _label_slow_reads(index, latency_target).filter(
        col("trace_ts") >= midnight(since)
    )
    reads = reads.select("trace_id", "slow", *RISK_LEVELS[-1])
    # Resolve the probability once per distinct segment, then join it back to the reads.
    segments = (
        reads.select(*RISK_LEVELS[-1]).distinct().withColumn("probability", lit(0.5))
    )
    for level, keys in enumerate(RISK_LEVELS):
        estimates = model.filter(col("level") == level).select(
            "level", *keys, col("probability").alias("learned")
        )
        segments = join_on(
            segments.withColumn("level", lit(level)),
            estimates,
            ["level", *keys],
            "left",
            nulls_equal=True,
        )
        segments = segments.withColumn(
            "probability", coalesce("learned", "probability")
        ).drop("level", "learned")
    scored = lookup_join(
        reads,
        materialize(segments),
        RISK_LEVELS[-1],
        "inner",
        by=["trace_id"],
        nulls_equal=True,
    )
    return scored.select("trace_id", "slow", "probability")
