"""Learned profiles: intraday volume anomalies and response failure propensity.

Both are fitted with grouped aggregations (sufficient statistics per group) and applied with an
equi-join on the group key, so training and scoring scale like any aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.schema import OUTCOME_OK

MICROS_PER_HOUR = 3_600_000_000


def utc_hour_of_day(ts):
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    return (F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) % 24).cast("int")

# Bars whose log volume lies further than this many standard deviations from the profile.
ANOMALY_Z = 3.0

# Minimum history rows for a (Ticker, minute) profile to be trusted.
MIN_PROFILE_ROWS = 3


def fit_volume_profile(history: DataFrame) -> DataFrame:
    """Per (Ticker, minute of day): mean and sample deviation of log(1 + volume)."""
    logv = F.log1p(F.col("volume").cast("double"))
    return (
        history.where(F.col("volume").isNotNull() & (F.col("volume") >= 0))
        .groupBy("Ticker", "minute")
        .agg(
            F.count(F.lit(1)).alias("profile_rows"),
            F.avg(logv).alias("mean_log_volume"),
            F.stddev_samp(logv).alias("std_log_volume"),
        )
    )


def score_volume_anomalies(profile: DataFrame, bars: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Score delivered bars against the profile of their symbol and minute.

    z_score is null when the profile is missing, too short or flat; such bars are not flagged.
    """
    logv = F.log1p(F.col("volume").cast("double"))
    joined = bars.where(F.col("volume") >= 0).join(profile, on=["Ticker", "minute"], how="left")
    usable = (F.col("profile_rows") >= MIN_PROFILE_ROWS) & (F.col("std_log_volume") > 0)
    z = F.when(usable, (logv - F.col("mean_log_volume")) / F.col("std_log_volume"))
    return joined.select(
        "Ticker",
        "date",
        "minute",
        "volume",
        F.expm1("mean_log_volume").alias("expected_volume"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) > z_limit, F.lit(False)).alias("is_anomaly"),
    )


def fit_failure_model(classified: DataFrame, runs: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Failure propensity per (symbol, UTC hour of request), shrunk towards the hour's rate.

    The rate of an hour is itself shrunk towards the overall rate, and the share of failed
    scheduler tries that started in that hour is reported beside it.
    """
    hour = utc_hour_of_day(F.col("requested_at"))
    failed = (F.col("outcome") != OUTCOME_OK).cast("int")
    obs = classified.select("symbol", hour.alias("hour"), failed.alias("failed"))
    overall = obs.select(F.avg("failed")).scalar()
    by_hour = obs.groupBy("hour").agg(F.count(F.lit(1)).alias("h_n"), F.sum("failed").alias("h_f"))
    by_hour = by_hour.withColumn(
        "hour_rate", (F.col("h_f") + F.lit(prior_weight) * F.lit(overall)) / (F.col("h_n") + prior_weight)
    )
    run_hour = utc_hour_of_day(F.col("started_at"))
    run_rates = runs.groupBy(run_hour.alias("hour")).agg(
        F.avg((F.coalesce(F.col("state"), F.lit("unknown")) != "success").cast("double")).alias("run_failure_rate")
    )
    cells = obs.groupBy("symbol", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"), F.sum("failed").cast("bigint").alias("failures")
    )
    model = cells.join(by_hour.select("hour", "hour_rate"), on="hour", how="left").join(
        run_rates, on="hour", how="left"
    )
    return model.select(
        "symbol",
        F.col("hour").cast("int").alias("hour"),
        "responses",
        "failures",
        (F.col("failures") / F.col("responses")).cast("double").alias("failure_rate"),
        ((F.col("failures") + F.lit(prior_weight) * F.col("hour_rate")) / (F.col("responses") + prior_weight))
        .cast("double")
        .alias("expected_failure_rate"),
        "run_failure_rate",
    )
