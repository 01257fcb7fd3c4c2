"""A symbol-day holding most rows is split across tasks by the clustered layout."""

from pyspark.sql import functions as F

from barflow.operators.analytics import minute_text
from barflow.sinks.tables import clustered


def test_hot_symbol_day_spreads_over_tasks(spark):
    # Made-up bars: two thirds of the rows belong to one symbol on one day.
    n = 120_000
    ids = spark.range(n)
    bars = ids.select(
        F.when(F.col("id") % 3 != 0, F.lit("HOT")).otherwise(F.concat(F.lit("S"), (F.col("id") % 40).cast("string"))).alias("Ticker"),
        F.lit("2024-04-02").cast("date").alias("date"),
        minute_text((F.col("id") % 960) + 240).alias("minute"),
        F.lit("L").alias("label"),
        *[F.lit(1).cast("decimal(10,3)").alias(c) for c in ("high", "low", "open_price", "close_price", "average")],
        *[F.lit(1).cast(t).alias(c) for c, t in (("volume", "decimal(15,1)"), ("notional", "decimal(20,1)"), ("numberOfTrades", "decimal(15,1)"))],
    )
    # Adaptive execution would merge these few megabytes into one task; look at the range
    # split itself, as it applies when partitions are large.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        sizes = [r["count"] for r in clustered(bars).groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set(key, before)
    assert sum(sizes) == n
    assert len(sizes) >= 4
    assert max(sizes) <= 2.5 * (n / len(sizes))


def test_response_copies_go_without_shuffling_single_bodies(spark):
    from barflow.sources.responses import distinct_deliveries

    # Made-up responses: ids 0 to 4 landed twice, two rows have no id.
    ids = list(range(200)) + list(range(5)) + [None, None]
    landed = spark.createDataFrame([(i, f"body {i}") for i in ids], "delivery bigint, body string")
    static = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(static)
    spark.conf.set(static, "-1")
    try:
        result = distinct_deliveries(landed)
        assert result._jdf.queryExecution().optimizedPlan().toString().lstrip().startswith("Union")
        assert "SortMergeJoin" not in result._jdf.queryExecution().executedPlan().toString()
        found = [r.delivery for r in result.collect()]
    finally:
        spark.conf.set(static, before)
    assert sorted(i for i in found if i is not None) == list(range(200))
    assert found.count(None) == 2
