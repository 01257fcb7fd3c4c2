"""barflow: minute-bar market data ingest and maintenance on Spark.

The package turns landed responses of a per-symbol intraday-prices API into typed minute bars,
upserts them by (Ticker, date, minute) into a date-partitioned history, and answers the
operational and analytical questions a market-data team asks of those tables.

Layout:

* ``schema`` -- column lists, feed and stored schemas, constants of the bar table.
* ``functions`` -- column expressions (parsing, coercion, rounding, redaction).
* ``sources`` -- landed responses, JSON decoding, table reads, the REST fan-out fetch.
* ``operators`` -- cleaning, deduplication, merge, analytics, audits, approximate statistics.
* ``sinks`` -- table creation, writes, staging reload, clustered layout, staged upsert.
* ``plans`` -- whole batch jobs (ingest, one run, backfill) built from the above.
* ``streaming`` -- Structured Streaming forms of ingest and monitoring.
* ``jobs`` -- one function per named query, taking ``(spark, tables_dir)``.
* ``session`` -- scratch folders under the session's checkpoint directory.
* ``shipping`` -- executor-side Python shipped with the task.
* ``testing`` -- multiset comparison of query results across engines.
"""

__all__ = ["schema"]
