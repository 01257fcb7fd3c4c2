"""Operational reports over fetch runs, landed responses and the watchlist.

Symbols are compared exactly as written, case and blanks included, because the API is called
with the text as typed. Counts of responses are counts of distinct deliveries: the landing is
at-least-once and may store one response twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions import parse_feed_date, redact_tokens, valid_symbol
from barflow.functions.rows import keep_rows
from barflow.schema import FEED_FIELDS, OUTCOME_OK, SESSION_FIRST_MINUTE, SESSION_LAST_MINUTE, SESSION_MINUTES
from barflow.sources.responses import distinct_deliveries, parsed_records, with_outcome

SUCCESS = "success"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


# Fetch runs ---------------------------------------------------------------------------------


def run_retry_summary(runs: DataFrame) -> DataFrame:
    """Per logical date: tries, state of the last try, whether any succeeded, time span."""
    return runs.groupBy("logical_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("tries"),
        F.max_by("state", "try_number").alias("final_state"),
        F.coalesce(F.bool_or(F.col("state") == SUCCESS), F.lit(False)).alias("succeeded"),
        F.min("started_at").alias("first_started_at"),
        F.max("ended_at").alias("last_ended_at"),
    )


def missed_run_days(runs: DataFrame) -> DataFrame:
    """Every calendar day between the first and last logical date with no successful try."""
    per_day = runs.groupBy("logical_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("tries"),
        F.coalesce(F.bool_or(F.col("state") == SUCCESS), F.lit(False)).alias("succeeded"),
    )
    calendar = runs.agg(F.min("logical_date").alias("lo"), F.max("logical_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("logical_date")
    )
    joined = calendar.join(per_day, on="logical_date", how="left")
    return joined.where(~F.coalesce(F.col("succeeded"), F.lit(False))).select(
        "logical_date", F.coalesce(F.col("tries"), F.lit(0).cast("bigint")).alias("tries")
    )


# Responses ----------------------------------------------------------------------------------


def classified(responses: DataFrame) -> DataFrame:
    """Distinct deliveries with their outcome."""
    return with_outcome(distinct_deliveries(responses))


def skipped_responses_report(responses: DataFrame) -> DataFrame:
    """Responses that add no bars, with the reason; access tokens are masked in the error."""
    failed = classified(responses).withColumn("_failed", F.col("outcome") != OUTCOME_OK)
    return (
        keep_rows(failed, "_failed")
        .select(
            "delivery",
            "run_id",
            "symbol",
            "requested_at",
            "status",
            F.col("outcome").alias("reason"),
            redact_tokens(F.col("error")).alias("error"),
        )
    )


def response_status_summary(responses: DataFrame) -> DataFrame:
    """Per (symbol, outcome): distinct deliveries and the first and last request time."""
    return classified(responses).groupBy("symbol", "outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def response_body_profile(usable: DataFrame) -> DataFrame:
    """Per usable delivery: records, body size in UTF-8 bytes and distinct date texts."""
    parsed = usable.select("delivery", "symbol", "body", parsed_records().alias("recs"))
    dates = F.filter(F.transform("recs", lambda r: r["date"]), lambda d: d.isNotNull())
    return parsed.select(
        "delivery",
        "symbol",
        F.size("recs").cast("int").alias("records"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        F.size(F.array_distinct(dates)).cast("int").alias("days"),
    )


def late_deliveries(usable: DataFrame, min_lag_days: int = 5) -> DataFrame:
    """Usable responses whose latest bar date lies ``min_lag_days`` or more before the request."""
    parsed = usable.select(
        "delivery", "symbol", "requested_at", parsed_records().alias("recs")
    )
    bar_dates = F.transform("recs", lambda r: parse_feed_date(r["date"]))
    with_date = parsed.select(
        "delivery", "symbol", "requested_at", F.array_max(bar_dates).alias("bar_date")
    )
    lagged = with_date.withColumn(
        "lag_days", F.datediff(utc_date(F.col("requested_at")), F.col("bar_date")).cast("int")
    )
    return lagged.where(F.col("lag_days") >= min_lag_days).select(
        "delivery", "symbol", "bar_date", "requested_at", "lag_days"
    )


def schema_drift_report(field_names: DataFrame) -> DataFrame:
    """Record fields beyond the known eleven: records, deliveries and symbols holding each."""
    extra = field_names.where(~F.col("field").isin(*FEED_FIELDS))
    return extra.groupBy("field").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("delivery").cast("bigint").alias("deliveries"),
        F.count_distinct("symbol").cast("bigint").alias("symbols"),
    )


# Watchlist ----------------------------------------------------------------------------------


def watchlist_validation(watchlist: DataFrame) -> DataFrame:
    """Watchlist symbols that cannot be fetched as written, the first problem and a fix."""
    s = F.col("symbol")
    stripped = F.regexp_replace(s, r"^\s+|\s+$", "")
    problem = (
        F.when(s.rlike(r"^\s|\s$"), "blank")
        .when(s.rlike("[a-z]"), "lower_case")
        .when(F.char_length(s) > 10, "too_long")
        .otherwise("bad_character")
    )
    return watchlist.where(~valid_symbol(s)).select(
        "symbol", problem.alias("problem"), F.upper(stripped).alias("suggested")
    )


def _per_symbol_responses(classified_responses: DataFrame) -> DataFrame:
    return classified_responses.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        _count_if(F.col("outcome") == OUTCOME_OK).alias("usable_responses"),
        F.max_by("status", "delivery").alias("last_status"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )


def symbols_never_delivered(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Active watchlist symbols with no usable response: attempts and the last status."""
    per_symbol = _per_symbol_responses(classified(responses))
    active = watchlist.where(F.col("active")).select("symbol")
    joined = active.join(per_symbol, on="symbol", how="left")
    return joined.where(F.coalesce(F.col("usable_responses"), F.lit(0)) == 0).select(
        "symbol",
        F.coalesce(F.col("responses"), F.lit(0).cast("bigint")).alias("responses"),
        "last_status",
    )


def unlisted_deliveries(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Symbols fetched but absent from the watchlist, with counts and request time range."""
    per_symbol = _per_symbol_responses(classified(responses))
    return per_symbol.join(watchlist.select("symbol"), on="symbol", how="left_anti").select(
        "symbol", "responses", "usable_responses", "first_requested_at", "last_requested_at"
    )


def run_symbol_gaps(runs: DataFrame, watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Per successful scheduled day, active symbols without a usable response from its tries.

    The candidates are generated per symbol from the list of successful days, which is small
    (one entry per scheduled day), rather than by a cross join.
    """
    days = [
        r["logical_date"]
        for r in runs.where(F.col("state") == SUCCESS).select("logical_date").distinct().collect()
    ]
    active = watchlist.where(F.col("active")).select("symbol")
    if not days:
        return active.select(
            F.lit(None).cast(T.DateType()).alias("logical_date"), "symbol", F.lit(0).cast("bigint").alias("attempts")
        ).limit(0)
    candidates = active.select(
        F.explode(F.array(*[F.lit(d) for d in days])).alias("logical_date"), "symbol"
    )
    run_days = runs.select("run_id", "logical_date")
    tried = (
        classified(responses)
        .where(F.col("run_id").isNotNull())
        .select("delivery", "run_id", "symbol", "outcome")
        .join(run_days, on="run_id", how="inner")
        .groupBy("logical_date", "symbol")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            _count_if(F.col("outcome") == OUTCOME_OK).alias("usable"),
        )
    )
    joined = candidates.join(tried, on=["logical_date", "symbol"], how="left")
    return joined.where(F.coalesce(F.col("usable"), F.lit(0)) == 0).select(
        "logical_date", "symbol", F.coalesce(F.col("attempts"), F.lit(0).cast("bigint")).alias("attempts")
    )


def latest_symbol_responses(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest usable response of every active watchlist symbol, as one fetch of all of them
    would land; symbols that never had one come with nulls.

    Only the deliveries are compared, so no body is shuffled before it is known to be wanted.
    """
    usable = keep_rows(with_outcome(responses).withColumn("_ok", F.col("outcome") == OUTCOME_OK), "_ok")
    latest = usable.groupBy("symbol").agg(F.max("delivery").alias("delivery"))
    wanted = watchlist.where("active").select("symbol").join(latest, "symbol", "left")
    landed = distinct_deliveries(responses).drop("symbol")
    return wanted.join(landed, "delivery", "left").select(*responses.columns)


def refetch_plan(watchlist: DataFrame, runs: DataFrame, stored: DataFrame) -> DataFrame:
    """(symbol, date, request_range) for every symbol-day that ``stored`` bars lack.

    Days are those that the store holds for any symbol, and the weekdays without a successful
    fetch. Each active symbol that can be fetched as written needs all of them since it was added.
    The days are collected, which the calendar bounds, so that symbols and days need no join.
    """
    held = stored.select(F.col("Ticker").alias("symbol"), "date").distinct()
    missed = missed_run_days(runs).where(F.weekday("logical_date") < 5).select(F.col("logical_date").alias("date"))
    days = sorted(r["date"] for r in held.select("date").union(missed).distinct().collect() if r["date"] is not None)
    since_added = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda day: day >= F.col("added_on"))
    wanted = watchlist.where(F.col("active") & valid_symbol(F.col("symbol"))).select("symbol", F.explode(since_added).alias("date"))
    return wanted.join(held, ["symbol", "date"], "left_anti").select("symbol", "date", F.date_format("date", "yyyyMMdd").alias("request_range"))


# Pace of the requests -----------------------------------------------------------------------


def request_rate_audit(responses: DataFrame, limit: int = 5) -> DataFrame:
    """Per UTC day: how fast requests were sent against a limit for each second, and how many the
    API refused.

    The rate at a request is the number of requests within the second up to it, its own moment
    included. Requests are counted per microsecond first and every count stands in its own clock
    second and in the next one, so a window never holds more than two seconds.
    """
    requests = responses.select(
        "delivery",
        F.unix_micros("requested_at").alias("at"),
        utc_date(F.col("requested_at")).alias("day"),
        F.coalesce(F.col("status") == 429, F.lit(False)).cast("int").alias("refused"),
    ).dropDuplicates(["delivery"])
    moments = requests.groupBy("day", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("refused").alias("refused"))
    own = F.floor(F.col("at") / 1_000_000)
    last_second = Window.partitionBy("second").orderBy("at").rangeBetween(-999_999, 0)
    rated = (
        moments.select("*", F.explode(F.array(own, own + 1)).alias("second"))
        .withColumn("rate", F.sum("n").over(last_second))
        .where(F.col("second") == own)
    )
    fast = F.col("rate") > limit
    return rated.groupBy("day").agg(
        F.sum("n").alias("requests"),
        F.max("rate").alias("peak_rate"),
        F.sum(F.when(fast, F.col("n")).otherwise(0)).alias("over_limit"),
        F.sum("refused").alias("refused"),
        F.sum(F.when(fast, F.col("refused")).otherwise(0)).alias("refused_over_limit"),
    )


def is_poll() -> Column:
    """Whether a response is an intraday poll: it has no fetch run and asks for the latest day."""
    return F.col("run_id").isNull() & (F.col("request_range") == "1d")


def intraday_poll_completeness(delivered: DataFrame, polled: DataFrame, runs: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per symbol-day, how much of the regular session polls had delivered when the daily fetch began.

    ``delivered`` are bars with delivery and ``polled_at``, the request time if the delivery was
    a poll; ``polled`` are the symbols that are polled at all. The daily fetch of a date begins
    with its first try; without any, all polls count.
    """
    begins = runs.groupBy(F.col("logical_date").alias("date")).agg(F.min("started_at").alias("begins"))
    in_time = F.col("polled_at").isNotNull() & (F.col("begins").isNull() | (F.col("polled_at") < F.col("begins")))
    in_session = F.col("minute").between(SESSION_FIRST_MINUTE, SESSION_LAST_MINUTE)
    days = (
        delivered.join(polled.select(F.col("symbol").alias("Ticker")).distinct(), "Ticker", "left_semi")
        .join(begins, "date", "left")
        .groupBy("Ticker", "date")
        .agg(
            F.count_distinct(F.when(in_time, F.col("delivery"))).alias("polls"),
            F.count_distinct(F.when(in_time & in_session, F.col("minute"))).alias("minutes"),
        )
    )
    listed = watchlist.select(F.col("symbol").alias("Ticker"), "poll_minutes")
    return days.join(listed, "Ticker", "left").select(
        "Ticker", "date", "poll_minutes", "polls", "minutes", (F.col("minutes") / SESSION_MINUTES).alias("share")
    )
