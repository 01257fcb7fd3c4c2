"""Landed API responses: deduplication, outcome classification and decoding of bar records.

A response row holds one HTTP exchange for one symbol. The landing is at-least-once, so a
response can be stored twice; copies share ``delivery`` and are identical.

Bodies are parsed on the JVM with ``from_json``. That parser would re-render numbers (``23.00``
becomes ``23.0``, long ones lose digits), so numbers are put in quotes first and arrive exactly
as written. It would also ignore text after the end of the JSON value and accept single quotes.
The body is therefore parsed, with strict options, as the first element of an array whose second
one is a checksum of the body: a body that ends too early keeps the parser from finding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.rows import keep_rows
from barflow.schema import FEED_FIELDS, FEED_RECORD_SCHEMA, OUTCOME_OK, RESPONSE_COLUMNS

#: Tells objects from other values without reading any of their fields.
ANY_OBJECT = T.StructType([T.StructField("end of body", T.StringType())])

JSON_WHITESPACE = " \t\n\r"

RECORD_COLUMNS = ("delivery", "seq", "symbol") + FEED_FIELDS

USABLE_COLUMNS = ("delivery", "run_id", "symbol", "request_range", "requested_at", "status", "body")

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Text up to the next number outside of strings, then that number. Matches follow each other
# without gaps, so a quote always opens a string; a malformed number, or one in place of a field
# name, ends them.
NEXT_NUMBER = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|[ \t\n\r]*:)"
)

# A field whose value is an array or an object, and the mark of numbers in quotes in such bodies.
NESTED_VALUE = r":[ \t\n\r]*[\[{]"
QUOTED_NUMBER = r'"\\u0001([^"]*)"'

# The marks of repeated deliveries: 2**25 bits in rows of 2**15, so 4 MB at any input size.
MARK_BITS = 1 << 25


def read_responses(spark, path: str) -> DataFrame:
    """Read landed responses from Parquet, in landing column order."""
    return spark.read.parquet(path).select(*RESPONSE_COLUMNS)


def spread(responses: DataFrame, tasks: int | None = None) -> DataFrame:
    """Responses dealt over ``tasks`` partitions; without a number, as they were read.

    Decoding is CPU-bound while bodies are small on disk, so a landing of a few files with one
    row group each is decoded by few tasks. ``tasks`` shuffles the bodies to use more of them.
    """
    return responses if tasks is None else responses.repartition(tasks)


def distinct_deliveries(responses: DataFrame) -> DataFrame:
    """One row per delivery. Copies of a delivery are identical, so any copy will do. Rows
    without a delivery all stay.

    Only bodies that may have copies are shuffled. Repeated ids are found from the ``delivery``
    column alone and marked in a bitmap of fixed size, which is broadcast. A delivery whose bit
    is unset has no copy and passes through; the others, among them a few whose bit was set by
    another id, are deduplicated by a shuffle.
    """
    bit = F.pmod(F.xxhash64("delivery"), F.lit(MARK_BITS)) + 1
    repeated_ids = (
        responses.where(F.col("delivery").isNotNull())
        .groupBy("delivery")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
    )
    marks = (
        repeated_ids.select(F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_bit"))
        .groupBy("_bucket")
        .agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    )
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.col("delivery").isNotNull() & F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    looked_up = responses.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "_bucket", "left")
    single = looked_up.where(~marked).select(*responses.columns)
    repeated = looked_up.where(marked).select(*responses.columns).dropDuplicates(["delivery"])
    return single.unionByName(repeated)


def _answered() -> Column:
    return F.col("error").isNull() & F.col("status").isNotNull() & (F.col("status") < 400)


def _array_text() -> Column:
    return F.ltrim(F.col("body"), F.lit(JSON_WHITESPACE)).startswith("[")


def _whole_array(text: Column, record: T.StructType) -> Column:
    """The JSON array of objects that makes up all of ``text``; null for any other text."""
    check, field = F.xxhash64("body").cast("string"), record.fieldNames()[0]
    closed = F.concat(F.lit("["), text, F.lit(f',[{{"{field}":"'), check, F.lit('"}]]'))
    parsed = F.from_json(closed, T.ArrayType(T.ArrayType(record)), STRICT_JSON)
    whole = F.filter(F.array(parsed), lambda p: F.get(F.get(p, F.lit(1)), F.lit(0))[field] == check)
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parsed_records() -> Column:
    """The records of the body, each field as text; null unless it is an array of objects.

    A nested value gives its JSON text without white space. Numbers in it must lose their quotes
    again, so in bodies that have nested values all quoted numbers carry a mark.
    """
    nested = F.col("body").rlike(NESTED_VALUE)
    quoted = F.when(nested, F.regexp_replace("body", NEXT_NUMBER, r'$1"\\u0001$2"')).otherwise(
        F.regexp_replace("body", NEXT_NUMBER, '$1"$2"')
    )
    records = _whole_array(quoted, FEED_RECORD_SCHEMA)

    def written(value: Column) -> Column:
        return F.when(value.startswith("\x01"), F.substring(value, 2, 2**31 - 1)).otherwise(
            F.regexp_replace(value, QUOTED_NUMBER, "$1")
        )

    as_written = lambda r: F.when(r.isNotNull(), F.struct(*[written(r[f]).alias(f) for f in FEED_FIELDS]))
    return F.when(nested, F.transform(records, as_written)).otherwise(records)


def _is_json() -> Column:
    check = F.xxhash64("body").cast("string")
    closed = F.concat(F.lit("["), F.col("body"), F.lit(',"'), check, F.lit('"]'))
    parsed = F.from_json(closed, T.ArrayType(T.StringType()), STRICT_JSON)
    return F.coalesce(F.get(parsed, F.lit(1)) == check, F.lit(False))


def _objects_only(parsed: Column) -> Column:
    """The parsed array when every element is an object; null otherwise (``[null]`` included)."""
    return F.when(F.forall(parsed, lambda x: x.isNotNull()), parsed)


def _outcome(parsed: Column) -> Column:
    """Outcome of a response given its parsed body (null unless answered and array-like)."""
    body = F.col("body")
    array_outcome = (
        F.when(parsed.isNotNull(), F.when(F.size(parsed) > 0, OUTCOME_OK).otherwise("empty_array"))
        .when(_is_json(), "not_array")
        .otherwise("not_json")
    )
    return (
        F.when(F.col("error").isNotNull() | F.col("status").isNull(), "transport_error")
        .when(F.col("status") >= 400, "http_status")
        .when(body.isNull(), "not_json")
        .when(_array_text(), array_outcome)
        .when(_is_json(), "not_array")
        .otherwise("not_json")
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Responses with an ``outcome`` column: ``ok`` or the first skip reason that applies.

    ``ok`` means no transport error, a status below 400 and a body that is a JSON array of one
    or more objects. Telling that takes one parse of the body that reads no field. The tests
    that tell not-JSON from other JSON run only for bodies that are not arrays of objects.
    """
    objects = F.when(_answered() & _array_text(), _whole_array(F.col("body"), ANY_OBJECT))
    parsed = responses.withColumn("_parsed", objects)
    return parsed.withColumn("outcome", _outcome(_objects_only(F.col("_parsed")))).drop("_parsed")


def usable_responses(responses: DataFrame) -> DataFrame:
    """Distinct deliveries whose body carries bar records (outcome ``ok``)."""
    classified = with_outcome(distinct_deliveries(responses)).withColumn(
        "_ok", F.col("outcome") == OUTCOME_OK
    )
    return keep_rows(classified, "_ok").select(*USABLE_COLUMNS)


def decode_records(responses: DataFrame) -> DataFrame:
    """One row per record of every usable response: delivery, 0-based seq, symbol, feed fields.

    A JSON string gives its text, a number its literal text (``23.00`` stays ``23.00``), null or
    a missing field gives null; fields beyond the known eleven are ignored.

    Bodies are parsed once, in a projection of their own. Rows whose body is not an array of
    objects yield nothing because the array is null for them and ``posexplode`` of null or of
    [] emits no row; the remaining cheap tests run before the parse. Copies of a delivery are
    not removed here.
    """
    parsed = responses.where(_answered() & _array_text()).select(
        "delivery", "symbol", parsed_records().alias("_recs")
    )
    exploded = parsed.select(
        "delivery",
        "symbol",
        F.posexplode(_objects_only(F.col("_recs"))).alias("seq", "rec"),
    )
    return exploded.select(
        "delivery", "seq", "symbol", *[F.col("rec")[f].alias(f) for f in FEED_FIELDS]
    )


def record_field_names(usable: DataFrame) -> DataFrame:
    """(delivery, symbol, seq, field) for every field name of every record of usable bodies."""
    elements = F.from_json("body", T.ArrayType(T.StringType()))
    return (
        usable.select("delivery", "symbol", F.posexplode(elements).alias("seq", "rec"))
        .select(
            "delivery",
            "symbol",
            "seq",
            F.explode(F.array_distinct(F.json_object_keys("rec"))).alias("field"),
        )
    )
