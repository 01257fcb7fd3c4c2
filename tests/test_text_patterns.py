"""A value followed by a line break is not the value."""

from pyspark.sql import functions as F

from barflow.functions.parse import decimal_text_to_double, parse_feed_date, parse_feed_minute
from barflow.functions.text import valid_symbol


def test_a_final_line_break_is_rejected(spark):
    for parse, text in ((parse_feed_date, "2024-04-02"), (parse_feed_date, "20240402"), (parse_feed_minute, "09:30"), (decimal_text_to_double, "1.5")):
        plain, broken = spark.range(1).select(parse(F.lit(text)), parse(F.lit(text + "\n"))).first()
        assert plain is not None and broken is None
    assert spark.range(1).select(valid_symbol(F.lit("ABC")), valid_symbol(F.lit("ABC\n"))).first() == (True, False)
