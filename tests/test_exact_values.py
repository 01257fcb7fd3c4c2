"""Values arrive exactly as written, and bodies that are not JSON are told apart."""

from decimal import Decimal

import pytest

from barflow.operators import clean
from barflow.sources.responses import decode_records, with_outcome

# Made-up records and bodies.
RECORD = '{"date":"2024-04-02","minute":"09:30","label":%s,"high":%s,"low":1,"open":3,"close":2,"average":2,"volume":5,"notional":%s,"numberOfTrades":1}'


def _landed(spark, bodies):
    rows = [(i, "AAA", 200, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "delivery bigint, symbol string, status int, error string, body string")


def test_numbers_keep_their_written_value(spark):
    body = "[" + RECORD % ("23.00", "10.12349999999999999", "1234567890123456789.5") + "]"
    records = decode_records(_landed(spark, [body]))
    row = records.first()
    assert (row.label, row.high, row.notional) == ("23.00", "10.12349999999999999", "1234567890123456789.5")
    bar = clean.clean_records(records).first()
    assert (bar.label, bar.high, bar.notional) == ("23.00", Decimal("10.123"), Decimal("1234567890123456789.5"))


def test_an_overflowing_number_fails_the_load(spark):
    records = decode_records(_landed(spark, ["[" + RECORD % ("null", "1e400", "1") + "]"]))
    assert [r.raw_value for r in clean.coercion_quarantine(records).collect()] == ["1e400"]
    assert [r.reason for r in clean.validate_records(records).collect()] == ["out_of_range"]
    with pytest.raises(Exception, match="out_of_range"):
        clean.clean_records(records).collect()


@pytest.mark.parametrize(
    "body, outcome",
    [
        ('[{"label":"a"}]', "ok"),
        (' [{"label":":5, \\\\"6\\\\" -7"}] \n'.replace("\\\\", "\\"), "ok"),
        ('[{"label":"a"}] trailing words', "not_json"),
        ('[{"label":"a"}][{"label":"b"}]', "not_json"),
        ('[{"label":"a"}],[{"label":"b"}]', "not_json"),
        ('[{"label":"a"}]] trailing words', "not_json"),
        ('[{"label":"a"}],[{"date":"1"}]] x', "not_json"),
        ('[{1:5,"label":"a"}]', "not_json"),
        ('[{"label":"a"},{"high" :{"1" : [2,{"a": 3}]}}]', "ok"),
        ('[{"label":"a"},null]', "not_array"),
        ("[{'label':'a'}]", "not_json"),
        ('[{"high":007}]', "not_json"),
        ("[]", "empty_array"),
        ("[1]", "not_array"),
        ("[null]", "not_array"),
        ('{"message":"no data"}', "not_array"),
        ('{"message":"no data"} x', "not_json"),
        ("", "not_json"),
        ("<html>", "not_json"),
    ],
)
def test_outcome_of_a_body(spark, body, outcome):
    landed = _landed(spark, [body])
    assert with_outcome(landed).first().outcome == outcome
    assert (decode_records(landed).count() > 0) == (outcome == "ok")


def test_quotes_and_digits_inside_text_stay(spark):
    body = r'[{"label":":5, \"6\" -7","high":-1.50}]'
    row = decode_records(_landed(spark, [body])).first()
    assert (row.label, row.high) == (':5, "6" -7', "-1.50")


def test_nested_values_keep_their_numbers(spark):
    body = r'[{"label":{"a":1.50,"b":["2",-3.0e5]},"high":7.10,"low":"7.10","open":"\"1"},{"label":[]}]'
    first, second = decode_records(_landed(spark, [body])).orderBy("seq").collect()
    assert first.label == '{"a":1.50,"b":["2",-3.0e5]}' and second.label == "[]"
    assert (first.high, first.low, first.open, second.high) == ("7.10", "7.10", '"1', None)
