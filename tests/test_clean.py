import pytest

from barflow import jobs
from barflow.operators import clean_sql
from barflow.testing import assert_same_rows, spark_rows

from conftest import duck, tables_dir

CASES = [
    ("skip_failed_responses", clean_sql.SKIP_FAILED_RESPONSES),
    ("coerce_measures", clean_sql.COERCE_MEASURES),
    ("fill_nulls", clean_sql.FILL_NULLS),
    ("drop_empty_bars", clean_sql.DROP_EMPTY_BARS),
    ("parse_keys", clean_sql.PARSE_KEYS),
    ("conform_schema", clean_sql.CONFORM_SCHEMA),
    ("clean_bars", clean_sql.CLEAN_BARS),
    ("dedupe_latest_delivery", clean_sql.DEDUPE_LATEST_DELIVERY),
    ("coercion_quarantine", clean_sql.COERCION_QUARANTINE),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, scale, name, sql):
    got = spark_rows(getattr(jobs, name)(spark, tables_dir(scale)))
    want = duck(scale).execute(sql).fetchall()
    assert_same_rows(got, want)
