"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from casatel.plans import analytics as PA
from casatel.plans import monitoring as PM
from casatel.plans.sql import all_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

TABLES = ["sensors", "temperature_readings", "humidity_readings", "motion_events", "batch_metrics",
          "reading_batches", "sensor_messages", "sensor_updates"]

QUERIES = {name: getattr(mod, name) for name in all_sql() for mod in (PA, PM,) if hasattr(mod, name)}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, any_root, name):
    actual = spark_rows(QUERIES[name](spark, any_root))
    expected = duckdb_rows(all_sql()[name], any_root, TABLES)
    assert len(expected) > 0 or name in ("window_stats", "motion_rate", "sensor_analytics")
    assert_same_rows(actual, expected)
