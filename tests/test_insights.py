"""Anomalies and forecasts on series made up for the tests, and plans that filter in the scan and do not sort."""

import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from types import SimpleNamespace

import pytest

from casatel import session

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
VALUES = "id long, sensor_id string, timestamp timestamp, value decimal(5,2)"


def series(spark, values, sensor="temp_a", minutes=60):
    rows = [(i, sensor, START + timedelta(minutes=minutes * i), Decimal(f"{v:.2f}")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, VALUES)


def no_motion(spark):
    return spark.createDataFrame([], "id long, sensor_id string, timestamp timestamp, detected boolean")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_cluster_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None, getConf=lambda: conf)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(SimpleNamespace(sparkContext=context, conf=conf))
