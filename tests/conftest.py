"""Shared fixtures: one local Spark session, a scratch checkpoint folder and
the test-data folder (taken from TEST_DATA_DIR, which holds sf0.001, sf0.01,
sf0.1 and odd)."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("feedlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def normalise(v):
    """Comparable form of a collected value (floats to 6 places, instants in UTC)."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalise(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v.asDict().values())
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        f = float(v)
        return int(f) if f == int(f) else round(f, 6)
    return v


def as_multiset(rows):
    return sorted((tuple(normalise(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
