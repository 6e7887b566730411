from __future__ import annotations

import math
import os
import tempfile

import pytest

from hirelens.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="hirelens-test-")
    session = build_session(master="local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": work})
    yield session
    session.stop()


def normalize(value):
    """Comparable form of a result cell: decimals and floats rounded, lists as tuples."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "as_tuple"):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)
