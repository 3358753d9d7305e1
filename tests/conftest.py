"""Shared fixtures: one local session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
environment variable TEST_DATA_DIR; tests that need it are skipped without it.
"""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from fiscalspark.session import build_local_session, ensure_checkpoint_dir

RAW_TABLES = ("credit_rows", "nomenclature_rows", "document_files", "vintage_cells",
              "budget_codes", "identity_rules", "identity_events", "special_documents")


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("fiscalspark-tests", shuffle_partitions=8)
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="fiscalspark-test-ckpt-"))
    yield session


def data_root() -> Path | None:
    value = os.environ.get("TEST_DATA_DIR")
    return Path(value) if value else None


def data_dir(name: str) -> str:
    root = data_root()
    if root is None or not (root / name).is_dir():
        pytest.skip(f"TEST_DATA_DIR does not hold {name}")
    return str(root / name)


def normalise(value):
    """Comparable form of a cell from either engine."""
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return str(value.quantize(Decimal("0.01")))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)
