"""Shared fixtures: one local Spark session and the table folders compared on."""

from __future__ import annotations

import os

import pytest

from facility_testing import data_root, make_session


@pytest.fixture(scope="session")
def spark():
    session = make_session()
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_dir(request):
    return os.path.join(data_root(), request.param)
