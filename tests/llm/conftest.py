"""Folders of small tables for the training-data operators."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request) -> str:
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


@pytest.fixture(scope="session")
def larger() -> str:
    return os.path.join(data_root(), "sf0.1")
