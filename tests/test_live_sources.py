"""Definitions that read their API or bucket directly. The API's responses are files made up for the test."""

from __future__ import annotations

import json
import os
import time

import pytest

from tidewater.plans.destination import Destination
from tidewater.sources.rest_api import _asked_wait

BASE = "https://api.example.org/v1"


@pytest.fixture()
def dest(spark, tmp_path):
    return Destination(spark, str(tmp_path / "lake"))


def definition(kind, config, credentials, disposition="append"):
    return {"spec_id": "s", "name": "s", "source_type": kind, "source_config": json.dumps(config),
            "source_credentials": json.dumps(credentials), "dataset_name": "raw", "write_disposition": disposition}


def test_the_wait_that_an_api_asks_for_is_kept():
    assert _asked_wait("90.5", 1) == 90.5
    assert _asked_wait(None, 2) == _asked_wait("soon", 2) == 2
    assert _asked_wait("Wed, 01 Jan 2020 00:00:00 GMT", 2) == 0
