"""Strict decoding of hit messages, late redeliveries, and streams over one file or many."""

import datetime as dt
import json

from loomkit.functions.network import ipv4_to_long
from loomkit.sources.tables import WEB_EVENTS_SCHEMA
from pyspark.sql import functions as F

START = dt.datetime(2023, 1, 5, 12)


def _message(offset, at=START, value=None):
    # Made up for the test.
    body = {"url": f"/{offset}", "host": "a", "ip": "1.2.3.4", "event_time": f"{at:%Y-%m-%dT%H:%M:%S}.000Z"}
    return ("hits", 0, offset, at, json.dumps(body) if value is None else value)


def test_an_address_ends_where_its_text_ends(spark):
    rows = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\n",)], "ip string")
    assert [r[0] for r in rows.select(ipv4_to_long(F.col("ip"))).collect()] == [16909060, None]
