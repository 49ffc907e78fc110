"""Sessions against a brute force, IP decoding and geolocation, and streaming windows with late rows and restarts."""

import datetime as dt
import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from loomkit.functions.network import geolocate, ipv4_to_long
from loomkit.operators.sessions import sessionize


def brute_sessions(rows, gap):
    out = []
    by = {}
    for k, ts in rows:
        if ts is not None:
            by.setdefault(k, []).append(ts)
    for k, ts in by.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - last).total_seconds() > gap:
                out.append((k, start, last + dt.timedelta(seconds=gap), n))
                start, n = t, 0
            last = t
            n += 1
        out.append((k, start, last + dt.timedelta(seconds=gap), n))
    return sorted(out, key=repr)


def test_sessionize_matches_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    rows = []
    t = base
    for _ in range(400):  # one hot key with sessions crossing many bucket edges
        t += dt.timedelta(seconds=rnd.choice([1, 30, 299, 300, 301, 900, 3599, 3600, 7200]))
        rows.append(("hot", t))
    rows += [("cold", base + dt.timedelta(minutes=m)) for m in (0, 5, 10, 16)]  # exactly 5 minutes does not split
    rows += [(None, base), (None, base + dt.timedelta(minutes=3)), ("cold", None)]
    rows += [("hot", rows[5][1])]  # a repeated timestamp
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    for bucket in (300, 3600, 86400):
        got = sorted(((r.k, r.session_start, r.session_end, r.event_count)
                      for r in sessionize(df, ["k"], "ts", 300, bucket).collect()), key=repr)
        assert got == brute_sessions(rows, 300)


def test_ipv4_and_geolocation(spark):
    ranges = spark.createDataFrame(
        [(0, 16777215, "-", None, ""), (16777216, 16777471, "AU", "Queensland", "Brisbane"),
         (3232235520, 3232301055, "ZZ", "Private", None)],
        "ip_from bigint, ip_to bigint, country_code string, region_name string, city_name string")
    ips = spark.createDataFrame([("1.0.0.5",), ("1.0.1.5",), ("192.168.1.1",), ("256.1.1.1",), ("::1",), ("",), (None,), ("0.0.0.0",)], "ip string")
    got = {r.ip: r.geodata for r in geolocate(ips, "ip", ranges).collect()}
    assert got["1.0.0.5"] == '{"country":"AU","state":"Queensland","city":"Brisbane"}'
    assert got["192.168.1.1"] == '{"country":"ZZ","state":"Private","city":""}'
    assert got["0.0.0.0"] == '{"country":"-","state":"","city":""}'
    for unknown in ("1.0.1.5", "256.1.1.1", "::1", "", None):
        assert got[unknown] == "{}"
    nums = {r.ip: r.n for r in ips.select("ip", ipv4_to_long(F.col("ip")).alias("n")).collect()}
    assert nums["192.168.1.1"] == 3232235777 and nums["256.1.1.1"] is None


def _message(i, ts, host, offset=None):
    # Made-up hit messages for the test.
    value = '{"url": "/", "host": "%s", "ip": "1.2.3.4", "event_time": "%s"}' % (host, ts.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z")
    return ("hits", 0, offset if offset is not None else i, ts, value)


def _write_batch(spark, folder, idx, rows):
    tmp = tempfile.mkdtemp(prefix="run-batch-")
    spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, msg_timestamp timestamp, value string") \
        .coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(tmp, part), os.path.join(folder, f"{idx:05d}.parquet"))
    os.utime(os.path.join(folder, f"{idx:05d}.parquet"), (1_700_000_000 + idx, 1_700_000_000 + idx))


def _windows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len({r[:-1] for r in rows})
    return sorted(rows, key=repr)
