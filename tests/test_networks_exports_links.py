"""Client networks, lossless CSV, distances in a graph, resumed yearly tables and left enrichment."""

import datetime as dt
import ipaddress
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loomkit.functions.network import client_network
from loomkit.operators.graph import distances
from loomkit.operators.reports import attach_attributes
from loomkit.plans import actors, matches
from loomkit.sources.tables import read_csv, write_csv

# Spellings of addresses, valid and broken, made up for the test.
ADDRESSES = """
1.2.3.4 1.2.3.04 255.255.255.255 256.1.1.1 1.2.3 1.2.3.4.5 1.2.3.4. .1.2.3.4 0.0.0.0 10.0.0.1
:: ::1 1:: 2001:db8::1 2001:DB8:0:0:0:0:0:1 2001:0db8:0000:0000:0000:0000:0000:0001 2001:db8:0:1::5 2001:db8:0:1:0:0:0:5
0:0:0:1::2 1:0:0:2::3 1:0:0:0:5:6:7:8 a:b:c:d:e:f:0:1 a:b:c:d:e:f:0.0.0.1 ::ffff:1.2.3.4 ::FFFF:102:304 ::1.2.3.4 64:ff9b::1.2.3.4
1:2:3:4:5:6:7:: ::2:3:4:5:6:7:8 1:2:3:4:5:6:7:8 1:2:3:4:5:6:7 1:2:3:4:5:6:7:8:9 1:2:3:4:5:6:7:8:: ::1:2:3:4:5:6:7:8
1::2::3 ::: :1 1: : 12345:: g:: fe80::1%eth0 2001:db8::/64 1:2:3:4:5:6:7:1.2.3.4 1:2:3:4:5:6:1.2.3.04 ::1.2.3 1.2.3.4:: unknown
""".split() + ["", " 1.2.3.4", "1.2.3.4 ", "::1 ", "1.2.3.4\n", "::1\n", None]


def plain_network(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None, None
    if "%" in text:
        return None, None
    network = ipaddress.ip_network((address, 24 if address.version == 4 else 64), strict=False)
    return str(network), address


def test_networks_of_all_spellings(spark):
    rows = spark.createDataFrame([(a,) for a in ADDRESSES], "ip string")
    got = {r.ip: (r.client.network, r.client.address) for r in rows.select("ip", client_network(F.col("ip")).alias("client")).collect()}
    want = {a: plain_network(a) for a in ADDRESSES}
    assert {a: g[0] for a, g in got.items()} == {a: w[0] for a, w in want.items()}
    for one in ADDRESSES:
        for other in ADDRESSES:
            assert (got[one][1] == got[other][1]) == (want[one][1] == want[other][1]), (one, other)


def test_csv_keeps_every_value(spark, tmp_path):
    texts = [None, "", " ", ' a"b ', '"', '""', "a,b", "a\nb", "a\r\nb", "\r", "\n", "\\", '\\"', "\\n", "null", "é", "'", "#x", "a\tb"]
    when = [None, dt.datetime(2023, 1, 1, 2, 3, 4, 567891), dt.datetime(1999, 12, 31, 23, 59, 59, 1)]
    rows = [(t, i % 3 or None, texts[-i], when[i % 3], [None, True, False][i % 3]) for i, t in enumerate(texts)] * 2
    frame = spark.createDataFrame(rows, "a string, n bigint, b string, t timestamp, f boolean")
    write_csv(frame.repartition(3), str(tmp_path / "out"))
    assert sorted(map(repr, read_csv(spark, str(tmp_path / "out"), frame.schema).collect())) == sorted(map(repr, frame.collect()))


def test_imported_exports_are_profiled(spark, tmp_path):
    frame = spark.createDataFrame([("a", 1), ("a", None), ("", 2), (None, 2)], "name string, n int")
    write_csv(frame, str(tmp_path / "things"))
    write_csv(frame.limit(0), str(tmp_path / "nothing"))
    got = matches.import_match_exports(spark, str(tmp_path), {"things": frame.schema, "nothing": frame.schema})
    assert {tuple(r) for r in got.collect()} == {
        ("things", "name", "string", 4, 1, 2), ("things", "n", "int", 4, 1, 2),
        ("nothing", "name", "string", 0, 0, 0), ("nothing", "n", "int", 0, 0, 0),
    }


def plain_distances(links, start):
    films, cast = defaultdict(set), defaultdict(set)
    for actor, film in links:
        films[actor].add(film)
        cast[film].add(actor)
    found, queue = {start: 0} if start in films else {}, deque([start] if start in films else [])
    while queue:
        one = queue.popleft()
        for other in {a for f in films[one] for a in cast[f]} - found.keys():
            found[other] = found[one] + 1
            queue.append(other)
    return {actor: found.get(actor) for actor in films}


@pytest.mark.parametrize("start", ["a0", "z", "nobody"])
def test_distances_equal_a_breadth_first_search(spark, start):
    links = [(f"a{i}", f"f{i + j}") for i in range(7) for j in (0, 1)] + [("z", "own"), ("y", "own"), ("lone", "solo"), ("a0", "f0")]
    links += [(f"crowd{i}", "f3") for i in range(300)]
    got = distances(spark.createDataFrame(links, "node string, film string"), "node", "film", start)
    assert {r.node: r.distance for r in got.collect()} == plain_distances(links, start)


def test_actor_separation_of_a_whole_table(spark, sf0001):
    table = pq.read_table(f"{sf0001}/actor_films.parquet", columns=["actorid", "filmid"]).to_pylist()
    links = [(r["actorid"], r["filmid"]) for r in table]
    films = defaultdict(set)
    for actor, film in links:
        films[actor].add(film)
    start = min(films, key=lambda a: (-len(films[a]), a))
    assert {r.actorid: r.distance for r in actors.actor_separation(spark, sf0001).collect()} == plain_distances(links, start)


def test_a_stopped_year_is_written_again_and_complete_ones_stay(spark, tmp_path):
    films = spark.createDataFrame(
        [("n1", "Ann", "One", 2001, 5, 7.5, "t1"), ("n1", "Ann", "Two", 2003, 5, 8.5, "t2"), ("n2", "Bo", "Two", 2003, 5, 8.5, "t2")],
        "actorid string, actor string, film string, year int, votes int, rating float, filmid string",
    )
    name, path = "stopped_actor_years", str(tmp_path)
    actors.append_actor_years(films, name, path, 2002, 1)
    # What a run leaves that was stopped while it wrote 2003.
    actors.put_partition(spark.read.parquet(f"{path}/snapshots/current_year=2001"), name, "current_year", 2003)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "snapshots").glob("current_year=200[12]/*")}
    # A new session knows the stored tables only by their folder.
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"DROP TABLE {name}_years")
    actors.append_actor_years(films, name, path, 2004, 2)
    rows = sorted((r.current_year, r.actorid, len(r.films), r.is_active) for r in spark.table(name).collect())
    assert rows == [
        (2001, "n1", 1, True), (2002, "n1", 1, False), (2003, "n1", 2, True), (2003, "n2", 1, True),
        (2004, "n1", 2, False), (2004, "n2", 1, False),
    ]
    assert {p: p.stat().st_mtime_ns for p in before} == before
    assert {(r.year, r.run) for r in spark.table(f"{name}_years").collect()} == {(2001, 1), (2002, 1), (2003, 2), (2004, 2)}


def test_events_without_a_key_are_kept_and_spread(spark):
    events = spark.range(4000).select("id", F.when(F.col("id") % 4 == 0, F.col("id") % 7).alias("device_id"))
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c"), (None, "d")], "device_id long, kind string")
    joined = attach_attributes(events, dim, "device_id", {"type": "kind"}).drop("none")
    plain = defaultdict(int)
    for r in joined.collect():
        plain[r.device_id, r.type] += 1
    sizes = {d: sum(1 for i in range(0, 4000, 4) if i % 7 == d) for d in range(7)}
    assert plain == {(None, None): 3000, (0, "a"): sizes[0], (1, "b"): sizes[1], (1, "c"): sizes[1], **{(d, None): sizes[d] for d in range(2, 7)}}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = attach_attributes(events, dim, "device_id", {"type": "kind"}).where("device_id is null")
        sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert max(sizes) < 1000
