"""Write web pages as WARC archives and read such archives back.

Payloads may hold the very bytes that open a record, so a reader can't split an
archive at those bytes alone.  Each task reports the records that might start
in its part of a file and where each would end.  Jumping from the file's start
along those ends, twice as far each time, leaves the records that really exist.
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.batches import spans
from loomkit.llm.shared_tables import stored
from loomkit.sources.tables import read_table
from loomkit.workspace import join_path, new_run_dir

OPENING = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
# The kind of revisit record that this module writes, as the WARC standard names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
# Shorter payloads are stored again each time.
REVISIT_BYTES = 100


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each page to uncompressed WARC files in a new folder.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  The payload is the page's HTML, empty where it is null.  Of equal
    payloads of at least ``REVISIT_BYTES`` bytes, that of the smallest
    ``page_id`` is stored as a response; the others become revisit records
    that refer to it.  A null url leaves out the target header.
    """
    payload = F.coalesce("html", F.lit(""))
    named = pages.select(
        "page_id",
        F.regexp_replace("url", "[\\r\\n]", "").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.octet_length(payload).alias("bytes"),
    )
    repeated = (
        named.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    rows = named.join(stored(repeated, "repeated_payloads"), "digest", "left")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("page_id"))
    http = F.concat_ws(
        "\r\n",
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), "bytes"),
    )
    block = F.concat(http, F.lit(BREAK), F.when(revisit, "").otherwise(F.col("payload")))
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.lit(f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: <"), "url", F.lit(">")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "original", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    # Every record ends in an empty line, which is the writer's line separator.
    rows.withColumn("block", block).select(F.concat(F.lit(OPENING), header, F.lit(BREAK), "block")).write.option(
        "lineSep", BREAK
    ).text(path)


def _field(header: Column, name: str, value: str = "([^\\r\\n]*)") -> Column:
    found = F.regexp_extract(header, f"(?i)(?:^|\\r\\n){name}:[ \\t]*{value}", 1)
    return F.when(found != "", found)


def _bytes_from(value: Column, skipped: Column) -> Column:
    return F.substring(value, skipped + 1, F.octet_length(value))


def _with_header(rows: DataFrame) -> DataFrame:
    """Split ``value``, which starts behind a record's opening, into header and block."""
    header = F.substring_index(F.col("value"), BREAK, 1)
    return (
        rows.withColumn("header", header)
        .withColumn("header_bytes", F.octet_length("header") + len(BREAK))
        .withColumn("block_bytes", _field(F.col("header"), "Content-Length", "(\\d{1,18})").cast("long"))
    )


def _record(value: Column, header: Column, header_bytes: Column, block_bytes: Column) -> Column:
    """Type, names, size and digest of one whole record; the digest of a stored payload is that of its bytes."""
    block = F.substring(value.cast("binary"), header_bytes + 1, block_bytes.cast("int"))
    http = F.substring_index(block.cast("string"), BREAK, 1)
    payload = _bytes_from(block, F.octet_length(http) + len(BREAK))
    kind = _field(header, "WARC-Type")
    revisit = kind == "revisit"
    return F.struct(
        kind.alias("record_type"),
        _field(header, "WARC-Record-ID", "<([^>]*)>").alias("record_id"),
        _field(header, "WARC-Refers-To", "<([^>]*)>").alias("refers_to"),
        _field(header, "WARC-Target-URI", "<?([^\\r\\n]*?)>?(?=\\r\\n|$)").alias("url"),
        F.when(revisit, _field(http, "Content-Length", "(\\d{1,18})").cast("long"))
        .otherwise(F.octet_length(payload))
        .alias("payload_bytes"),
        F.when(revisit, _field(header, "WARC-Payload-Digest", "sha256:(\\w+)"))
        .otherwise(F.sha2(payload, 256))
        .alias("payload_digest"),
    )


def _reachable(rows: pa.Table) -> pa.Table:
    """Keep the records of one file that a chain of records from its start leads to.

    The rows are what lies between two openings, without its bytes.  Each row
    of a record that exists is returned with the record's offset and its place
    in it; ``record`` stays only where the row is the whole record.
    """
    rows = rows.sort_by([("part", "ascending"), ("row", "ascending")])
    sizes = rows.column("bytes").to_numpy() + len(OPENING)
    # The first row lies before the first opening; each other one starts with the opening before it.
    offsets = np.cumsum(sizes) - sizes - len(OPENING)
    lengths = rows.column("span").to_pylist()
    ends = np.array([-1 if s is None else o + s for o, s in zip(offsets.tolist(), lengths, strict=True)])
    count = len(offsets)
    following = np.searchsorted(offsets[1:], ends) + 1
    following = np.where((ends >= 0) & (following < count) & (np.append(offsets, -1)[following] == ends), following, 0)
    reached = np.zeros(count, dtype=bool)
    if count > 1 and offsets[1] == 0:
        reached[1] = True
    while following.any():
        reached[following[reached]] = True
        following = following[following]
    reached[0] = False
    # The last record of a chain must also fit into the file.
    total = int(sizes.sum()) - len(OPENING)
    records = np.flatnonzero(reached & (ends >= 0) & (ends <= total))
    pieces = np.searchsorted(offsets[1:], ends[records]) + 1 - records
    at, first = spans(records, pieces), np.repeat(records, pieces)
    found = rows.take(pa.array(at))
    record = found.column("record").combine_chunks()
    return pa.table(
        {
            "path": found.column("path"),
            "offset": pa.array(offsets[first], pa.int64()),
            "place": pa.array(at - first, pa.int64()),
            "name": found.column("name"),
            "record": pc.if_else(pa.array(np.repeat(pieces == 1, pieces)), record, pa.scalar(None, record.type)),
        }
    )


def _joined(pieces: DataFrame, rows: DataFrame) -> DataFrame:
    """Put records together from their pieces, whose bytes are found in ``rows`` by name."""
    texts = rows.select("name", "value").join(pieces.select("name"), "name", "left_semi").dropDuplicates(["name"])
    ordered = F.array_sort(F.collect_list(F.struct("place", "value")))
    return (
        pieces.join(texts, "name")
        .groupBy("path", "offset")
        .agg(ordered.alias("pieces"))
        .select("path", "offset", F.array_join("pieces.value", OPENING).alias("value"))
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``,
    ``refers_to``, ``url``, ``payload_bytes`` and ``payload_digest`` (SHA-256).
    For revisits the last two describe the payload referred to.  Records behind
    a damaged one can't be reached and are left out, as is a last record that
    was cut off.  Openings are told apart in payloads, not in headers.

    The files are read again for records whose payload holds openings.  Their
    pieces are found by digest, as Spark may split the files differently then.
    """
    rows = spark.read.option("lineSep", OPENING).text(path)
    rows = rows.select(
        "value",
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.octet_length("value").cast("long").alias("bytes"),
        F.unhex(F.sha2("value", 256)).alias("name"),
    )
    split = _with_header(rows).withColumn(
        "span", len(OPENING) + F.col("header_bytes") + F.col("block_bytes") + len(BREAK)
    )
    complete = F.coalesce(F.col("span") == F.col("bytes") + len(OPENING), F.lit(False))
    record = _record(*(F.col(c) for c in ("value", "header", "header_bytes", "block_bytes")))
    possible = split.select("path", "part", "row", "bytes", "span", "name", F.when(complete, record).alias("record"))
    kind = possible.schema["record"].dataType.simpleString()
    chained = stored(
        possible.groupBy("path").applyInArrow(
            _reachable, f"path string, offset long, place long, name binary, record {kind}"
        ),
        "archive_records",
    )
    pieces = stored(chained.where("record IS NULL").drop("record"), "archive_pieces")
    joined = _with_header(_joined(pieces, rows)).select("path", "offset", record.alias("record"))
    whole = chained.where("record IS NOT NULL").select("path", "offset", "record")
    return whole.unionAll(joined).select("path", "offset", "record.*")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and return what the archives hold of each."""
    path = join_path(new_run_dir(spark, "web_archive"), "records")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = F.regexp_extract("record_id", "^urn:page:(-?\\d+)$", 1).cast("long")
    original = F.regexp_extract("refers_to", "^urn:page:(-?\\d+)$", 1).cast("long")
    return read_archives(spark, path).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", original.alias("refers_to")
    )
