"""IP addresses as text: numbers for range lookups, one spelling for each address, and networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for dotted IPv4 text with parts 0-255, else NULL."""
    parts = [F.regexp_extract(ip, _IPV4, i).cast("long") for i in range(1, 5)]
    valid = ip.rlike(_IPV4)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(valid, number)


def ip_range_blocks(ranges: DataFrame, block_bits: int = 16) -> DataFrame:
    """One row per IP range and ``/(32 - block_bits)`` block it touches, keyed by ``_block``.

    Ranges never overlap, so the table has at most ``#ranges + 2^(32-block_bits)``
    rows however the ranges are laid out: a bounded, broadcastable index that
    turns the range lookup into an equi-join on the block plus a range check.
    """
    return ranges.withColumn(
        "_block",
        F.explode(F.sequence(F.shiftright(F.col("ip_from"), block_bits), F.shiftright(F.col("ip_to"), block_bits))),
    )


def geolocate(
    df: DataFrame,
    ip: str,
    ranges: DataFrame,
    out: str = "geodata",
    block_bits: int = 16,
) -> DataFrame:
    """Add ``out``: ``{"country", "state", "city"}`` JSON for an IPv4 address inside a range, else ``{}``.

    NULL location fields become empty strings.  IPv6, empty, malformed and
    unlocated addresses get ``{}``.  Works on batch and streaming DataFrames
    (a stream-static left join).
    """
    index = ip_range_blocks(
        ranges.select("ip_from", "ip_to", "country_code", "region_name", "city_name"), block_bits
    ).select(
        F.col("_block").alias("_rb"), F.col("ip_from").alias("_rf"), F.col("ip_to").alias("_rt"),
        F.col("country_code").alias("_rc"), F.col("region_name").alias("_rr"), F.col("city_name").alias("_rcity"),
    )
    num = ipv4_to_long(F.col(ip))
    left = df.withColumn("_ipn", num).withColumn("_blk", F.shiftright(F.col("_ipn"), block_bits))
    cond = (F.col("_blk") == F.col("_rb")) & (F.col("_ipn") >= F.col("_rf")) & (F.col("_ipn") <= F.col("_rt"))
    joined = left.join(index, cond, "left")
    geo = F.when(
        F.col("_rf").isNotNull(),
        F.to_json(
            F.struct(
                F.coalesce(F.col("_rc"), F.lit("")).alias("country"),
                F.coalesce(F.col("_rr"), F.lit("")).alias("state"),
                F.coalesce(F.col("_rcity"), F.lit("")).alias("city"),
            )
        ),
    ).otherwise(F.lit("{}"))
    return joined.withColumn(out, geo).drop("_ipn", "_blk", "_rb", "_rf", "_rt", "_rc", "_rr", "_rcity")


_STRICT_IPV4 = r"^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(?!\z)|\z)){4}\z"


def is_ipv4(ip: Column) -> Column:
    """Whether the text is four decimal numbers from 0 to 255 without leading zeros, joined by dots."""
    return F.coalesce(ip.rlike(_STRICT_IPV4), F.lit(False))


def ipv6_groups(ip: Column) -> Column:
    """The eight groups of an IPv6 address as four lower-case hex digits each, NULL for any other text.

    Reads every text form: groups with or without leading zeros, ``::`` for one
    or more groups of zeros, and an IPv4 address in place of the last two.
    """
    tail = F.regexp_extract(ip, r"^[0-9a-fA-F:]*:([0-9.]+)\z", 1)
    number = ipv4_to_long(tail)
    last_two = F.concat_ws(":", F.hex(F.shiftright(number, 16)), F.hex(number.bitwiseAND(0xFFFF)))
    has_tail = ip.contains(".")
    text = F.lower(F.when(~has_tail, ip).when(is_ipv4(tail), F.concat(F.regexp_replace(ip, r"[0-9.]+\z", ""), last_two)))
    halves = F.split(text, "::", -1)

    def groups(half: Column) -> Column:
        return F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":", -1))

    left, right = groups(halves[0]), groups(F.try_element_at(halves, F.lit(2)))
    whole = F.when(F.size(halves) == 1, left).when(
        (F.size(halves) == 2) & (F.size(left) + F.size(right) < 8),
        F.concat(left, F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right)), right),
    )
    valid = (F.size(whole) == 8) & F.forall(whole, lambda g: g.rlike(r"^[0-9a-f]{1,4}\z"))
    return F.when(valid, F.transform(whole, lambda g: F.lpad(g, 4, "0")))


def client_network(ip: Column) -> Column:
    """``struct(network, address)``: the /24 of an IPv4 or the /64 of an IPv6 address, and one spelling of the address.

    Both are NULL for text that isn't an address.
    """
    groups = ipv6_groups(ip)
    # The last four groups of a /64 are zeros, which is always the longest run to shorten.
    first = F.regexp_replace(F.array_join(F.slice(groups, 1, 4), ":"), "(^|:)0{1,3}(?=[0-9a-f])", "$1")
    ipv6 = F.concat(F.regexp_replace(first, "(^|:)0(:0)*\\z", ""), F.lit("::/64"))
    network = F.when(is_ipv4(ip), F.concat(F.substring_index(ip, ".", 3), F.lit(".0/24"))).otherwise(ipv6)
    return F.struct(network.alias("network"), F.when(is_ipv4(ip), ip).otherwise(F.array_join(groups, ":")).alias("address"))
