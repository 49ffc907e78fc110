"""Activity bitmaps: a window of days packed into the bits of a long."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shiftleft(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def day_bit(day: Column, as_of: Column, width: int, order: str = "msb", lag_days: int = 0) -> Column:
    """The bit of one active day in a ``width``-day bitmap ending at ``as_of``.

    ``k`` is the number of days from ``day`` to ``as_of`` (less ``lag_days``).  With ``order='msb'``
    the as-of day holds the highest bit (``width - 1 - k``); with ``'lsb'`` it
    holds bit 0 (``k``).  Days outside ``0 <= k < width`` give 0.
    """
    if not 1 <= width <= 63:
        raise ValueError("width must lie in 1..63 so the bitmap fits a signed long")
    if order not in ("msb", "lsb"):
        raise ValueError("order must be 'msb' or 'lsb'")
    k = F.datediff(as_of, day) - F.lit(lag_days)
    pos = (F.lit(width - 1) - k) if order == "msb" else k
    return F.when((k >= 0) & (k < width), _shiftleft(F.lit(1).cast("long"), pos.cast("int"))).otherwise(F.lit(0).cast("long"))


def datelist_to_bits(dates: Column, as_of: Column, width: int = 32, order: str = "msb", lag_days: int = 0) -> Column:
    """Fold an array of dates into a bitmap of the ``width`` days ending at ``as_of``.

    Dates are treated as a set; repeated dates set their bit once.  Runs as an
    array fold inside the row, so no join or explode is needed.
    """
    return F.aggregate(
        F.coalesce(dates, F.array().cast("array<date>")),
        F.lit(0).cast("long"),
        lambda acc, d: acc.bitwiseOR(day_bit(d, as_of, width, order, lag_days)),
    )


def bits_in_range(bits: Column, low: int, high: int, width: int = 32, order: str = "msb") -> Column:
    """Number of set bits for days ``low..high`` days before the as-of day."""
    mask = 0
    for k in range(low, high + 1):
        pos = (width - 1 - k) if order == "msb" else k
        mask |= 1 << pos
    return F.bit_count(bits.bitwiseAND(F.lit(mask).cast("long"))).cast("int")


def activity_metrics(bits: Column, width: int = 32, order: str = "msb") -> dict[str, Column]:
    """Monthly and weekly activity measures of a bitmap: active-day counts and flags.

    ``l32`` counts all set bits, ``l7`` the days 0-6 before the as-of day and
    ``weekly_active_previous_week`` flags days 7-13.
    """
    l_all = F.bit_count(bits).cast("int")
    l7 = bits_in_range(bits, 0, 6, width, order)
    prev7 = bits_in_range(bits, 7, 13, width, order)
    return {
        "monthly_active": l_all > 0,
        "l32": l_all,
        "weekly_active": l7 > 0,
        "l7": l7,
        "weekly_active_previous_week": prev7 > 0,
    }
