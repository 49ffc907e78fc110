"""Ordered threshold classes such as a player's scoring class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring classes of a player's season points: strictly above 20, 15 and 10 points.
PLAYER_SCORING_TIERS = ((20, "star"), (15, "good"), (10, "average"))
# Quality classes of an actor's mean film rating: strictly above 8, 7 and 6.
ACTOR_QUALITY_TIERS = ((8, "star"), (7, "good"), (6, "average"))


def classify_tier(value: Column, thresholds: Sequence[tuple[float, str]], default: str = "bad") -> Column:
    """Label of the first threshold that ``value`` strictly exceeds, else ``default``.

    Thresholds are tried in the given order; a NULL value matches none of them
    and gets ``default``.
    """
    expr = None
    for limit, label in thresholds:
        cond = value > F.lit(limit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))
