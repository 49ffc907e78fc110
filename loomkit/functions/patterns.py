"""Ordered SQL ``LIKE`` rules that map raw text to a label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Referrer traffic channels: ordered, case-sensitive LIKE patterns and their channel.
REFERRER_CHANNEL_RULES = (
    ("%careerweb%", "Careerweb"),
    ("%chrp.co%", "Chirp"),
    ("%searchly%", "Searchly"),
    ("%plnk%", "Careerweb"),
    ("%brightlane%", "On Site"),
    ("%orchidwave%", "On Site"),
)


def classify_by_pattern(value: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Label of the first ``LIKE`` pattern that matches; unmatched text is kept as it is.

    Matching is case-sensitive and anywhere in the text when the pattern is
    wrapped in ``%``.  NULL stays NULL.
    """
    expr = None
    for pattern, label in rules:
        cond = value.like(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return value if expr is None else expr.otherwise(value)
