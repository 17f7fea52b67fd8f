"""Scoring formulas of the usage model, as column expressions.

``u`` is a usage score and ``n`` an NPS score, both already imputed; values
outside their nominal ranges are used as given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def activity_rate(u: Column) -> Column:
    """Expected events per day: 0.2 + (u / 100) * 3.8."""
    return (F.lit(0.2) + (u.cast("double") / F.lit(100.0)) * F.lit(3.8)).cast("double")


def payment_failure_probability(u: Column, n: Column) -> Column:
    """min(0.35, 0.05 + max(0, 50 - u) / 200 + max(0, 7 - n) / 20)."""
    ud, nd = u.cast("double"), n.cast("double")
    raw = (F.lit(0.05)
           + F.greatest(F.lit(0.0), F.lit(50.0) - ud) / F.lit(200.0)
           + F.greatest(F.lit(0.0), F.lit(7.0) - nd) / F.lit(20.0))
    return F.least(F.lit(0.35), raw).cast("double")


def ticket_probability(u: Column, n: Column) -> Column:
    """min(0.02, 0.002 + max(0, 40 - u) / 20000 + max(0, 6 - n) / 5000)."""
    ud, nd = u.cast("double"), n.cast("double")
    raw = (F.lit(0.002)
           + F.greatest(F.lit(0.0), F.lit(40.0) - ud) / F.lit(20000.0)
           + F.greatest(F.lit(0.0), F.lit(6.0) - nd) / F.lit(5000.0))
    return F.least(F.lit(0.02), raw).cast("double")


def baseline_csat(n: Column) -> Column:
    """n / 2 rounded half to even, clamped to 1..5."""
    half = F.bround(n.cast("double") / F.lit(2.0), 0)
    return F.least(F.lit(5), F.greatest(F.lit(1), half.cast("int"))).cast("int")
