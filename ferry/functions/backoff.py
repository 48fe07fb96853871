"""Adaptive polling interval.

After ``n`` consecutive empty polls a job waits ``base`` seconds while
``n < threshold``, and ``min(base * multiplier ** (n - threshold), cap)``
afterwards. Below the threshold the cap is not applied, so a base above the
cap is returned unchanged there. The power is taken in double precision and
capped before the cast, so long streaks cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def backoff_interval(streak: Column, base: Column, threshold: Column,
                     multiplier: Column, cap: Column) -> Column:
    grown = base.cast("double") * F.pow(multiplier.cast("double"), (streak - threshold).cast("double"))
    capped = F.least(grown, cap.cast("double"))
    return F.when(streak < threshold, base.cast("bigint")).otherwise(capped.cast("bigint"))
