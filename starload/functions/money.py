"""Exact sums of money columns.

Doubles added in different orders can differ in the last bits, so results
would depend on partitioning. Summing as a fixed-point decimal is exact and
order-independent; the result is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 18 digits before the point and 10 after it; sums may have 28 before it.
MONEY_DECIMAL = "decimal(28,10)"


def exact_sum(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_DECIMAL)).cast("double")
