"""Exact money sums.

Double addition depends on the order rows arrive in, which changes with
partitioning, so equal true totals (for example two names sharing one
id) could compare unequal and flip a sort.  Sums are taken over
DECIMAL(38, 10) instead - exact for amounts with up to ten decimals and
independent of row order - and returned as DOUBLE.  Amounts too large for
that, infinities and NaN are summed as doubles and added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

MONEY_DECIMAL = "decimal(38,10)"
# Below this, ten thousand million amounts still add up within the decimal's range.
EXACT_BELOW = 1e18


def money_sum(c: Column | str, over: WindowSpec | None = None) -> Column:
    """Order-independent sum of a money column; NULLs skipped, NULL when all are NULL.

    With ``over`` the sum is taken over that window instead of a group.
    """
    col = F.col(c) if isinstance(c, str) else c
    in_range = F.abs(col) < F.lit(EXACT_BELOW)
    exact = F.sum(F.when(in_range, col.try_cast(MONEY_DECIMAL)))
    rest = F.sum(F.when(~in_range, col.cast("double")))
    if over is not None:
        exact, rest = exact.over(over), rest.over(over)
    exact = exact.cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)
