"""Decimal rounding that matches rounding the exact double value.

`format_number` formats the exact binary value of a double with HALF_EVEN
rounding (and a fixed US locale), so 2.675 -> 2.67 and 0.125 -> 0.12, which
is what rounding a double to d decimals in Python gives. Spark's `round` and
`bround` go through the shortest decimal string instead and disagree on such
values. It is only used on aggregated figures, never per input row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column | str, decimals: int = 2) -> Column:
    c = F.col(x) if isinstance(x, str) else x
    return F.regexp_replace(F.format_number(c.cast("double"), decimals), ",", "").cast("double")
