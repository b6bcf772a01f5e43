"""Money arithmetic on the exported double columns, done in decimals where exactness matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any exported amount, with room for sub-cent noise before rounding.
_MONEY = "decimal(38,6)"


def cents(c: str | Column) -> Column:
    """The amount rounded to cents as an exact decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast(_MONEY), 2)


def revenue_matches(units: str = "units_sold", price: str = "unit_price",
                    revenue: str = "total_revenue") -> Column:
    """True when revenue in cents equals units x price rounded to cents, compared as decimals.

    Floating-point equality would reject correct rows such as 3 x 1.10; decimals do not."""
    expected = F.round(F.col(units).cast("decimal(20,0)") * F.col(price).cast(_MONEY), 2)
    return F.coalesce(cents(revenue) == expected, F.lit(False))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when either side is null or the denominator is zero."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num, den)
