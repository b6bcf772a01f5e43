"""Strict month/day/year parsing of the sales export's date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit year; month and day take one or two digits; no surrounding spaces.
MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"
MDY_FORMAT = "M/d/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy(c: str | Column) -> Column:
    """Date of `c` when the text is a real month/day/year date, else null (lenient)."""
    c = _col(c)
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, MDY_FORMAT))


def require_date(parsed: Column, raw: str | Column, name: str) -> Column:
    """`parsed`, but fail the running job when it is null (strict mode).

    The check is an expression, so it runs on the executors while the plan is evaluated and
    no extra pass over the data is needed."""
    raw = _col(raw)
    message = F.concat(
        F.lit(f"invalid {name}: "), F.coalesce(F.concat(F.lit("'"), raw, F.lit("'")), F.lit("null"))
    )
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def must(condition: Column, message: Column) -> Column:
    """A filter condition that keeps every row but fails the running job where `condition` isn't true.
    Unlike a computed column, a filter is never pruned, so no report can skip the check."""
    return F.when(condition, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))


def is_valid_mdy(c: str | Column) -> Column:
    """True when `c` parses under the strict rule; false for null or bad text (never null)."""
    return F.coalesce(parse_mdy(c).isNotNull(), F.lit(False))
