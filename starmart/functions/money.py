"""Money columns: missing values and order-independent sums.

Sheets mark a missing amount as null or NaN.  Both count as missing: a sum
skips them and a group with nothing left sums to 0.  Sums run in decimal
arithmetic so the result is exact for amounts with up to six decimals and
does not depend on how rows are spread over partitions; it is returned as
a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Decimal type used to add money exactly.
SUM_TYPE = "decimal(38,6)"


def present(col: Column) -> Column:
    """The value with NaN turned into null."""
    return F.when(~F.isnan(col), col)


def as_decimal(col: Column) -> Column:
    return present(col).cast(SUM_TYPE)


def money_sum(col: Column, copies: Column | None = None) -> Column:
    """Sum skipping null and NaN, each amount ``copies`` times; 0 when nothing is left; as double."""
    return F.coalesce(decimal_sum(col, copies), F.lit(0).cast(SUM_TYPE)).cast("double")


def decimal_sum(col: Column, copies: Column | None = None) -> Column:
    """Exact partial sum (decimal, may be null) for later combination."""
    amount = as_decimal(col)
    return F.sum(amount if copies is None else amount * copies)
