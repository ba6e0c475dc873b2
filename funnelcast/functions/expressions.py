"""Column expressions shared by the cleaning rules and the reports.

All arithmetic on money and ratios is exact: money is a decimal, and means
and percentages are rounded half up with integer division, so results do not
depend on floating-point summation order or on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
"""Type of one cleaned amount: cents, below 10^16 currency units."""

MONEY_TOTAL = "decimal(38,2)"
"""Type of every sum, mean or share of money in the reports."""


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_flag(c: str | Column) -> Column:
    """1 when the value is exactly 1, else 0 (NULL, 2 and -1 give 0)."""
    return col(c).eqNullSafe(1).cast("int")


def money(c: str | Column) -> Column:
    """A double rounded half up to cents from its shortest decimal form.

    NULL when the value is NaN, infinite, or 10^16 or more after rounding.
    """
    return col(c).try_cast(MONEY)


def valid_amount(c: str | Column) -> Column:
    """Amount rule of the sales cleaning: finite, above 0, representable in cents."""
    return (col(c) > 0) & money(c).isNotNull()


def int_div(a: Column, b: Column) -> Column:
    """Integer (floor for non-negative operands) division, exact on longs and decimals."""
    return F.call_function("div", a, b)


def total_money(c: str | Column) -> Column:
    """Exact sum of money as decimal(38,2); NULL over no rows."""
    return F.sum(col(c)).cast(MONEY_TOTAL)


def mean_money(total: str | Column, count: str | Column) -> Column:
    """total / count rounded half up to cents from the exact quotient.

    Works in integer cents: floor((2c + n) / 2n). Amounts are positive, so
    the floor is the half-up rounding. 0.00 when count is 0.
    """
    cents = (col(total) * 100).cast("decimal(38,0)")
    n = col(count).cast("decimal(38,0)")
    mean_cents = int_div(cents * 2 + n, n * 2)
    return (
        F.when(col(count) > 0, (mean_cents.cast("decimal(38,0)") / 100).cast(MONEY_TOTAL))
        .otherwise(F.lit(0).cast(MONEY_TOTAL))
    )


def percent(num: str | Column, den: str | Column, zero: float | None = 0.0) -> Column:
    """100 * num / den as a double, rounded half up to 2 decimals from the exact fraction.

    Counts are non-negative, so floor((20000 num + den) / 2 den) is the
    half-up result in hundredths of a percent. ``zero`` is returned when
    den is 0 (or NULL).
    """
    n = col(num).cast("long")
    d = col(den).cast("long")
    hundredths = int_div(n * 20000 + d, d * 2)
    return F.when(d > 0, hundredths / F.lit(100.0)).otherwise(F.lit(zero).cast("double"))


def signed_percent(num: Column, den: Column) -> Column:
    """100 * num / den for a signed decimal numerator and positive denominator.

    Rounded half up (away from zero on ties) to 2 decimals from the exact
    fraction; NULL when den is not positive.
    """
    n = num.cast("decimal(38,2)")
    d = den.cast("decimal(38,2)")
    # Work in integer hundredths of a percent: |n| * 10000 / |d| in exact decimals.
    scaled_n = (F.abs(n) * 1000000).cast("decimal(38,0)")
    scaled_d = (d * 100).cast("decimal(38,0)")
    # The quotient can exceed 64 bits, so whole parts are taken with decimals only.
    top, bottom = scaled_n * 2 + scaled_d, scaled_d * 2
    magnitude = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, signed / F.lit(100.0))


def money_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den of two non-negative amounts as a double, rounded half up to 2 decimals from the exact fraction.

    NULL when den is 0.
    """
    top = (col(num) * 100).cast("decimal(38,0)") * 200
    cents = (col(den) * 100).cast("decimal(38,0)")
    top, bottom = top + cents, cents * 2
    return F.when(col(den) > 0, ((top - top % bottom) / bottom).cast("decimal(38,0)") / F.lit(100.0))


def title_channel(c: str | Column) -> Column:
    """Normalised channel: surrounding spaces removed, each word title-cased.

    Only the space character delimits words and is trimmed; tabs stay.
    """
    return F.initcap(F.trim(col(c)))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(col(c), "month")


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))
