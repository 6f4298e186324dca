"""Column expressions with explicit missing-value rules.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: str | Column) -> Column:
    """Sum that is NULL when any input of the group is NULL (no ``na.rm``)."""
    x = col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double."""
    return F.round(col(c), digits)


def similarity(moh: str | Column = "moh", pepfar: str | Column = "pepfar") -> Column:
    """Agreement of two non-negative values: smaller / larger, 1 when both are 0."""
    m, p = col(moh), col(pepfar)
    return (F.when(m.isNull() | p.isNull(), F.lit(None).cast("double"))
            .when((m == 0) & (p == 0), F.lit(1.0))
            .otherwise(F.try_divide(F.least(m, p), F.greatest(m, p))))


def na_text(c: str | Column) -> Column:
    """Text of a column where a missing value prints as ``NA``."""
    return F.coalesce(col(c).cast("string"), F.lit("NA"))


def slash_path(*parts: str | Column) -> Column:
    """Join parts with ``/``; a missing part prints as ``NA``."""
    return F.concat_ws("/", *[na_text(p) for p in parts])


def hierarchy_path(ou="ou", snu1="snu1", snu2="snu2", snu3="snu3",
                   facility="facility") -> Column:
    """``ou/snu1/snu2/facility`` when snu3 is missing, else with snu3 inserted."""
    return (F.when(col(snu3).isNull(), slash_path(ou, snu1, snu2, facility))
            .otherwise(slash_path(ou, snu1, snu2, snu3, facility)))


def in_list(c: str | Column, values: Sequence | None) -> Column:
    """Membership filter: ``None`` keeps everything, an empty list keeps nothing.

    A missing value is never a member (``coalesce`` to false, so the test is safe
    under negation).
    """
    if values is None:
        return F.lit(True)
    values = list(values)
    if not values:
        return F.lit(False)
    return F.coalesce(col(c).isin(values), F.lit(False))


def as_int_list(values: Iterable | None) -> list[int] | None:
    """Fiscal-year lists may come from a menu as text; compare them as integers."""
    if values is None:
        return None
    return [int(v) for v in values]


def count_distinct_with_null(c: str | Column, cond: Column | None = None) -> Column:
    """Distinct count where a missing value counts as one more distinct value."""
    x = col(c)
    if cond is None:
        cond = F.lit(True)
    return (F.count_distinct(F.when(cond, x))
            + F.max(F.when(cond & x.isNull(), F.lit(1)).otherwise(F.lit(0))))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, c: str | Column) -> Column:
    return F.sum(F.when(cond, col(c)))


def whole_number_text(c: str | Column) -> Column:
    """A double that holds a whole number, printed without separators or decimals."""
    return F.format_string("%.0f", col(c))


def fixed_decimals_text(c: str | Column, digits: int) -> Column:
    """Text with exactly ``digits`` decimals, half away from zero, no separators."""
    rounded = F.round(col(c).cast("decimal(38,10)"), digits)
    return rounded.cast(f"decimal(38,{digits})").cast("string")


def thousands_text(c: str | Column) -> Column:
    """Whole number, halves away from zero, with comma thousands separators (``12,345``);
    NULL stays NULL."""
    return F.format_number(F.round(col(c).cast("decimal(38,10)"), 0), 0)


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp (independent of the session zone)."""
    return F.unix_micros(col(c))


def fiscal_year_end_micros(period: str | Column) -> Column:
    """Last microsecond (UTC) of fiscal year ``period``: ``period-09-30 23:59:59.999999``."""
    end_day = F.unix_date(F.make_date(col(period), F.lit(9), F.lit(30)))
    return (end_day.cast("long") + 1) * F.lit(86_400_000_000) - 1


YEAR_MICROS = 365 * 86_400_000_000


def is_late(last_updated: str | Column, period: str | Column) -> Column:
    """Updated more than 365 days after the end of its fiscal year."""
    return (micros(last_updated) - fiscal_year_end_micros(period)) > F.lit(YEAR_MICROS)


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    day = F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")
