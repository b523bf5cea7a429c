"""Column expressions shared by the reports.

Each function takes and returns a ``Column`` built from Spark's own functions,
so every rule stays inside whole-stage code generation; nothing here runs
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casecost.params import ISSUE_OP, LINE_AMOUNT, RETURN_OP

MICROS_PER_HOUR = 3_600_000_000.0


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _binary(x: Column | str) -> Column:
    """Text parsed character by character ignores any collation of its column."""
    return F.collate(_c(x), "UTF8_BINARY")


def zero_if_null(x: Column | str) -> Column:
    """A missing amount counts as 0 (keeps the decimal type of ``x``)."""
    return F.coalesce(_c(x), F.lit(0))


def first_present(*columns: Column | str, default: str) -> Column:
    """The first non-null of ``columns``, else ``default``.

    An empty string is a value, not a missing one.
    """
    return F.coalesce(*[_c(c) for c in columns], F.lit(default))


def line_amount(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """quantity x price of one line, exact; null if either factor is null."""
    return (_c(quantity) * _c(price)).cast(LINE_AMOUNT)


def signed_amount(op: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Signed value of a stock movement.

    Issues (``S2``) add quantity x price, returns (``E4``) subtract it, any
    other or missing type is 0. Types compare exactly: ``'s2'`` is not an issue.
    """
    amount = line_amount(quantity, price)
    return (
        F.when(_c(op) == ISSUE_OP, amount)
        .when(_c(op) == RETURN_OP, -amount)
        .otherwise(F.lit(0).cast(LINE_AMOUNT))
    )


_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def try_int(x: Column | str) -> Column:
    """Read typed-in text as a 32-bit signed integer, null when it is not one.

    Surrounding white space is ignored; then only an optional sign and
    digits are accepted (leading zeros allowed). Decimals such as ``'12.5'``
    or ``'10.0'``, blanks, words and values outside the 32-bit range give null.
    """
    s = F.regexp_replace(_binary(x), r"^\s+|\s+$", "")
    return F.when(s.rlike(_INTEGER_TEXT), s.try_cast("int"))


def _elapsed_micros(start: Column | str, end: Column | str) -> Column:
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint")


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as a double.

    Negative when the end precedes the start; null if either is null.
    Timestamps carry no zone and are subtracted as they stand, so no
    daylight-saving shift applies, whatever the session's time zone.
    """
    return _elapsed_micros(start, end) / F.lit(MICROS_PER_HOUR)


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` as a double, by the same clock as :func:`duration_hours`."""
    return _elapsed_micros(start, end) / F.lit(24 * MICROS_PER_HOUR)


def round_hours(x: Column | str) -> Column:
    """Two decimals with halves to even, applied to ``x * 100``.

    This is how the profitability report rounds hours: 18 s gives 0.0,
    19 s 0.01, 3581 s 0.99 and 3582 s 1.0.
    """
    return F.rint(_c(x) * 100) / 100


def normalize_name(x: Column | str) -> Column:
    """Strip leading and trailing Unicode white space, then upper-case.

    Inner white space (a tab between words, say) is kept.
    """
    return F.upper(F.regexp_replace(_binary(x), r"(?U)^\s+|\s+$", ""))


def brl_text(x: Column | str) -> Column:
    """Money as Brazilian-real text: ``-R$ 1,234.50``.

    The absolute value is rounded half away from zero to two decimals; the
    minus sign appears only when the rounded amount is not zero. Null stays null.
    """
    v = _c(x)
    rounded = F.round(F.abs(v), 2)
    sign = F.when((v < 0) & (rounded > 0), F.lit("-")).otherwise(F.lit(""))
    return F.when(v.isNotNull(), F.concat(sign, F.lit("R$ "), F.format_number(rounded, 2)))


_CLOCK_START = "timestamp_ntz'1970-01-01 00:00:00'"


def clock_micros(x: Column | str) -> Column:
    """A zone-free timestamp as microseconds since 1970 by its own clock."""
    return _elapsed_micros(F.expr(_CLOCK_START), x)


def clock_time(micros: Column | str) -> Column:
    """The timestamp that :func:`clock_micros` reads as ``micros``."""
    days = F.floor(_c(micros) / F.lit(24 * MICROS_PER_HOUR)).cast("int")
    seconds = ((_c(micros) - days.cast("long") * int(24 * MICROS_PER_HOUR)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.expr(_CLOCK_START) + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds)
