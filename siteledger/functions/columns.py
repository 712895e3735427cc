"""Scalar column expressions.

Each helper returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Short month names used in the dashboard's date labels (Spanish, as shown in
# Peru: January to December).
SPANISH_SHORT_MONTHS = ["ene", "feb", "mar", "abr", "may", "jun",
                        "jul", "ago", "set", "oct", "nov", "dic"]

EM_DASH = "—"

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _format(c: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern (exact binary, half even)."""
    return F.call_function("format_number", c, F.lit(pattern))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(
        F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def is_compact_date(text) -> Column:
    """True when the first eight characters are a valid ``yyyyMMdd`` date."""
    head = F.substring(_col(text), 1, 8)
    return (F.coalesce(head.rlike(r"^[0-9]{8}$"), F.lit(False))
            & F.try_to_timestamp(head, F.lit("yyyyMMdd")).isNotNull())


def compact_date(text) -> Column:
    """``yyyyMMdd`` text to a date; characters after the eighth are ignored."""
    head = F.substring(_col(text), 1, 8)
    return F.when(is_compact_date(text),
                  F.to_date(F.try_to_timestamp(head, F.lit("yyyyMMdd"))))


def is_integer_text(text) -> Column:
    """An optional sign and decimal digits that fit a 64-bit integer."""
    c = _col(text)
    return (F.coalesce(c.rlike(_INTEGER_PATTERN), F.lit(False))
            & c.try_cast("long").isNotNull())


def is_decimal_text(text) -> Column:
    """A plain decimal number, optionally with an exponent, that is finite
    as a double."""
    c = _col(text)
    finite = F.abs(c.try_cast("double")) < float("inf")
    return (F.coalesce(c.rlike(_DECIMAL_PATTERN), F.lit(False))
            & F.coalesce(finite, F.lit(False)))


def fits_whole_number(text) -> Column:
    """A number that ``truncate_toward_zero`` can turn into 64 bits."""
    return F.coalesce(F.abs(_col(text).try_cast("double")) < 2.0 ** 63,
                      F.lit(False))


def truncate_toward_zero(x) -> Column:
    """Drop the fraction of a number, toward zero (2.9 -> 2, -1.2 -> -1)."""
    return _col(x).cast("double").cast("long")


def ratio_or_zero(numerator, denominator) -> Column:
    """``n / d`` when ``d > 0``, else 0.0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d).otherwise(F.lit(0.0))


def round2_half_even(x) -> Column:
    """Round to two places, half to even on the exact binary value.

    ``format_number`` formats the exact binary expansion of the double, so
    2.675 (stored as 2.67499...) gives 2.67, unlike ``round``/``bround`` which
    first go through the decimal string.
    """
    return F.regexp_replace(_format(_col(x), "0.00"), ",", "") \
        .cast("double")


def one_decimal_text(x) -> Column:
    """One decimal on the exact binary value, true halves away from zero.

    Only multiples of 0.25 can be exact ties at one decimal; ``round``
    (half up, away from zero) settles those, every other value is formatted
    from its exact binary expansion.
    """
    c = _col(x).cast("double")
    tie = (F.abs(c * 4) % 2) == 1
    return _format(F.when(tie, F.round(c, 1)).otherwise(c), "0.0")


def count_text(n) -> Column:
    """NULL as 0, rounded half up, digits grouped in threes with commas."""
    c = F.coalesce(_col(n).cast("double"), F.lit(0.0))
    return F.format_number(F.floor(c + F.lit(0.5)), 0)


def percent_text(x) -> Column:
    """NULL as 0, times 100, one decimal, then '%' (0.456 -> 45.6%)."""
    c = F.coalesce(_col(x).cast("double"), F.lit(0.0)) * F.lit(100.0)
    return F.concat(one_decimal_text(c), F.lit("%"))


def change_pct(curr, prev) -> Column:
    """Percent change; NULL when prev is NULL or 0, NULL curr counts as 0."""
    cur = F.coalesce(_col(curr).cast("double"), F.lit(0.0))
    p = _col(prev).cast("double")
    return F.when(p.isNotNull() & (p != 0), (cur - p) / p * F.lit(100.0))


def change_trend(change) -> Column:
    """up above +0.5, down below -0.5, otherwise (or NULL) flat."""
    c = _col(change)
    return (F.when(c > 0.5, F.lit("up"))
            .when(c < -0.5, F.lit("down"))
            .otherwise(F.lit("flat")))


def change_label(change) -> Column:
    """'+' for a rise, the change with one decimal and '%'; em dash if NULL."""
    c = _col(change)
    return F.when(c.isNull(), F.lit(EM_DASH)).otherwise(
        F.concat(F.when(c > 0, F.lit("+")).otherwise(F.lit("")),
                 one_decimal_text(c), F.lit("%")))


def date_label(d, month_names: list[str] | None = None) -> Column:
    """Two-digit day, a space and the short month name (``05 mar``)."""
    names = F.array(*[F.lit(m) for m in (month_names or SPANISH_SHORT_MONTHS)])
    c = _col(d)
    return F.concat(F.date_format(c, "dd"), F.lit(" "),
                    F.element_at(names, F.month(c)))


def source_text(s) -> Column:
    """The source, or an em dash when it is NULL or empty."""
    return F.coalesce(F.nullif(_col(s), F.lit("")), F.lit(EM_DASH))
