"""Column rules shared by every job.

Each function takes and returns a ``Column`` built only from Spark's
built-in expressions, so the rules run inside whole-stage code generation
and never leave the JVM.  Two conventions for "missing" exist in the coupon
logs: the online export writes the text ``null`` for a missing field, the
offline and scoring logs use SQL NULL.  Callers pick the convention with
``null_token``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value token of the online export files.
NULL_TOKEN = "null"

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction.  No exponent, no NaN or infinity.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

# Days of the month that end the early and the middle period.
EARLY_LAST_DAY = 10
MID_LAST_DAY = 20

# A coupon counts as redeemed for the model when it is used this many days
# after receipt or fewer (same day included).
REDEMPTION_WINDOW_DAYS = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, null_token: bool = False) -> Column:
    """True when the value is SQL NULL, or the text ``null`` if ``null_token``."""
    c = _col(c)
    if null_token:
        return c.isNull() | (c == F.lit(NULL_TOKEN))
    return c.isNull()


def is_present(c: Column | str, null_token: bool = False) -> Column:
    """Negation of :func:`is_missing` that is never NULL."""
    c = _col(c)
    if null_token:
        return c.isNotNull() & (c != F.lit(NULL_TOKEN))
    return c.isNotNull()


def blank_to_null(c: Column | str, null_token: bool = True) -> Column:
    """The value itself, or NULL where it counts as missing."""
    c = _col(c)
    return F.when(is_present(c, null_token), c)


def parse_day(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a ``DATE``; anything else becomes NULL.

    Only exactly eight digits that form a real calendar day parse, so
    ``2016013``, ``20160231``, ``2016-05-03``, ``NULL`` and nine-digit junk
    all give NULL without raising under ANSI mode.  The digits are cast as
    ``yyyy-MM-dd``, which needs no date formatter per row.
    """
    c = _col(c)
    iso = F.concat(c.substr(1, 4), F.lit("-"), c.substr(5, 2), F.lit("-"), c.substr(7, 2))
    return F.when(c.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def month_text(day: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(_col(day), "yyyy-MM")


def consumption_class(coupon_present: Column, use_present: Column) -> Column:
    """negative (coupon, no use), normal (use, no coupon), positive (both), other."""
    return (
        F.when(coupon_present & ~use_present, F.lit("negative"))
        .when(~coupon_present & use_present, F.lit("normal"))
        .when(coupon_present & use_present, F.lit("positive"))
        .otherwise(F.lit("other"))
    )


def month_period(day: Column | str) -> Column:
    """Third of the month of a date: early (1-10), mid (11-20), late (21-31)."""
    d = F.dayofmonth(_col(day))
    return (
        F.when(d <= EARLY_LAST_DAY, F.lit("early"))
        .when(d <= MID_LAST_DAY, F.lit("mid"))
        .when(d.isNotNull(), F.lit("late"))
    )


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``; NULL when either is NULL."""
    return F.datediff(_col(later), _col(earlier))


def redemption_label(received_on: Column | str, used_on: Column | str,
                     days: int = REDEMPTION_WINDOW_DAYS) -> Column:
    """1 when used 0..``days`` days after receipt (both ends included), else 0."""
    delay = days_between(used_on, received_on)
    return F.when(delay.between(0, days), F.lit(1)).otherwise(F.lit(0)).cast("int")


def _number_or_null(text: Column) -> Column:
    """A decimal number with optional surrounding white space, as a double.

    The pattern admits only plain decimals; the cast itself ignores the
    surrounding white space.
    """
    pattern = r"^\s*" + DECIMAL_PATTERN + r"\s*\z"
    return F.when(text.rlike(pattern), text.try_cast("double"))


def _finite_or(value: Column, default: float) -> Column:
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, value).otherwise(F.lit(default))


def discount_paid_fraction(text: Column | str) -> Column:
    """Fraction of the price paid under a discount text.

    ``a:b`` (spend ``a``, get ``b`` off) gives ``(a - b) / a``; parts after
    the second are ignored and the result is not clamped, so ``10:20`` gives
    -1.0.  A plain number is itself.  Missing text, non-numbers, ``a = 0`` and
    non-finite results give 0.0.
    """
    text = _col(text)
    parts = F.split(text, ":")
    a = _number_or_null(F.get(parts, 0))
    b = _number_or_null(F.get(parts, 1))
    ratio = F.try_divide(a - b, F.when(a != 0, a))
    value = F.when(text.contains(":"), ratio).otherwise(_number_or_null(text))
    return _finite_or(value, 0.0)


def distance_value(text: Column | str) -> Column:
    """Distance band as a double; missing, non-numeric or non-finite gives -1.0."""
    return _finite_or(_number_or_null(_col(text)), -1.0)


def receive_weekday(day: Column | str) -> Column:
    """Day of week of a date, Sunday 1 .. Saturday 7; -1 when the date is NULL."""
    return F.coalesce(F.dayofweek(_col(day)), F.lit(-1)).cast("int")


def share_half_up(count: Column | str, total: Column | str, scale: int = 3) -> Column:
    """``count / total`` rounded half up to ``scale`` decimals, exactly.

    Works on the integers, ``floor((2 * unit * n + d) / (2 * d)) / unit``, so
    ties such as 1/16 = 0.0625 or 201/400 = 0.5025 always go up with no
    binary floating-point error.  NULL when ``total`` is not positive.
    """
    n = _col(count).cast("long")
    d = _col(total).cast("long")
    unit = 10 ** scale
    divisor = F.when(d > 0, d * F.lit(2))
    scaled = F.call_function("div", n * F.lit(2 * unit) + d, divisor)
    return scaled.cast("double") / F.lit(float(unit))


def ratio(count: Column | str, total: Column | str) -> Column:
    """Unrounded ``count / total`` as a double; NULL when ``total`` is 0."""
    return F.try_divide(_col(count).cast("double"), _col(total).cast("double"))
