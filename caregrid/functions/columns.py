"""Column expressions shared by the cleaning rules and the metrics.

Each helper returns a Spark ``Column`` built from built-in functions, so
it stays inside whole-stage code generation.  Integer arithmetic is kept
exact (sums first, divide last) wherever a result is truncated, floored or
ceiled, because a floating-point mean can land a hair below an integer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from caregrid.config import to_date

DAYS_PER_YEAR = 365.25

# A description ends in a bracketed semantic tag: "Concept text (tag)".
_BEFORE_FIRST_PAREN = r"(?s)^(.*?)\("
_TAGGED_DESCRIPTION = r"(?s)^([^(]*)\((.*)\)\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_TRAILING_DIGITS = r"[0-9]+\z"

#: Display shift of the exploration notebooks: 5 hours 30 minutes.
LOCAL_SHIFT_MINUTES = 330
LOCAL_LABEL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# dates and instants

def as_of_date(as_of=None) -> Column:
    """The as-of date as a literal, or a Column passed through."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(to_date(as_of))


def as_of_midnight(as_of=None) -> Column:
    """Midnight UTC at the start of the as-of date, as a timestamp."""
    if isinstance(as_of, Column):
        return F.to_timestamp(as_of)
    d = to_date(as_of)
    return F.lit(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc))


def whole_years(start, end) -> Column:
    """trunc(days from start to end / 365.25), toward zero, as bigint."""
    return (F.datediff(col(end), col(start)) / DAYS_PER_YEAR).cast("long")


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp or date (UTC)."""
    return F.trunc(F.to_date(col(ts)), "month")


def month_label(month) -> Column:
    """'Jun 2026' style label of a month's first day."""
    return F.date_format(col(month), "MMM yyyy")


def month_name(month_number) -> Column:
    """English three-letter month name of a month number 1..12."""
    return F.date_format(F.make_date(F.lit(2000), col(month_number), F.lit(1)), "MMM")


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return F.unix_timestamp(col(end)) - F.unix_timestamp(col(start))


def local_label(ts, minutes: int = LOCAL_SHIFT_MINUTES, suffix: str = "Z") -> Column:
    """Instant shifted by ``minutes`` and written as a display label."""
    shifted = col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))
    label = F.date_format(shifted, LOCAL_LABEL_FORMAT)
    return F.concat(label, F.lit(suffix)) if suffix else label


# --------------------------------------------------------------------------
# numbers

def round_half_up(x, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d in double precision."""
    scale = 10 ** digits
    return (F.floor(col(x).cast("double") * scale + 0.5) / scale).cast("double")


def trunc_long(x) -> Column:
    """Truncate a double toward zero to bigint."""
    return col(x).cast("long")


def percent(part, whole) -> Column:
    """(part / whole) * 100 in double precision, NULL when whole is 0."""
    return F.try_divide(col(part).cast("double"), col(whole).cast("double")) * 100.0


def trunc_div(num, den) -> Column:
    """Exact integer quotient truncated toward zero; NULL when den is 0."""
    return F.when(col(den) != 0, _div(num, den))


def _div(num, den) -> Column:
    return F.call_function("div", col(num), col(den))


def floor_div(num, den) -> Column:
    """Exact floor(num / den) for den > 0; NULL when den is 0."""
    n, d = col(num), col(den)
    q = _div(n, d)
    return F.when(d != 0, F.when((n < 0) & (q * d != n), q - 1).otherwise(q))


def ceil_div(num, den) -> Column:
    """Exact ceil(num / den) for den > 0; NULL when den is 0."""
    n, d = col(num), col(den)
    q = _div(n, d)
    return F.when(d != 0, F.when((n > 0) & (q * d != n), q + 1).otherwise(q))


def round_half_up_div(num, den) -> Column:
    """Exact floor(num / den + 0.5) for den > 0 (half rounds up)."""
    return floor_div(col(num) * 2 + col(den), col(den) * 2)


def cents(amount) -> Column:
    """A decimal(_, 2) amount (or an exact sum of them) as whole cents."""
    return (col(amount) * 100).cast("decimal(38,0)")


def mean_cents_half_up(sum_amount, n) -> Column:
    """Exact mean of money amounts, rounded half up to cents, as double.

    ``sum_amount`` is the exact decimal sum and ``n`` the number of terms;
    the quotient is formed in integers, floor((2s + n) / 2n), so no
    intermediate rounding can move a value across a half-cent boundary.
    NULL when ``n`` is 0.
    """
    c = cents(sum_amount)
    n = col(n).cast("decimal(38,0)")
    return (floor_div(c * 2 + n, n * 2) / 100.0).cast("double")


def exact_mean(sum_amount, n) -> Column:
    """Decimal sum divided by a count, as double; NULL when the count is 0."""
    return F.try_divide(col(sum_amount), col(n)).cast("double")


# --------------------------------------------------------------------------
# text

def parse_int64(s) -> Column:
    """Signed decimal digits within the 64-bit range to bigint, else NULL."""
    c = col(s)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("long"))


def strip_trailing_digits(s) -> Column:
    """Remove one trailing run of ASCII digits ('Vera56' -> 'Vera')."""
    return F.regexp_replace(col(s), _TRAILING_DIGITS, "")


def title_case(s) -> Column:
    """First letter of each space-separated word upper, the rest lower."""
    return F.initcap(col(s))


def concept_of(description) -> Column:
    """Trimmed text before the first '(', or '' when there is none."""
    return F.trim(F.regexp_extract(col(description), _BEFORE_FIRST_PAREN, 1))


def tag_of(description) -> Column:
    """Trimmed text between the first '(' and a final ')', else ''."""
    return F.trim(F.regexp_extract(col(description), _TAGGED_DESCRIPTION, 2))


def event_description_of(description) -> Column:
    """Untrimmed text before the first '(' of a tagged description, else NULL."""
    d = col(description)
    return F.when(d.rlike(_TAGGED_DESCRIPTION), F.regexp_extract(d, _TAGGED_DESCRIPTION, 1))


def event_type_of(description) -> Column:
    """Untrimmed text inside the brackets of a tagged description, else NULL."""
    d = col(description)
    return F.when(d.rlike(_TAGGED_DESCRIPTION), F.regexp_extract(d, _TAGGED_DESCRIPTION, 2))


# --------------------------------------------------------------------------
# money

def out_of_pocket(total_fee="total_fee", coverage="coverage") -> Column:
    """total_fee - coverage, with NULL coverage as 0; may be negative."""
    return col(total_fee) - F.coalesce(col(coverage), F.lit(0).cast("decimal(18,2)"))
