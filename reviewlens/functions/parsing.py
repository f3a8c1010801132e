"""Parsing rules for the raw text fields of a review export.

All functions return Spark ``Column`` expressions built from built-in SQL
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# First run of digits and commas that starts with a digit ("1,234 reviews").
REVIEW_COUNT_PATTERN = r"(\d[\d,]*)"

# First star value 1-5 anywhere in the rating text ("Rated 4 out of 5 stars").
RATING_PATTERN = r"([1-5])"

# ISO-8601 instant: yyyy[-MM[-dd]] with optional 'T'hh:mm[:ss[.fraction]] and an
# optional 'Z' or +-hh:mm offset, anchored at the very end (\z, so a trailing
# line break does not match).  Groups: 1 year, 2 month, 3 day, 4 hour,
# 5 minute, 6 second, 7 fraction digits, 8 zone.
ISO_INSTANT_PATTERN = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?)?)?"
    r"(Z|[+-](?:0\d|1[0-8]):[0-5]\d)?\z"
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_review_count(c: ColumnOrName) -> Column:
    """Profile review total as a 32-bit integer.

    Takes the first run of digits and commas, drops the commas and casts; signs and
    decimals are ignored ("-7" gives 7, "1.234" gives 1).  NULL when there is no
    digit or the value does not fit in an int.
    """
    digits = F.regexp_replace(F.regexp_extract(_col(c), REVIEW_COUNT_PATTERN, 1), ",", "")
    return F.when(digits != "", digits.try_cast("int"))


def parse_rating(c: ColumnOrName) -> Column:
    """The first character 1-5 anywhere in the rating text, else NULL.

    "Rated 0 out of 5 stars" therefore gives 5 and "10" gives 1.
    """
    digit = F.regexp_extract(_col(c), RATING_PATTERN, 1)
    return F.when(digit != "", digit.cast("int"))


def parse_review_date(c: ColumnOrName) -> Column:
    """An ISO-8601 text as a UTC instant, NULL for anything else.

    A missing offset means UTC, a bare year is January 1, 00:00, and impossible
    days ("2024-02-30") or other spellings give NULL.  Fractions beyond
    microseconds are cut.  The result does not depend on the session time zone.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, ISO_INSTANT_PATTERN, i)

    def num(i: int, default: str) -> Column:
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p).cast("int")

    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(
        F.when(part(6) == "", F.lit("00")).otherwise(part(6)), F.lit("."), frac
    ).cast("decimal(8,6)")
    zone = part(8)
    tz = F.when((zone == "") | (zone == "Z"), F.lit("UTC")).otherwise(zone)
    ts = F.try_make_timestamp(
        years=num(1, "0"),
        months=num(2, "1"),
        days=num(3, "1"),
        hours=num(4, "0"),
        mins=num(5, "0"),
        secs=seconds,
        timezone=tz,
    )
    second_ok = (part(6) == "") | (part(6).cast("int") < 60)
    return F.when(s.rlike(ISO_INSTANT_PATTERN) & second_ok, ts).cast("timestamp")


def text_length(c: ColumnOrName) -> Column:
    """Unicode code points of the untrimmed text; 0 for NULL."""
    return F.length(F.coalesce(_col(c), F.lit(""))).cast("int")


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL, empty or only U+0020 spaces (a tab or no-break space is not blank)."""
    return F.length(F.trim(F.coalesce(_col(c), F.lit("")))) == 0


def whole_seconds(c: ColumnOrName) -> Column:
    """Whole UTC epoch seconds of a timestamp (fraction dropped)."""
    return F.unix_seconds(_col(c))


def seconds_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Difference of whole epoch seconds, fractions dropped before subtracting."""
    return whole_seconds(later) - whole_seconds(earlier)


def day_bucket(c: ColumnOrName) -> Column:
    """Calendar day of a timestamp in the session zone (UTC in the jobs)."""
    return F.to_date(_col(c))


def month_label(c: ColumnOrName) -> Column:
    """Sortable month label 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """part / whole * 100, NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100.0


def duration_units(seconds: ColumnOrName, unit: str) -> Column:
    """Seconds expressed in 'hours' or 'days'."""
    per = {"hours": 3600.0, "days": 86400.0}[unit]
    return _col(seconds).cast("double") / per
