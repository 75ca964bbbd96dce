"""Parsing of long-form English dates such as ``September 25, 2021``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcatalog.functions.text import WS_CLASS, col_of, strip_ws

# Full English month names, January to December.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

LONG_DATE_PATTERN = (
    "^(?i)(" + "|".join(MONTH_NAMES) + ")" + WS_CLASS + "+([0-9]{1,2})," + WS_CLASS + "+([0-9]{4})$"
)


def parse_long_date(c: str | Column) -> Column:
    """``Month d, yyyy`` (any letter case, one or more white-space characters between parts,
    a one- or two-digit day) to a DATE; anything else, or a date that does not exist, is null.

    ``try_to_date`` never throws under ANSI mode, so bad text becomes null instead of failing
    the task.
    """
    s = strip_ws(col_of(c))
    month = F.array_position(
        F.array(*[F.lit(m.lower()) for m in MONTH_NAMES]),
        F.lower(F.regexp_extract(s, LONG_DATE_PATTERN, 1)),
    )
    day = F.regexp_extract(s, LONG_DATE_PATTERN, 2)
    year = F.regexp_extract(s, LONG_DATE_PATTERN, 3)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(s.rlike(LONG_DATE_PATTERN) & (year != "0000"), F.try_to_date(iso, "yyyy-M-d"))


def year_of(d: str | Column) -> Column:
    return F.year(col_of(d)).cast("long")


def month_of(d: str | Column) -> Column:
    return F.month(col_of(d)).cast("long")


def month_name(d: str | Column) -> Column:
    """Full English month name (``September``); Spark's ``monthname`` gives only ``Sep``."""
    return F.date_format(col_of(d), "MMMM")


def days_between(as_of: Column, d: str | Column) -> Column:
    """Whole days from ``d`` to ``as_of``; negative when ``d`` lies after ``as_of``."""
    return F.datediff(as_of, col_of(d)).cast("long")


def as_of_column(as_of: str | dt.date | Column | None) -> Column:
    """The reference date of a run: a fixed date when given, else the run's current date.

    ``current_date()`` is folded to one constant per query, so every row sees the same day.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))
