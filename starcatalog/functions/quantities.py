"""Numbers with a unit inside free text, such as ``90 min`` or ``3 Seasons``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcatalog.functions.text import WS_CLASS, col_of

MINUTES_UNIT = "min"
SEASONS_UNIT = "[Ss]eason"


def count_before_unit(c: str | Column, unit_regex: str) -> Column:
    """The first run of digits followed by optional white space and the unit, as a long.

    The search is unanchored and case-sensitive: ``1h 30 min`` gives 30, ``1.5 min`` gives 5,
    ``90 MIN`` gives null. No match (an empty extract) or an overflowing number gives null.
    """
    return F.regexp_extract(col_of(c), "([0-9]+)" + WS_CLASS + "*" + unit_regex, 1).try_cast("long")


def count_for_type(
    duration: str | Column, type_col: str | Column, type_value: str, unit_regex: str
) -> Column:
    """``count_before_unit`` when the type equals ``type_value`` exactly, else null."""
    return F.when(col_of(type_col) == F.lit(type_value), count_before_unit(duration, unit_regex))
