"""Column functions on arrays of byte spans, (start, stop) with the end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merged(spans: Column) -> Column:
    """Overlapping and touching spans put together, in order; null for null."""
    kind = "array<struct<start: int, stop: int>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        joins = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["stop"])
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans).cast(kind), F.array().cast(kind), add)


def total(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def without(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside merged spans, as a string that may break characters."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["stop"]))
    stops = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text)))
    raw = text.cast("binary")
    return F.array_join(F.zip_with(starts, stops, lambda a, b: F.substring(raw, a + 1, b - a).cast("string")), "")
