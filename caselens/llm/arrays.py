"""Column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, even where ``use`` mentions it
    in functions that run for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _sums_before(lengths: Column, start: Column) -> Column:
    return F.aggregate(lengths, F.struct(start.alias("at"), F.array().cast("array<int>").alias("all")),
                       lambda acc, n: F.struct((acc["at"] + n).alias("at"),
                                               F.concat(acc["all"], F.array(acc["at"])).alias("all")),
                       lambda acc: acc["all"])


def sums_before(lengths: Column) -> Column:
    """For each element the sum of all before it. Appending to an array copies it, so long
    arrays are summed in chunks."""

    def by_chunk(xs: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(xs), F.lit(1)), F.lit(CHUNK))
        chunks = F.transform(starts, lambda i: F.slice(xs, i, F.lit(CHUNK)))
        totals = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda a, n: a + n))
        return F.flatten(F.zip_with(chunks, _sums_before(totals, F.lit(0)), _sums_before))

    return bound(lengths, by_chunk)
