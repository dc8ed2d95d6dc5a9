"""Derived cohort columns: age band, comorbidity count and capped bucket, rates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age, unit, *, years_unit: str = "3", child_units=("1", "2"),
             adult_from: int = 17, elderly_from: int = 60,
             labels=("pediatrico", "adulto", "idoso"), unknown_label: str | None = None) -> Column:
    """Age band from an age value and its unit.

    Units in ``child_units`` (days, months) are children whatever the value; in years,
    ages below ``adult_from`` are children and below ``elderly_from`` adults. Everything
    else, unknown age or unit included, falls in the last band unless ``unknown_label``
    names a separate one.
    """
    a, u = _col(age), _col(unit)
    child, adult, elderly = labels
    years = u == years_unit
    band = (
        F.when(u.isin(*child_units), F.lit(child))
        .when(years & (a < adult_from), F.lit(child))
        .when(years & (a >= adult_from) & (a < elderly_from), F.lit(adult))
    )
    if unknown_label is not None:
        band = band.when(years & a.isNotNull(), F.lit(elderly)).otherwise(F.lit(unknown_label))
    else:
        band = band.otherwise(F.lit(elderly))
    return band


def count_true(flags: Iterable) -> Column:
    """Number of true values among boolean columns; NULL and false count 0."""
    terms = [F.when(_col(f), F.lit(1)).otherwise(F.lit(0)) for f in flags]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def cap_bucket(n, cap: int = 3) -> Column:
    """Integer -> text label with an open top bucket: '0', '1', ..., f'{cap}+'."""
    col = _col(n)
    return F.when(col >= cap, F.lit(f"{cap}+")).otherwise(col.cast("string"))


def safe_rate(numerator, denominator) -> Column:
    """Exact count ratio as a double; NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
