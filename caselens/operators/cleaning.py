"""Column cleaning operators: names, types, flags, code books, text, row filters.

Every operator is a ``DataFrame -> DataFrame`` function that rewrites all the columns
it touches in one projection, so Catalyst collapses a chain of them into a single
scan-side project.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions import codes, parse, text

# Field-metadata key that marks a string column as categorical: its values are
# labels or category spellings that text normalisation must leave untouched.
CATEGORICAL = "caselens.categorical"


class ColumnCollisionError(ValueError):
    """Two column names become equal once lowercased."""


class MissingColumnError(KeyError):
    """A column an operator needs is absent."""


def lowercase_names(names: Sequence[str]) -> list[str]:
    """Lowercase names, failing when two of them would collide."""
    lowered = [n.lower() for n in names]
    seen: dict[str, str] = {}
    for original, low in zip(names, lowered):
        if low in seen:
            raise ColumnCollisionError(
                f"columns {seen[low]!r} and {original!r} both become {low!r} when lowercased")
        seen[low] = original
    return lowered


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name and nothing else; fail on a collision."""
    return df.toDF(*lowercase_names(df.columns))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(f"missing required columns: {missing}")


def select_columns(df: DataFrame, *, prefixes: Iterable[str] = (),
                   types: Iterable[type] = (), names: Iterable[str] = ()) -> list[str]:
    """Names of columns matching any prefix, any Spark type class or any listed name,
    in stored order. A selector that matches nothing adds nothing."""
    prefixes, types, names = tuple(prefixes), tuple(types), set(names)
    chosen = []
    for field in df.schema.fields:
        if (prefixes and field.name.startswith(prefixes)) or \
           (types and isinstance(field.dataType, types)) or field.name in names:
            chosen.append(field.name)
    return chosen


def _rewrite(df: DataFrame, exprs: Mapping[str, Column],
             metadata: Mapping[str, dict] | None = None) -> DataFrame:
    """Replace some columns in place in one projection, keeping column order and,
    unless new metadata is given, each column's existing field metadata."""
    if not exprs:
        return df
    meta = {f.name: f.metadata for f in df.schema.fields}
    out = []
    for name in df.columns:
        if name in exprs:
            md = (metadata or {}).get(name, meta.get(name) or {})
            out.append(exprs[name].alias(name, metadata=md) if md else exprs[name].alias(name))
        else:
            out.append(F.col(f"`{name}`"))
    return df.select(*out)


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def typing_plan(df: DataFrame, *, date_prefixes: Iterable[str] = (), integers: Iterable[str] = (),
                floats: Iterable[str] = (), flags: Iterable[str] = (), category_prefixes: Iterable[str] = (),
                code_books: Mapping[str, Mapping[str, str]] | None = None,
                true_code: str = "1", false_code: str = "2") -> DataFrame:
    """Type and decode in one projection: the same result as :func:`parse_dates`,
    :func:`cast_integers`, :func:`cast_floats`, :func:`decode_flags`,
    :func:`mark_categories` and :func:`decode_codes` applied in that order to columns
    that each fall under one of them, built with a single analysis of a wide plan."""
    types = _types(df)
    exprs: dict[str, Column] = {}
    meta: dict[str, dict] = {}
    for c in select_columns(df, prefixes=tuple(date_prefixes)) if tuple(date_prefixes) else []:
        exprs[c] = parse.parse_date(F.col(c), types[c])
    for c in integers:
        if c in types:
            exprs[c] = parse.read_int(F.col(c), types[c])
    for c in floats:
        if c in types:
            exprs[c] = parse.read_double(F.col(c), types[c])
    for c in flags:
        if c in types:
            exprs[c] = parse.decode_flag(F.col(c), true_code, false_code)
    for c in select_columns(df, prefixes=tuple(category_prefixes)) if tuple(category_prefixes) else []:
        exprs[c] = F.col(c).cast("string")
        meta[c] = {CATEGORICAL: True}
    for c, book in (code_books or {}).items():
        if c in types:
            exprs[c] = codes.decode(F.col(c), book)
            meta[c] = {CATEGORICAL: True}
    return _rewrite(df, exprs, meta)


def parse_dates(df: DataFrame, columns: Iterable[str] | None = None,
                prefixes: Iterable[str] = ("dt_", "dose_", "dos_")) -> DataFrame:
    """Read date columns (by default those named with a date prefix) as dates."""
    cols = list(columns) if columns is not None else select_columns(df, prefixes=prefixes)
    types = _types(df)
    return _rewrite(df, {c: parse.parse_date(F.col(c), types[c]) for c in cols})


def cast_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Read columns as 32-bit integers; text that is not an integer becomes NULL."""
    types = _types(df)
    return _rewrite(df, {c: parse.read_int(F.col(c), types[c]) for c in columns if c in types})


def cast_floats(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Read columns as doubles; malformed text becomes NULL."""
    types = _types(df)
    return _rewrite(df, {c: parse.read_double(F.col(c), types[c]) for c in columns if c in types})


def decode_flags(df: DataFrame, flags: Iterable[str], true_code: str = "1",
                 false_code: str = "2") -> DataFrame:
    """Decode yes/no code columns to booleans: exactly ``true_code`` is true, exactly
    ``false_code`` is false, anything else (padding included) is NULL."""
    present = set(df.columns)
    return _rewrite(df, {c: parse.decode_flag(F.col(c), true_code, false_code)
                         for c in flags if c in present})


def mark_categories(df: DataFrame, columns: Iterable[str] | None = None,
                    prefixes: Iterable[str] = ("sg_", "fab_")) -> DataFrame:
    """Tag columns as categorical so that text normalisation keeps them verbatim."""
    cols = list(columns) if columns is not None else select_columns(df, prefixes=prefixes)
    return _rewrite(df, {c: F.col(c).cast("string") for c in cols},
                    {c: {CATEGORICAL: True} for c in cols})


def decode_codes(df: DataFrame, books: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Replace codes with labels from code books; unmapped values give NULL. The labels
    are tagged categorical, so their case and accents survive normalisation."""
    present = set(df.columns)
    cols = [c for c in books if c in present]
    return _rewrite(df, {c: codes.decode(F.col(c), books[c]) for c in cols},
                    {c: {CATEGORICAL: True} for c in cols})


def is_categorical(field: T.StructField) -> bool:
    return bool(field.metadata.get(CATEGORICAL))


def normalize_text(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Strip Unicode whitespace and lowercase every string column that is neither
    tagged categorical nor listed in ``exclude``. Idempotent."""
    skip = set(exclude)
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and not is_categorical(f) and f.name not in skip]
    return _rewrite(df, {c: text.normalize(F.col(c)) for c in cols})


def filter_flag(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose boolean ``flag`` is true; false and NULL rows go (a filter
    drops rows whose condition is NULL)."""
    return df.filter(F.col(flag))


def filter_cohort(df: DataFrame, equalities: Mapping[str, object]) -> DataFrame:
    """Keep rows matching every case-sensitive equality; NULL never matches. Plain
    comparisons, so equalities on stored columns are pushed into the Parquet scan."""
    cond = None
    for c, v in equalities.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return df.filter(cond) if cond is not None else df
