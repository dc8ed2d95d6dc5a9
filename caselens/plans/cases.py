"""From a raw feed to the frame the cohort reports read.

A case is one notification: the feed is reduced to one row per raw key value
(exact, untrimmed; NULL keys form one key), then only rows whose hospital flag is
exactly '1' are kept. Only the columns a report needs are carried through the
shuffle, so the deduplication moves a handful of columns, not the whole form.
The row typed in last stands for its key, in reports and in the curated table alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caselens.functions import decode, decode_flag, parse_date, read_double, read_int, strip_ws
from caselens.operators.cleaning import lowercase_columns, require_columns
from caselens.operators.dedup import deduplicate, default_order
from caselens.plans import preset as P

TRIMMED = ("tp_idade", "co_mun_res")


def one_row_per_key(raw: DataFrame, columns: Iterable[str], key: str = P.KEY) -> DataFrame:
    """Lowercased names, only ``key`` and ``columns``, one row per raw key value."""
    df = lowercase_columns(raw)
    cols = [c for c in dict.fromkeys(columns) if c != key]
    require_columns(df, [key, *cols])
    read = df.select(key, *cols, *(c for c in P.LATEST_BY if c in df.columns and c not in cols))
    types = {f.name: f.dataType for f in read.schema.fields}
    latest = [as_curated(c, types[c]).desc_nulls_last() for c in P.LATEST_BY if c in types]
    return deduplicate(read, [key], [*latest, *default_order(read.select(*cols), [])]).select(key, *cols)


def hospitalised(raw: DataFrame, columns: Iterable[str], key: str = P.KEY) -> DataFrame:
    """One row per raw key, then only rows whose raw hospital code is exactly '1'.
    Columns stay raw text."""
    cols = ["hospital", *[c for c in columns if c != "hospital"]]
    return (one_row_per_key(raw, cols, key)
            .filter(F.col("hospital") == P.HOSPITAL_CODE))


def as_curated(name: str, stored: T.DataType) -> Column:
    """A preset column of a raw feed, read the way the curated table stores it."""
    if name in P.FLAGS:
        return decode_flag(F.col(name), P.FLAG_TRUE, P.FLAG_FALSE)
    if name in P.CODE_BOOKS:
        return decode(F.col(name), P.CODE_BOOKS[name])
    if name in P.INTEGER_COLUMNS:
        return read_int(F.col(name), stored)
    if name in P.FLOAT_COLUMNS:
        return read_double(F.col(name), stored)
    if name.startswith(P.DATE_PREFIXES):
        return parse_date(F.col(name), stored)
    if name in TRIMMED:
        return strip_ws(F.col(name))
    return F.col(name)


def typed_view(df: DataFrame) -> DataFrame:
    """Read the preset columns present in ``df`` the way the curated table stores them,
    without lowercasing text: flags as booleans, coded columns as labels, age as int,
    body-mass index as double, dates as dates, age unit and residence code trimmed."""
    return df.select(*(as_curated(f.name, f.dataType).alias(f.name) for f in df.schema.fields))


def case_frame(raw: DataFrame, columns: Iterable[str], key: str = P.KEY) -> DataFrame:
    """Hospitalised cases with the listed columns, typed as in the curated table."""
    return typed_view(hospitalised(raw, list(columns), key))
