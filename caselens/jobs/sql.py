"""Shared fragments for the SQL statements that state job results for DuckDB.

The statements run over views named after the tables, with the stored column
names (DuckDB matches names ignoring case).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from caselens.functions.parse import DMY_DATE_RE, DOUBLE_RE, INT_RE, ISO_DATE_RE
from caselens.functions.text import WHITESPACE
from caselens.plans import preset as P

WS = WHITESPACE


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def strip(col: str) -> str:
    return f"trim({col}, {q(WS)})"


def read_int(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {q(INT_RE)}) THEN TRY_CAST({col} AS INTEGER) END"


def read_double(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {q(DOUBLE_RE)}) THEN TRY_CAST({col} AS DOUBLE) END"


def read_date(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {q(ISO_DATE_RE)}) AND substr({col}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({col}, {q(DMY_DATE_RE)}) AND substr({col}, 7, 4) <> '0000' "
            f"THEN CAST(try_strptime(substr({col}, 1, 10), '%d/%m/%Y') AS DATE) END")


def flag(col: str) -> str:
    return f"CASE WHEN {col} = '1' THEN TRUE WHEN {col} = '2' THEN FALSE END"


def decode(col: str, book: Mapping[str, str]) -> str:
    arms = " ".join(f"WHEN {q(k)} THEN {q(v)}" for k, v in book.items())
    return f"CASE {col} {arms} END"


def yes(col: str) -> str:
    return f"({col} IS NOT DISTINCT FROM '1')"


def one_row_per_key(columns: Sequence[str], table: str = "notifications", key: str = "nu_notific") -> str:
    """SELECT of key and columns keeping, per raw key, the row typed in last. Rows of one day
    follow the order of what they say, as in the Spark deduplication."""
    latest = (read_date("dt_digita"), flag("hospital"), flag("uti"), decode("evolucao", P.CODE_BOOKS["evolucao"]))
    order = ", ".join([*(f"{e} DESC NULLS LAST" for e in latest), *(f"{c} ASC NULLS FIRST" for c in columns)])
    cols = ", ".join(f"{c} AS {c}" for c in columns)
    return (f"SELECT {key} AS {key}, {cols} FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1")


def hospitalised(columns: Sequence[str], table: str = "notifications") -> str:
    cols = ["hospital", *[c for c in columns if c != "hospital"]]
    return f"SELECT * FROM ({one_row_per_key(cols, table)}) WHERE hospital = '1'"
