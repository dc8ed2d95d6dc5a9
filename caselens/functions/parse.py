"""Lenient readers of text fields: dates, integers, doubles and yes/no flags.

Each reader accepts an explicit grammar and turns everything else into NULL, so a
result never depends on which row happens to be read first or on session settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMATS_NOTE = (
    "yyyy-MM-dd, optionally followed by ' ' or 'T' and HH:mm:ss[.f{1,6}]; "
    "or dd/MM/yyyy, optionally followed by ' HH:mm:ss'; year 0000 is rejected"
)

# Patterns end in \\z: $ would also match before a final line break.
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]" + _TIME + r"(\.[0-9]{1,6})?)?\z"
DMY_DATE_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}( " + _TIME + r")?\z"
# ASCII whitespace that may pad a number (space, tab, LF, VT, FF, CR).
_PAD = r"[ \t\n\x0B\f\r]*"
INT_RE = "^" + _PAD + r"[+-]?[0-9]+" + _PAD + r"\z"
DOUBLE_RE = "^" + _PAD + r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)" + _PAD + r"\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, data_type: T.DataType | None = None) -> Column:
    """Read a date from text in one of the accepted layouts; the time of day is dropped.

    Impossible dates (2024-02-30), padded text, other layouts and junk give NULL.
    Date input is kept; timestamp input is cut to its date.
    """
    col = _col(c)
    if isinstance(data_type, T.DateType):
        return col
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    text = col.cast("string")
    head = F.substring(text, 1, 10)
    # Year 0000 is not a calendar year; rejecting it also keeps every result
    # representable by Python's datetime.date.
    return (
        F.when(text.rlike(ISO_DATE_RE) & (F.substring(text, 1, 4) != "0000"),
               F.try_to_date(head, "yyyy-MM-dd"))
        .when(text.rlike(DMY_DATE_RE) & (F.substring(text, 7, 4) != "0000"),
              F.try_to_date(head, "dd/MM/yyyy"))
    )


def read_int(c, data_type: T.DataType | None = None) -> Column:
    """Read a 32-bit integer: optional sign and digits, surrounding spaces allowed.

    Decimals, exponents, overflow, empty text and letters give NULL.
    """
    col = _col(c)
    if isinstance(data_type, T.IntegerType):
        return col
    if isinstance(data_type, (T.ByteType, T.ShortType, T.LongType)):
        return col.try_cast("int")
    return F.when(col.cast("string").rlike(INT_RE), col.cast("string").try_cast("int"))


def read_double(c, data_type: T.DataType | None = None) -> Column:
    """Read a double: decimal text with '.' and an optional exponent, or 'NaN'.

    Comma decimals ('31,5'), empty text and other text give NULL.
    """
    col = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType,
                              T.ShortType, T.ByteType, T.DecimalType)):
        return col.cast("double")
    text = col.cast("string")
    return F.when(text.rlike(DOUBLE_RE), text.try_cast("double"))


def is_code(c, code: str) -> Column:
    """True when the raw value equals ``code`` exactly; NULL counts as false."""
    return F.coalesce(_col(c) == F.lit(code), F.lit(False))


def decode_flag(c, true_code: str = "1", false_code: str = "2") -> Column:
    """Yes/no flag: exactly ``true_code`` -> true, exactly ``false_code`` -> false, else NULL."""
    col = _col(c)
    return F.when(col == true_code, F.lit(True)).when(col == false_code, F.lit(False))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def week_start(d) -> Column:
    """The Monday on or before date ``d`` (NULL stays NULL)."""
    col = _col(d)
    # dayofweek: Sunday = 1 ... Saturday = 7; days back to Monday = (dow + 5) % 7.
    return F.date_sub(col, ((F.dayofweek(col) + 5) % 7).cast("int"))
