"""Column builders made only of built-in Spark expressions (JVM-side, codegen-friendly)."""

from caselens.functions.text import WHITESPACE, normalize, plain_name, strip_ws
from caselens.functions.parse import (
    DATE_FORMATS_NOTE,
    decode_flag,
    is_code,
    parse_date,
    read_double,
    read_int,
    utc_date,
    week_start,
)
from caselens.functions.codes import decode
from caselens.functions.cohort import age_band, cap_bucket, count_true, safe_rate

__all__ = [
    "WHITESPACE", "normalize", "plain_name", "strip_ws", "DATE_FORMATS_NOTE", "decode_flag", "is_code",
    "parse_date", "read_double", "read_int", "utc_date", "week_start", "decode",
    "age_band", "cap_bucket", "count_true", "safe_rate",
]
