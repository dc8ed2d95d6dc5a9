"""Text clean-up that treats every Unicode White_Space character as whitespace.

Spark's ``trim`` removes only U+0020; the feed carries tabs, newlines, no-break and
em spaces around values, so trimming uses an explicit character set with ``btrim``.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 characters with the Unicode White_Space property:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000. U+200B (zero width space) is not among them.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace; blank text becomes ''."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize(c) -> Column:
    """Strip Unicode whitespace and lowercase."""
    return F.lower(strip_ws(c))


def _accented() -> dict[str, str]:
    """Latin letters with an accent and the plain letter under it."""
    plain = {chr(n): unicodedata.normalize("NFD", chr(n))[0] for n in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]}
    return {c: p for c, p in plain.items() if p != c and p.isascii()}


ACCENTED = _accented()
COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))


def plain_name(c) -> Column:
    """A name as it is compared: upper case, no accents, single spaces inside and none around."""
    upper = F.upper(_col(c))
    # Marks that stand by themselves have no counterpart and are removed.
    bare = F.translate(upper, "".join(ACCENTED) + COMBINING_MARKS, "".join(ACCENTED.values()))
    return F.regexp_replace(strip_ws(bare), f"[{WHITESPACE}]+", " ")
