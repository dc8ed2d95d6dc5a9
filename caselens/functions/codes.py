"""Code-book lookup: replace a raw code with its label; unknown codes give NULL."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(c, book: Mapping[str, str]) -> Column:
    """Exact, untrimmed lookup of ``c`` in ``book``; any other value and NULL give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(book.items())])
    return F.try_element_at(lookup, col)
