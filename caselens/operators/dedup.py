"""One row per key.

Which of a key's rows survives is fixed by a total order, so the choice is
repeatable: reruns, retried tasks and different partitionings all keep the same
row. The default order is ascending over the row's own columns (NULLs first),
which needs no extra column and which SQL engines can reproduce.

The plan is ``row_number() = 1`` over a window partitioned by the key. Spark
inserts a partial ``WindowGroupLimit`` before the shuffle, so each map task sends
at most one row per key: a key that holds a large share of all rows does not
overload the task that owns it.

Of a wide feed, sorting and moving whole rows costs far more than reading them again.
There, :func:`split_repeated` first finds the rows whose keys may stand more than once,
from the keys alone; the others need no comparison and stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ORDERABLE = (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType,
              T.TimestampNTZType, T.BinaryType)

#: Bits that mark repeated keys, 16 MB in all. Keys that share a bit are compared needlessly,
#: so more bits than repeated keys save work; the result does not depend on their number.
MARKS = 1 << 27


def default_order(df: DataFrame, keys: Iterable[str]) -> list[Column]:
    """Ascending, NULLs first, over every orderable non-key column in stored order."""
    skip = set(keys)
    return [F.col(f"`{f.name}`").asc_nulls_first() for f in df.schema.fields
            if f.name not in skip and isinstance(f.dataType, _ORDERABLE)]


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key surely stands once, and all others: every row of a repeated key, and
    a few whose key only shares its mark with one. NULLs are values like any other.

    Only a hash per row is shuffled, and one bit per repeated key is sent to every task.
    ``df`` is read again for each part, so it must give the same rows every time.
    """
    hashed = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    place = F.pmod(hashed, F.lit(MARKS))
    block, bit = "__caselens_block", "__caselens_bit"
    repeated = df.select(hashed.alias("hash")).groupBy("hash").count().filter("count > 1")
    marks = (repeated.select(F.pmod("hash", F.lit(MARKS)).alias("place"))
             .select(F.bitmap_bucket_number("place").alias(block), F.bitmap_bit_position("place").alias(bit))
             .repartition(block).groupBy(block).agg(F.bitmap_construct_agg(bit).alias("marks")))
    at = F.bitmap_bit_position(place)
    # The byte that holds the bit, as a number.
    byte = F.conv(F.hex(F.substring("marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(place) == F.col(block)) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    marks = F.broadcast(marks)
    return df.join(marks, marked, "left_anti"), df.join(marks, marked, "left_semi")


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one whole row per key value; all NULL keys form one key.

    ``order_by`` ranks a key's rows and the first survives; it defaults to
    :func:`default_order`. Column metadata is preserved.
    """
    order = list(order_by) if order_by else default_order(df, keys)
    if not order:
        order = [F.lit(1)]
    rank = "__caselens_rank"
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) == 1).drop(rank)
